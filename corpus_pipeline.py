"""Corpus pipeline: from raw documents to subword ids for training.

Toxic documents go first, then those that break quality rules; of each group of
near duplicates one document stays; documents that contain benchmark passages
go; and the rest is encoded. Each stage is written as Parquet and read again,
so a failed stage starts from its predecessor's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination,
    near_duplicates,
    quality_rules,
    subword_codec,
    toxicity,
)
from ledgerlens.llm.common import free_name, held_out, saved, table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def passing_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.drop_failed(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their subword ids in a column ``pieces``."""
    pieces = subword_codec.share_pieces(spark)
    return docs.withColumn(free_name(docs, "pieces"), subword_codec.encoded("text", pieces))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", passing_rules),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("subword encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
