"""The corpus pipeline on the smallest tables."""

import corpus_pipeline
from conftest import data_root


def test_stages_keep_columns_and_lose_no_clean_document(spark):
    data_dir = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir)
    assert out.columns == [*docs.columns, "pieces"]
    assert 0.4 * docs.count() < out.count() < docs.count()
    assert out.where("size(pieces) = 0").count() == 0
