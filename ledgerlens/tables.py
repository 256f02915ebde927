"""Input tables, read from a folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class StatementTables:
    files: DataFrame
    lines: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_tables(spark: SparkSession, data_dir: str) -> StatementTables:
    return StatementTables(
        files=read_table(spark, data_dir, "statement_files"),
        lines=read_table(spark, data_dir, "statement_lines"),
    )
