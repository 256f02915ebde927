"""Statement files on disk against the same text as tables, and the quarantine's limits."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.plans import jobs
from ledgerlens.session import output_root
from ledgerlens.tables import StatementTables

ROWS = [f"01/{d:02d}/2025,Shop {d} é,-{d}.50" for d in range(1, 29)]
LONG = "\n".join(["Posted Date,Payee,Amount", *ROWS * 40])
# Made-up statement files; the names hold signs that paths encode.
FILES = {
    ("users/a b%1/Csv", "January2025_1+2.csv"): LONG,
    ("users/a b%1/Csv", "Märch 2025%_9.csv"): '﻿Posted Date,Payee,Amount\r\n\n03/01/2025,"two\nlines",-3\r\n03/02/2025,x,4',
    ("users/a b%1/Csv", "april2025_1.CSV"): "Posted Date,Payee,Amount\n2025-04-01,wrong date,-1\n04/02/2025,y,-2",
    ("users/b", "January2025_1+2.csv"): "A,B\n1,2",
    ("users/b", "header.csv"): "Date,Description,Debit",
}
SKIPPED = {"archive/x.csv": "A\n1", "_x.csv": "A\n1", ".x.csv": "A\n1", "x.txt": "A\n1", "x.Csv": "A\n1", "empty.csv": ""}


def as_tables(spark):
    files = [(i, folder, name) for i, (folder, name) in enumerate(FILES)]
    lines = [(i, n, line) for i, text in enumerate(FILES.values()) for n, line in enumerate(text.split("\n"))]
    files = spark.createDataFrame(files, "file_id long, folder string, file_name string")
    return StatementTables(
        files.withColumn("uploaded_at", F.lit("2025-01-01").cast("timestamp")),
        spark.createDataFrame(lines, "file_id long, line_no long, line string"),
    )


def test_full_run_with_a_rejected_file_too_large_for_one_value(spark):
    tables = as_tables(spark)
    broken = F.when((F.col("file_id") == 0) & (F.col("line_no") == 5), F.lit("31/31/2025,x,-1")).otherwise(F.col("line"))
    book = StatementBook(StatementTables(tables.files, tables.lines.withColumn("line", broken)))
    out = output_root(spark, "large-rejected-file")
    audit = {r.file_id: r.status for r in jobs.full_report_run(book, out, value_bytes=5000).collect()}
    assert audit == {0: "error", 1: "loaded", 2: "error", 3: "unknown_format", 4: "loaded"}
    kept = {r.file_id: r for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(kept) == {0, 2, 3} and kept[0].content is None and kept[0].n_lines == 28 * 40 + 1
    assert kept[2].content == FILES["users/a b%1/Csv", "april2025_1.CSV"]
    parts = spark.read.parquet(f"{out}/quarantine_parts").orderBy("file_id", "part_no").collect()
    lines = LONG.split("\n")
    lines[5] = "31/31/2025,x,-1"
    assert {p.file_id for p in parts} == {0} and "\n".join(p.content for p in parts).split("\n") == lines
    report = spark.read.parquet(f"{out}/load_audit")
    assert report.count() == len(FILES)
