"""Plan shape and partition independence of the reports."""

from __future__ import annotations

import pytest

from ledgerlens.book import StatementBook
from ledgerlens.operators import layouts, reports
from ledgerlens.plans import jobs
from ledgerlens.tables import read_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("report", [reports.pivot_report, reports.statement_report,
                                    reports.merchant_totals])
def test_results_do_not_depend_on_partition_count(spark, odd_dir, report):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(report(StatementBook(read_tables(spark, odd_dir), chunk_lines=4)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = _rows(report(StatementBook(read_tables(spark, odd_dir))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_pivot_files_drop_repeated_rows_once(spark, tiny_dir, tmp_path):
    book = StatementBook(read_tables(spark, tiny_dir))
    jobs.pivot_report_flow(book, str(tmp_path / "out"))
    plan = reports.ledger_counts(book)._jdf.queryExecution().executedPlan().toString()
    assert "txn_date" not in plan and "Join" not in plan


def test_each_date_is_parsed_once(spark):
    rows = [("monthly", ["Posted Date", "Payee", "Amount"], ["1/2/2025", "SHOP", "-1"])]  # made up
    files = spark.createDataFrame(rows, "format string, header array<string>, fields array<string>")
    plan = layouts.normalize_records(layouts.layout_positions(files))._jdf.queryExecution().optimizedPlan().toString()
    # Once for each way to write the year.
    assert plan.count("gettimestamp") == 2
