"""Stored tables keep their rows in place."""

from __future__ import annotations

from datetime import datetime

from ledgerlens.book import StatementBook
from ledgerlens.tables import StatementTables


def test_records_are_not_dealt_again(spark):
    files = spark.createDataFrame(
        [(1, "home", "May2024_1.csv", datetime(2024, 6, 1))],
        "file_id long, folder string, file_name string, uploaded_at timestamp",
    )
    text = ["Posted Date,Payee,Amount", "05/02/2024,BAKER,-3.10", '05/03/2024,"BOOK', 'SHOP",-9.00']
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(text)], "file_id long, line_no long, line string")
    book = StatementBook(StatementTables(files, lines), chunk_lines=3)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = book.transactions.select("payee", "amount")
        plan = rows._jdf.queryExecution().executedPlan().toString()
        found = sorted((r.payee, str(r.amount)) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "Bucketed: true" in plan
    assert found == [("BAKER", "-3.10"), ("BOOK\nSHOP", "-9.00")]
