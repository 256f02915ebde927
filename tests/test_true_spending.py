"""Double charges, transfers and refunds that are planted in made-up statements."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.operators.double_charges import held_out_pairs, learn_same_merchant, near_duplicate_transactions
from ledgerlens.plans.jobs import not_spent, true_spending_flow
from ledgerlens.session import output_root
from ledgerlens.tables import StatementTables

# Made-up statements of a card, its second export and a bank account.
FILES = {
    "January2025_card.csv": [
        "01/02/2025,SQ *BLUE HERON CAFE,-10", "01/03/2025,SAFEWAY #1,-20", "01/05/2025,CARD PAYMENT,30",
        "01/07/2025,IRON OWL BOOKS,-8", "01/09/2025,IRON OWL BOOKS,8", ",undated,-5",
    ],
    "Export_all.csv": ["01/02/2025,BLUE HERON CAFE MARROWICK MN,-10", "01/03/2025,IRON FOX DELI,-20", "12/31/2024,SAFEWAY #1,-1"],
    "January2025_bank.csv": ["01/04/2025,TO CARD,-30", "01/04/2025,TO CARD,-31"],
}


@pytest.fixture(scope="module")
def judge(spark):
    return learn_same_merchant(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "payee_pairs.parquet")))


@pytest.fixture(scope="module")
def book(spark):
    files = [(i, "f", name) for i, name in enumerate(FILES)]
    lines = [(i, n, t) for i, rows in enumerate(FILES.values()) for n, t in enumerate(["Posted Date,Payee,Amount", *rows])]
    return StatementBook(StatementTables(
        spark.createDataFrame(files, "file_id long, folder string, file_name string").withColumn(
            "uploaded_at", F.lit("2025-02-01").cast("timestamp")),
        spark.createDataFrame(lines, "file_id long, line_no long, line string"),
    ))


def test_judge_agrees_with_held_out_reviews(judge):
    assert judge.agreement >= 0.95 and judge.precision >= 0.95 and judge.recall >= 0.95


def test_reviews_of_held_out_payees_are_held_out(spark):
    rows = [(5, "a", "b"), (6, "b", "a"), (7, "a", "c"), (10, "d", "d")]
    found = held_out_pairs(spark.createDataFrame(rows, "pair_id long, payee_a string, payee_b string"))
    assert {r.pair_id: r.held_out for r in found.collect()} == {5: True, 6: True, 7: False, 10: True}


def test_same_result_for_swapped_and_alike_payees(spark, judge):
    rows = [("SP OWL DELI", "OWL DELI GLENMARSH OR"), ("a  b", "A b"), ("", " "), ("é", "É"), ("x" * 500, "y")]
    pairs = spark.createDataFrame(rows, "payee_a string, payee_b string")
    swapped = pairs.select(F.col("payee_b").alias("payee_a"), F.col("payee_a").alias("payee_b"))
    one, other = ([r.same_merchant for r in judge.judge(p).collect()] for p in (pairs, swapped))
    assert one == other and one[:4] == [True] * 4
    nothing = learn_same_merchant(spark.createDataFrame([], "pair_id long, payee_a string, payee_b string, same_merchant boolean"))
    assert [r.same_merchant for r in nothing.judge(pairs).collect()] == [False, True, True, True, False]


def test_double_charges_across_files(book, judge):
    found = near_duplicate_transactions(book.ledger_files, judge).collect()
    assert {(r.payee_a, r.payee_b, r.amount, r.same_merchant) for r in found} == {
        ("BLUE HERON CAFE MARROWICK MN", "SQ *BLUE HERON CAFE", Decimal(-10), True),
        ("IRON FOX DELI", "SAFEWAY #1", Decimal(-20), False),
    }


def test_true_spending_drops_each_planted_row_once(spark, book, judge):
    out = output_root(spark, "true-spending")
    found = {(r.merchant, r.year): [float(x) for x in r[3:]] for r in true_spending_flow(book, judge, out).collect()}
    assert found == {
        ("BLUE HERON CAFE MARROWICK MN", 2025): [10, 0, 0, 0, 10],
        ("SQ *BLUE HERON CAFE", 2025): [10, 10, 0, 0, 0],
        ("Safeway", 2025): [20, 0, 0, 0, 20],
        ("Safeway", 2024): [1, 0, 0, 0, 1],
        ("IRON FOX DELI", 2025): [20, 0, 0, 0, 20],
        ("IRON OWL BOOKS", 2025): [8, 0, 0, 8, 0],
        ("TO CARD", 2025): [61, 0, 30, 0, 31],
    }
    dropped = spark.read.parquet(f"{out}/dropped").collect()
    assert sorted(r.reason for r in dropped) == ["duplicate", "refunded", "refunded", "transfer", "transfer"]
    assert spark.read.parquet(f"{out}/ledger").count() + len(dropped) == book.ledger.count()


def test_dropped_rows_are_kept_as_compressed_columns(book, judge):
    plan = not_spent(book.ledger_files, judge)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan
