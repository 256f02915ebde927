"""Whole jobs: a set of statement folders to report files in one run.

The three flows share one :class:`StatementBook`. With ``persist=True`` the
book writes the validated transactions and the audit to the session's
checkpoint folder once, so every report of the run reads that copy: each
statement file is parsed once, and a lost executor resumes from the written
copy instead of re-reading the raw lines.

Each flow returns the table its callers check (the statement report, the
pivot report, the shares) and writes its files under ``out_dir``:

* ``statement_reports/folder=…/statement=…/`` and ``overall_report/folder=…/``
  as CSV with a byte-order mark;
* ``pivot_csv/folder=…/`` and ``pivot_json/folder=…/``;
* Parquet tables for the audit, summaries, rankings and trend.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.functions.merchants import merchant_of
from ledgerlens.functions.values import MONEY_SUM, label_month_no, month_name
from ledgerlens.operators import layouts, quality, rankings, reports
from ledgerlens.operators.column_roles import LayoutImport
from ledgerlens.operators.double_charges import MerchantJudge, near_duplicate_transactions
from ledgerlens.operators.enriched import enriched_ledger
from ledgerlens.operators.models import CategoryModel, MerchantModel
from ledgerlens.operators.refunds import refunds_among
from ledgerlens.operators.transfers import own_account_transfers
from ledgerlens.session import store
from ledgerlens.sinks import reports as sinks
from ledgerlens.sources.statements import RECORD_BYTES, file_contents

DUPLICATE, TRANSFER, REFUNDED = "duplicate", "transfer", "refunded"
TREND_YEAR = 2025
CHART_TOP_N = 15
SUMMARY_TOP_N = 10


def statement_reports_flow(book: StatementBook, out_dir: str) -> DataFrame:
    """Audit, per-statement report CSVs and the overall report CSVs."""
    sinks.write_table(book.audit, os.path.join(out_dir, "load_audit"))
    report = reports.statement_report(book)
    sinks.write_statement_reports(report, os.path.join(out_dir, "statement_reports"))
    sinks.write_overall_report(reports.overall_report(book), os.path.join(out_dir, "overall_report"))
    return report


def pivot_report_flow(book: StatementBook, out_dir: str) -> DataFrame:
    """Ledger pivot as CSV and JSON Lines, with its summary, counts and preview."""
    book.persist_ledger()
    pivot = reports.pivot_report(book)
    sinks.write_pivot_csv(pivot, os.path.join(out_dir, "pivot_csv"))
    sinks.write_pivot_json(pivot, os.path.join(out_dir, "pivot_json"))
    sinks.write_table(reports.pivot_summary(book), os.path.join(out_dir, "pivot_summary"))
    sinks.write_table(reports.ledger_counts(book), os.path.join(out_dir, "ledger_counts"))
    sinks.write_table(reports.pivot_preview(book), os.path.join(out_dir, "pivot_preview"))
    return pivot.select("folder", "rank", "merchant", "Total", "is_total")


def ranking_trend_flow(book: StatementBook, out_dir: str, year: int = TREND_YEAR) -> DataFrame:
    """Chart data: per-statement top merchants with shares, the monthly trend
    and its average, the overall top merchants and the spending summary."""
    shares = rankings.merchant_share(book, CHART_TOP_N)
    top = rankings.top_merchants_with_other(book, CHART_TOP_N)
    sinks.write_table(top, os.path.join(out_dir, "top_merchants_with_other"))
    sinks.write_table(shares, os.path.join(out_dir, "merchant_share"))
    sinks.write_table(rankings.monthly_trend(book, year), os.path.join(out_dir, "monthly_trend"))
    sinks.write_table(
        rankings.average_monthly_spend(book, year), os.path.join(out_dir, "average_monthly_spend")
    )
    sinks.write_table(
        rankings.top_merchants(book, CHART_TOP_N), os.path.join(out_dir, "top_merchants")
    )
    sinks.write_table(reports.spending_summary(book), os.path.join(out_dir, "spending_summary"))
    sinks.write_table(
        rankings.top_merchants(book, SUMMARY_TOP_N), os.path.join(out_dir, "summary_top_merchants")
    )
    return shares


def quarantine_flow(book: StatementBook, out_dir: str, value_bytes: int = RECORD_BYTES) -> str:
    """Store the files that no report reads; returns the table's folder.

    Files too large for one value lie in ``quarantine_parts`` instead, in ordered parts.
    """
    path = os.path.join(out_dir, "quarantine")
    whole, parts = quality.rejected_file_quarantine(book, value_bytes)
    sinks.write_table(whole, path)
    sinks.write_table(parts, os.path.join(out_dir, "quarantine_parts"))
    return path


def enriched_ledger_flow(
    book: StatementBook, names: MerchantModel, categories: CategoryModel, out_dir: str
) -> str:
    """Store the audit and the ledger with merchants and categories, split by year."""
    book.persist()
    sinks.write_table(book.audit, os.path.join(out_dir, "load_audit"))
    path = os.path.join(out_dir, "ledger")
    enriched_ledger(book, names, categories).hint("rebalance", "year").write.partitionBy("year").parquet(path)
    return path


def not_spent(ledger: DataFrame, judge: MerchantJudge) -> DataFrame:
    """Ledger rows that are no spending of their own, with the reason and the partner row.

    ``ledger`` holds ledger rows with their ``files``. Charges exported twice go first,
    then transfers between own accounts among the rest, then refunds with their purchases.
    """
    found = []
    for reason, pairs in (
        (DUPLICATE, lambda rows: near_duplicate_transactions(rows, judge).where("same_merchant").groupBy(
            "folder", F.col("seq_b").alias("seq")).agg(F.min("seq_a").alias("partner_seq"))),
        (TRANSFER, lambda rows: _both_rows(own_account_transfers(rows), "out_seq", "in_seq")),
        (REFUNDED, lambda rows: _both_rows(refunds_among(rows), "purchase_seq", "refund_seq")),
    ):
        # The rows left are stored, so that the next search does not join the whole ledger for each of its steps.
        if found:
            ledger = store(ledger.join(found[-1], ["folder", "seq"], "left_anti"))
        found.append(store(pairs(ledger).withColumn("reason", F.lit(reason))))
    return found[0].unionByName(found[1]).unionByName(found[2])


def _both_rows(pairs: DataFrame, one: str, other: str) -> DataFrame:
    rows = F.explode(F.array(F.struct(F.col(one), F.col(other)), F.struct(F.col(other).alias(one), F.col(one).alias(other))))
    return pairs.select("folder", rows.alias("row")).select(
        "folder", F.col(f"row.{one}").alias("seq"), F.col(f"row.{other}").alias("partner_seq")
    )


def true_spending_flow(book: StatementBook, judge: MerchantJudge, out_dir: str) -> DataFrame:
    """Store the ledger without rows that are no spending, and those rows apart.

    Returns each folder's spending by merchant and year, with the parts that were dropped.
    """
    ledger = book.ledger_files
    reasons = not_spent(ledger, judge)
    merged = store(ledger.join(reasons, ["folder", "seq"], "left").drop("files"))
    sinks.write_table(merged.where("reason is null").drop("reason", "partner_seq"), os.path.join(out_dir, "ledger"))
    sinks.write_table(merged.where("reason is not null"), os.path.join(out_dir, "dropped"))

    def spent(kept: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(kept, -F.col("amount"))), F.lit(0)).cast(MONEY_SUM)

    expenses = merged.where("amount < 0 and txn_date is not null")
    return expenses.groupBy("folder", merchant_of(F.col("payee")).alias("merchant"), F.year("txn_date").alias("year")).agg(
        spent(F.lit(True)).alias("gross_spent"),
        spent(F.col("reason") == DUPLICATE).alias("duplicate_spent"),
        spent(F.col("reason") == TRANSFER).alias("transfer_spent"),
        spent(F.col("reason") == REFUNDED).alias("refunded_spent"),
        spent(F.col("reason").isNull()).alias("spent"),
    )


def layout_import_flow(book: StatementBook, out_dir: str) -> DataFrame:
    """Store the transactions of files of unknown layout, the doubtful files, and how often
    files of known layout got the right columns; returns every file's columns."""
    found = LayoutImport(book)
    sinks.write_table(found.transactions(), os.path.join(out_dir, "transactions"))
    doubtful = found.doubtful_files().select("folder", "file_name", "file_id")
    contents, parts = file_contents(doubtful, book.tables.lines)
    sinks.write_table(doubtful.join(contents, "file_id", "left"), os.path.join(out_dir, "quarantine"))
    sinks.write_table(parts, os.path.join(out_dir, "quarantine_parts"))
    share = book.audit.sparkSession.createDataFrame([(found.share_right(),)], "share_right double")
    sinks.write_table(share, os.path.join(out_dir, "accuracy"))
    return found.files().drop("file_id")


def bulk_export_split_flow(book: StatementBook, out_dir: str) -> str:
    """Cut loaded files that no month names into one CSV output per month.

    ``March2025.csv`` holds the rows dated in that month, ``Undated.csv`` those
    without a date.
    """
    month = F.concat(month_name(F.month("txn_date")), F.date_format("txn_date", "yyyy"))
    bulk = book.union_statements.where(label_month_no(F.col("statement")).isNull())
    path = os.path.join(out_dir, "monthly_splits")
    output = F.concat(F.coalesce(month, F.lit("Undated")), F.lit(".csv"))
    sinks.write_monthly_splits(bulk.withColumn("output", output), path)
    return path


def full_report_run(
    book: StatementBook, out_dir: str, year: int = TREND_YEAR, value_bytes: int = RECORD_BYTES
) -> DataFrame:
    """Every report of every folder; returns the load audit the reports
    derive from. Folders without a loaded file produce no report rows, so
    nothing is written for them."""
    book.persist()
    statement_reports_flow(book, out_dir)
    pivot_report_flow(book, out_dir)
    ranking_trend_flow(book, out_dir, year)
    quarantine_flow(book, out_dir, value_bytes)
    return book.audit.select(
        "folder", "file_name", "file_id", "statement", "format", "status", "n_rows"
    )


def folder_report_run(book: StatementBook, out_dir: str, year: int = TREND_YEAR) -> DataFrame:
    """:func:`full_report_run` over files on disk; returns the audit with what each file spent."""
    found = full_report_run(book, out_dir, year)
    spent = book.transactions.where(F.col("amount") < 0).groupBy("file_id").agg((-F.sum("amount")).alias("spent"))
    total = F.when(F.col("status") == layouts.LOADED, F.coalesce("spent", F.lit(0)).cast(MONEY_SUM))
    return found.join(spent, "file_id", "left").select(
        "folder", "file_name", "statement", "format", "status", "n_rows", total.alias("spent")
    )
