"""Named jobs over a folder of statement tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``statement_files``, ``statement_lines`` and, where used, ``payee_rules`` and
``payee_labels``) and returns a DataFrame. Parameters such as N, K or the
trend year are keyword arguments with the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.functions.values import MONEY, MONEY_SUM
from ledgerlens.operators import (
    calendar,
    double_charges,
    history,
    levels,
    merchant_forecast,
    refunds,
    reports,
    rule_suggestions,
    transfers,
)
from ledgerlens.plans import jobs
from ledgerlens.session import materialize, output_root
from ledgerlens.tables import read_table, read_tables


def book(spark: SparkSession, data_dir: str) -> StatementBook:
    return StatementBook(read_tables(spark, data_dir))


def _q(fn, **fixed):
    def run(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
        return fn(book(spark, data_dir), **{**fixed, **kw})

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


# Files and records
def statement_scan(spark, data_dir):
    """One row per CSV record of every read statement file, header apart."""
    return book(spark, data_dir).statement_scan


current_file_versions = _q(reports.current_file_versions)
statement_label = _q(reports.statement_label)
format_detection = _q(reports.format_detection)
load_audit = _q(reports.load_audit)


def normalize_monthly(spark, data_dir):
    return reports.normalized_layout(book(spark, data_dir), "monthly")


def normalize_prime(spark, data_dir):
    return reports.normalized_layout(book(spark, data_dir), "prime")


def normalize_chase(spark, data_dir):
    return reports.normalized_layout(book(spark, data_dir), "chase")


def normalize_keybank(spark, data_dir):
    return reports.normalized_layout(book(spark, data_dir), "keybank")


def normalize_citi(spark, data_dir):
    return reports.normalized_layout(book(spark, data_dir), "citi")


# Transaction datasets
def union_statements(spark, data_dir):
    return book(spark, data_dir).union_statements


def statement_view(spark, data_dir):
    return book(spark, data_dir).statement_view


def expenses_only(spark, data_dir):
    return book(spark, data_dir).expenses


def dedup_transactions(spark, data_dir):
    return book(spark, data_dir).dedup


def ledger(spark, data_dir):
    return book(spark, data_dir).ledger


displaced_files = _q(reports.displaced_files)

# Merchants
merchant_canonical = _q(reports.merchant_canonical)
merchant_fallback = _q(reports.merchant_fallback)

# Statement-view reports
statement_merchant_totals = _q(reports.statement_merchant_totals)
statement_totals = _q(reports.statement_totals)
merchant_totals = _q(reports.merchant_totals)
spent_amounts = _q(reports.spent_amounts)
statement_report = _q(reports.statement_report)
overall_report = _q(reports.overall_report)
spending_summary = _q(reports.spending_summary)
statement_income = _q(reports.statement_income)

# Ledger reports
calendar_parts = _q(reports.calendar_parts)
ledger_counts = _q(reports.ledger_counts)
merchant_month_pivot = _q(reports.merchant_month_pivot)
pivot_report = _q(reports.pivot_report)
pivot_summary = _q(reports.pivot_summary)
pivot_preview = _q(reports.pivot_preview)
total_reconciliation = _q(reports.total_reconciliation)

# Calendar
year_month_spend = _q(calendar.year_month_spend)
daily_spend = _q(calendar.daily_spend)
weekday_spend = _q(calendar.weekday_spend)
merchant_first_last = _q(calendar.merchant_first_last)
cumulative_statement_spend = _q(calendar.cumulative_statement_spend)
merchant_month_change = _q(calendar.merchant_month_change)
recurring_charges = _q(calendar.recurring_charges)
late_posted_rows = _q(calendar.late_posted_rows)
statement_gaps = _q(calendar.statement_gaps)


def rejected_file_quarantine(spark, data_dir):
    """Store the rejected files with their raw text; returns the stored table."""
    path = jobs.quarantine_flow(book(spark, data_dir), output_root(spark, "rejected_file_quarantine"))
    return spark.read.parquet(path)


# Whole jobs
def full_report_run(spark, data_dir):
    """Every report of every folder in one run; returns the load audit."""
    return jobs.full_report_run(book(spark, data_dir), output_root(spark, "full_report_run"))


def statement_reports_job(spark, data_dir):
    """Audit, statement and overall report files; returns the statement reports."""
    b = book(spark, data_dir).persist()
    return jobs.statement_reports_flow(b, output_root(spark, "statement_reports_job"))


def pivot_report_job(spark, data_dir):
    """Pivot CSV, JSON Lines and summary files; returns the pivot rows."""
    return jobs.pivot_report_flow(book(spark, data_dir), output_root(spark, "pivot_report_job"))


def ranking_trend_job(spark, data_dir):
    """Chart data tables; returns the per-statement shares."""
    return jobs.ranking_trend_flow(book(spark, data_dir), output_root(spark, "ranking_trend_job"))
spending_level_changes = _q(levels.spending_level_changes)


def merchant_spend_forecast(spark, data_dir):
    """Each folder's forecast by merchant; its error on the last month is written next to it."""
    b = book(spark, data_dir)
    found = materialize(merchant_forecast.merchant_spend_forecast(b))
    merchant_forecast.forecast_errors(found, b).write.parquet(output_root(spark, "merchant_forecast_errors"))
    return found


# Models from hand labels. Held-out accuracy is written next to the other
# outputs, as a one-row table under ``<output root>/<name>_accuracy``.
def _write_accuracy(spark, name, accuracy):
    path = output_root(spark, f"{name}_accuracy")
    spark.createDataFrame([(name, float(accuracy))], "model string, held_out_accuracy double") \
        .write.parquet(path)


# Changes over time
refunded_purchases = _q(refunds.refunded_purchases)


def own_account_transfers(spark, data_dir):
    """Payments that only moved money between accounts of one folder."""
    return transfers.own_account_transfers(book(spark, data_dir).ledger_files)


def _merchant_judge(spark, data_dir):
    judge = double_charges.learn_same_merchant(read_table(spark, data_dir, "payee_pairs"))
    figures = [(judge.precision, judge.recall, judge.agreement)]
    spark.createDataFrame(figures, "`precision` double, recall double, agreement double").write.parquet(
        output_root(spark, "same_merchant_accuracy")
    )
    return judge


def near_duplicate_transactions(spark, data_dir):
    """Charges that two exports list with different payees, and whether these mean one merchant."""
    judge = _merchant_judge(spark, data_dir)
    return double_charges.near_duplicate_transactions(book(spark, data_dir).ledger_files, judge)


def true_spending_job(spark, data_dir):
    """Spending by merchant and year without double charges, own transfers and refunded purchases."""
    return jobs.true_spending_flow(
        book(spark, data_dir), _merchant_judge(spark, data_dir), output_root(spark, "true_spending")
    )


def reupload_changes(spark, data_dir):
    """Transactions that each re-uploaded file added, removed or repeated."""
    tables = read_tables(spark, data_dir)
    return history.reupload_changes(tables.files, tables.lines)


def statement_total_history(spark, data_dir):
    """Every total that a statement ever had, with the period in which it held."""
    tables = read_tables(spark, data_dir)
    return history.statement_total_history(tables.files, tables.lines)


def unknown_layout_import(spark, data_dir):
    """Date, payee and money columns of every file, found from its values; imports unknown layouts."""
    return jobs.layout_import_flow(book(spark, data_dir).persist(), output_root(spark, "unknown_layout_import"))


def suggested_merchant_rules(spark, data_dir):
    """A list of prefix rules learned from hand-labelled payees; its accuracy is written next to it."""
    targets = materialize(rule_suggestions.payee_targets(read_table(spark, data_dir, "payee_labels")))
    rules = materialize(rule_suggestions.suggested_rules(targets.where("not held_out")))
    accuracy = rule_suggestions.rule_accuracy(rules, targets.where("held_out"))
    accuracy.write.parquet(output_root(spark, "suggested_rules_accuracy"))
    return rules
