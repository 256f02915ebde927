"""Calendar breakdowns of spending: days, weekdays, year-months, runs, gaps.

Ledger-based views read the folder's de-duplicated transactions. Windows here
are partitioned by (folder, merchant) or (folder, statement) over per-day or
per-month rows, so a window group is bounded by the calendar, not by the
number of transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.functions.values import MONEY_SUM, label_month_no, label_year, month_index
from ledgerlens.operators import reports

def zero() -> F.Column:
    """Exact zero in the type of summed money."""
    return F.lit(0).cast(MONEY_SUM)


def _spent() -> F.Column:
    return (-F.sum("amount")).cast(MONEY_SUM)


def _ledger_expenses_all(book: StatementBook) -> DataFrame:
    return book.dedup.where(F.col("amount") < 0)


def year_month_spend(book: StatementBook) -> DataFrame:
    return book.ledger_expenses.groupBy(
        "folder", "merchant", F.year("txn_date").cast("int").alias("year"),
        F.col("month_no").cast("int").alias("month_no"),
    ).agg(_spent().alias("spent"), F.count(F.lit(1)).alias("n_rows"))


def daily_spend(book: StatementBook) -> DataFrame:
    return book.ledger_expenses.groupBy("folder", "txn_date").agg(
        _spent().alias("spent"), F.count(F.lit(1)).alias("n_rows")
    )


def weekday_spend(book: StatementBook) -> DataFrame:
    # dayofweek is 1 for Sunday; shift so Monday is 1 and Sunday 7.
    weekday = ((F.dayofweek("txn_date") + 5) % 7 + 1).cast("int")
    return book.ledger_expenses.groupBy("folder", weekday.alias("weekday")).agg(
        _spent().alias("spent"), F.count(F.lit(1)).alias("n_rows")
    )


def merchant_first_last(book: StatementBook) -> DataFrame:
    from ledgerlens.functions.merchants import merchant_of

    rows = _ledger_expenses_all(book).withColumn("merchant", merchant_of(F.col("payee")))
    return rows.groupBy("folder", "merchant").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        _spent().alias("spent"),
    )


def cumulative_statement_spend(book: StatementBook) -> DataFrame:
    days = (
        book.expenses.where(F.col("txn_date").isNotNull())
        .groupBy("folder", "statement", "txn_date")
        .agg(_spent().alias("day_spent"))
    )
    w = Window.partitionBy("folder", "statement").orderBy("txn_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.withColumn("running_spent", F.sum("day_spent").over(w).cast(MONEY_SUM))


def merchant_month_change(book: StatementBook) -> DataFrame:
    ym = year_month_spend(book).withColumn("_mi", month_index(F.col("year"), F.col("month_no")))
    w = Window.partitionBy("folder", "merchant").orderBy("_mi")
    prev_mi = F.lag("_mi").over(w)
    prev_sp = F.lag("spent").over(w)
    prev = F.when(prev_mi == F.col("_mi") - 1, prev_sp).otherwise(zero())
    out = ym.withColumn("prev_spent", prev.cast(MONEY_SUM))
    return out.select(
        "folder", "merchant", "year", "month_no", "spent", "prev_spent",
        (F.col("spent") - F.col("prev_spent")).cast("decimal(29,2)").alias("change"),
    )


def recurring_charges(book: StatementBook, min_months: int = 3) -> DataFrame:
    """Runs of consecutive spending months (gaps-and-islands on a month index)."""
    ym = year_month_spend(book).withColumn("_mi", month_index(F.col("year"), F.col("month_no")))
    w = Window.partitionBy("folder", "merchant").orderBy("_mi")
    islands = ym.withColumn("_grp", F.col("_mi") - F.row_number().over(w))
    runs = islands.groupBy("folder", "merchant", "_grp").agg(
        F.min("_mi").alias("_first"),
        F.max("_mi").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.sum("spent").cast(MONEY_SUM).alias("spent"),
    ).where(F.col("n_months") >= min_months)
    return runs.select(
        "folder",
        "merchant",
        F.floor(F.col("_first") / 12).cast("int").alias("first_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("first_month"),
        F.floor(F.col("_last") / 12).cast("int").alias("last_year"),
        (F.col("_last") % 12 + 1).cast("int").alias("last_month"),
        "n_months",
        "spent",
    )


def _month_named(df: DataFrame) -> DataFrame:
    m = label_month_no(F.col("statement"))
    return df.where(m.isNotNull()).withColumn("_lm", m).withColumn(
        "_ly", label_year(F.col("statement"))
    )


def late_posted_rows(book: StatementBook) -> DataFrame:
    view = _month_named(book.statement_view)
    label_mi = month_index(F.col("_ly"), F.col("_lm"))
    row_mi = month_index(F.year("txn_date"), F.month("txn_date"))
    return view.groupBy("folder", "statement").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("txn_date").isNull(), 1)).alias("n_undated"),
        F.count(F.when(row_mi < label_mi, 1)).alias("n_earlier"),
        F.count(F.when(row_mi > label_mi, 1)).alias("n_later"),
    )


def statement_gaps(book: StatementBook) -> DataFrame:
    """Months strictly between a folder's first and last month-named
    statement that have no such statement.

    Each folder's month range is expanded with ``sequence`` (bounded by the
    calendar span) and anti-joined with the months present.
    """
    named = _month_named(reports.statement_totals(book)).select(
        "folder", month_index(F.col("_ly"), F.col("_lm")).alias("_mi")
    ).distinct()
    bounds = named.groupBy("folder").agg(F.min("_mi").alias("_a"), F.max("_mi").alias("_b"))
    span = bounds.where(F.col("_b") - F.col("_a") > 1).select(
        "folder", F.explode(F.sequence(F.col("_a") + 1, F.col("_b") - 1)).alias("_mi")
    )
    missing = span.join(named, ["folder", "_mi"], "left_anti")
    return missing.select(
        "folder",
        F.floor(F.col("_mi") / 12).cast("int").alias("year"),
        (F.col("_mi") % 12 + 1).cast("int").alias("month_no"),
    )
