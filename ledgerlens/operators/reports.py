"""Spending reports over the statement view and the ledger.

Statement-view reports (per statement, per merchant over a folder) read the
expense rows of each label's winning file, repeated rows kept. Ledger reports
(the merchant-by-month pivot and the calendar breakdowns) read the folder's
de-duplicated transactions from every loaded file. All sums are exact
decimals; aggregations combine partially before their shuffle, so a hot
folder or merchant does not load one task with its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.functions.merchants import canonical_merchant, merchant_of
from ledgerlens.functions.values import MONEY_SUM, MONTH_ABBREVIATIONS
from ledgerlens.operators.numbering import number_rows
from ledgerlens.sources.statements import current_file_versions as _versions

def zero() -> F.Column:
    """Exact zero in the type of summed money."""
    return F.lit(0).cast(MONEY_SUM)


def _sum(col: str = "amount") -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def _neg(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return (-c).cast(MONEY_SUM)


# -- files -----------------------------------------------------------------

def current_file_versions(book: StatementBook) -> DataFrame:
    return _versions(book.tables.files)


def statement_label(book: StatementBook) -> DataFrame:
    return book.files.select("folder", "file_name", "statement")


def format_detection(book: StatementBook) -> DataFrame:
    return book.files.select("folder", "file_name", "header", "format")


def load_audit(book: StatementBook) -> DataFrame:
    return book.audit.select(
        "folder", "file_name", "file_id", "statement", "format", "status", "n_rows"
    )


def normalized_layout(book: StatementBook, fmt: str) -> DataFrame:
    """Transactions of the loaded files of one layout."""
    return book.transactions.where(F.col("format") == fmt).select(
        "folder", "file_name", "record_no", "txn_date", "payee", "amount"
    )


def displaced_files(book: StatementBook) -> DataFrame:
    losers = book.loaded_files.where(~F.col("is_winner"))
    spent = (
        book.transactions.where(~F.col("is_winner") & (F.col("amount") < 0))
        .groupBy("file_id")
        .agg(_neg(_sum()).alias("spent"))
    )
    return losers.join(spent, "file_id", "left").select(
        "folder",
        "statement",
        "file_name",
        "winner_file_name",
        "n_rows",
        F.coalesce(F.col("spent"), zero()).alias("spent"),
    )


# -- merchants ---------------------------------------------------------------

def _distinct_payees(book: StatementBook) -> DataFrame:
    return book.union_statements.select("payee").distinct()


def merchant_canonical(book: StatementBook) -> DataFrame:
    return (
        _distinct_payees(book)
        .where(F.col("payee").isNotNull())
        .select("payee", canonical_merchant(F.col("payee")).alias("merchant"))
    )


def merchant_fallback(book: StatementBook) -> DataFrame:
    return _distinct_payees(book).select("payee", merchant_of(F.col("payee")).alias("merchant"))


# -- statement view ----------------------------------------------------------

def statement_merchant_totals(book: StatementBook) -> DataFrame:
    return book.once("statement_merchant_totals", lambda: _statement_merchant_totals(book))


def _statement_merchant_totals(book: StatementBook) -> DataFrame:
    sums = book.expenses_with_merchant.groupBy("folder", "statement", "merchant").agg(
        _sum().alias("amount")
    )
    ranked = number_rows(
        sums, ["folder", "statement"], [F.col("amount").asc(), F.col("merchant").asc()], "rank"
    )
    return ranked.select(
        "folder", "statement", "merchant", F.col("rank").cast("int"), "amount"
    )


def statement_totals(book: StatementBook) -> DataFrame:
    sums = book.expenses.groupBy("folder", "statement").agg(_sum().alias("_s"))
    return book.statements.join(sums, ["folder", "statement"], "left").select(
        "folder", "statement", F.coalesce(F.col("_s"), zero()).alias("amount")
    )


def ranked_merchants(sums: DataFrame) -> DataFrame:
    """``sums`` (folder, merchant, amount) ranked within each folder, most spending first."""
    ranked = number_rows(sums, ["folder"], [F.col("amount").asc(), F.col("merchant").asc()], "rank")
    return ranked.select("folder", "merchant", F.col("rank").cast("int"), "amount")


def merchant_sums(book: StatementBook) -> DataFrame:
    return book.expenses_with_merchant.groupBy("folder", "merchant").agg(_sum().alias("amount"))


def merchant_totals(book: StatementBook) -> DataFrame:
    return book.once("merchant_totals", lambda: ranked_merchants(merchant_sums(book)))


def first_of_folder(rows: DataFrame, n: int, *order: F.Column) -> DataFrame:
    """The first ``n`` rows of every folder with their ``rank``.

    Spark trims each partition to ``n`` rows of a folder before it shuffles them,
    so folders with very many merchants need no full ranking.
    """
    place = F.row_number().over(Window.partitionBy("folder").orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= n)


def spent_amounts(book: StatementBook) -> DataFrame:
    return merchant_totals(book).select(
        "folder", "merchant", "amount", _neg("amount").alias("spent")
    )


def statement_report(book: StatementBook) -> DataFrame:
    smt = statement_merchant_totals(book)
    totals = statement_totals(book)
    last = smt.groupBy("folder", "statement").agg(F.max("rank").alias("_last"))
    total_rows = totals.join(last, ["folder", "statement"], "left").select(
        "folder",
        "statement",
        (F.coalesce(F.col("_last"), F.lit(0)) + 1).cast("int").alias("line_no"),
        F.lit("TOTAL EXPENSES").alias("merchant"),
        "amount",
        F.lit(True).alias("is_total"),
    )
    rows = smt.select(
        "folder",
        "statement",
        F.col("rank").alias("line_no"),
        "merchant",
        "amount",
        F.lit(False).alias("is_total"),
    ).unionByName(total_rows)
    return rows.select(
        "folder", "statement", "line_no", "merchant", "amount",
        F.abs("amount").cast(MONEY_SUM).alias("amount_absolute"), "is_total",
    )


def overall_report(book: StatementBook) -> DataFrame:
    return closed_report(book, merchant_totals(book))


def closed_report(book: StatementBook, mt: DataFrame) -> DataFrame:
    """Ranked merchant totals with a closing total row for every folder of the book."""
    folders = book.statements.select("folder").distinct()
    per_folder = mt.groupBy("folder").agg(F.max("rank").alias("_last"), _sum().alias("_s"))
    total_rows = folders.join(per_folder, "folder", "left").select(
        "folder",
        (F.coalesce(F.col("_last"), F.lit(0)) + 1).cast("int").alias("line_no"),
        F.lit("TOTAL YEARLY EXPENSES").alias("merchant"),
        F.coalesce(F.col("_s"), zero()).alias("amount"),
        F.lit(True).alias("is_total"),
    )
    rows = mt.select(
        "folder", F.col("rank").alias("line_no"), "merchant", "amount",
        F.lit(False).alias("is_total"),
    ).unionByName(total_rows)
    return rows.select(
        "folder", "line_no", "merchant", "amount",
        F.abs("amount").cast(MONEY_SUM).alias("amount_absolute"), "is_total",
    )


def spending_summary(book: StatementBook) -> DataFrame:
    # One row per statement label: a folder holds few labels compared with
    # its rows, so a plain window per folder is bounded.
    totals = statement_totals(book)
    w = Window.partitionBy("folder").orderBy("statement")
    rows = totals.select(
        "folder",
        F.row_number().over(w).cast("int").alias("line_no"),
        "statement",
        "amount",
        F.lit(False).alias("is_total"),
    )
    total_rows = totals.groupBy("folder").agg(
        (F.count(F.lit(1)) + 1).cast("int").alias("line_no"), _sum().alias("amount")
    ).select(
        "folder", "line_no", F.lit("TOTAL YEAR").alias("statement"), "amount",
        F.lit(True).alias("is_total"),
    )
    return rows.unionByName(total_rows).select(
        "folder", "line_no", "statement", "amount", _neg("amount").alias("spent"), "is_total"
    )


def statement_income(book: StatementBook) -> DataFrame:
    view = book.statement_view
    stats = view.groupBy("folder", "statement").agg(
        _sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("_inc"),
        F.count(F.when(F.col("amount") > 0, 1)).alias("n_income"),
        F.count(F.when(F.col("amount") == 0, 1)).alias("n_zero"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("n_null"),
    )
    return book.statements.join(stats, ["folder", "statement"], "left").select(
        "folder",
        "statement",
        F.coalesce(F.col("_inc"), zero()).alias("income"),
        F.coalesce(F.col("n_income"), F.lit(0)).cast("bigint").alias("n_income"),
        F.coalesce(F.col("n_zero"), F.lit(0)).cast("bigint").alias("n_zero"),
        F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
    )


# -- ledger ------------------------------------------------------------------

def calendar_parts(book: StatementBook) -> DataFrame:
    return book.ledger.select(
        "folder", "seq", "txn_date",
        F.month("txn_date").cast("int").alias("month_no"),
        F.year("txn_date").cast("int").alias("year"),
    )


def ledger_counts(book: StatementBook) -> DataFrame:
    return book.dedup.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("n_expenses"),
    )


MONTH_COLUMNS = MONTH_ABBREVIATIONS


def merchant_month_pivot(book: StatementBook) -> DataFrame:
    """Twelve conditional sums in one aggregation: the month set is fixed, so
    no pivot discovery pass is needed."""
    cells = [
        F.coalesce(_sum(F.when(F.col("month_no") == i + 1, F.col("amount"))), zero()).alias(m)
        for i, m in enumerate(MONTH_COLUMNS)
    ]
    return book.ledger_expenses.groupBy("folder", "merchant").agg(*cells)


def pivot_report(book: StatementBook) -> DataFrame:
    return book.once("pivot_report", lambda: _pivot_report(book))


def _positive_pivot(book: StatementBook) -> DataFrame:
    pivot = merchant_month_pivot(book)
    pos = [F.abs(F.col(m)).cast(MONEY_SUM).alias(m) for m in MONTH_COLUMNS]
    total = sum((F.col(m) for m in MONTH_COLUMNS[1:]), F.col(MONTH_COLUMNS[0]))
    return pivot.select("folder", "merchant", *pos).withColumn(
        "Total", F.abs(total).cast(MONEY_SUM)
    )


def _pivot_report(book: StatementBook) -> DataFrame:
    ranked = number_rows(
        _positive_pivot(book), ["folder"], [F.col("Total").desc(), F.col("merchant").asc()], "rank"
    ).withColumn("is_total", F.lit(False))
    totals = ranked.groupBy("folder").agg(
        (F.max("rank") + 1).alias("rank"),
        *[_sum(m).alias(m) for m in MONTH_COLUMNS],
        _sum("Total").alias("Total"),
    ).select(
        "folder", "rank", F.lit("TOTAL").alias("merchant"), *MONTH_COLUMNS, "Total",
        F.lit(True).alias("is_total"),
    )
    cols = ["folder", "rank", "merchant", *MONTH_COLUMNS, "Total", "is_total"]
    return ranked.select(*cols).unionByName(totals.select(*cols)).withColumn(
        "rank", F.col("rank").cast("int")
    )


def pivot_summary(book: StatementBook) -> DataFrame:
    return book.ledger_expenses.groupBy("folder").agg(
        F.countDistinct("merchant").alias("n_merchants"),
        _neg(_sum()).alias("total_spent"),
    )


def pivot_preview(book: StatementBook, n: int = 20) -> DataFrame:
    """The first ``n`` lines of every folder's pivot report, its total line included if it is one of them."""
    columns = ["folder", "rank", "merchant", "Total", "is_total"]
    if (whole := book.built("pivot_report")) is not None:
        return whole.where(F.col("rank") <= n).select(*columns)
    rows = _positive_pivot(book).select("folder", "merchant", "Total")
    first = first_of_folder(rows, n, F.col("Total").desc(), F.col("merchant").asc())
    # A folder with fewer merchants than lines has all of them in ``first``.
    totals = first.groupBy("folder").agg((F.max("rank") + 1).alias("rank"), _sum("Total").alias("Total"))
    lines = first.withColumn("is_total", F.lit(False)).unionByName(
        totals.where(F.col("rank") <= n).withColumns({"merchant": F.lit("TOTAL"), "is_total": F.lit(True)})
    )
    return lines.select(*columns)


def total_reconciliation(book: StatementBook) -> DataFrame:
    overall = book.expenses.groupBy("folder").agg(_neg(_sum()).alias("overall_spent"))
    overall = book.statements.select("folder").distinct().join(overall, "folder", "left")
    pivot = pivot_summary(book).select("folder", F.col("total_spent").alias("pivot_spent"))
    j = overall.join(pivot, "folder", "full")
    o = F.coalesce(F.col("overall_spent"), zero())
    p = F.coalesce(F.col("pivot_spent"), zero())
    return j.select(
        "folder",
        o.alias("overall_spent"),
        p.alias("pivot_spent"),
        (o - p).cast("decimal(29,2)").alias("difference"),
    )
