"""Statement layouts: detection from the header, normalisation and audit.

Each read file carries its own header. The layout is the first of five whose
required column names are all in the header; names compare exactly. Values
are then taken by header name, so column order and extra columns do not
matter. One unreadable date or amount, or a value past the header, rejects the
whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import null_if_missing
from ledgerlens.functions.values import (
    MONEY,
    amount_is_bad,
    parse_amount,
    parse_date,
    statement_label,
)

# Layouts in detection order: (format, required names, date column, payee
# column, amount column or None for debit/credit, two-digit year).
LAYOUTS = (
    ("monthly", ("Posted Date", "Payee", "Amount"), "Posted Date", "Payee", "Amount", False),
    ("prime", ("Transaction Date", "Description", "Amount"), "Transaction Date", "Description", "Amount", False),
    ("chase", ("Posting Date", "Description", "Amount"), "Posting Date", "Description", "Amount", True),
    ("keybank", ("Date", "Description", "Amount"), "Date", "Description", "Amount", True),
    ("citi", ("Date", "Description"), "Date", "Description", None, False),
)
FORMATS = tuple(layout[0] for layout in LAYOUTS)
UNKNOWN = "unknown"

LOADED, ERROR, UNKNOWN_FORMAT = "loaded", "error", "unknown_format"
BAD_DATE, BAD_AMOUNT, EXTRA_VALUE = "bad_date", "bad_amount", "extra_value"
TOO_LONG = "record_too_long"


def detect_format(header: Column) -> Column:
    """First layout whose required names are all in ``header``, else unknown."""
    expr = None
    for name, required, _, _, amount_col, _ in LAYOUTS:
        cond = F.lit(True)
        for col_name in required:
            cond = cond & F.array_contains(header, col_name)
        if amount_col is None:
            cond = cond & (
                F.array_contains(header, "Debit") | F.array_contains(header, "Credit")
            )
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN))


def _by_format(fmt: Column, pick) -> Column:
    expr = None
    for layout in LAYOUTS:
        value = pick(layout)
        if value is None:
            continue
        cond = fmt == layout[0]
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def layout_positions(files: DataFrame) -> DataFrame:
    """Add 1-based header positions of the columns each layout reads (0 when
    absent), the header width and the year style to a per-file table with
    ``header`` and ``format``."""
    header = F.col("header")
    fmt = F.col("format")

    def pos(name):
        return F.array_position(header, name).cast("int")

    return files.select(
        "*",
        F.coalesce(_by_format(fmt, lambda l: pos(l[2])), F.lit(0)).alias("pos_date"),
        F.coalesce(_by_format(fmt, lambda l: pos(l[3])), F.lit(0)).alias("pos_payee"),
        F.coalesce(
            _by_format(fmt, lambda l: pos(l[4]) if l[4] else None), F.lit(0)
        ).alias("pos_amount"),
        F.when(fmt == "citi", pos("Debit")).otherwise(0).alias("pos_debit"),
        F.when(fmt == "citi", pos("Credit")).otherwise(0).alias("pos_credit"),
        F.size(header).alias("width"),
        fmt.isin("chase", "keybank").alias("two_digit_year"),
    )


def _field(pos: str) -> Column:
    return F.when(F.col(pos) > 0, F.try_element_at(F.col("fields"), F.col(pos)))


def normalize_records(rows: DataFrame) -> DataFrame:
    """Normalise records joined with their file's layout positions.

    ``rows`` needs ``fields`` plus the columns of :func:`layout_positions`.
    Adds txn_date, payee, amount and, per record, ``bad_reason`` and
    ``bad_value`` for the first failure (date, then amount, then a value past
    the header), both null for a good record.
    """
    # One step after the other, so that Spark finds and parses each value once.
    columns = ("date", "payee", "amount", "debit", "credit")
    found = rows.select("*", *(_field(f"pos_{c}").alias(f"{c}_raw") for c in columns))
    found = found.select("*", *(null_if_missing(F.col(f"{c}_raw")).alias(f"{c}_v") for c in columns))
    date_v = F.col("date_v")
    txn_date = F.when(
        F.col("two_digit_year"), parse_date(date_v, two_digit_year=True)
    ).otherwise(parse_date(date_v, two_digit_year=False))
    amounts = ("amount", "debit", "credit")
    found = found.select(
        "*", txn_date.alias("txn_date"), *(parse_amount(F.col(f"{c}_v")).alias(f"{c}_p") for c in amounts)
    )

    date_raw, amount_raw, debit_raw, credit_raw = (F.col(f"{c}_raw") for c in ("date", *amounts))
    amount_p, debit_p, credit_p = (F.col(f"{c}_p") for c in amounts)
    is_citi = F.col("format") == "citi"
    zero = F.lit(0).cast(MONEY)
    amount = F.when(
        is_citi, (F.coalesce(credit_p, zero) - F.coalesce(debit_p, zero)).cast(MONEY)
    ).otherwise(amount_p)

    bad_debit = amount_is_bad(F.col("debit_v"), debit_p)
    bad_credit = amount_is_bad(F.col("credit_v"), credit_p)
    bad_amount = F.when(is_citi, bad_debit | bad_credit).otherwise(
        amount_is_bad(F.col("amount_v"), amount_p)
    )
    bad_amount_value = F.when(
        is_citi, F.when(bad_debit, debit_raw).otherwise(credit_raw)
    ).otherwise(amount_raw)

    n = F.size("fields")
    w = F.col("width")
    extras = F.slice("fields", w + 1, F.greatest(n - w, F.lit(1)))
    extra_bad = (n > w + 1) | ((n == w + 1) & (F.try_element_at("fields", F.lit(-1)) != ""))
    extra_value = F.coalesce(
        F.try_element_at(F.filter(extras, lambda x: x != ""), F.lit(1)),
        F.try_element_at(extras, F.lit(1)),
    )
    bad_date = date_v.isNotNull() & F.col("txn_date").isNull()

    return found.select(
        *rows.columns,
        "txn_date",
        F.col("payee_v").alias("payee"),
        amount.alias("amount"),
        F.when(F.col("fields").isNull(), F.lit(TOO_LONG))
        .when(bad_date, F.lit(BAD_DATE))
        .when(bad_amount, F.lit(BAD_AMOUNT))
        .when(n > w, F.when(extra_bad, F.lit(EXTRA_VALUE)))
        .alias("bad_reason"),
        F.when(bad_date, date_raw)
        .when(bad_amount, bad_amount_value)
        .when(n > w, F.when(extra_bad, extra_value))
        .alias("bad_value"),
    )


def file_info(read_files: DataFrame, headers: DataFrame) -> DataFrame:
    """Per read file: folder, file_name, file_id, uploaded_at,
    statement, header (empty when the file has only blank lines) and format."""
    joined = read_files.join(headers, "file_id", "left")
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return joined.select(
        "folder",
        "file_name",
        "file_id",
        "uploaded_at",
        statement_label(F.col("file_name")).alias("statement"),
        header.alias("header"),
    ).withColumn("format", detect_format(F.col("header")))


def audit(info: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per read file: status, n_rows and the first failing record.

    ``normalized`` is the output of :func:`normalize_records` (records of
    known layouts). The per-file aggregate combines partially before the
    shuffle, so a file with a huge number of records costs no single task.
    """
    per_file = normalized.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(
            F.when(
                F.col("bad_reason").isNotNull(),
                F.struct("record_no", "bad_reason", "bad_value"),
            )
        ).alias("first_bad"),
    )
    j = info.join(per_file, "file_id", "left")
    status = (
        F.when(F.col("format") == UNKNOWN, F.lit(UNKNOWN_FORMAT))
        .when(F.col("first_bad").isNotNull(), F.lit(ERROR))
        .otherwise(F.lit(LOADED))
    )
    return j.select(
        "folder",
        "file_name",
        "file_id",
        "statement",
        "format",
        status.alias("status"),
        F.when(status == LOADED, F.coalesce(F.col("n_records"), F.lit(0)))
        .cast("bigint")
        .alias("n_rows"),
        F.when(status == ERROR, F.col("first_bad.record_no")).alias("bad_record_no"),
        F.when(status == ERROR, F.col("first_bad.bad_reason")).alias("bad_reason"),
        F.when(status == ERROR, F.col("first_bad.bad_value")).alias("bad_value"),
    )
