"""What uploads changed: file versions compared, and statement totals over time.

Both reports read every uploaded version of a file as if it were the current
one. To the scan each version is a folder of its own, so none replaces another.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.functions.values import MONEY_SUM, statement_label
from ledgerlens.operators import layouts
from ledgerlens.sources.statements import attach_per_file, readable_name
from ledgerlens.tables import StatementTables

PERIODS = "folder string, statement string, valid_from long, valid_to long, amount decimal(28,2)"
STILL = (1 << 63) - 1


def _versions(files: DataFrame) -> DataFrame:
    """Uploads of readable names, each with the upload that replaced it."""
    order = Window.partitionBy("folder", "file_name").orderBy("uploaded_at", "file_id")
    return files.where(readable_name("file_name")).select(
        "folder",
        "file_name",
        "file_id",
        "uploaded_at",
        F.lag("file_id").over(order).alias("old_id"),
        F.lead("file_id").over(order).alias("next_id"),
        F.lead("uploaded_at").over(order).alias("replaced_at"),
    )


def _each_version(files: DataFrame, lines: DataFrame) -> StatementBook:
    alone = files.withColumn("folder", F.col("file_id").cast("string"))
    return StatementBook(StatementTables(files=alone, lines=lines))


def _loaded(book: StatementBook) -> DataFrame:
    return book.audit.where(F.col("status") == layouts.LOADED).select("file_id")


def _rows_of(book: StatementBook, per_file: DataFrame) -> DataFrame:
    """Transactions of the files in ``per_file``, with its columns."""
    rows = book.normalized.select("file_id", "chunk", "txn_date", "payee", "amount")
    return attach_per_file(rows, per_file, book.scanned.chunks)


def reupload_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Transactions whose number of copies differs between a file and its last version.

    A version that has no lines or would not load has no transactions. Each
    version's rows are counted once and serve both as its own and as the old
    rows of the next one.
    """
    versions = _versions(files).where("old_id is not null or next_id is not null")
    book = _each_version(versions, lines)
    keys = ["txn_date", "payee", "amount"]
    counts = (
        _rows_of(book, versions.select("file_id", "next_id").join(_loaded(book), "file_id"))
        .groupBy("file_id", "next_id", *keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("bigint")
    sides = F.explode(
        F.array(
            F.struct(F.col("file_id").alias("file_id"), none.alias("old"), F.col("n").alias("new")),
            F.struct(F.col("next_id").alias("file_id"), F.col("n").alias("old"), none.alias("new")),
        )
    )
    changed = (
        counts.select(*keys, sides.alias("side"))
        .groupBy("side.file_id", *keys)
        .agg(F.sum("side.old").alias("old_copies"), F.sum("side.new").alias("new_copies"))
        .where("old_copies != new_copies")
    )
    later = versions.where("old_id is not null").select("folder", "file_name", "file_id", "uploaded_at")
    return changed.join(later, "file_id").select(
        "folder", "file_name", "file_id", "uploaded_at", *keys, "old_copies", "new_copies"
    )


def total_periods(uploads: pd.DataFrame) -> pd.DataFrame:
    """Periods of one statement's total, from the periods of its files' versions.

    ``uploads`` has one row per loaded version: ``valid_from``, ``valid_to``
    (``STILL`` while it is current), ``load_order`` and ``amount``. Of the versions
    current at a time, the one that loads last gives the total.
    """
    rows = uploads.sort_values("valid_from", kind="stable")
    starts, ends = rows["valid_from"].tolist(), rows["valid_to"].tolist()
    # The heap gives the smallest entry, so places are counted from the last to load.
    place = {name: k for k, name in enumerate(sorted(set(rows["load_order"]), reverse=True))}
    entries = list(zip(rows["load_order"].map(place), range(len(rows)), ends, rows["amount"]))
    current: list = []
    periods: list[list] = []
    added = 0
    for moment in sorted({*starts, *ends} - {STILL}):
        while added < len(starts) and starts[added] <= moment:
            heapq.heappush(current, entries[added])
            added += 1
        while current and current[0][2] <= moment:
            heapq.heappop(current)
        amount = current[0][3] if current else None
        if periods and periods[-1][1] == STILL:
            if periods[-1][2] == amount:
                continue
            periods[-1][1] = moment
        if amount is not None:
            periods.append([moment, STILL, amount])
    found = pd.DataFrame(periods, columns=["valid_from", "valid_to", "amount"])
    return found.assign(folder=uploads["folder"].iloc[0], statement=uploads["statement"].iloc[0])


def statement_total_history(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every total that a statement ever had, and from when to when it held.

    Transactions are summed per version first; only these sums, one row per
    upload, are grouped by statement.
    """
    # An upload replaced at the same moment was never the current one.
    versions = _versions(files).where("replaced_at is null or replaced_at > uploaded_at")
    book = _each_version(versions, lines)
    loaded = versions.join(_loaded(book), "file_id")
    spent = (
        _rows_of(book, loaded.select("file_id"))
        .where("amount < 0")
        .groupBy("file_id")
        .agg(F.sum("amount").alias("amount"))
    )
    # '.CSV' names load after '.csv' names, each by code point.
    upper = F.when(F.col("file_name").endswith(".CSV"), "1").otherwise("0")
    uploads = loaded.join(spent, "file_id", "left").select(
        "folder",
        statement_label(F.col("file_name")).alias("statement"),
        F.unix_micros("uploaded_at").alias("valid_from"),
        F.coalesce(F.unix_micros("replaced_at"), F.lit(STILL)).alias("valid_to"),
        F.concat(upper, "file_name").alias("load_order"),
        F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("amount"),
    )
    periods = uploads.groupBy("folder", "statement").applyInPandas(total_periods, PERIODS)
    return periods.select(
        "folder",
        "statement",
        F.timestamp_micros("valid_from").alias("valid_from"),
        F.when(F.col("valid_to") != STILL, F.timestamp_micros("valid_to")).alias("valid_to"),
        "amount",
    )
