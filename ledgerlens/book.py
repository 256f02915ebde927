"""One set of statement tables and every table derived from it.

A :class:`StatementBook` builds each derived DataFrame once, lazily, so the
jobs share plans: the scan, the per-file audit, the two transaction datasets
(the *statement view*, one file per label with repeated rows kept, and the
*ledger*, every loaded file with repeated rows dropped), and the merchant
mapping. Nothing here runs Spark work until a result is used, except where a
plan needs a materialised intermediate (see :func:`ledgerlens.session.store`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.merchants import merchant_of
from ledgerlens.operators import layouts
from ledgerlens.operators.numbering import number_rows
from ledgerlens.session import store
from ledgerlens.sources.statements import (
    CHUNK,
    CHUNK_LINES,
    attach_per_file,
    file_headers,
    scan_records,
    with_fields,
)
from ledgerlens.tables import StatementTables

TXN_COLUMNS = ("folder", "file_name", "record_no", "statement", "txn_date", "payee", "amount")


def _in_ledger_order(rows: DataFrame) -> DataFrame:
    """Distinct transactions with ``seq``, their place in the folder's ledger."""
    order = [
        F.col("txn_date").asc_nulls_last(),
        F.col("payee").asc_nulls_first(),
        F.col("amount").asc_nulls_first(),
    ]
    return number_rows(rows, ["folder"], order, name="seq")


class StatementBook:
    def __init__(self, tables: StatementTables, chunk_lines: int = CHUNK_LINES):
        self.tables = tables
        self.chunk_lines = chunk_lines
        self._reports: dict[str, DataFrame] = {}

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The report ``name``, built at its first use and shared by later ones."""
        if name not in self._reports:
            self._reports[name] = build()
        return self._reports[name]

    def built(self, name: str) -> DataFrame | None:
        """The report ``name`` if :meth:`once` has built it already."""
        return self._reports.get(name)

    def persist(self) -> "StatementBook":
        """Compute the audit once and share it (the validated records are
        always computed once, see :attr:`normalized`). Call before using any
        other result."""
        self.__dict__["audit"] = store(self.audit)
        return self

    def persist_ledger(self) -> "StatementBook":
        """Drop repeated transactions once for several ledger reports. Call before these."""
        self.__dict__["dedup"] = store(self.dedup)
        return self

    # -- scan ---------------------------------------------------------------
    @cached_property
    def scanned(self):
        return scan_records(self.tables.files, self.tables.lines, self.chunk_lines)

    @cached_property
    def files(self) -> DataFrame:
        """Per read file: names, statement label, header and layout."""
        return store(layouts.file_info(self.scanned.files, file_headers(self.scanned.records)))

    @cached_property
    def statement_scan(self) -> DataFrame:
        recs = self.scanned.records.where(F.col("record_no") >= 1)
        named = attach_per_file(
            recs, self.scanned.files.select("file_id", "folder", "file_name"), self.scanned.chunks
        )
        return with_fields(named).select(
            "folder", "file_name", "file_id", F.col("record_no").cast("bigint"), "fields"
        )

    # -- normalise and audit --------------------------------------------------
    @cached_property
    def normalized(self) -> DataFrame:
        known = layouts.layout_positions(
            self.files.where(F.col("format") != layouts.UNKNOWN).select(
                "file_id", "folder", "file_name", "statement", "header", "format"
            )
        ).drop("header")
        recs = self.scanned.records.where(F.col("record_no") >= 1)
        rows = with_fields(attach_per_file(recs, known, self.scanned.chunks))
        # Parsed once and written: the audit, both transaction datasets and
        # every report read this copy, so each file is parsed once per book
        # and lost executors resume from it.
        return store(
            layouts.normalize_records(rows).select(
                "file_id", "chunk", "record_no", "folder", "file_name", "statement", "format",
                "txn_date", "payee", "amount", "bad_reason", "bad_value",
            ),
            *CHUNK,
        )

    @cached_property
    def audit(self) -> DataFrame:
        return layouts.audit(self.files, self.normalized)

    @cached_property
    def loaded_files(self) -> DataFrame:
        """Loaded files with ``is_winner``: the last loaded file of each
        (folder, statement) in loading order ('.csv' names by code point,
        then '.CSV' names)."""
        loaded = self.audit.where(F.col("status") == layouts.LOADED).select(
            "folder", "file_name", "file_id", "statement", "n_rows"
        )
        order_key = F.struct(
            F.col("file_name").endswith(".CSV").alias("upper"), F.col("file_name")
        )
        winners = loaded.groupBy("folder", "statement").agg(
            F.max(order_key).alias("_w")
        ).select("folder", "statement", F.col("_w.file_name").alias("winner_file_name"))
        return loaded.join(winners, ["folder", "statement"]).withColumn(
            "is_winner", F.col("file_name") == F.col("winner_file_name")
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """Rows of every loaded file, with ``is_winner`` for the statement view."""
        flags = self.loaded_files.select("file_id", "is_winner")
        rows = self.normalized.join(
            self.scanned.chunks.join(flags, "file_id"), ["file_id", "chunk"]
        )
        return rows.select(
            "folder", "file_name", "file_id", F.col("record_no").cast("bigint"),
            "statement", "format", "txn_date", "payee", "amount", "is_winner",
        )

    @cached_property
    def union_statements(self) -> DataFrame:
        return self.transactions.select(*TXN_COLUMNS)

    @cached_property
    def statement_view(self) -> DataFrame:
        return self.transactions.where("is_winner").select(
            "folder", "statement", "file_name", "record_no", "txn_date", "payee", "amount"
        )

    @cached_property
    def statements(self) -> DataFrame:
        """(folder, statement) of every statement-view winner, header-only
        winners included."""
        return self.loaded_files.where("is_winner").select("folder", "statement")

    @cached_property
    def expenses(self) -> DataFrame:
        return self.statement_view.where(F.col("amount") < 0)

    @cached_property
    def expenses_with_merchant(self) -> DataFrame:
        return self.expenses.withColumn("merchant", merchant_of(F.col("payee")))

    # -- ledger -------------------------------------------------------------
    @cached_property
    def dedup(self) -> DataFrame:
        return self.union_statements.select("folder", "txn_date", "payee", "amount").distinct()

    @cached_property
    def ledger(self) -> DataFrame:
        return _in_ledger_order(self.dedup).select("folder", "seq", "txn_date", "payee", "amount")

    @cached_property
    def ledger_files(self) -> DataFrame:
        """The ledger with the names of all ``files`` that hold each row."""
        held = self.union_statements.groupBy("folder", "txn_date", "payee", "amount").agg(
            F.sort_array(F.collect_set("file_name")).alias("files")
        )
        return _in_ledger_order(held).select("folder", "seq", "txn_date", "payee", "amount", "files")

    @cached_property
    def ledger_expenses(self) -> DataFrame:
        """Dated ledger expenses with merchant and calendar month."""
        return (
            self.dedup.where((F.col("amount") < 0) & F.col("txn_date").isNotNull())
            .withColumn("merchant", merchant_of(F.col("payee")))
            .withColumn("month_no", F.month("txn_date"))
        )
