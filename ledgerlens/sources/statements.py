"""Statement files: current versions and CSV records rebuilt from raw lines.

Statement files arrive as two tables: one row per uploaded file version and
one row per physical line. Turning lines back into CSV records needs the quote
state at the start of every line, which depends on all lines before it in the
file. A quote opens a field only at the field's start. A window over a whole file would put the largest file (a bulk export can
hold a tenth of all lines) into a single task, so the file is cut into chunks
of ``chunk_lines`` consecutive line numbers and the running count is done in
two levels:

1. one shuffle of the lines by ``(file_id, chunk)``; inside a chunk a window
   finds the quote state before every line, and the record starts, for both
   possible states at the chunk's start (outside or inside a quoted field);
2. a per-chunk summary (a few rows per file) is combined the same way along
   each file, which tells the state that each chunk really starts in and how
   many records precede it;
3. the summary joins back on ``(file_id, chunk)``, the partitioning the lines
   already have, and every line learns its record number.

The stored copies of lines and records are bucketed by these keys. So the lines cross the
network once: tables of a few rows per file are moved to them instead.

Only lines of records that span several lines are grouped again, by record,
and those groups hold one record each. A record too long for one value, as after a quote
that never closes, is not gathered: its text is null and the audit reports its file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import csv_fields, keeps_quote_open, opens_quote, strip_final_cr
from ledgerlens.session import deal, store

CHUNK = ("file_id", "chunk")
CHUNK_LINES = 1 << 16
RECORD_BYTES = 1 << 26
PART_LINES = 1 << 12
BOM = "\ufeff"


# Reference SQL (DuckDB dialect) for current_file_versions over a
# statement_files view, used by the tests.
CURRENT_FILE_VERSIONS_SQL = """
SELECT folder, file_name, file_id, uploaded_at, first_uploaded_at, n_versions
FROM (
  SELECT folder, file_name, file_id, uploaded_at,
         row_number() OVER (PARTITION BY folder, file_name
                            ORDER BY uploaded_at DESC, file_id DESC) AS rn,
         min(uploaded_at) OVER (PARTITION BY folder, file_name) AS first_uploaded_at,
         count(*) OVER (PARTITION BY folder, file_name) AS n_versions
  FROM statement_files
) WHERE rn = 1
"""

# Reference SQL (DuckDB dialect) for statement_label: the label of every
# current, readable file that has at least one line.
STATEMENT_LABEL_SQL = """
WITH cur AS (
  SELECT folder, file_name, file_id,
         row_number() OVER (PARTITION BY folder, file_name
                            ORDER BY uploaded_at DESC, file_id DESC) AS rn
  FROM statement_files
)
SELECT folder, file_name,
       split_part(regexp_replace(file_name, '\\.[^.]*$', ''), '_', 1) AS statement
FROM cur
WHERE rn = 1
  AND strpos(file_name, '/') = 0
  AND (suffix(file_name, '.csv') OR suffix(file_name, '.CSV'))
  AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
  AND file_id IN (SELECT file_id FROM statement_lines)
"""


def current_file_versions(files: DataFrame) -> DataFrame:
    """One row per (folder, file_name): the newest upload wins, ties to the
    larger file_id; also the first upload time and the number of uploads."""
    latest = files.groupBy("folder", "file_name").agg(
        F.max(F.struct("uploaded_at", "file_id")).alias("_v"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return latest.select(
        "folder",
        "file_name",
        F.col("_v.file_id").alias("file_id"),
        F.col("_v.uploaded_at").alias("uploaded_at"),
        "first_uploaded_at",
        "n_versions",
    )


def readable_name(file_name) -> F.Column:
    """A statement CSV name: no subfolder, '.csv' or '.CSV', not hidden."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (
        ~name.contains("/")
        & (name.endswith(".csv") | name.endswith(".CSV"))
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def candidate_files(files: DataFrame) -> DataFrame:
    """Current versions whose names are read as statements (lines not yet
    checked): folder, file_name, file_id, uploaded_at."""
    return (
        current_file_versions(files)
        .where(readable_name("file_name"))
        .select("folder", "file_name", "file_id", "uploaded_at")
    )


@dataclass
class ScannedRecords:
    """Output of :func:`scan_records`.

    ``records``: file_id, chunk, record_no (0 is the header), record (text).
    ``chunks``: file_id, chunk plus per-file facts (one row per chunk), used
    to attach per-file information to record-level data without a join on
    file_id alone.
    ``files``: the read files: folder, file_name, file_id, uploaded_at.
    """

    records: DataFrame
    chunks: DataFrame
    files: DataFrame


def _unique_lines(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Lines with their chunk, each (file_id, line_no) once, clustered by
    (file_id, chunk) with a single shuffle."""
    keyed = lines.select(
        "file_id",
        "line_no",
        "line",
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"),
    )
    return deal(keyed, *CHUNK).dropDuplicates(["file_id", "chunk", "line_no"])


def _quote_states(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``in0`` and ``in1``: is a quoted field open before this row, if the
    group starts outside (0) or inside (1) one?

    ``open0`` and ``open1`` say the same for the end of each row, given its own
    start. A row where both agree settles the state; since then, or since the
    start, only the number of rows that swap it counts.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.sum((F.col("open0") & ~F.col("open1")).cast("int"))
    settled = F.when(F.col("open0") == F.col("open1"), F.struct("open0", "_upto"))
    found = (
        rows.withColumn("_upto", swaps.over(window.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_before", F.coalesce(swaps.over(before), F.lit(0)))
        .withColumn("_settled", F.last(settled, ignorenulls=True).over(before))
    )
    last = F.col("_settled")
    since = (F.col("_before") - F.coalesce(last["_upto"], F.lit(0))) % 2 == 1
    for s in (0, 1):
        found = found.withColumn(f"in{s}", F.coalesce(last["open0"], F.lit(bool(s))) != since)
    return found.drop("_upto", "_before", "_settled")


def scan_records(
    files: DataFrame, lines: DataFrame, chunk_lines: int = CHUNK_LINES
) -> ScannedRecords:
    """Rebuild the CSV records of every read statement file."""
    cand = candidate_files(files)

    text = strip_final_cr(F.col("line"))
    base = _unique_lines(lines, chunk_lines).select(
        "file_id", "chunk", "line_no", text.alias("text"),
        opens_quote(text).alias("open0"), keeps_quote_open(text).alias("open1"),
    )
    windowed = _quote_states(base, ["file_id", "chunk"], "line_no")
    upto = Window.partitionBy("file_id", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Record starts under each possible quote state at the chunk's start:
    # 0 = outside quotes, 1 = inside a quoted field.
    nonblank = F.col("text") != ""
    for s in (0, 1):
        starts = F.when(~F.col(f"in{s}") & nonblank, 1).otherwise(0)
        windowed = windowed.withColumn(f"cum{s}", F.sum(starts).over(upto))
    # Everything below reads this copy, so the raw lines are read once.
    windowed = store(windowed, *CHUNK)

    def state_after(s: int) -> F.Column:
        last = F.col("last")
        return F.when(last[f"in{s}"], last["open1"]).otherwise(last["open0"]).alias(f"open{s}")

    summary = windowed.groupBy("file_id", "chunk").agg(
        F.max_by(F.struct("in0", "in1", "open0", "open1"), "line_no").alias("last"),
        F.max("cum0").alias("n0"),
        F.max("cum1").alias("n1"),
        F.min("line_no").alias("first_no"),
        F.min_by("text", "line_no").alias("first_text"),
    ).select("file_id", "chunk", state_after(0), state_after(1), "n0", "n1", "first_no", "first_text")
    # Lines of files that are not read go with their chunks, when these join below.
    summary = summary.join(cand.select("file_id"), "file_id", "left_semi")

    per_file = Window.partitionBy("file_id")
    prior = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunks = _quote_states(summary, ["file_id"], "chunk").withColumn("carry", F.col("in0"))
    chunks = chunks.withColumn("n_here", F.when(F.col("carry"), F.col("n1")).otherwise(F.col("n0")))
    first_chunk = F.min("chunk").over(per_file)
    chunks = (
        chunks.withColumn("recs_before", F.coalesce(F.sum("n_here").over(prior), F.lit(0)))
        .withColumn("file_first_no", F.min("first_no").over(per_file))
        .withColumn(
            "bom_blank",
            F.max(
                F.when(
                    (F.col("chunk") == first_chunk) & (F.col("first_text") == BOM), 1
                ).otherwise(0)
            ).over(per_file),
        )
        .select("file_id", "chunk", "carry", "recs_before", "file_first_no", "bom_blank")
    )

    # The chunk table is small (one row per chunk) and feeds every later
    # step; computing it once keeps the line windows from being re-run.
    chunks = store(chunks)
    placed = windowed.join(chunks, ["file_id", "chunk"])
    is_first = F.col("line_no") == F.col("file_first_no")
    text2 = F.when(
        is_first & F.col("text").startswith(BOM), F.expr("substring(text, 2)")
    ).otherwise(F.col("text"))
    inside = F.when(F.col("carry"), F.col("in1")).otherwise(F.col("in0"))
    cum = F.when(F.col("carry"), F.col("cum1")).otherwise(F.col("cum0"))
    placed = placed.select(
        "file_id",
        "chunk",
        "line_no",
        text2.alias("text"),
        (~inside).alias("start"),
        (~inside & ~F.col("open0")).alias("whole"),
        (F.col("recs_before") + cum - F.col("bom_blank") - 1).alias("record_no"),
    ).where(~F.col("start") | (F.col("text") != ""))

    single = placed.where("whole").select("file_id", "chunk", "record_no", F.col("text").alias("record"))
    # Lines of records that continue; a quote that never closes ends with the file.
    pieces = store(placed.where("not whole").select("file_id", "chunk", "record_no", "line_no", "text"))
    sizes = pieces.groupBy("file_id", "record_no").agg(
        F.min("chunk").alias("chunk"), F.sum(F.octet_length("text") + 1).alias("n_bytes")
    )
    # At most one row for every RECORD_BYTES of input.
    too_long = store(sizes.where(F.col("n_bytes") > RECORD_BYTES).drop("n_bytes"))
    fitting = pieces.join(F.broadcast(too_long.drop("chunk")), ["file_id", "record_no"], "left_anti")
    multi = fitting.groupBy("file_id", "record_no").agg(
        F.min("chunk").alias("chunk"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
    ).select(
        "file_id",
        "chunk",
        "record_no",
        F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("record"),
    )
    unread = too_long.select("file_id", "chunk", "record_no", F.lit(None).cast("string").alias("record"))
    records = store(single.unionByName(multi).unionByName(unread).where(F.col("record_no") >= 0), *CHUNK)

    read = cand.join(chunks.select("file_id").distinct(), "file_id").select(
        "folder", "file_name", "file_id", "uploaded_at"
    )
    return ScannedRecords(
        records=records,
        chunks=chunks.select("file_id", "chunk"),
        files=read,
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``fields``: the record split into unquoted CSV values."""
    return records.withColumn("fields", csv_fields(F.col("record")))


def file_headers(records: DataFrame) -> DataFrame:
    """file_id, header (array of names) from record 0 of each file."""
    return with_fields(records.where(F.col("record_no") == 0)).select(
        "file_id", F.col("fields").alias("header")
    )


def attach_per_file(
    rows: DataFrame, per_file: DataFrame, chunks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-file columns onto chunked rows through (file_id, chunk).

    ``per_file`` is first spread over the file's chunks, a table a few rows per
    file, so the big side joins on (file_id, chunk): a key that bounds every
    join group to one chunk even for the largest file.
    """
    spread = chunks.join(per_file, "file_id")
    return rows.join(spread, ["file_id", "chunk"], how)


def _joined(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Lines of each group as one ``content``, in order, without a leading byte-order mark."""
    parts = F.array_sort(F.collect_list(F.struct("line_no", strip_final_cr(F.col("line")).alias("text"))))
    text = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    first = F.col("parts")[0]["line_no"] == F.col("first_no")
    return (
        lines.groupBy(*keys, "first_no").agg(parts.alias("parts"))
        .select(*keys, "first_no", "parts", text.alias("text"))
        .select(*keys, F.when(first & F.col("text").startswith(BOM), F.expr("substring(text, 2)")).otherwise(F.col("text")).alias("content"))
    )


def file_contents(files: DataFrame, lines: DataFrame, value_bytes: int = RECORD_BYTES) -> tuple[DataFrame, DataFrame]:
    """The text of some files as the scan assembles it, and the parts of those too large for that.

    The first table has file_id, n_lines and content for every file. A file of more than
    ``value_bytes`` has a null content; the second table holds it in parts of up to
    ``PART_LINES`` line numbers, to be joined by newlines in the order of ``part_no``.
    """
    # Stored, so that Spark sees when they are few enough to leave all other lines where they are.
    own = lines.join(store(files.select("file_id")), "file_id", "left_semi")
    own = store(own.select("file_id", "line_no", "line").dropDuplicates(["file_id", "line_no"]))
    sizes = store(own.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("first_no"),
        (F.sum(F.octet_length("line") + 1) > value_bytes).alias("large"),
    ))
    small = own.join(sizes.where("not large").select("file_id", "first_no"), "file_id")
    large = own.join(sizes.where("large").select("file_id", "first_no"), "file_id")
    parts = large.withColumn("part_no", F.floor(F.col("line_no") / PART_LINES))
    whole = sizes.select("file_id", "n_lines").join(_joined(small, ["file_id"]), "file_id", "left")
    return whole, _joined(parts, ["file_id", "part_no"])
