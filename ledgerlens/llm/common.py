"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

# ASCII upper case becomes lower case, every other ASCII character that is no
# digit or letter becomes a space, and bytes of non-ASCII characters stay.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8: runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


TEXTS_PER_BATCH = 1000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of texts.

    Texts can be long, so Python tasks of the session take fewer rows at a time
    than Spark's default of 10,000.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    Later steps start from the written rows, so a lost executor costs only its
    own tasks, and Spark knows the table's real size when it plans joins.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


SMALL_TABLE_BYTES = 1 << 25


def joined_by_size(large: DataFrame, small: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join a table of texts with one that :func:`saved` returned.

    If the files of ``small`` hold at most 32 MB, every executor gets it and the texts
    stay where they are; otherwise both sides are shuffled.
    """
    context = small.sparkSession.sparkContext
    paths = [context._jvm.org.apache.hadoop.fs.Path(p) for p in small.inputFiles()]
    size = sum(p.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(p).getLen() for p in paths)
    return large.join(F.broadcast(small) if size <= SMALL_TABLE_BYTES else small, keys, how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def slices(rows: list, size: int) -> Iterator[list]:
    for i in range(0, len(rows), size):
        yield rows[i : i + size]
