"""Row numbers within groups that may be huge.

``row_number() over (partition by g order by k)`` sends every row of a group
to one task. When one group can hold a large share of all rows (one user's
folder, one bulk statement), that task becomes the job. Here rows are instead
range-partitioned on (group, order keys), which samples the key distribution
and splits a hot group over many partitions; each partition is sorted, rows
get their position inside the partition, and a small table of per-partition
counts (one row per group and partition) gives each partition's offset
within its group.

The order keys must make the order total (unique keys), so the numbering is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import store

_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order_by`` order."""
    keys = [F.col(c) for c in group_by] + list(order_by)
    parts = (num_partitions,) if num_partitions else ()
    ranged = df.repartitionByRange(*parts, *keys).sortWithinPartitions(*keys)
    # monotonically_increasing_id holds the partition index in its upper bits
    # and the row's position within the sorted partition in the lower 33.
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ranged = store(ranged)
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = ranged.groupBy(*group_by, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0")
    )
    earlier = (
        Window.partitionBy(*group_by) if group_by else Window.partitionBy(F.lit(0))
    ).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # Stored, so that Spark sees when it is small enough to leave the rows where they are.
    joined = ranged.join(store(offsets.drop("_n")), [*group_by, "_pid"])
    return joined.withColumn(
        name, (F.col("_off") + F.col("_pos") - F.col("_p0") + 1).cast("bigint")
    ).drop("_mid", "_pid", "_pos", "_p0", "_off")
