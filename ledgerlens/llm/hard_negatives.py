"""Hard negatives for contrastive training: rows of another label that score almost as
high against an anchor as its positives do.

Vectors are packed into the leaves of an R-tree by sort-tile-recursive packing: Spark
sorts all rows by label and first coordinate and cuts them into slabs, and each slab is
tiled along its widest coordinates. A leaf's bounding box gives an interval for the
inner product of any vector with its rows, coordinate by coordinate.

A search visits leaves best bound first. It skips leaves whose interval lies outside the
score window, and those that can't reach the lowest of the k best rows found so far, so
its result is that of comparing every row. Leaves and queries are dealt into blocks that
fit a task; each task returns k rows a query at most, and these are merged.

Rows take no part if their id, label or vector is null, or if a component is null or not
finite. Of several rows with one id the least counts. Shorter vectors are filled up with
zeros. Scores are exact as long as their sums stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved

LEAF_ROWS = 256
SLAB_ROWS = 1 << 14
BLOCK_LEAVES = 512
PART_QUERIES = 1 << 14
QUERIES_AT_ONCE = 256

_LEAF = "first_id long, ids array<long>, labels array<long>, components array<double>"
_FOUND = "anchor_id long, turn long, id long, score long"
_FOUND_SCHEMA = pa.schema([(c, pa.int64()) for c in ("anchor_id", "turn", "id", "score")])


def usable_rows(vectors: DataFrame, row_id: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part, one for each id."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(
        F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("vector")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a table, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    table = np.zeros((len(vectors), width))
    table[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table


def tiles(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Row numbers of tiles of at most ``size`` rows: sorted along the widest coordinate, cut, and so on."""
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            yield rows
            continue
        own = points[rows]
        widest = (own.max(axis=0) - own.min(axis=0)).argmax()
        rows = rows[np.argsort(own[:, widest], kind="stable")]
        half = -(-len(rows) // (2 * size)) * size
        waiting += [rows[half:], rows[:half]]


def pack(rows: DataFrame, width: int) -> DataFrame:
    """The leaves of the tree over :func:`usable_rows`, written as a table."""

    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SLAB_ROWS:
                yield pa.Table.from_batches(held)
                held = []
        if sum(map(len, held)):
            yield pa.Table.from_batches(held)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            ids, labels = (slab[c].to_numpy() for c in ("id", "label"))
            points = _matrix(slab["vector"].combine_chunks(), width)
            order = [rows[np.argsort(ids[rows])] for rows in tiles(np.column_stack((labels * 2.0**60, points)), LEAF_ROWS)]
            columns = [[x[rows] for rows in order] for x in (ids, labels)] + [[points[rows].ravel() for rows in order]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i[0] for i in columns[0]], pa.int64())]
                + [pa.array(c, pa.list_(t)) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                names=["first_id", "ids", "labels", "components"],
            )

    first = F.coalesce(F.try_element_at("vector", F.lit(1)), F.lit(0.0))
    ordered = rows.repartitionByRange("label", first, "id").sortWithinPartitions("label", first, "id")
    return saved(ordered.mapInArrow(leaves, _LEAF), "vector-leaves")


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each row, highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return order[rank < k]


def search(leaves: list[tuple], queries: dict[str, np.ndarray], same_label: bool, k: int) -> tuple[np.ndarray, ...]:
    """Number of the query, id and score of the best ``k`` rows of each query.

    ``leaves`` are (ids, labels, points), ids rising. A query has a ``vector``, its own
    ``id`` and ``label``, and the lowest and highest score it takes, ``low`` and ``high``.
    """
    lows, highs = (np.array([f(p, axis=0) for _, _, p in leaves]) for f in (np.min, np.max))
    first_ids = np.array([i[0] for i, _, _ in leaves])
    least, most = (np.array([f(l) for _, l, _ in leaves]) for f in (np.min, np.max))
    out = []
    for start in range(0, len(queries["id"]), QUERIES_AT_ONCE):
        q = {c: v[start : start + QUERIES_AT_ONCE] for c, v in queries.items()}
        up, down = np.maximum(q["vector"], 0), np.minimum(q["vector"], 0)
        upper, lower = up @ highs.T + down @ lows.T, up @ lows.T + down @ highs.T
        own = q["label"][:, None]
        fits = (least <= own) & (own <= most) if same_label else (least != own) | (most != own)
        fits &= (upper >= q["low"][:, None]) & (lower <= q["high"][:, None])
        upper[~fits] = -np.inf
        n = len(q["id"])
        rows, ids, scores = (np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.float64))
        kth, kth_id = np.full(n, -np.inf), np.full(n, np.iinfo(np.int64).max)
        for leaf in np.argsort(-upper.max(axis=0), kind="stable"):
            bound = upper[:, leaf]
            alive = np.flatnonzero((bound > kth) | ((bound == kth) & (bound > -np.inf) & (first_ids[leaf] < kth_id)))
            if not len(alive):
                continue
            leaf_ids, leaf_labels, points = leaves[leaf]
            found = q["vector"][alive] @ points.T
            taken = (leaf_labels == q["label"][alive, None]) == same_label
            taken &= (found >= q["low"][alive, None]) & (found <= q["high"][alive, None]) & (leaf_ids != q["id"][alive, None])
            found[~taken] = -np.inf
            reach = kth[alive]
            if len(leaf_ids) > k:
                reach = np.maximum(reach, np.partition(found, -k, axis=1)[:, -k])
            at, column = np.nonzero(taken & (found >= reach[:, None]))
            rows, ids = np.concatenate((rows, alive[at])), np.concatenate((ids, leaf_ids[column]))
            scores = np.concatenate((scores, found[at, column]))
            kept = _best(rows, scores, ids, k)
            rows, ids, scores = rows[kept], ids[kept], scores[kept]
            last = np.flatnonzero(np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1)
            kth[rows[last]], kth_id[rows[last]] = scores[last], ids[last]
        out.append((rows + start, ids, scores))
    return tuple(np.concatenate(c) for c in zip(*out))


def nearest(leaves: DataFrame, queries: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their ``score`` and ``rank``.

    ``queries`` has ``anchor_id``, ``turn`` (which tells an anchor's queries apart),
    ``label``, ``vector``, ``low`` and ``high``.
    """

    def matches(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND_SCHEMA.empty_table()
        columns = (left[c].combine_chunks() for c in ("ids", "labels", "components"))
        tree = [
            (i.values.to_numpy(), l.values.to_numpy(), p.values.to_numpy().reshape(-1, width)) for i, l, p in zip(*columns)
        ]
        asked = {c: right[c].to_numpy() for c in ("anchor_id", "turn", "label", "low", "high")}
        vectors = _matrix(right["vector"].combine_chunks(), width)
        row, ids, scores = search(tree, asked | {"id": asked["anchor_id"], "vector": vectors}, same_label, k)
        return pa.table(
            [asked["anchor_id"][row], asked["turn"][row], ids, scores.astype(np.int64)], schema=_FOUND_SCHEMA
        )

    n_leaves, n_queries = leaves.count(), queries.count()
    cores = leaves.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-n_leaves // BLOCK_LEAVES), min(n_leaves, 2 * cores), 1)
    parts = max(-(-n_queries // PART_QUERIES), 1)

    def dealt(df: DataFrame, own: str, key: Column, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")).withColumn(other, every)

    tree = dealt(leaves, "block", F.col("first_id"), blocks, "part", parts).groupBy("block", "part")
    asked = dealt(queries, "part", F.struct("anchor_id", "turn"), parts, "block", blocks).groupBy("block", "part")
    found = tree.cogroup(asked).applyInArrow(matches, _FOUND)
    order = Window.partitionBy("anchor_id", "turn").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    row_id: str = "id",
    vector: str = "vector",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels whose score is between the two percentages
    of the positive's.

    ``is_anchor`` is a condition on ``id``. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; ties go to the smaller id. Anchors
    without a positive or a fitting negative have no rows.
    """
    rows = saved(usable_rows(vectors, row_id, vector, label), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    leaves = pack(rows, width)
    any_score = [F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    anchors = rows.where(is_anchor).select(F.col("id").alias("anchor_id"), "label", "vector")
    pairs = nearest(leaves, anchors.select("*", F.lit(0).cast("long").alias("turn"), *any_score), width, True, positives)
    pairs = pairs.select(
        "anchor_id",
        F.col("rank").cast("long").alias("turn"),
        F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        (F.col("score") * lowest_percent / 100).alias("low"),
        (F.col("score") * highest_percent / 100).alias("high"),
    )
    pairs = saved(pairs, "positives")
    windows = pairs.join(anchors, "anchor_id").where("low <= high")
    found = nearest(leaves, windows, width, False, negatives)
    return found.join(pairs, ["anchor_id", "turn"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
