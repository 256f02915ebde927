"""Hard negatives against comparing every pair of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives as hn


def brute(rows, anchors, positives=5, negatives=3):
    found = set()
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    points = np.array([r[2] for r in rows], dtype=float)
    for a in (i for i, r in enumerate(rows) if r[0] in anchors):
        scores = points @ points[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(ids[a], ids[p], k, ids[n], int(scores[p]), int(scores[n])) for k, n in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("kind", ["spread", "ties"])
def test_same_result_as_all_pairs(spark, monkeypatch, kind):
    """Small leaves and blocks; with ties, a third of the rows are one vector."""
    monkeypatch.setattr(hn, "LEAF_ROWS", 8)
    monkeypatch.setattr(hn, "SLAB_ROWS", 64)
    monkeypatch.setattr(hn, "BLOCK_LEAVES", 5)
    monkeypatch.setattr(hn, "PART_QUERIES", 7)
    rng = np.random.default_rng(4)
    points = rng.integers(-3, 9, (300, 4))
    if kind == "ties":
        points[::3] = [2, 1, 0, 5]
    rows = [(i, int(rng.integers(0, 4)), points[i].tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, label int, vector array<int>")
    found = hn.hard_negatives(df, F.col("id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == brute(rows, range(0, 300, 10))


def test_rows_that_take_no_part(spark):
    """Nulls, values that are not finite, repeated ids, short vectors and clashing column names."""
    rows = [
        (0, 1, [1.0, 2.0]), (0, 2, [9.0, 9.0]), (1, 1, [10.0]), (2, 2, [6.0, 1.0]), (3, 2, [None, 1.0]), (4, 2, [float("nan"), 1.0]),
        (5, 2, [float("inf"), 1.0]), (6, None, [8.0, 0.0]), (7, 2, None), (None, 2, [7.0, 0.0]), (8, 2, []),
    ]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "id long, label int, vector array<double>, rank string, anchor_id string")
    found = hn.hard_negatives(df, F.col("id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 10, 8)]
    assert hn.hard_negatives(df.limit(0), F.col("id") == 0).collect() == []
