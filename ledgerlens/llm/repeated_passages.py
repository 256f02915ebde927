"""Removal of passages that occur more than once anywhere in a corpus, to the byte.

A byte goes if a string of at least ``LENGTH`` bytes that covers it also starts somewhere
else, in the same text or another. Three steps find these strings without a suffix array
of the whole corpus:

1. Of the short strings inside a window of ``LENGTH`` bytes, the one with the least hash
   is its key. Equal windows have equal keys, so neighbouring windows with one key form a
   piece of text that must only be compared with pieces of the same key.
2. Pieces whose key comes once are done, and so are pieces with copies. One copy of every
   other piece, sorted by key, goes into blocks of bounded size.
3. Each block gets a Burrows-Wheeler transform. Breadth-first backward extension of its
   intervals gives the common prefixes of neighbouring suffixes by increasing length and
   stops at ``LENGTH``: suffixes still undivided then start equal windows.

A key with more than ``BLOCK_PIECES`` different pieces takes several blocks. Its windows
are also compared across blocks, by the hashes of the distinct windows of each.

Null texts count as empty. Rows that repeat a text count as its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name, joined_by_size, saved

LENGTH = 200
KEY_BYTES = 64
SCAN_BYTES = 1 << 17
BLOCK_BYTES = 1 << 19
BLOCK_PIECES = 1 << 12

_TEXT = ["text_a", "text_b"]
_PIECES = "text_a long, text_b long, start long, n int, key long, piece long"
_WINDOWS = "key long, piece long, start int, n int, window binary, alone boolean"
_WINDOWS_SCHEMA = pa.schema(
    [("key", pa.int64()), ("piece", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("window", pa.binary()), ("alone", pa.bool_())]
)
_CUTS = pa.schema([("key", pa.int64()), ("piece", pa.int64()), ("text", pa.binary()), ("open", pa.bool_())])
_SIGNS = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2 * SCAN_BYTES - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def pieces_of(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and key of the pieces of all texts.

    ``bounds`` are the offsets in ``data`` where texts start, and the last one's end.
    """
    found = [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)]
    starts, ends = bounds[:-1], bounds[1:]
    key_bytes = min(KEY_BYTES, 1 << (length.bit_length() - 1))
    for first in range(int(bounds[0]), int(bounds[-1]), SCAN_BYTES):
        part = data[first : min(first + SCAN_BYTES + length - 1, int(bounds[-1]))]
        n = len(part) - length + 1
        if n <= 0:
            break
        hashes, size = _SIGNS[part], 1
        while size < key_bytes:
            hashes = hashes[:-size] * _STEP + hashes[size:]
            hashes ^= hashes >> np.uint64(29)
            size *= 2
        # The low bits hold the place, so the first of equal hashes wins.
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (_least(placed, length - key_bytes + 1) & _PLACE).astype(np.int64)
        own = slice(np.searchsorted(ends, first, "right"), np.searchsorted(starts, first + n, "left"))
        inside = np.zeros(n + 1, dtype=np.int64)
        np.add.at(inside, np.clip(starts[own] - first, 0, n), 1)
        np.subtract.at(inside, np.clip(np.maximum(ends[own] - length + 1, starts[own]) - first, 0, n), 1)
        inside = np.cumsum(inside[:n]) > 0
        begins = inside.copy()
        begins[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
        at = np.flatnonzero(begins)
        windows = np.concatenate(([0], np.cumsum(inside)))
        found.append((at + first, np.diff(np.append(windows[at], windows[-1])), hashes[chosen[at]]))
    return tuple(np.concatenate(c) for c in zip(*found))


def common_prefixes(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``, the symbols it shares with the one before, or -1 for ``length`` or more.

    ``order`` sorts the suffixes by their first ``length`` symbols at least. Starting from
    the interval of all suffixes, each round extends the strings of all waiting intervals
    by the symbols before them. An interval whose end is new divides two suffixes, and
    only such intervals wait for the next round.
    """
    n = len(symbols)
    shared = np.full(n + 1, -1, dtype=np.int32)
    shared[0] = shared[n] = 0
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(n, dtype=np.int64)
    extended[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]
    low, high = np.array([0]), np.array([n - 1])
    for value in range(length):
        sizes = high - low + 1
        rows = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        lows = np.sort(extended[rows[preceding[rows] < np.repeat(low, sizes)]])
        highs = np.sort(extended[rows[following[rows] > np.repeat(high, sizes)]])
        new = shared[highs + 1] < 0
        low, high = lows[new], highs[new]
        if not len(low):
            break
        shared[high + 1] = value
    return shared[:n]


def sorted_suffixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in the order of their first ``length`` symbols (below 512), by prefix doubling."""
    n = len(symbols)
    rank, known = np.zeros(n, dtype=np.int64), 7
    for k in range(known):
        rank = rank << 9
        rank[: n - k] |= symbols[k:]
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(1, ordered[1:] != ordered[:-1]))
        if known >= length or rank[order[-1]] == n:
            return order
        rank *= n + 1
        rank[: n - known] += (rank // (n + 1))[known:]
        known *= 2


def equal_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every place in the joined pieces, each with one more at its end: the first place
    in sort order with an equal window, or -1 where no window starts; and how many are equal."""
    symbols = np.concatenate([np.append(np.frombuffer(p, dtype=np.uint8).astype(np.int64) + 1, 0) for p in pieces])
    ends = np.cumsum([len(p) + 1 for p in pieces])
    order = sorted_suffixes(symbols, length)
    group = np.cumsum(common_prefixes(symbols, order, length) >= 0) - 1
    heads = order[np.flatnonzero(np.diff(group, prepend=-1))]
    first, n = np.empty_like(order), np.empty_like(order)
    first[order], n[order] = heads[group], np.bincount(group)[group]
    room = np.repeat(ends, [len(p) + 1 for p in pieces]) - 1 - np.arange(len(symbols))
    first[room < length] = -1
    return first, n


def _runs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First values and lengths of the runs of consecutive values."""
    heads = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    return at[heads], np.diff(np.append(heads, len(at)))


def _compare(block: list[tuple[int, int, bytes, bool]], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of a block of pieces sorted by key.

    For keys that take several blocks every distinct window is returned with its hash, too.
    """
    keys, open_key = (np.array([row[c] for row in block]) for c in (0, 3))
    several = np.zeros(len(keys), dtype=bool)
    several[1:] = keys[1:] == keys[:-1]
    several[:-1] |= several[1:]
    compared = np.flatnonzero(several | open_key)
    if not len(compared):
        return
    pieces = [block[i][2] for i in compared]
    first, n = equal_windows(pieces, length)
    origin = np.cumsum([0] + [len(p) + 1 for p in pieces])
    rows: list[tuple] = []
    starts, runs = _runs(np.flatnonzero((first >= 0) & (n > 1)))
    for s, k, i in zip(starts.tolist(), runs.tolist(), (np.searchsorted(origin, starts, "right") - 1).tolist()):
        key, piece = block[compared[i]][:2]
        rows.append((key, piece, s - int(origin[i]), k, None, None))
    for i in np.flatnonzero(open_key[compared]).tolist():
        key, piece, text, _ = block[compared[i]]
        own = np.arange(origin[i], origin[i + 1])
        for s in (own[first[own] == own] - origin[i]).tolist():
            window = xxhash.xxh3_128_digest(text[s : s + length])
            rows.append((key, piece, s, 1, window, bool(n[origin[i] + s] == 1)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), _WINDOWS_SCHEMA)], schema=_WINDOWS_SCHEMA
    ) if rows else pa.RecordBatch.from_pylist([], schema=_WINDOWS_SCHEMA)


def repeated_windows(
    texts: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES, block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Runs of windows that also start elsewhere: ``start`` and ``n`` for each text.

    ``texts`` has ``text`` as binary and the hashes ``text_a`` and ``text_b`` that name it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
            start, n, key = pieces_of(data, bounds, length)
            view = memoryview(data)
            hashes = (xxhash.xxh3_64_intdigest(view[s:e]) for s, e in zip(start.tolist(), (start + n + length - 1).tolist()))
            piece = np.fromiter(hashes, dtype=np.uint64, count=len(start))
            row = np.searchsorted(bounds, start, "right") - 1
            names = [batch.column(c).to_numpy()[row] for c in _TEXT]
            columns = [*names, start - bounds[row], n.astype(np.int32), key.view(np.int64), piece.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*_TEXT, "start", "n", "key", "piece"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for a, b, text, wanted in zip(*(batch.column(c).to_pylist() for c in (*_TEXT, "text", "wanted"))):
                if (a, b) not in seen:
                    seen.add((a, b))
                    for w in wanted:
                        cut = text[w["start"] : w["start"] + w["n"] + length - 1]
                        rows.append((w["key"], w["piece"], cut, w["open"]))
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CUTS)], schema=_CUTS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple[int, int, bytes, bool]] = []
        size, last = 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:2] == last:
                    continue
                last = row[:2]
                if size > block_bytes and (row[3] or row[0] != block[-1][0]):
                    yield from _compare(block, length)
                    block, size = [], 0
                block.append(row)
                size += len(row[2]) + 1
        if block:
            yield from _compare(block, length)

    pieces = saved(texts.mapInArrow(scan, _PIECES), "pieces")
    repeated = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1").select("key")
    shared = saved(pieces.join(repeated, "key", "left_semi"), "shared-pieces")

    distinct = shared.groupBy("key", "piece").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*_TEXT, "start", "n")).alias("one")
    )
    distinct = saved(distinct.select("key", "piece", "copies", "one.*"), "distinct-pieces")
    large = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("pieces")).where(F.col("pieces") > block_pieces)
    marked = distinct.join(large, "key", "left").withColumn("open", F.col("pieces").isNotNull())
    wanted = marked.groupBy(*_TEXT).agg(F.collect_list(F.struct("key", "piece", "start", "n", "open")).alias("wanted"))
    cuts = joined_by_size(texts, saved(wanted, "wanted-pieces"), _TEXT, "inner").mapInArrow(
        cut, "key long, piece long, text binary, open boolean"
    )
    part = F.when(F.col("open"), F.col("piece"))
    ordered = cuts.repartitionByRange("key", part).sortWithinPartitions("key", "piece")
    windows = saved(ordered.mapInArrow(compare, _WINDOWS), "windows")

    hashed = windows.where("window is not null")
    again = hashed.groupBy("window").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1").select("window")
    across = hashed.where("alone").join(again, "window", "left_semi")
    within = windows.where("window is null")
    copied = distinct.where("copies > 1").select("key", "piece", F.lit(0).alias("at"), F.col("n").alias("windows"))
    marks = within.unionByName(across).join(copied, ["key", "piece"], "left_anti").select("key", "piece", F.col("start").alias("at"), F.col("n").alias("windows"))
    # Copies of a text share one result.
    found = shared.select(*_TEXT, "start", "key", "piece").distinct().join(marks.unionByName(copied), ["key", "piece"])
    return found.select(*_TEXT, (F.col("start") + F.col("at")).alias("start"), F.col("windows").alias("n"))


def spans_of(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Start and end of the maximal runs of bytes that windows cover."""
    spans: list[tuple[int, int]] = []
    for start, n in sorted((r["start"], r["n"]) for r in runs):
        end = start + n + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def without_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, **blocks: int) -> tuple[DataFrame, str]:
    """``docs`` with a new column: ``kept``, the bytes that stay, and ``spans``, the start and
    end of each run of bytes that goes. Returns the column's name, too.

    ``kept`` is binary, since a run can start or end inside a character. ``blocks`` are
    the limits of :func:`repeated_windows`.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    names = [F.xxhash64(content).alias("text_a"), F.xxhash64(F.lit(1), content).alias("text_b")]
    found = repeated_windows(docs.select(*names, content.alias("text")), length, **blocks)
    runs = found.groupBy(*_TEXT).agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    @F.arrow_udf("kept binary, spans array<struct<start: long, end: long>>")
    def divided(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), runs.to_pylist()):
            spans = spans_of(own or [], length)
            edges = [0, *(e for s in spans for e in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append({"kept": kept, "spans": [{"start": s, "end": e} for s, e in spans]})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("spans", pa.list_(span))]))

    name = free_name(docs, "repeats")
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    joined = joined_by_size(docs.select(row, *names, content.alias("content")), saved(runs, "repeated-runs"), _TEXT, "left")
    return joined.select("row.*", divided("content", "runs").alias(name)), name
