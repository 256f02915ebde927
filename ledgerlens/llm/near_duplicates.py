"""Near-duplicate join on word shingles with a MinHash LSH forest.

Each distinct text gets a MinHash signature of its five-word shingles, cut into
the keys of several prefix tries. A trie is a sorted table: texts that share a
long prefix of a key lie next to each other. The prefix that must agree starts
at the whole key and is shortened until a pair at the similarity threshold
meets in some trie with the target probability.

Copies of a text are one node. All texts of a prefix group are compared with
each other by the exact Jaccard similarity of their shingles, each pair in the
first trie where it meets. A large group is cut into blocks, and a task compares
one block with one other. It returns a row per text and not per pair: how many
links the text has there and a text that links join it to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name, saved, words_of
from ledgerlens.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
KEY_HASHES = 8
RECALL = 0.9999
BLOCK_TEXTS = 512
SHINGLES_AT_ONCE = 1 << 13

_MIX = np.random.default_rng(5).integers(1, 2**32, (2, TREES * KEY_HASHES), dtype=np.uint32) | np.uint32(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Longest prefix at which a pair of this similarity still meets in some trie."""
    length = KEY_HASHES
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words.

    A shorter text, if it has a word, is one shingle; others have none.
    """
    words = words_of(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(h) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs = (runs ^ h[k : len(h) - size + 1 + k]) * _STEP
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(runs: np.ndarray) -> list[bytes]:
    """The trie keys of a shingle set: two bytes of each smallest hash."""
    least = np.full(_MIX.shape[1], 0xFFFFFFFF, dtype=np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 256):
        part = short[i : i + 256, None] * _MIX[0]
        part += _MIX[1]
        np.minimum(least, part.min(axis=0), out=least)
    least = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    keys = least.astype(">u2").reshape(TREES, KEY_HASHES)
    return [k.tobytes() for k in keys]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two shingle sets; 0 if either is empty."""
    if not len(a) or not len(b):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``left`` shares with each of ``right``."""
    shared = np.zeros((len(left), len(right)))
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of every known shingle, by column."""
        runs, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
        columns = np.searchsorted(known, runs).clip(max=max(len(known) - 1, 0))
        found = np.flatnonzero(known[columns] == runs) if len(known) else np.zeros(0, dtype=np.int64)
        found = found[np.argsort(columns[found], kind="stable")]
        return rows[found], columns[found]

    sides = [(len(sets), *places(sets)) for sets in (left, right)]
    for start in range(0, len(known), SHINGLES_AT_ONCE):
        width = min(SHINGLES_AT_ONCE, len(known) - start)
        tables = []
        for size, rows, columns in sides:
            some = slice(*np.searchsorted(columns, [start, start + width]))
            has = np.zeros((size, width), dtype=np.float32)
            has[rows[some], columns[some] - start] = 1
            tables.append(has)
        shared += tables[0] @ tables[1].T
    return shared


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that links join it to."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        if first[i] < 0:
            new = np.arange(len(linked)) == i
            while new.any():
                first[new] = i
                new = linked[new].any(axis=0) & (first < 0)
    return first


def groups_to_compare(nodes: DataFrame, length: int) -> DataFrame:
    """``node``, its ``tree`` and ``group``, and the group's number of ``texts``.

    Groups are texts with equal prefixes of this length in a trie. Of groups with
    the same texts in several tries one is kept.
    """
    forest = nodes.select("node", F.posexplode("keys").alias("tree", "key")).select(
        "node", "tree", F.xxhash64("tree", F.substring("key", 1, 2 * length)).alias("group")
    )
    members = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members{k}") for k in range(2)]
    groups = forest.groupBy("tree", "group").agg(F.count(F.lit(1)).alias("texts"), *members).where("texts > 1")
    kept = groups.groupBy("texts", "members0", "members1").agg(F.min(F.struct("tree", "group")).alias("kept"))
    return forest.join(kept.select("kept.*", "texts"), ["tree", "group"])


def _node(text: str = "text"):
    """Digest of a text; texts with the same digest are copies."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def signed(docs: DataFrame) -> DataFrame:
    """``node`` and trie ``keys`` of every distinct text with a word."""

    @F.pandas_udf("array<binary>")
    def keys(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            runs = map(shingles, part)
            yield pd.Series([signature(r) if len(r) else None for r in runs], dtype=object)

    marked = docs.select(_node().alias("node"), keys("text").alias("keys"))
    return marked.where("keys is not null").groupBy("node").agg(F.first("keys").alias("keys"))


def compared(members: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Links of a similarity of ``least`` or more between texts of one group.

    A row has a ``node``, the number of its links that one task found, ``links``,
    and ``joined``, a node that these links join it to. Every link is counted
    once at either end.
    """

    @F.pandas_udf("binary")
    def runs_of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingles(t).tobytes())

    # The groups of a text by trie, at most one in each.
    groups = members.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("tree", "group"))).alias("by_tree"))
    met = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.coalesce(F.col("by_tree")[t], F.lit(0)))
    needed = saved(groups.select("node", met.alias("met")), "compared-nodes")
    copies = docs.select(_node().alias("node"), "text").groupBy("node").agg(F.first("text").alias("text"))
    texts = saved(copies.join(needed, "node").select("node", "met", runs_of("text").alias("runs")), "compared-texts")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        tree, same = part["tree"].iloc[0], part["low"].iloc[0] == part["high"].iloc[0]
        in_low = (part["block"] == part["low"]).to_numpy()
        part = pd.concat([part[in_low], part[~in_low]])
        n, split = len(part), int(in_low.sum())
        runs = [np.frombuffer(r, dtype=np.uint64) for r in part["runs"]]
        met, sizes = np.stack(part["met"].to_list()), np.array(list(map(len, runs)))
        left, right = slice(0, split), slice(0 if same else split, n)
        linked = np.zeros((n, n), dtype=bool)
        if split and right.start < n:
            shared = shared_counts(runs[left], runs[right])
            found = shared / (sizes[left, None] + sizes[None, right] - shared) >= least
            for k in range(tree):
                found &= (met[left, k, None] != met[None, right, k]) | (met[left, k, None] == 0)
            linked[left, right] = found
            linked |= linked.T
            np.fill_diagonal(linked, False)
        links, nodes = linked.sum(axis=1), part["node"].to_numpy()
        rows = pd.DataFrame({"node": nodes, "joined": nodes[_first_reached(linked)], "links": links})
        return rows[links > 0]

    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS)
    dealt = members.select(
        "node", "tree", "group", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block")
    ).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    pairs = dealt.select(
        "node", "tree", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    return (
        pairs.join(texts, "node")
        .groupBy("tree", "group", "low", "high")
        .applyInPandas(compare, "node binary, joined binary, links long")
    )


def similar_texts(docs: DataFrame, least: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links between distinct texts as :func:`compared` gives them.

    Texts are given by the digest of :func:`classes`.
    """
    nodes = saved(signed(docs), "signatures")
    members = saved(groups_to_compare(nodes, prefix_length(least, recall)), "groups")
    return saved(compared(members, docs, least), "similar-texts")


def classes(docs: DataFrame, least: float = SIMILARITY) -> tuple[DataFrame, str]:
    """``docs`` with a struct column on near duplicates, and its name.

    ``class_id`` is the smallest ``doc_id`` among all documents that copies and
    verified links join, null if all their ids are null. ``n_links`` is the
    number of verified links of the document's text to other texts, and
    ``text_class`` a digest that only the members of a class share. Texts
    without a word are alike only if they are equal. A document with a null text
    is in a class of its own.
    """
    name = free_name(docs, "duplicates")
    links = similar_texts(docs, least)
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    degree = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked = groups.join(degree, "node")
    ids = docs.select(_node().alias("node"), "doc_id").where("node is not null")
    first = ids.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    named = saved(
        first.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")), "text-classes"
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = named.join(smallest, "component").select(
        F.col("node").alias(f"{name}_node"),
        F.col("component").alias(f"{name}_class"),
        F.col("class_id").alias(f"{name}_id"),
        F.col("n_links").alias(f"{name}_links"),
    )
    # With the digest as a column, a caller that needs no text does not shuffle it.
    keyed = docs.withColumn(f"{name}_key", _node())
    joined = keyed.join(found, F.col(f"{name}_key") == F.col(f"{name}_node"), "left")
    without_text = F.concat_ws(" ", F.lit("no text"), F.col("doc_id").cast("string"))
    entry = F.struct(
        F.when(F.col(f"{name}_key").isNull(), F.col("doc_id")).otherwise(F.col(f"{name}_id")).alias("class_id"),
        F.coalesce(F.col(f"{name}_links"), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col(f"{name}_class"), F.unhex(F.md5(without_text))).alias("text_class"),
    )
    return joined.withColumn(name, entry).select(*docs.columns, name), name


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every class, the one with the smallest id, with its own columns.

    Of rows that repeat this id in one class, any one stays.
    """
    found, name = classes(docs)
    first = found.where(F.col("doc_id").eqNullSafe(F.col(f"{name}.class_id")))
    key = free_name(first, "text_class")
    return first.withColumn(key, F.col(f"{name}.text_class")).dropDuplicates([key]).select(*docs.columns)
