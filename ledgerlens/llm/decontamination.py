"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Every benchmark item is cut into windows of consecutive words. The words of
the items form an alphabet of one character each, so a window becomes a short
string and a document a string with one character per word. The automaton
holds all windows and reads each document once; only documents with a match
map the matched words back to character offsets of the original text.

Benchmarks are small, but their size is checked: items are dealt into blocks
of about ``block_bytes`` of text, one automaton and one pass for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name, saved, words_of

WINDOW_WORDS = 13
BLOCK_BYTES = 1 << 20
MIN_SHARE = 0.05

_FOUND = (
    "n_words long, hits array<struct<first:int,last:int,start:int,end:int>>, items array<string>"
)
# The words of ``words_of``, found in the text as it is.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_OTHER = "\x00"


def window_table(items: list[tuple[str, str]], window: int) -> tuple[dict[bytes, str], dict]:
    """The word alphabet and, for each window in that alphabet, its item ids.

    An item shorter than the window, but not empty, is one window.
    """
    alphabet: dict[bytes, str] = {}
    windows: dict[str, set[str]] = {}
    for item_id, text in items:
        words = words_of(text)
        for w in words:
            if w not in alphabet:
                k = len(alphabet) + 1
                alphabet[w] = chr(k if k < 0xD800 else k + 0x800)
        coded = "".join(alphabet[w] for w in words)
        for i in range(max(1, len(coded) - window + 1) if coded else 0):
            windows.setdefault(coded[i : i + window], set()).add(item_id)
    return alphabet, windows


def build_automaton(windows: dict) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for w, ids in windows.items():
        automaton.add_word(w, (len(w), ids))
    automaton.make_automaton()
    return automaton


def find_items(text: str | None, alphabet: dict, automaton) -> tuple[int, list, list]:
    """(number of words, hit runs, item ids) of one text; see :func:`find_passages`."""
    words = words_of(text)
    ids: set[str] = set()
    hit = bytearray(len(words))
    if words and len(automaton):
        get = alphabet.get
        for end, (length, owners) in automaton.iter("".join([get(w, _OTHER) for w in words])):
            hit[end - length + 1 : end + 1] = b"\x01" * length
            ids |= owners
    if not ids:
        return len(words), [], []
    at = [m.span() for m in _WORD.finditer(text)]
    runs = [
        {"first": m.start(), "last": m.end() - 1, "start": at[m.start()][0], "end": at[m.end() - 1][1]}
        for m in re.finditer(rb"\x01+", hit)
    ]
    return len(words), runs, sorted(i for i in ids if i is not None)


def _finder(block: Broadcast):
    @F.pandas_udf(_FOUND)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        alphabet, windows = block.value
        automaton = build_automaton(windows)
        for part in texts:
            yield pd.DataFrame(
                [find_items(t, alphabet, automaton) for t in part],
                columns=["n_words", "hits", "items"],
            )

    return found


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[Broadcast]:
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    context = benchmark.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [
        context.broadcast(window_table([tuple(r) for r in items.where(part == k).collect()], window))
        for k in range(n)
    ]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, str]:
    """``docs`` with a struct column of what it shares with ``benchmark``.

    Returns the rows and the column's name, which no column of ``docs`` has.
    Its fields: ``n_words``; ``hits``, runs of words inside matched windows
    (``first`` and ``last`` word, ``start`` and ``end`` character offset);
    ``items``, the sorted ids of the matched items. A null or empty text has no
    words and no hits. Items with a null id mark words but are not listed, and
    repeated items count once. Repeated documents are judged alike.
    """
    name = free_name(docs, "passages")
    blocks = _blocks(benchmark, window, block_bytes)
    if len(blocks) == 1:
        return docs.withColumn(name, _finder(blocks[0])("text")), name

    # More than one automaton: each pass keeps the texts with a match, by their
    # hash, and the runs of all passes are merged word by word.
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.sha2("text", 256))
    found = None
    for block in blocks:
        one = keyed.select(key, _finder(block)("text").alias("f")).where(F.size("f.hits") > 0)
        one = saved(one.dropDuplicates([key]), "passages")
        found = one if found is None else found.unionByName(one)
    merged = found.groupBy(key).agg(
        F.first("f.n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("f.hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("f.items")))).alias("items"),
    )
    merged = merged.select(key, F.struct("n_words", _joined("hits").alias("hits"), "items").alias(name))
    none = _finder(docs.sparkSession.sparkContext.broadcast(({}, {})))
    out = keyed.join(merged, key, "left").withColumn(name, F.coalesce(name, none("text")))
    return out.select(*docs.columns, name), name


def _joined(hits: str):
    """Sorted runs with overlapping or touching ones joined."""
    return F.expr(f"""
        aggregate({hits}, cast(array() as array<struct<first:int,last:int,start:int,end:int>>),
          (done, x) -> CASE
            WHEN size(done) > 0 AND x.first <= done[size(done) - 1].last + 1 THEN
              concat(slice(done, 1, size(done) - 1), array(named_struct(
                'first', done[size(done) - 1].first,
                'last', greatest(done[size(done) - 1].last, x.last),
                'start', done[size(done) - 1].start,
                'end', greatest(done[size(done) - 1].end, x.end))))
            ELSE concat(done, array(x)) END)""")


def n_hit(passages: str):
    """Number of words inside matched windows."""
    return F.aggregate(
        f"{passages}.hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1
    )


def is_contaminated(passages: str, min_share: float = MIN_SHARE):
    """At least one hit, and hits make up ``min_share`` of the words or more."""
    hit = n_hit(passages)
    return (hit > 0) & (hit >= F.col(f"{passages}.n_words") * F.lit(min_share).cast("decimal(6,4)"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    found, name = find_passages(docs, benchmark)
    return found.where(~is_contaminated(name)).select(*docs.columns)
