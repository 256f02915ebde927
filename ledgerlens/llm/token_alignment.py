"""Alignment of two tokenizers' tokens over the same bytes of text.

A byte-level BPE and a SentencePiece model cut the same text at different places.
Offsets where tokens of both end cut the text into groups of tokens that cover the
same bytes. They are found by a galloping intersection of the two sorted lists of
token ends: every end of the shorter list searches the longer one from where it is
likely to be, by steps that double, and then by halves. The differences between the
ranks of common ends say how many tokens of either side each group holds.

A text that is null or empty, or that one of the tokenizers does not keep byte by
byte, has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# How byte-level vocabularies of this kind split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNED = "struct<first: array<int>, second: array<int>, first_sizes: array<int>, second_sizes: array<int>>"


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write a byte as a visible character: itself, or the
    next free one from U+0100 on for white space and control characters."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Tokenizers:
    """Both tokenizers, as their files hold them; each process builds them once."""

    ranks: dict[bytes, int]
    model: bytes

    @cached_property
    def byte_level(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def first_bytes(self) -> list[bytes]:
        table = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            table[i] = token
        return table

    @cached_property
    def second_bytes(self) -> list[bytes]:
        found = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            found.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode())
        return found


def load_tokenizers(byte_file: str | None = None, piece_file: str | None = None) -> Tokenizers:
    """Read a byte-level BPE as JSON, whose merges follow its ids, and a SentencePiece model.

    Without a path the environment variable ``TOKENIZER_DIR`` names the folder.
    """
    with open(byte_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), encoding="utf-8") as f:
        read = json.load(f)
    special = {t["content"] for t in read["added_tokens"]}
    byte_of = _byte_of_sign()
    vocabulary = read["model"]["vocab"].items()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary if token not in special}
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return Tokenizers(ranks, f.read())


def share_tokenizers(spark: SparkSession, byte_file: str | None = None, piece_file: str | None = None) -> Broadcast:
    """Send the tokenizers, whose files fix their size, to all executors."""
    return spark.sparkContext.broadcast(load_tokenizers(byte_file, piece_file))


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each value of ``wanted``, the rank of the first of ``ends`` that is not below it.

    Both lists rise from above 0 and share their last value. All values search at
    the same time, each from its proportional place.
    """
    ends = np.concatenate(([0], ends))
    last = len(ends) - 1
    low = np.arange(len(wanted)) * last // max(len(wanted), 1)
    high = low.copy()
    step = 1
    while (far := ends[low] >= wanted).any():
        low = np.where(far, np.maximum(low - step, 0), low)
        step *= 2
    step = 1
    while (far := ends[high] < wanted).any():
        high = np.where(far, np.minimum(high + step, last), high)
        step *= 2
    while (high - low > 1).any():
        middle = (low + high) // 2
        below = ends[middle] < wanted
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return high - 1


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the ends that both lists hold, in either list."""
    if len(first) > len(second):
        return common_ends(second, first)[::-1]
    found = gallop(first, second)
    shared = np.flatnonzero(second[found] == first)
    return shared, found[shared]


def align(text: str | None, tokenizers: Tokenizers) -> tuple[np.ndarray, ...]:
    """Token ids of either side, and how many of each the groups hold, in order."""
    none = (np.zeros(0, dtype=np.int32),) * 4
    if not text:
        return none
    whole = b" " + text.encode("utf-8", "replace")
    sides = []
    for ids, table in (
        (tokenizers.byte_level.encode_ordinary(" " + text), tokenizers.first_bytes),
        (tokenizers.pieces.encode(text), tokenizers.second_bytes),
    ):
        tokens = [table[i] for i in ids]
        if b"".join(tokens) != whole:
            return none
        sides.append((np.array(ids, dtype=np.int32), np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)))))
    (first, first_ends), (second, second_ends) = sides
    ranks = common_ends(first_ends, second_ends)
    return first, second, *(np.diff(r, prepend=-1).astype(np.int32) for r in ranks)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    values = np.concatenate([np.zeros(0, dtype=np.int32), *parts])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def aligned(text: str | Column, tokenizers: Broadcast) -> Column:
    """Column of the tokens of a text column and of the groups that cover the same bytes.

    ``first`` and ``second`` are the ids, ``first_sizes`` and ``second_sizes`` how many
    of them each group takes. Texts without tokens have empty lists.
    """

    @F.arrow_udf(ALIGNED)
    def tokens(texts: pa.Array) -> pa.Array:
        found = [align(t, tokenizers.value) for t in texts.to_pylist()]
        columns = [_lists([f[k] for f in found]) for k in range(4)]
        return pa.StructArray.from_arrays(columns, ["first", "second", "first_sizes", "second_sizes"])

    return tokens(text)


def _numbers(tokens: pa.StructArray, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists of a field in a row, and where each list starts and ends."""
    lists = tokens.field(name)
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy()[offsets[0] : offsets[-1]].astype(np.int64), offsets - offsets[0]


def _written(sides: dict[str, np.ndarray]) -> np.ndarray:
    """All tokens in the order of their groups, as text that joins to ``1,2|7;3|8,9;``."""
    first_sizes, second_sizes = sides["first_sizes"], sides["second_sizes"]
    firsts, seconds = np.cumsum(first_sizes), np.cumsum(second_sizes)
    names = np.array([f"{i}," for i in range(max(sides["first"].max(initial=0), sides["second"].max(initial=0)) + 1)], dtype=object)
    text = np.empty(len(sides["first"]) + len(sides["second"]), dtype=object)
    at = np.arange(len(sides["first"])) + np.repeat(seconds - second_sizes, first_sizes)
    text[at] = names[sides["first"]]
    at_second = np.arange(len(sides["second"])) + np.repeat(firsts, second_sizes)
    text[at_second] = names[sides["second"]]
    for places, ids, sign in ((at[firsts - 1], sides["first"][firsts - 1], "|"), (at_second[seconds - 1], sides["second"][seconds - 1], ";")):
        text[places] = np.array([n[:-1] + sign for n in names.tolist()], dtype=object)[ids]
    return text


def summary(tokens: str | Column) -> Column:
    """Column with the numbers of tokens and groups of :func:`aligned`, a digest of the groups,
    empty without tokens, and their ``links``.

    A link is the pair of ids that end a group, in eight bytes. Links stand in a binary
    value, which takes a fraction of the memory of lists when the table is read again.
    """

    @F.arrow_udf("n_first long, n_second long, n_groups long, groups_sha256 string, links binary")
    def summed(rows: pa.Array) -> pa.Array:
        sides = {k: _numbers(rows, k) for k in ("first", "second", "first_sizes", "second_sizes")}
        values = {k: v for k, (v, _) in sides.items()}
        text = _written(values)
        ends = (sides["first"][1] + sides["second"][1]).tolist()
        written = ("".join(text[a:b].tolist())[:-1].encode() for a, b in zip(ends, ends[1:]))
        shas = [hashlib.sha256(w).hexdigest() if w else "" for w in written]
        first, second = (values[side][np.cumsum(values[f"{side}_sizes"]) - 1] for side in ("first", "second"))
        links = (first << 32 | second).tobytes()
        groups = (8 * sides["first_sizes"][1]).tolist()
        columns = [pa.array(np.diff(sides[k][1]), pa.int64()) for k in ("first", "second", "first_sizes")]
        columns += [pa.array(shas, pa.string()), pa.array([links[a:b] for a, b in zip(groups, groups[1:])], pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_first", "n_second", "n_groups", "groups_sha256", "links"])

    return summed(tokens)


def _pairs(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a column, and where each row's start and end."""
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(links).to_numpy() // 8)))
    return np.frombuffer(b"".join(links.to_pylist()), dtype=np.int64), offsets


def link_counts(links: DataFrame) -> DataFrame:
    """How often tokens of either side end together, by their ids, over all rows of ``links``.

    Of two such tokens one ends with the other, so the two vocabularies bound the
    number of rows, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_pairs(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], names=["pair", "n"])

    found = links.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND((1 << 32) - 1)
    return found.select(first.cast("int").alias("first_id"), second.cast("int").alias("second_id"), "n")


@dataclass(frozen=True)
class LinkCounts:
    """Sorted pairs of ids with their counts, and whether a count is its second id's highest."""

    pairs: np.ndarray
    n: np.ndarray
    best: np.ndarray


def share_counts(counts: DataFrame) -> Broadcast:
    """Send the result of :func:`link_counts`, which the vocabularies bound, to all executors."""
    found = counts.toArrow()
    first, second, n = (found[c].to_numpy().astype(np.int64) for c in ("first_id", "second_id", "n"))
    order = np.argsort(pairs := first << 32 | second)
    highest = np.zeros(second.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(highest, second, n)
    shared = LinkCounts(pairs[order], n[order], (n == highest[second])[order])
    return counts.sparkSession.sparkContext.broadcast(shared)


def link_weights(links: str | Column, counts: Broadcast) -> Column:
    """Column that weighs the links of each row by how common they are in the corpus.

    ``n_best`` counts the links that are their second id's most frequent, and
    ``count_sum`` adds up all links' counts.
    """

    @F.arrow_udf("n_best long, count_sum long")
    def weighed(rows: pa.Array) -> pa.Array:
        known: LinkCounts = counts.value
        pairs, offsets = _pairs(rows)
        at = np.searchsorted(known.pairs, pairs)
        totals = [np.concatenate(([0], np.cumsum(v[at])))[offsets] for v in (known.best, known.n)]
        return pa.StructArray.from_arrays([pa.array(np.diff(t), pa.int64()) for t in totals], ["n_best", "count_sum"])

    return weighed(links)
