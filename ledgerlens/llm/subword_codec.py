"""SentencePiece BPE encoding with seeded merge dropout, and exact decoding.

Encoding joins neighbouring pieces of a word, best piece first, from an agenda
of candidate merges. With dropout each candidate is skipped at the given rate.
Every occurrence of a word draws its own dropout from the hash of its text and its
place there, so segmentations vary and are the same for the same seed.

What is drawn is how many candidates pass until the next one is dropped. The
segmentation depends only on the word and the numbers of its dropped candidates,
so each task remembers it under these, whatever the draws were.

Characters without a piece become byte pieces, and so does U+2581, which marks
spaces inside pieces. Every text therefore decodes to itself.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, repeat

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import slices

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 17
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 512
LONG_WORD = 256

_NONE = float("-inf")
_SPACE = "▁"
# Pieces hold the space mark only at their start, so merges never leave these.
_WORD = f"{_SPACE}+[^{_SPACE}]*+|[^{_SPACE}]++"
# If no piece joins a Latin letter to another sign, words end there as well.
_LATIN = "A-Za-zÀ-ɏ"
_MIXED = re.compile(f"[{_LATIN}][^{_LATIN}]|[^{_LATIN}{_SPACE}][{_LATIN}]")
_SHORT_WORD = f"{_SPACE}*+[{_LATIN}]++|{_SPACE}*+[^{_LATIN}{_SPACE}]++|{_SPACE}++"


@dataclass(frozen=True)
class Pieces:
    """The merge table of a model: id and merge score of every piece, the byte
    pieces' ids, and a pattern for the words that merges never leave."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    word: str


def load_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback.

    Without ``path`` the environment variable ``TOKENIZER_DIR`` names the folder.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [
        i for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    pieces = {model.id_to_piece(i): i for i in plain}
    scores = {p: model.get_score(i) for p, i in pieces.items()}
    return Pieces(pieces, scores, byte_ids, _WORD if any(map(_MIXED.search, pieces)) else _SHORT_WORD)


def _piece_ids(symbols: list[str], pieces: Pieces) -> list[int]:
    found: list[int] = []
    for s in symbols:
        known = pieces.ids.get(s)
        if known is None:
            found += [pieces.byte_ids[b] for b in s.encode("utf-8", "replace")]
        else:
            found.append(known)
    return found


def _passed(key: int, first: int, n: int, dropout: float) -> list[int]:
    """Draws number ``first`` and following: candidates that pass before one is dropped."""
    x = np.arange(first, first + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    chance = ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
    return (np.log(chance) / np.log1p(-dropout)).astype(np.int64).tolist()


def _draws(key: int, dropout: float, size: int) -> Iterator[int]:
    """All draws of a key, computed ``size`` at a time."""
    return chain.from_iterable(_passed(key, first, size, dropout) for first in count(0, size))


def _dropped(dropout: float, key: int) -> Iterator[int]:
    """Numbers of the dropped candidates of one word, rising."""
    at = -1
    for passed in _draws(key, dropout, 64) if dropout else ():
        at += passed + 1
        yield at


def segment(word: str, pieces: Pieces, dropout: float = 0.0, key: int = 0) -> list[int]:
    """Piece ids of one word, whose spaces are marked."""
    if len(word) > LONG_WORD:
        return _segment_long(word, pieces, dropout, key)
    return _merged(word, pieces, _dropped(dropout, key))[0]


def _merged(word: str, pieces: Pieces, dropped: Iterator[int]) -> tuple[list[int], int]:
    """Piece ids of a short word without the dropped merges, and its number of candidates.

    The agenda is a plain list of the neighbours' scores; the highest score is
    taken first, the leftmost of equal ones.
    """
    score, drop, candidates = pieces.scores.get, next(dropped, -1), 0
    symbols = list(word)
    agenda = [score(a + b, _NONE) for a, b in zip(symbols, symbols[1:])]
    while agenda:
        best = max(agenda)
        if best == _NONE:
            break
        i = agenda.index(best)
        candidates += 1
        if candidates - 1 == drop:
            drop = next(dropped, -1)
            agenda[i] = _NONE
            continue
        joined = symbols[i] + symbols[i + 1]
        symbols[i] = joined
        del symbols[i + 1], agenda[i]
        if i:
            agenda[i - 1] = score(symbols[i - 1] + joined, _NONE)
        if i < len(agenda):
            agenda[i] = score(joined + symbols[i + 1], _NONE)
    return _piece_ids(symbols, pieces), candidates


def _segment_long(word: str, pieces: Pieces, dropout: float, key: int) -> list[int]:
    """The same segmentation with a heap as agenda, for text without spaces."""
    score, n = pieces.scores.get, len(word)
    dropped = _dropped(dropout, key)
    drop, candidates = next(dropped, -1), 0
    symbols: list[str | None] = list(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[float, int, str]] = []

    def offer(left: int) -> None:
        if after[left] < n:
            joined = symbols[left] + symbols[after[left]]
            if (value := score(joined)) is not None:
                heapq.heappush(agenda, (-value, left, joined))

    for i in range(n - 1):
        offer(i)
    while agenda:
        _, left, joined = heapq.heappop(agenda)
        right = after[left]
        if symbols[left] is None or right >= n or symbols[left] + symbols[right] != joined:
            continue
        candidates += 1
        if candidates - 1 == drop:
            drop = next(dropped, -1)
            continue
        symbols[left], symbols[right] = joined, None
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        if before[left] >= 0:
            offer(before[left])
        offer(left)
    return _piece_ids([s for s in symbols if s is not None], pieces)


class Encoder:
    """Encodes texts and remembers the segmentations of their words."""

    def __init__(self, pieces: Pieces, dropout: float = DROPOUT, seed: int = SEED):
        self.pieces, self.dropout, self.seed = pieces, dropout, seed
        self.split = re.compile(pieces.word).findall
        self.known: dict[str, tuple[bytes, int]] = {}
        self.varied: dict[tuple, tuple[bytes, int]] = {}

    def _remember(self, known: dict, name: str | tuple, word: str, dropped: tuple[int, ...]) -> tuple[bytes, int]:
        if len(known) >= CACHED_WORDS:
            known.clear()
        ids, candidates = _merged(word, self.pieces, iter(dropped))
        known[name] = found = np.array(ids, dtype=np.int32).tobytes(), candidates
        return found

    def _words(self, words: list[str], start: int, places: Iterator[int], draws: Iterator[int]) -> bytes:
        """Piece ids of the words; each takes the next draws of its text, a long one has a key of its own."""
        known, varied, out = self.known, self.varied, []
        for word, place in zip(words, places):
            if len(word) > LONG_WORD:
                key = xxhash.xxh64_intdigest(str(place), start)
                out.append(np.array(segment(word, self.pieces, self.dropout, key), dtype=np.int32).tobytes())
                continue
            found = known.get(word) or self._remember(known, word, word, ())
            at, dropped = next(draws), ()
            while at < found[1]:
                dropped += (at,)
                name = (word, dropped)
                found = varied.get(name) or self._remember(varied, name, word, dropped)
                at += 1 + next(draws)
            out.append(found[0])
        return b"".join(out)

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; none for a null or empty one."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        start = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), self.seed)
        mark = np.array([self.pieces.byte_ids[b] for b in _SPACE.encode()], dtype=np.int32).tobytes()
        parts = text.split(_SPACE)
        parts[0] = " " + parts[0]
        draws = _draws(start, self.dropout, len(text) // 4 + 16) if self.dropout else repeat(LONG_WORD)
        places = count()
        ids = mark.join(self._words(self.split(p.replace(" ", _SPACE)), start, places, draws) for p in parts)
        return np.frombuffer(ids, dtype=np.int32)


def decoder(pieces: Pieces) -> dict[int, bytes]:
    """Bytes that each piece id stands for."""
    table = {i: p.replace(_SPACE, " ").encode() for p, i in pieces.ids.items()}
    table.update({i: bytes([b]) for b, i in enumerate(pieces.byte_ids)})
    return table


def decode(ids, table: dict[int, bytes]) -> str:
    """The text that was encoded: all pieces in a row, without the first space."""
    return b"".join([table[i] for i in ids]).decode("utf-8", "replace")[1:]


def share_pieces(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send the merge table, whose size the model fixes, to all executors."""
    return spark.sparkContext.broadcast(load_pieces(path))


def encoded(text: str, pieces: Broadcast, dropout: float = DROPOUT, seed: int = SEED) -> Column:
    """Column of piece ids for a text column."""

    @F.pandas_udf("array<int>")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(pieces.value, dropout, seed)
        for part in parts:
            for some in slices(part.tolist(), TEXTS_AT_ONCE):
                yield pd.Series([encoder.encode(t) for t in some], dtype=object)

    return encode(text)


def decoded(ids: str, pieces: Broadcast) -> Column:
    """Column of texts for a column of piece ids; null ids give an empty text."""

    @F.pandas_udf("string")
    def text_of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = decoder(pieces.value)
        for part in parts:
            yield pd.Series(["" if x is None else decode(x.tolist(), table) for x in part], dtype=object)

    return text_of(ids)
