"""Cross-entropy difference between a target and a background language model.

Both are bigram models over one vocabulary, the most frequent words of the two
corpora together; all other words are one unknown word. Counts cover every
text. A document's score is the mean over its words of the target model's loss
minus the background model's: the lower, the more it reads like the target.

The table of bigram losses grows with the corpora. Its most frequent rows, a
fixed number, are sent to all tasks and settle most words; the remaining ones
of each document are joined to the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved, slices, words_of

VOCABULARY = 1 << 14
FREQUENT = 1 << 18
PRIOR = 5.0
TEXTS_AT_ONCE = 2500

_UNKNOWN, _START = 0, 1


class Vocabulary(dict):
    """Word numbers; unknown words are 0 and 1 stands before the first word."""

    def __missing__(self, word: bytes) -> int:
        return _UNKNOWN


def bigrams(text: str | None, vocabulary: Vocabulary) -> np.ndarray:
    """One number for each word of a text and the word before it."""
    words = words_of(text)
    codes = np.empty(len(words) + 1, dtype=np.int64)
    codes[0] = _START
    codes[1:] = list(map(vocabulary.__getitem__, words))
    return codes[:-1] * VOCABULARY + codes[1:]


def _some_texts(parts: Iterator[pd.DataFrame]) -> Iterator[list]:
    return (some for part in parts for some in slices(part["text"].tolist(), TEXTS_AT_ONCE))


def most_frequent(rows: DataFrame, size: int) -> DataFrame:
    """The rows with the highest ``n``, at most ``size`` of them.

    Rows of nearly equal ``n`` are taken together or not at all. Only the sizes
    of these steps reach the driver, whatever the number of rows.
    """
    step = F.floor(F.log2("n") * 32).cast("int")
    left, least = size, None
    for s, rows_there in sorted(rows.groupBy(step).count().collect(), reverse=True):
        left -= rows_there
        if left < 0:
            break
        least = s
    return rows.where(step >= least) if least is not None else rows.limit(0)


def learn_vocabulary(texts: DataFrame, size: int = VOCABULARY) -> Vocabulary:
    """The most frequent words of ``text``, numbered by frequency.

    A word that occurs only once in all texts stays unknown.
    """

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _some_texts(parts):
            seen: Counter = Counter()
            for text in some:
                seen.update(words_of(text))
            yield pd.DataFrame({"word": list(seen), "n": np.fromiter(seen.values(), np.int64, len(seen))})

    counts = saved(
        texts.select("text")
        .mapInPandas(count, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where("n > 1"),
        "word-counts",
    )
    top = sorted(most_frequent(counts, size - 2).collect(), key=lambda r: (-r["n"], r["word"]))
    return Vocabulary({bytes(r["word"]): k for k, r in enumerate(top, 2)})


def bigram_losses(target: DataFrame, background: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``bigram``, how often it occurs in ``background``, and its loss in either model.

    A bigram's probability leans towards its word's own, which counts like
    ``PRIOR`` more occurrences of the word before.
    """
    shared = target.sparkSession.sparkContext.broadcast(vocabulary)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for some in _some_texts(parts):
            keys, n = np.unique(np.concatenate([bigrams(t, known) for t in some]), return_counts=True)
            yield pd.DataFrame({"bigram": keys, "n": n})

    def counted(texts: DataFrame, name: str) -> DataFrame:
        rows = texts.select("text").mapInPandas(count, "bigram long, n long")
        zero = F.lit(0).cast("long")
        return rows.select(
            "bigram", *[(F.col("n") if c == name else zero).alias(c) for c in ("target", "background")]
        )

    counts = saved(
        counted(target, "target")
        .unionByName(counted(background, "background"))
        .groupBy("bigram")
        .agg(F.sum("target").alias("target"), F.sum("background").alias("background")),
        "bigram-counts",
    )

    def totals(by) -> np.ndarray:
        """Counts of each word in both corpora; the vocabulary bounds the rows."""
        out = np.zeros((2, VOCABULARY))
        for word, t, b in counts.groupBy(by.cast("int")).agg(F.sum("target"), F.sum("background")).collect():
            out[:, word] = t, b
        return out

    before, words = totals(F.floor(F.col("bigram") / VOCABULARY)), totals(F.col("bigram") % VOCABULARY)
    single = (words + 1) / (words.sum(axis=1, keepdims=True) + VOCABULARY)

    def losses(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            context, word = np.divmod(part["bigram"].to_numpy(), VOCABULARY)
            out = {"bigram": part["bigram"], "n": part["background"]}
            for k, name in enumerate(("target", "background")):
                chance = (part[name] + PRIOR * single[k][word]) / (before[k][context] + PRIOR)
                out[f"{name}_loss"] = -np.log(chance)
            yield pd.DataFrame(out)

    return saved(
        counts.where("background > 0").mapInPandas(
            losses, "bigram long, n long, target_loss double, background_loss double"
        ),
        "bigram-losses",
    )


def domain_scores(docs: DataFrame, target: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) against the texts of ``target``.

    Returns ``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and
    ``difference``. The background is ``docs`` itself. Rows that repeat both id
    and text are scored once; rows that share an id alone are scored each. A
    null or empty text has no words and losses of 0.
    """
    vocabulary = learn_vocabulary(docs.select("text").unionByName(target.select("text")))
    table = bigram_losses(target, docs, vocabulary)
    top = most_frequent(table, frequent).toPandas().sort_values("bigram")
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(
        (vocabulary, top["bigram"].to_numpy(), top[["target_loss", "background_loss"]].to_numpy())
    )

    @F.pandas_udf("n long, target_loss double, background_loss double, others array<long>")
    def settled(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """Sums over a text's frequent bigrams, and its other bigrams."""
        known, keys, losses = shared.value
        for some in (x for part in parts for x in slices(part.tolist(), TEXTS_AT_ONCE)):
            rows = []
            for text in some:
                found = bigrams(text, known)
                at = np.searchsorted(keys, found).clip(max=max(len(keys) - 1, 0))
                common = keys[at] == found if len(keys) else np.zeros(len(found), dtype=bool)
                rows.append((common.sum(), *losses[at[common]].sum(axis=0), found[~common]))
            yield pd.DataFrame(rows, columns=["n", "target_loss", "background_loss", "others"])

    # Each text has a first row for its sums; its key is negative and joins nothing.
    key = F.xxhash64("doc_id", "text")
    scored = docs.select("doc_id", key.alias("copy"), settled("text").alias("s"))
    rows = scored.select(
        "doc_id",
        "copy",
        "s.n",
        F.struct("s.target_loss", "s.background_loss").alias("sums"),
        F.posexplode(F.concat(F.array(-1 - F.shiftrightunsigned("copy", 1)), "s.others")).alias("place", "bigram"),
    )
    first = F.col("place") == 0
    joined = rows.select(
        "doc_id", "copy", "bigram", F.when(first, F.col("n")).otherwise(1).alias("words"), F.when(first, F.col("sums")).alias("sums")
    ).join(table.drop("n"), "bigram", "left")
    total = joined.groupBy("doc_id", "copy").agg(
        F.sum("words").alias("n_words"),
        F.sum(F.coalesce("sums.target_loss", "target_loss")).alias("t"),
        F.sum(F.coalesce("sums.background_loss", "background_loss")).alias("b"),
    )
    words = F.greatest("n_words", F.lit(1))
    return total.select(
        "doc_id",
        "n_words",
        (F.col("t") / words).alias("target_loss"),
        (F.col("b") / words).alias("background_loss"),
        ((F.col("t") - F.col("b")) / words).alias("difference"),
    )
