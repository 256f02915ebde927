"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon of words and word beginnings that mark toxic texts is learned from
the labels, in whatever languages they come. A document's features are the
density of lexicon words, how many stand near a second-person pronoun, and its
rates of capitals, exclamation marks and obfuscated words (``id10t``). The
trees are fitted on most of the training rows, and an isotonic curve on the
rest turns their output into a probability.

Training reads at most ``train_rows`` labelled documents, chosen by a hash of
their ids; everything else covers all rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name, saved, words_of

TRAIN_ROWS = 20_000
LEXICON_TERMS = 5_000
BEGINNINGS = (4, 5, 6)
NEAR_WORDS = 5
THRESHOLD = 0.5
FITTED_PERCENT = 70

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    w.encode()
    for w in "you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous votre "
    "usted tú ti tus contigo vos".split()
)
# Digits and signs that stand for letters in obfuscated words.
_UNMASK = bytes.maketrans(b"013457@$", b"oieastas")
_MASKED = re.compile(rb"[a-z]+[0-9@$*]+[a-z]+|[a-z](?:[.\-_*][a-z]){3,}")


def terms(word: bytes) -> list[bytes]:
    """The word and its longer beginnings, marked with a final ``*``."""
    return [word] + [word[:n] + b"*" for n in BEGINNINGS if len(word) > n]


def learn_lexicon(training: DataFrame, size: int = LEXICON_TERMS) -> frozenset[bytes]:
    """Terms that mark texts with ``label`` 1, at most ``size`` of them.

    Copies of a text count once. A term must occur in four toxic texts, and its
    log odds must lie 2.5 standard errors and a factor of eight above those of
    other texts.
    """

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for part in parts:
            for text, label in zip(part["text"], part["label"]):
                seen[label].update({t for w in set(words_of(text)) for t in terms(w)})
        rows = [(t, seen[0][t], n) for t, n in seen[1].items()]
        rows += [(t, n, 0) for t, n in seen[0].items() if t not in seen[1]]
        yield pd.DataFrame(rows, columns=["term", "clean", "toxic"])

    distinct = training.select("text", "label").where("text is not null").dropDuplicates()
    totals = {r["label"]: r["count"] for r in distinct.groupBy("label").count().collect()}
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(a / (totals.get(1, 0) + 1)) - F.log(b / (totals.get(0, 0) + 1))
    found = (
        distinct.mapInPandas(count, "term binary, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 4")
        .withColumn("odds", odds)
        .where((F.col("odds") > math.log(8)) & (F.col("odds") > 2.5 * F.sqrt(1 / a + 1 / b)))
        .orderBy(F.desc("toxic"), "term")
        .limit(size)
    )
    return frozenset(bytes(r["term"]) for r in found.select("term").collect())


def features_of(text: str | None, lexicon: frozenset[bytes]) -> list[float]:
    """The features of one text; a null or empty text has none of the signs."""
    data = (text or "").encode("utf-8", "replace")
    words = words_of(text)
    n = len(words) + 1
    lower = data.lower()
    masked = _MASKED.findall(lower)
    unmasked = [re.sub(rb"[^a-z]", b"", m.translate(_UNMASK)) for m in masked]
    marked = {w for w in set(words) if any(t in lexicon for t in terms(w))}
    hidden = sum(any(t in lexicon for t in terms(w)) for w in unmasked)
    at = [i for i, w in enumerate(words) if w in marked] if marked else []
    near = 0
    if at:
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in at)
    letters = len(data) + 1
    capitals = letters - 1 - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [
        float(len(at) + hidden),
        (len(at) + hidden) / n,
        float(len(marked)),
        near / n,
        capitals / letters,
        data.count(b"!") / n,
        data.count(b"?") / n,
        len(masked) / n,
        math.log(n),
    ]


def features(lexicon: frozenset[bytes], text: str = "text") -> Column:
    @F.pandas_udf("array<double>")
    def dense(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(lambda t: features_of(t, lexicon))

    return array_to_vector(dense(text))


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, trees and calibration.

    With too few labels to fit and calibrate on both classes ``trees`` is None,
    and every document scores the labels' share of toxic ones.
    """

    lexicon: frozenset[bytes]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """``text``, ``label`` and ``part`` (0-99) of at most ``rows`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``; rows with a null or another label
    than 0 and 1 are left out. The chosen labels are few enough to broadcast.
    """
    order = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("label").cast("int"))
        .dropDuplicates(["doc_id"])
        .orderBy(order, "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "label", F.pmod(F.xxhash64("text"), F.lit(100)).alias("part")
    )


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks."""
    training = saved(training_rows(docs, labels, rows), "toxicity-training")
    fitted = F.col("part") < FITTED_PERCENT
    counts = {(r["fitted"], r["label"]): r["count"] for r in training.groupBy(fitted.alias("fitted"), "label").count().collect()}
    rate = sum(n for (_, label), n in counts.items() if label == 1) / max(1, sum(counts.values()))
    if len(counts) < 4:
        return ToxicityModel(frozenset(), None, None, rate)
    lexicon = learn_lexicon(training)
    seen = saved(
        training.select(F.col("label").cast("double"), "part", features(lexicon).alias("features")),
        "toxicity-features",
    )
    trees = GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, stepSize=0.3, seed=7
    ).fit(seen.where(fitted))
    calibration = IsotonicRegression(labelCol="label", featuresCol="probability", featureIndex=1)
    judged = trees.transform(seen.where(~fitted)).select("label", "probability")
    return ToxicityModel(lexicon, trees, calibration.fit(judged), rate)


def score(docs: DataFrame, model: ToxicityModel) -> tuple[DataFrame, str]:
    """``docs`` with a column of scores from 0 to 1, and that column's name."""
    name = free_name(docs, "toxicity")
    if model.trees is None:
        return docs.withColumn(name, F.lit(float(model.base_rate))), name
    vector, chance = free_name(docs, "toxicity_features"), free_name(docs, "toxicity_raw")
    trees = model.trees.copy().setFeaturesCol(vector).setProbabilityCol(chance)
    trees = trees.setRawPredictionCol("").setPredictionCol("")
    curve = model.calibration.copy().setFeaturesCol(chance).setPredictionCol(name)
    scored = curve.transform(trees.transform(docs.withColumn(vector, features(model.lexicon))))
    return scored.drop(vector, chance), name


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    scored, name = score(docs, fit(docs, labels))
    return scored.where(F.col(name) < threshold).select(*docs.columns)
