"""Quality scores from a regularised quadratic discriminant.

A document becomes a short vector of transformed statistics (lengths, shares
of symbols, capitals and repeats). Each class gets a Gaussian whose covariance
is shrunk towards the pooled diagonal; the Cholesky factors are inverted once,
and a score is the logistic function of the difference of the two log
densities plus the log ratio of the class sizes.

The class moments are plain sums over all labelled rows, so fitting is one
distributed aggregate and only some hundred numbers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_words", "word_length", "capitals", "digits", "symbols", "exclamations", "bars",
    "stops", "distinct_words", "distinct_lines", "line_words",
)
SHRINKAGE = 0.1

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&<>{}[]\\^~_=+@"


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text; null counts as empty.

    Shares are mapped to log odds with half a count added, which keeps them
    near normal and finite for texts of any length, empty ones included.
    """
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, w, k = len(data), len(words), len(lines)

    def odds(part: int, whole: int) -> float:
        return math.log((part + 0.5) / (max(whole - part, 0) + 0.5))

    def count(chars: bytes) -> int:
        return n - len(data.translate(None, chars))

    return [
        math.log1p(w),
        math.log1p(n / (w + 1)),
        odds(count(_CAPITALS), n),
        odds(count(_DIGITS), n),
        odds(count(_SYMBOLS), n),
        odds(data.count(b"!"), n),
        odds(data.count(b"|"), n),
        odds(count(b".,;:?"), n),
        odds(w - len(set(words)), w),
        odds(k - len(set(lines)), k),
        math.log1p(w / (k + 1)),
    ]


def document_statistics(text: str) -> Column:
    """Column of :func:`statistics` of a text column."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return measured(text)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means, inverted Cholesky factors and constants of the log densities."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = []
        for mean, inverse, constant in zip(self.means, self.inverse_factors, self.constants):
            z = (x - mean) @ inverse.T
            logs.append(constant - 0.5 * (z * z).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit on rows of ``label`` (0 or 1) and ``statistics``; other labels are left out.

    A class without rows gets the pooled moments, so that scores then follow
    the class sizes alone.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = (
        labelled.where(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)),
            F.array(*[F.sum(v) for v in x]),
            F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]),
        )
        .collect()
    )
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for label, n, s, p in rows:
        counts[label], sums[label] = n, s
        for (i, j), v in zip(pairs, p):
            products[label, i, j] = products[label, j, i] = v

    def moments(n, s, p):
        mean = s / max(n, 1)
        return mean, p / max(n, 1) - np.outer(mean, mean)

    pooled_mean, pooled = moments(counts.sum(), sums.sum(0), products.sum(0))
    target = np.diag(np.maximum(np.diag(pooled), 1e-3))
    means, factors, constants = [], [], []
    for c in (0, 1):
        mean, cov = moments(counts[c], sums[c], products[c]) if counts[c] else (pooled_mean, pooled)
        factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * target)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        constants.append(math.log((counts[c] + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(np.array(means), np.array(factors), np.array(constants))


def score(model: QuadraticDiscriminant, statistics_column: str) -> Column:
    """Score column between 0 and 1 for a column of statistics; higher is better."""

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            x = np.stack(part.to_numpy()) if len(part) else np.zeros((0, len(STATISTICS)))
            yield pd.Series(model.scores(x))

    return scored(statistics_column)
