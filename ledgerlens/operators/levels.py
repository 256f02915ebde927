"""Months in which a folder's spending moved to a lasting higher or lower level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.operators.estimates import monthly_history

# Costs that differ by less than this part of the whole count as equal.
EQUAL = 1e-9


def best_periods(values: list[float]) -> list[int]:
    """First places of the consecutive periods that cost least.

    A period costs the squared differences from its mean, and every cut a penalty of
    2 ln(n) times half the mean squared difference of neighbours. Ties go to fewer cuts,
    then to the earlier first cut, and so on. Solved from the end: the best cuts of a
    series start with the first period that costs least with the best cuts of the rest.
    """
    n = len(values)
    # Values near their mean keep the sums of squares exact enough.
    y = np.array(values) - np.mean(values)
    penalty = math.log(n) * np.mean(np.diff(y) ** 2) if n > 1 else 0.0
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (y, y * y))
    equal = EQUAL * squares[-1]
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + cost[ends] + np.where(ends < n, penalty, 0.0)
        more = cuts[ends] + (ends < n)
        tied = np.flatnonzero(total <= total.min() + equal)
        best = tied[more[tied].argmin()]
        cost[i], cuts[i], following[i] = total[best], more[best], ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _period(values: Column) -> Column:
    """Number of the period of each value of a series."""

    @F.pandas_udf("array<int>")
    def numbered(series: pd.Series) -> pd.Series:
        return pd.Series([np.searchsorted(best_periods(list(s)), np.arange(len(s)), "right") for s in series], dtype=object)

    return numbered(values)


def spending_level_changes(book: StatementBook) -> DataFrame:
    """Periods of steady monthly spending of each folder, and the change from the one before.

    A folder's series has one value a month, so it is small however many rows it sums up.
    Months without a statement are skipped.
    """
    series = monthly_history(book).groupBy("folder").agg(F.sort_array(F.collect_list(F.struct("mi", "spent"))).alias("months"))
    numbered = series.select("folder", "months", _period(F.col("months.spent")).alias("periods"))
    months = numbered.select("folder", F.explode(F.arrays_zip("months", "periods")).alias("m"))
    periods = months.groupBy("folder", F.col("m.periods").alias("period")).agg(
        F.min("m.months.mi").alias("first"),
        F.max("m.months.mi").alias("last"),
        F.count(F.lit(1)).alias("n_months"),
        F.avg("m.months.spent").alias("average_spent"),
    )
    before = periods.select("folder", (F.col("period") + 1).alias("period"), F.col("average_spent").alias("before"))

    def year_and_month(name: str) -> list[Column]:
        return [F.floor(F.col(name) / 12).cast("int").alias(f"{name}_year"), (F.col(name) % 12 + 1).cast("int").alias(f"{name}_month")]

    return periods.join(before, ["folder", "period"], "left").select(
        "folder", *year_and_month("first"), *year_and_month("last"), "n_months", "average_spent",
        (F.col("average_spent") - F.col("before")).alias("change"),
    )
