"""Spending levels against every segmentation, and merchant forecasts that add up."""

import math
import random
from itertools import combinations

import pytest

from ledgerlens.book import StatementBook
from ledgerlens.operators.levels import best_periods, spending_level_changes
from ledgerlens.operators.merchant_forecast import forecast_errors, merchant_spend_forecast
from ledgerlens.tables import read_tables


def best_of_all(values):
    n = len(values)
    penalty = math.log(n) * sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) if n > 1 else 0
    found = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + k * penalty
            found.append((round(cost, 6), k, edges[:-1]))
    return min(found)[2]


def test_periods_are_the_best_of_all():
    rng = random.Random(6)
    for _ in range(300):
        level, values = 100, []
        for _ in range(rng.randint(1, 9)):
            level = rng.choice([level] * 4 + [500, 20])
            values.append(float(level + rng.randint(0, 6)))
        assert best_periods(values) == best_of_all(values) == best_periods([v * 1000 for v in values])
    assert best_periods([7.0] * 30) == [0] and best_periods([1.0] * 12 + [90.0] * 12) == [0, 12]


@pytest.fixture(scope="module")
def book(spark, odd_dir):
    return StatementBook(read_tables(spark, odd_dir))
