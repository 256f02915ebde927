"""Small document tables that the tests build, odd rows included."""

import random

import pytest

WORDS = "river stone cloud garden window letter music bridge winter candle harbour meadow".split()


def prose(seed: int, words: int) -> str:
    """Made-up text without meaning."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, repeated, very long and ordinary texts, with columns whose
    names the operators would like to use themselves."""
    rows = [
        (1, None, "a"), (2, "", "a"), (3, " \n\t", None), (None, "text without an id", "b"), (None, None, None),
        (4, prose(4, 80), "a"), (4, prose(4, 80), "a"), (5, prose(4, 80), "b"), (6, prose(6, 30_000), "b"),
        (7, "x" * 50_000, "a"), (8, "é漢字🙂 ▁ \x01", "c"), (9, prose(9, 60), "c"),
    ]
    schema = "doc_id long, text string, source string, toxicity string, passages string, quality_rules int, duplicates int"
    return spark.createDataFrame([(*r, "mine", "mine", 1, 1) for r in rows], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
