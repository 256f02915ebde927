"""Allow or block URLs by rules and, where none fits, by a small learned model.

Rules name a host and the beginning of a path. The model is a logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled URLs; its weights are one array of fixed size. Ordinary
addresses outnumber the others in it, so a host of unknown words is allowed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name

ALLOW, BLOCK = "allow", "block"

# Rules as (host and path prefix, verdict).
RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)

# Words of host names: typical of spam sites, then of ordinary ones.
BLOCKED_WORDS = (
    "casino poker jackpot roulette slots bets betting lottery gambling bonus pills viagra cialis meds pharmacy "
    "steroids payday loans replica xxx porn adult sexcams escorts singles hookup torrent crack keygen warez "
    "spam backlinks linkfarm followers clickbait adserver ads popups tracker cheap freewin prizes getrich"
).split()
ALLOWED_WORDS = (
    "news garden library encyclopedia university weather kitchen museum cycling travel city science software school "
    "books mathematics football theatre newspaper hospital radio parliament photography history music recipes art "
    "physics chemistry biology forest river mountain village church railway airport harbour bakery farm market "
    "teacher student family children health nature animals birds painting cinema literature poetry language "
    "grammar dictionary engineering architecture computer programming database network hardware furniture fashion "
    "cooking knitting running swimming tennis hiking sailing fishing astronomy geology economics politics law "
    "insurance bank office company charity festival restaurant hotel"
).split()
# Every word stands in each of these, so that only the words tell the two kinds apart.
FRAMES = ("{}.example/", "www.{}.example/en/12", "blog.the-{}.example/de/page", "m.{}-online.example/fr/3.html")
# With a quarter of the words left out of training in turn, under 1% of the addresses
# made of ordinary ones score higher.
BLOCK_ABOVE = 0.65
SLOTS = 1 << 16
NGRAMS = (3, 4, 5)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits.

    A rule fits its host and all subdomains, if the path starts with its path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def slots_of(address: str) -> np.ndarray:
    """Slots of the distinct character n-grams of a host and path."""
    data = b"^" + address.lower().encode("utf-8", "replace") + b"$"
    grams = {data[i : i + n] for n in NGRAMS for i in range(len(data) - n + 1)}
    return np.array([zlib.crc32(g) % SLOTS for g in sorted(grams)], dtype=np.int64)


def examples(words: list[str]) -> list[str]:
    """Addresses without a scheme, one of each frame for every word."""
    return [frame.format(word) for word in words for frame in FRAMES]


def train(blocked=examples(BLOCKED_WORDS), allowed=examples(ALLOWED_WORDS), steps: int = 1500, decay: float = 1e-3) -> np.ndarray:
    """Weights of the logistic regression, the last one being the intercept."""
    rows = [(slots_of(u), y) for y, urls in ((1.0, blocked), (0.0, allowed)) for u in urls]
    weights = np.zeros(SLOTS + 1)
    for _ in range(steps):
        change = -decay * weights
        for slots, y in rows:
            scale = 1 / np.sqrt(len(slots) + 1)
            error = y - 1 / (1 + np.exp(-(weights[slots].sum() * scale + weights[-1])))
            np.add.at(change, slots, error * scale / len(rows) * 4)
            change[-1] += error / len(rows)
        weights += change
    return weights


def filter_urls(pages: DataFrame, url: str = "url", rules=RULES, weights: np.ndarray | None = None) -> tuple[DataFrame, str]:
    """``pages`` with a struct column of host, path, rule, blocked_score and verdict, and its name.

    A null URL, or one without ``://``, has an empty host and path; the model
    then decides by its intercept alone.
    """
    model = pages.sparkSession.sparkContext.broadcast(train() if weights is None else weights)

    @F.pandas_udf("double")
    def blocked_score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = model.value

        def one(address: str) -> float:
            slots = slots_of(address) if address else np.array([], dtype=np.int64)
            return float(1 / (1 + np.exp(-(w[slots].sum() / np.sqrt(len(slots) + 1) + w[-1]))))

        for part in parts:
            yield part.map(one).astype("float64")

    name = free_name(pages, "url_filter")
    parts = F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    host, path = F.col(name)["host"], F.col(name)["path"]
    rule, says = matching_rule(host, path, rules)
    score = free_name(pages, "url_score")
    scored = pages.withColumn(name, parts).withColumn(score, blocked_score(F.concat(host, path)))
    learned = F.when(F.col(score) > BLOCK_ABOVE, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return scored.withColumn(
        name,
        F.struct(
            host.alias("host"), path.alias("path"), rule.alias("rule"),
            F.col(score).alias("blocked_score"), F.coalesce(says, learned).alias("verdict"),
        ),
    ).select(*pages.columns, name), name
