"""Charges that two exports list with differently written payees.

Exact de-duplication keeps both, so they count twice. Which payees mean one merchant is
learned from pairs that people judged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import collapse_whitespace
from ledgerlens.operators.payees import STATES, similarity_key
from ledgerlens.session import store

GRAM = 3
TREE_DEPTH = 6
FEATURES = ["shared_words", "fewer_left", "more_left", "in_states", "shared_grams"]


def _written_alike(a: str, b: str) -> Column:
    """Do two payees differ in case or white space only?"""
    return F.upper(collapse_whitespace(F.col(a))) == F.upper(collapse_whitespace(F.col(b)))


def _shared_start(a: Column, b: Column) -> Column:
    """Number of words that two lists have in common from their start."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(equal, False), F.lit(0)) - 1, F.least(F.size(a), F.size(b)))


def _grams(text: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(GRAM))))


def pair_features(pairs: DataFrame, a: str = "payee_a", b: str = "payee_b") -> DataFrame:
    """Add :data:`FEATURES`, which don't change when the two payees are swapped.

    Names start a payee and cities end it: the words that both share from the start, how
    many each has left, how many end in a state's code, and the share of common grams.
    """
    keyed = pairs.withColumn("key_a", similarity_key(F.col(a))).withColumn("key_b", similarity_key(F.col(b)))
    words_a, words_b = F.split("key_a", " "), F.split("key_b", " ")
    shared = _shared_start(words_a, words_b)
    left = [F.size(w) - F.col("shared_words") for w in (words_a, words_b)]
    in_state = [F.element_at(w, -1).isin(STATES).cast("int") for w in (words_a, words_b)]
    grams_a, grams_b = _grams(F.col("key_a")), _grams(F.col("key_b"))
    return (
        keyed.withColumn("shared_words", shared)
        .withColumn("fewer_left", F.least(*left))
        .withColumn("more_left", F.greatest(*left))
        .withColumn("in_states", in_state[0] + in_state[1])
        .withColumn("shared_grams", F.size(F.array_intersect(grams_a, grams_b)) / F.size(F.array_union(grams_a, grams_b)))
        .drop("key_a", "key_b")
    )


def held_out_pairs(judged: DataFrame) -> DataFrame:
    """Judged pairs with ``held_out``: every fifth id, and all reviews of the same two payees."""
    two = [F.least("payee_a", "payee_b").alias("one"), F.greatest("payee_a", "payee_b").alias("other")]
    keyed = judged.select("*", *two)
    out = keyed.where("pair_id % 5 = 0").select("one", "other").distinct().withColumn("held_out", F.lit(True))
    return keyed.join(out, ["one", "other"], "left").drop("one", "other").fillna(False, ["held_out"])


@dataclass
class MerchantJudge:
    """A decision tree over :func:`pair_features`, with its precision and recall on held-out pairs."""

    tree: DecisionTreeClassificationModel | None
    precision: float
    recall: float
    agreement: float

    def judge(self, pairs: DataFrame) -> DataFrame:
        """Add ``same_merchant`` to pairs of ``payee_a`` and ``payee_b``; never null."""
        alike = _written_alike("payee_a", "payee_b")
        if self.tree is None:
            return pairs.withColumn("same_merchant", alike)
        measured = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pair_features(pairs))
        found = self.tree.transform(measured).withColumn("same_merchant", alike | (F.col("prediction") == 1))
        return found.select(*pairs.columns, "same_merchant")


def learn_same_merchant(judged: DataFrame) -> MerchantJudge:
    """Learn from judged pairs which payees mean one merchant.

    Without pairs to learn from, only payees that are written alike do.
    """
    pairs = held_out_pairs(judged.where("same_merchant is not null"))
    pairs = pairs.select("payee_a", "payee_b", "held_out", F.col("same_merchant").alias("verdict"))
    train = pair_features(pairs.where("not held_out")).withColumn("label", F.col("verdict").cast("double"))
    found = MerchantJudge(None, 0.0, 0.0, 0.0)
    if not train.isEmpty():
        learner = DecisionTreeClassifier(maxDepth=TREE_DEPTH, minInstancesPerNode=5, seed=1)
        found.tree = learner.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train))
    tested = found.judge(pairs.where("held_out")).groupBy("verdict", "same_merchant").count().collect()
    n = {(r.verdict, r.same_merchant): r["count"] for r in tested}
    both, alone, missed = n.get((True, True), 0), n.get((False, True), 0), n.get((True, False), 0)
    found.precision, found.recall = both / max(both + alone, 1), both / max(both + missed, 1)
    found.agreement = (both + n.get((False, False), 0)) / max(sum(n.values()), 1)
    return found


def near_duplicate_transactions(ledger: DataFrame, judge: MerchantJudge) -> DataFrame:
    """Pairs of ledger rows of one folder, day and amount whose payees differ and that no file holds both.

    ``ledger`` holds ledger rows with their ``files``. Rows in a single file's company are
    left out before the join: a pair needs two rows and two files.
    """
    key = ["folder", "txn_date", "amount"]
    rows = ledger.where("txn_date is not null and amount is not null and payee is not null")
    same = Window.partitionBy(*key)
    shared = store(
        rows.select(*key, "seq", "payee", "files", (F.min("files").over(same) != F.max("files").over(same)).alias("several"))
        .where("several").drop("several")
    )
    a, b = (shared.select(*key, *(F.col(c).alias(f"{c}_{side}") for c in ("seq", "payee", "files"))) for side in "ab")
    pairs = a.join(b, key).where(
        "seq_a < seq_b and payee_a != payee_b and not arrays_overlap(files_a, files_b)"
    )
    return judge.judge(pairs.select("folder", "seq_a", "seq_b", "txn_date", "amount", "payee_a", "payee_b"))
