"""Prefix rules for merchants, suggested from hand-labelled payees.

All prefixes of the labelled payees form a trie with counts. A prefix decides for a
merchant if almost all payees below it have that merchant, and the shortest such prefixes
cover the payees without overlap, so no rule depends on another's priority. Rules end with
a whole word. A rule's text is then extended as long as it keeps all payees that it gets
right, so it asks for as much as the labels support, but not for store numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.numbering import number_rows
from ledgerlens.session import materialize

LONGEST_PREFIX = 40
LEAST_PAYEES = 2
OTHERS = 0.02


def payee_targets(labels: DataFrame) -> DataFrame:
    """Most frequent merchant of each labelled payee, ties to the smaller name.

    Payees whose smallest label id is divisible by 5 are ``held_out``.
    """
    ids = labels.where("payee is not null").groupBy("payee").agg((F.min("label_id") % 5 == 0).alias("held_out"))
    named = labels.where("merchant is not null").groupBy("payee", "merchant").agg(F.count(F.lit(1)).alias("n"))
    top = named.groupBy("payee").agg(F.min(F.struct((-F.col("n")).alias("rank"), "merchant")).alias("top"))
    return ids.join(top, "payee").select("payee", F.col("top.merchant").alias("target"), "held_out")


def _prefixes(targets: DataFrame) -> DataFrame:
    """Every payee with each of its prefixes."""
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.length("payee"), F.lit(LONGEST_PREFIX))))
    return targets.where("payee != ''").select("payee", "target", sizes.alias("size")).withColumn(
        "prefix", F.substring("payee", F.lit(1), F.col("size"))
    )


def suggested_rules(targets: DataFrame, least_payees: int = LEAST_PAYEES) -> DataFrame:
    """Rules from the payees of ``targets``, those that decide most payees first.

    ``n_payees`` counts the payees that a rule decides, ``n_right`` those it gets right.
    """
    prefixes = _prefixes(targets)
    ends_word = F.col("prefix").rlike(r"\p{L}\z") & ~F.substring("payee", F.col("size") + 1, F.lit(1)).rlike(r"\p{L}")
    by_target = prefixes.groupBy("prefix", "size", "target").agg(
        F.count(F.lit(1)).alias("n"), F.min("payee").alias("one"), F.every(ends_word).alias("word")
    )
    trie = by_target.groupBy("prefix", "size").agg(
        F.sum("n").alias("n_payees"),
        F.min(F.struct((-F.col("n")).alias("rank"), "target", "one")).alias("top"),
        F.every("word").alias("word"),
    )
    right = -F.col("top.rank")
    trie = materialize(
        trie.where(F.col("word") & (F.col("n_payees") >= least_payees)).select(
            "prefix", "size", "n_payees", right.alias("n_right"), F.col("top.target").alias("merchant"), "top.one"
        )
    )
    sure = F.col("n_payees") - F.col("n_right") <= OTHERS * F.col("n_payees")
    decided = prefixes.join(trie.where(sure).select("prefix"), "prefix")
    shortest = decided.groupBy("payee").agg(F.min_by("prefix", "size").alias("prefix")).select("prefix").distinct()
    # Prefixes that start one payee and get as many right hold the same right payees.
    same = ["one", "merchant", "n_right"]
    longest = trie.groupBy(*same).agg(F.max_by(F.struct("prefix", "n_payees"), "size").alias("rule"))
    rules = trie.join(shortest, "prefix").select(*same).join(longest, same).select("rule.prefix", "merchant", "rule.n_payees", "n_right")
    ranked = number_rows(rules, [], [F.desc("n_payees"), F.asc("prefix")], "rule_id")
    return ranked.select("rule_id", "prefix", "merchant", F.col("rule_id").cast("int").alias("priority"), "n_payees", "n_right")


def rule_accuracy(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """One row: the share of payees that the rules match (``coverage``), and how many of these get their target."""
    matched = _prefixes(targets).join(rules.select("prefix", "merchant"), "prefix").select("payee", (F.col("merchant") == F.col("target")).alias("right"))
    found = targets.select("payee").join(matched, "payee", "left")
    return found.agg(
        F.avg(F.col("right").isNotNull().cast("double")).alias("coverage"), F.avg(F.col("right").cast("double")).alias("accuracy")
    )
