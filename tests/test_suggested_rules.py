"""Suggested rules on held-out payees and against plain prefix matching."""

import os

import pytest

from ledgerlens.operators.rule_suggestions import payee_targets, rule_accuracy, suggested_rules


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_rules_on_labelled_payees(spark, size):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, "payee_labels.parquet"))
    targets = payee_targets(labels).cache()
    rules = suggested_rules(targets.where("not held_out")).collect()
    texts = [r.prefix for r in rules]
    assert texts and not any(a != b and b.startswith(a) for a in texts for b in texts) and len(set(texts)) == len(texts)
    train = [(r.payee, r.target) for r in targets.where("not held_out").collect()]
    for r in rules:
        decided = [t for p, t in train if p.startswith(r.prefix)]
        assert (r.n_payees, r.n_right) == (len(decided), decided.count(r.merchant)) and len(decided) >= 2
    found = rule_accuracy(spark.createDataFrame(rules), targets.where("held_out")).first()
    held = [(r.payee, r.target) for r in targets.where("held_out").collect()]
    matched = [r.merchant == t for p, t in held for r in rules if p.startswith(r.prefix)]
    assert found.coverage == pytest.approx(len(matched) / len(held)) and found.accuracy == pytest.approx(sum(matched) / len(matched))
    assert found.coverage >= 0.5 and found.accuracy >= 0.95


def test_rules_end_with_words_and_ignore_odd_payees(spark):
    rows = [("TARGET 1", "Target"), ("TARGET 22", "Target"), ("TAXI 5", "Taxi"), ("", "None"), ("7", "Seven"), ("THE UPS STORE 1", "UPS"),
            ("THE UPS STORE 2", "UPS"), ("x" * 500, "X")]
    targets = spark.createDataFrame(rows, "payee string, target string")
    assert {(r.prefix, r.merchant) for r in suggested_rules(targets).collect()} == {("TARGET", "Target"), ("THE UPS STORE", "UPS")}
    assert suggested_rules(targets.limit(0)).collect() == []
