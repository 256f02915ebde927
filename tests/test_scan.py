"""The distributed statement scan, audit and transactions against a
whole-file reader written with the standard csv module."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from ledgerlens.book import StatementBook
from ledgerlens.tables import read_tables


def _audit_rows(book):
    return {
        (r.folder, r.file_name): (r.file_id, r.statement, r.format, r.status, r.n_rows)
        for r in book.audit.collect()
    }


def _expected_audit(data_dir):
    files, lines = brute.load(data_dir)
    exp = brute.audit(files, lines)
    return exp, {
        k: (v["file_id"], v["statement"], v["format"], v["status"], v["n_rows"])
        for k, v in exp.items()
    }


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("chunk_lines", [1 << 16, 7])
def test_audit_matches_whole_file_reader(spark, request, which, chunk_lines):
    data_dir = request.getfixturevalue(which)
    book = StatementBook(read_tables(spark, data_dir), chunk_lines=chunk_lines)
    _, expected = _expected_audit(data_dir)
    assert _audit_rows(book) == expected


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_records_match_whole_file_reader(spark, request, which):
    data_dir = request.getfixturevalue(which)
    book = StatementBook(read_tables(spark, data_dir), chunk_lines=5)
    exp, _ = _expected_audit(data_dir)
    want = sorted(
        (folder, name, i, tuple(rec))
        for (folder, name), e in exp.items()
        for i, rec in enumerate(e["data"], start=1)
    )
    got = sorted(
        (r.folder, r.file_name, r.record_no, tuple(r.fields))
        for r in book.statement_scan.collect()
    )
    assert got == want


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_union_matches_whole_file_reader(spark, request, which):
    data_dir = request.getfixturevalue(which)
    book = StatementBook(read_tables(spark, data_dir), chunk_lines=11)
    exp, _ = _expected_audit(data_dir)
    want = sorted(
        (folder, name, i, d, p, a)
        for (folder, name), e in exp.items()
        if e["status"] == "loaded"
        for (i, d, p, a) in e["rows"]
    )
    got = sorted(
        (r.folder, r.file_name, r.record_no, r.txn_date, r.payee, r.amount)
        for r in book.union_statements.collect()
    )

    def key(row):
        return tuple((x is None, x) for x in row)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_statement_view_keeps_last_loaded_file_per_label(spark, odd_dir):
    book = StatementBook(read_tables(spark, odd_dir))
    exp, _ = _expected_audit(odd_dir)
    winners = {}
    for (folder, name), e in exp.items():
        if e["status"] != "loaded":
            continue
        order = (name.endswith(".CSV"), name)
        k = (folder, e["statement"])
        if k not in winners or order > winners[k][0]:
            winners[k] = (order, name)
    want = sorted((f, s, w[1]) for (f, s), w in winners.items())
    got = sorted(
        (r.folder, r.statement, r.file_name)
        for r in book.statement_view.select("folder", "statement", "file_name").distinct().collect()
    )
    # Header-only winners hold no rows; compare the labels that have rows.
    with_rows = {(f, s, n) for (f, s, n) in want if exp[(f, n)]["n_rows"]}
    assert set(got) == with_rows


def test_scan_plan_has_no_python_udf(spark, tiny_dir):
    book = StatementBook(read_tables(spark, tiny_dir))
    plan = book.union_statements._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
