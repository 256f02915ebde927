"""Reports against plain-Python totals over the same whole-file reading."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

import brute
from ledgerlens.book import StatementBook
from ledgerlens.functions.merchants import DEFAULT_RULES
from ledgerlens.operators import reports
from ledgerlens.tables import read_tables


def merchant(payee):
    if payee is None:
        return "Unknown"
    for prefix, name in DEFAULT_RULES:
        if payee.startswith(prefix):
            return name
    return " ".join(payee.split())


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def case(spark, request):
    data_dir = request.getfixturevalue(request.param)
    files, lines = brute.load(data_dir)
    exp = brute.audit(files, lines)
    book = StatementBook(read_tables(spark, data_dir)).persist()
    return book, exp


def _view(exp):
    winners = {}
    for (folder, name), e in exp.items():
        if e["status"] != "loaded":
            continue
        k = (folder, e["statement"])
        order = (name.endswith(".CSV"), name)
        if k not in winners or order > winners[k][0]:
            winners[k] = (order, name)
    return {k: exp[(k[0], v[1])]["rows"] for k, v in winners.items()}


def test_statement_totals(case):
    book, exp = case
    want = {k: sum((a for (_, _, _, a) in rows if a is not None and a < 0), Decimal("0.00"))
            for k, rows in _view(exp).items()}
    got = {(r.folder, r.statement): r.amount for r in reports.statement_totals(book).collect()}
    assert got == want


def test_merchant_totals_and_order(case):
    book, exp = case
    sums = defaultdict(lambda: Decimal("0.00"))
    for (folder, _), rows in _view(exp).items():
        for (_, _, p, a) in rows:
            if a is not None and a < 0:
                sums[(folder, merchant(p))] += a
    got = {(r.folder, r.merchant): (r.rank, r.amount) for r in reports.merchant_totals(book).collect()}
    assert {k: v[1] for k, v in got.items()} == dict(sums)
    by_folder = defaultdict(list)
    for (f, m), a in sums.items():
        by_folder[f].append((a, m))
    for f, items in by_folder.items():
        for rank, (a, m) in enumerate(sorted(items), start=1):
            assert got[(f, m)][0] == rank


def test_pivot_from_ledger(case):
    book, exp = case
    keys = set()
    for (folder, _), e in exp.items():
        if e["status"] == "loaded":
            keys.update((folder, d, p, a) for (_, d, p, a) in e["rows"])
    cells = defaultdict(lambda: Decimal("0.00"))
    for (folder, d, p, a) in keys:
        if d is not None and a is not None and a < 0:
            cells[(folder, merchant(p), d.month)] += -a
    totals = defaultdict(lambda: Decimal("0.00"))
    for (f, m, _), v in cells.items():
        totals[(f, m)] += v
    rows = reports.pivot_report(book).collect()
    got = {(r.folder, r.merchant): r.Total for r in rows if not r.is_total}
    assert got == dict(totals)
    for r in rows:
        months = [r[m] for m in reports.MONTH_COLUMNS]
        assert sum(months) == r.Total
    assert reports.ledger_counts(book).groupBy().sum("n_transactions").first()[0] == len(keys)


def test_reports_close_with_total_rows(case):
    book, _ = case
    rep = reports.statement_report(book).collect()
    groups = defaultdict(list)
    for r in rep:
        groups[(r.folder, r.statement)].append(r)
    for rs in groups.values():
        rs.sort(key=lambda r: r.line_no)
        assert rs[-1].is_total and rs[-1].merchant == "TOTAL EXPENSES"
        assert sum(r.amount for r in rs[:-1]) == rs[-1].amount
        assert not any(r.is_total for r in rs[:-1])
