"""Every value of the reports, rankings and calendar views against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import pytest

import brute
from ledgerlens.book import StatementBook
from ledgerlens.operators import calendar, reports
from ledgerlens.tables import read_tables
from test_reports import _view, merchant

ZERO = Decimal("0.00")
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


class Expected:
    """The statement view and the ledger of a data folder as plain rows."""

    def __init__(self, data_dir):
        loaded = brute.audit(*brute.load(data_dir))
        self.view = _view(loaded)
        self.spending = [
            (folder, statement, d, merchant(p), a)
            for (folder, statement), rows in self.view.items()
            for _, d, p, a in rows
            if a is not None and a < 0
        ]
        self.ledger = {
            (folder, d, p, a)
            for (folder, _), e in loaded.items()
            if e["status"] == "loaded"
            for _, d, p, a in e["rows"]
        }
        self.dated = [
            (f, d, merchant(p), a) for f, d, p, a in self.ledger if d is not None and a is not None and a < 0
        ]


def summed(pairs):
    out = defaultdict(lambda: ZERO)
    for key, value in pairs:
        out[key] += value
    return dict(out)


def ranked(sums):
    """{(group, name): amount} as {group: [(amount, name)]}, most spending first."""
    out = defaultdict(list)
    for (*group, name), amount in sums.items():
        out[tuple(group)].append((amount, name))
    return {group: sorted(rows) for group, rows in out.items()}


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def same(df, columns, expected):
    assert rows_of(df, *columns.split()) == sorted(expected, key=repr)


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def case(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return StatementBook(read_tables(spark, data_dir)).persist(), Expected(data_dir)


def test_merchants_of_statements_are_ranked_by_spending(case):
    book, want = case
    groups = ranked(summed(((f, s, m), a) for f, s, _, m, a in want.spending))
    same(reports.statement_merchant_totals(book), "folder statement rank merchant amount",
         [(*g, k, m, a) for g, rows in groups.items() for k, (a, m) in enumerate(rows, 1)])


def test_pivot_cells_ranks_and_total_line(case):
    book, want = case
    cells = summed(((f, m, d.month), -a) for f, d, m, a in want.dated)
    groups = ranked(summed(((f, m), a) for f, _, m, a in want.dated))
    lines = []
    for (folder,), rows in groups.items():
        of = [[cells.get((folder, m, k), ZERO) for k in range(1, 13)] for _, m in rows]
        lines += [(folder, k, m, *of[k - 1], -a, False) for k, (a, m) in enumerate(rows, 1)]
        lines.append((folder, len(rows) + 1, "TOTAL", *map(sum, zip(*of)), -sum(a for a, _ in rows), True))
    short = [(x[0], x[1], x[2], x[-2], x[-1]) for x in lines]

    def check_preview(n):
        same(reports.pivot_preview(book, n), "folder rank merchant Total is_total", [x for x in short if x[1] <= n])

    check_preview(3)  # ranks only what it needs
    check_preview(20)
    months = " ".join(reports.MONTH_COLUMNS)
    same(reports.pivot_report(book), f"folder rank merchant {months} Total is_total", lines)
    same(reports.merchant_month_pivot(book), f"folder merchant {months}",
         [(f, m, *(-x + ZERO for x in c)) for f, _, m, *c, _, total in lines if not total])
    check_preview(20)  # reads the report
    same(reports.pivot_summary(book), "folder n_merchants total_spent",
         [(f, k - 1, total) for f, k, _, total, last in short if last])


def test_ledger_order_counts_and_calendar_parts(case):
    book, want = case

    def order(row):
        _, d, p, a = row
        return d is None, d and d.toordinal(), p is not None, p or "", a is not None, a or ZERO

    by_folder = defaultdict(list)
    for row in want.ledger:
        by_folder[row[0]].append(row)
    numbered = [(f, k, *r[1:]) for f, rows in by_folder.items() for k, r in enumerate(sorted(rows, key=order), 1)]
    same(book.ledger, "folder seq txn_date payee amount", numbered)
    same(reports.calendar_parts(book), "folder seq txn_date month_no year",
         [(f, k, d, d and d.month, d and d.year) for f, k, d, _, _ in numbered])
    same(reports.ledger_counts(book), "folder n_transactions n_expenses",
         [(f, len(rows), sum(a is not None and a < 0 for *_, a in rows)) for f, rows in by_folder.items()])


def test_days_weekdays_and_first_and_last_charges(case):
    book, want = case
    for view, key, columns in (
        (calendar.daily_spend, lambda f, d: (f, d), "folder txn_date"),
        (calendar.weekday_spend, lambda f, d: (f, d.isoweekday()), "folder weekday"),
    ):
        spent = summed((key(f, d), -a) for f, d, _, a in want.dated)
        number = summed((key(f, d), 1) for f, d, _, a in want.dated)
        same(view(book), f"{columns} spent n_rows", [(*k, v, int(number[k])) for k, v in spent.items()])
    charges = defaultdict(list)
    for f, d, p, a in want.ledger:
        if a is not None and a < 0:
            charges[f, merchant(p)].append((d, -a))
    expected = []
    for key, rows in charges.items():
        days = [d for d, _ in rows if d is not None]
        expected.append((*key, min(days, default=None), max(days, default=None), len(rows), sum(a for _, a in rows)))
    same(calendar.merchant_first_last(book), "folder merchant first_date last_date n_rows spent", expected)
