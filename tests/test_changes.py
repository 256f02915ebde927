"""Reports on uploads, refunds and rules against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from ledgerlens import queries
from ledgerlens.book import StatementBook
from ledgerlens.operators import refunds, reports
from ledgerlens.tables import read_table, read_tables
from test_reports import _view, merchant


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw(data_dir):
    files, lines = brute.load(data_dir)
    by_file = defaultdict(list)
    for line in lines:
        by_file[line["file_id"]].append(line)
    versions = {}
    for f in files:
        read = brute.audit([f], by_file[f["file_id"]])
        versions[f["file_id"]] = next(iter(read.values()), None)
    return files, versions


def _by_name(files):
    names = defaultdict(list)
    for f in sorted(files, key=lambda f: (f["uploaded_at"], f["file_id"])):
        if brute.readable(f["file_name"]):
            names[(f["folder"], f["file_name"])].append(f)
    return names


def test_reupload_changes(spark, data_dir, raw):
    files, versions = raw

    def rows(f):
        found = versions[f["file_id"]]
        return Counter((d, p, a) for _, d, p, a in found["rows"]) if found else Counter()

    want = set()
    for (folder, name), uploads in _by_name(files).items():
        for old, new in zip(uploads, uploads[1:]):
            a, b = rows(old), rows(new)
            want |= {
                (folder, name, new["file_id"], *key, a[key], b[key]) for key in a | b if a[key] != b[key]
            }
    got = queries.reupload_changes(spark, data_dir).drop("uploaded_at").collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_statement_total_history(spark, data_dir, raw):
    files, versions = raw
    by_folder = defaultdict(list)
    for (folder, name), uploads in _by_name(files).items():
        by_folder[folder].append((name, uploads))
    want = set()
    for folder, names in by_folder.items():
        held = {}
        for moment in sorted({f["uploaded_at"] for _, ups in names for f in ups}):
            read = {}
            for name, uploads in names:
                now = [f for f in uploads if f["uploaded_at"] <= moment]
                if now and versions[now[-1]["file_id"]]:
                    read[(folder, name)] = versions[now[-1]["file_id"]]
            totals = {
                statement: sum((a for _, _, _, a in rows if a is not None and a < 0), Decimal("0.00"))
                for (_, statement), rows in _view(read).items()
            }
            for statement in set(held) | set(totals):
                if statement in held and totals.get(statement) != held[statement][1]:
                    since, amount = held.pop(statement)
                    want.add((folder, statement, since, moment, amount))
                if statement in totals and statement not in held:
                    held[statement] = (moment, totals[statement])
        want |= {(folder, s, since, None, amount) for s, (since, amount) in held.items()}
    got = queries.statement_total_history(spark, data_dir).collect()
    plain = lambda t: t.replace(tzinfo=None) if t else None
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == {(f, s, plain(a), plain(b), m) for f, s, a, b, m in want}


def _pairs(ledger):
    groups = defaultdict(list)
    for r in ledger:
        if r.txn_date and r.payee is not None and r.amount:
            groups[(r.folder, merchant(r.payee), abs(r.amount))].append((r.txn_date, r.amount > 0, r.seq))
    found = set()
    for (folder, name, amount), rows in groups.items():
        open_purchases = []
        for date, is_refund, seq in sorted(rows):
            if not is_refund:
                open_purchases.append((seq, date))
            elif open_purchases:
                bought, bought_on = open_purchases.pop()
                found.add((folder, seq, bought, name, bought_on, date, amount))
    return found


def test_refunded_purchases(spark, data_dir):
    book = StatementBook(read_tables(spark, data_dir))
    got = refunds.refunded_purchases(book).collect()
    want = _pairs(book.ledger.collect())
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_refunds_pair_like_brackets(spark):
    class Ledger:
        # Made-up charges of one merchant: a refund without a purchase, then
        # nested and repeated pairs.
        ledger = spark.createDataFrame(
            [
                ("f", k, day, "SHOP", Decimal(amount))
                for k, (day, amount) in enumerate(
                    [(1, 5), (2, -5), (2, -5), (2, 5), (3, 5), (4, 5), (5, -5), (6, -5), (6, 5)]
                )
            ],
            "folder string, seq long, day int, payee string, amount decimal(18,2)",
        ).selectExpr("folder", "seq", "make_date(2025, 1, day) txn_date", "payee", "amount")

    got = {(r.refund_seq, r.purchase_seq) for r in refunds.refunded_purchases(Ledger).collect()}
    assert got == {(3, 2), (4, 1), (8, 7)}


def test_history_ends_with_current_totals(spark, data_dir):
    last = queries.statement_total_history(spark, data_dir).where("valid_to is null")
    totals = reports.statement_totals(StatementBook(read_tables(spark, data_dir)))
    assert sorted(map(tuple, last.select("folder", "statement", "amount").collect())) == sorted(
        map(tuple, totals.collect())
    )
