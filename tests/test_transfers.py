"""Transfers between own accounts against trying every assignment."""

import random
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.operators.transfers import best_pairs, own_account_transfers
from ledgerlens.tables import StatementTables


def best_by_trial(rows, max_days):
    """(most pairs, then least days) over all assignments; rows are (day, accounts, paid)."""
    paid = [r for r in rows if r[2]]
    received = [r for r in rows if not r[2]]

    def go(i, free):
        if i == len(paid):
            return 0, 0
        found = go(i + 1, free)
        for j in free:
            days = abs(paid[i][0] - received[j][0])
            if days <= max_days and not set(paid[i][1]) & set(received[j][1]):
                n, cost = go(i + 1, free - {j})
                found = max(found, (n + 1, cost - days))
        return found

    return go(0, frozenset(range(len(received))))


def test_pairing_is_the_best_of_all_assignments():
    rng = random.Random(3)
    for _ in range(300):
        nodes = [
            {"day": rng.randint(0, 12), "accounts": rng.choice(["a", "b", "c", "ab"]), "paid": rng.random() < 0.5, "n": rng.randint(1, 2)}
            for _ in range(rng.randint(1, 6))
        ]
        rows = [(n["day"], n["accounts"], n["paid"]) for n in nodes for _ in range(n["n"])]
        found = best_pairs(nodes, 5)
        for k, node in enumerate(nodes):
            assert sum(n for i, j, n in found if k in (i, j)) <= node["n"]
        days = sum(n * abs(nodes[i]["day"] - nodes[j]["day"]) for i, j, n in found)
        assert (sum(n for _, _, n in found), -days) == best_by_trial(rows, 5)


def test_transfers_between_files_of_a_folder(spark):
    """Made-up statements of two accounts, one row of which is in both."""
    rng = random.Random(5)
    start = date(2025, 1, 1)
    texts = {}
    for account in ("11", "22", ""):
        rows = [(start + timedelta(rng.randint(0, 40)), f"p{rng.randint(0, 9)}", rng.choice([-5, 5, -7, 7])) for _ in range(40)]
        rows += [(start, "in both files", -5), (None, "undated", 5), (start, "nothing", 0)]
        texts[f"January2025_{account}.csv" if account else "Cash.csv"] = rows
    lines, files = [], []
    for i, (name, rows) in enumerate(texts.items()):
        files.append((i, "f", name))
        text = ["Posted Date,Payee,Amount", *(f"{d.strftime('%m/%d/%Y') if d else ''},{p},{a}" for d, p, a in rows)]
        lines += [(i, n, line) for n, line in enumerate(text)]
    files = spark.createDataFrame(files, "file_id long, folder string, file_name string")
    book = StatementBook(StatementTables(
        files.withColumn("uploaded_at", F.lit("2025-01-01").cast("timestamp")),
        spark.createDataFrame(lines, "file_id long, line_no long, line string"),
    ))
    accounts = {}
    for name, rows in texts.items():
        for row in rows:
            accounts.setdefault(row, set()).add(name.partition("_")[2].removesuffix(".csv"))
    ledger = {r.seq: (r.txn_date, r.payee, int(r.amount)) for r in book.ledger.collect()}
    found = own_account_transfers(book.ledger_files).collect()
    used = [s for r in found for s in (r.out_seq, r.in_seq)]
    assert len(found) > 10 and len(used) == len(set(used))
    cost = {5: [0, 0], 7: [0, 0]}
    for r in found:
        out, into = ledger[r.out_seq], ledger[r.in_seq]
        assert (r.out_date, r.in_date, r.amount) == (out[0], into[0], Decimal(into[2])) and out[2] == -into[2] < 0
        assert abs((out[0] - into[0]).days) <= 5 and not accounts[out] & accounts[into]
        cost[into[2]][0] += 1
        cost[into[2]][1] -= abs((out[0] - into[0]).days)
    for amount, total in cost.items():
        rows = [(r, accounts[r]) for r in ledger.values() if r[0] and abs(r[2]) == amount]
        nodes = [{"day": r[0].toordinal(), "accounts": a, "paid": r[2] < 0, "n": 1} for r, a in rows]
        best = best_pairs(nodes, 5)
        assert total == [len(best), -sum(abs(nodes[i]["day"] - nodes[j]["day"]) for i, j, _ in best)]


def test_amounts_paid_in_one_direction_do_not_pair(spark):
    rows = [
        (1, date(2024, 5, 2), "-20.00", ["May_1.csv"]),
        (2, date(2024, 5, 3), "20.00", ["May_2.csv"]),
        (3, date(2024, 5, 3), "-7.00", ["May_1.csv"]),
        (4, date(2024, 5, 4), "-7.00", ["May_2.csv"]),
        (5, date(2024, 5, 4), "9.00", ["May_2.csv"]),
    ]
    ledger = spark.createDataFrame(
        [("home", n, day, Decimal(amount), files) for n, day, amount, files in rows],
        "folder string, seq long, txn_date date, amount decimal(18,2), files array<string>",
    )
    assert [(r.out_seq, r.in_seq) for r in own_account_transfers(ledger).collect()] == [(1, 2)]
