"""Payments that only moved money between a user's own accounts."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import MONEY, file_stem
from ledgerlens.session import store

MAX_DAYS = 5

_NODE = ["folder", "spent", "day", "accounts", "paid"]


def account_of(file_name: Column) -> Column:
    """The account a file name tells: its stem after the first underscore, else empty."""
    return F.regexp_extract(file_stem(file_name), r"(?s)\A[^_]*_(.*)\z", 1)


def best_pairs(nodes: list[dict], max_days: int) -> list[tuple[int, int, int]]:
    """Pair as many payments as possible, with the smallest sum of day differences.

    A node stands for ``n`` equal rows: their ``day``, ``accounts`` and whether money was
    ``paid``. Returns how many rows of one node pair with how many of another, as
    (paid node, received node, number). Every round sends as many pairs as it can along
    the cheapest path that frees or adds a partner, as in a minimum-cost flow.
    """
    paid = [i for i, n in enumerate(nodes) if n["paid"]]
    received = [i for i, n in enumerate(nodes) if not n["paid"]]
    cost = {
        (i, j): days
        for i in paid
        for j in received
        if (days := abs(nodes[i]["day"] - nodes[j]["day"])) <= max_days
        and not set(nodes[i]["accounts"]) & set(nodes[j]["accounts"])
    }
    partners = defaultdict(list)
    for i, j in cost:
        partners[i].append(j)
        partners[j].append(i)
    left = [n["n"] for n in nodes]
    flow: dict[tuple[int, int], int] = defaultdict(int)
    while True:
        reach = {i: 0 for i in paid if left[i] and partners[i]}
        came: dict[int, int] = {}
        waiting = deque(reach)
        while waiting:
            at = waiting.popleft()
            for to in partners[at]:
                forward = nodes[at]["paid"]
                if not forward and not flow[to, at]:
                    continue
                far = reach[at] + (cost[at, to] if forward else -cost[to, at])
                if far < reach.get(to, far + 1):
                    reach[to], came[to] = far, at
                    waiting.append(to)
        ends = [j for j in received if left[j] and j in reach]
        if not ends:
            return [(i, j, n) for (i, j), n in flow.items() if n]
        end = min(ends, key=lambda j: (reach[j], j))
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        back = [flow[to, at] for at, to in steps if not nodes[at]["paid"]]
        n = min([left[path[-1]], left[end], *back])
        for at, to in steps:
            if nodes[at]["paid"]:
                flow[at, to] += n
            else:
                flow[to, at] -= n
        left[path[-1]] -= n
        left[end] -= n


def _pairing(nodes: Column, max_days: int) -> Column:
    """Places of paired rows: their nodes, and the first of ``n`` rows within each node."""

    @F.pandas_udf("array<struct<paid: int, received: int, paid_from: long, received_from: long, n: long>>")
    def paired(groups: pd.Series) -> pd.Series:
        found = []
        for group in groups:
            used: dict[int, int] = defaultdict(int)
            rows = []
            for i, j, n in sorted(best_pairs(list(group), max_days)):
                rows.append({"paid": i, "received": j, "paid_from": used[i], "received_from": used[j], "n": n})
                used[i] += n
                used[j] += n
            found.append(rows)
        return pd.Series(found, dtype=object)

    return paired(nodes)


def own_account_transfers(ledger: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Rows of opposite amounts in two accounts of a folder, at most ``max_days`` apart.

    ``ledger`` holds ledger rows with their ``files``. Rows of one day, amount and set of
    accounts are interchangeable, so they are counted before anything is grouped: what a
    task pairs up grows with the days and accounts of a folder, not with its rows. Days
    further apart than ``max_days`` part the groups. Amounts that a folder only paid or
    only received are left out first.
    """
    rows = ledger.where("txn_date is not null and amount != 0").select(
        "folder",
        "seq",
        "txn_date",
        F.abs("amount").cast(MONEY).alias("spent"),
        F.unix_date("txn_date").alias("day"),
        F.array_sort(F.array_distinct(F.transform("files", account_of))).alias("accounts"),
        (F.col("amount") < 0).alias("paid"),
    )
    both = rows.groupBy("folder", "spent").agg(F.bool_or("paid").alias("out"), F.bool_and("paid").alias("only_out"))
    both = store(both.where("out and not only_out").select("folder", "spent"))
    rows = store(rows.join(both, ["folder", "spent"], "left_semi"))
    counts = rows.groupBy(*_NODE).agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("folder", "spent").orderBy("day")
    gap = F.coalesce(F.col("day") - F.lag("day").over(by_day) > max_days, F.lit(False)).cast("int")
    groups = (
        counts.withColumn("gap", gap)
        .withColumn("spell", F.sum("gap").over(by_day))
        .groupBy("folder", "spent", "spell")
        .agg(F.sort_array(F.collect_list(F.struct("day", "accounts", "paid", "n"))).alias("nodes"))
        .where(F.exists("nodes", lambda n: n["paid"]) & F.exists("nodes", lambda n: ~n["paid"]))
    )
    pairs = groups.select("folder", "spent", "nodes", F.explode(_pairing(F.col("nodes"), max_days)).alias("pair"))
    single = pairs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pair.n") - 1)).alias("k"))
    numbered = rows.withColumn("place", F.row_number().over(Window.partitionBy(*_NODE).orderBy("seq")) - 1)

    def side(name: str, prefix: str) -> DataFrame:
        own = numbered.where("paid" if name == "paid" else "not paid")
        return own.select(
            "folder", "spent", *(F.col(c).alias(f"{name}_{c}") for c in ("day", "accounts", "place")),
            F.col("seq").alias(f"{prefix}_seq"), F.col("txn_date").alias(f"{prefix}_date"),
        )

    def node(name: str) -> list[Column]:
        at = F.col("nodes")[F.col(f"pair.{name}")]
        place = F.col(f"pair.{name}_from") + F.col("k")
        return [at["day"].alias(f"{name}_day"), at["accounts"].alias(f"{name}_accounts"), place.alias(f"{name}_place")]

    found = single.select("folder", "spent", *node("paid"), *node("received"))
    for name, prefix in (("paid", "out"), ("received", "in")):
        found = found.join(side(name, prefix), ["folder", "spent", *(f"{name}_{c}" for c in ("day", "accounts", "place"))])
    return found.select("folder", "out_seq", "in_seq", "out_date", "in_date", F.col("spent").alias("amount"))
