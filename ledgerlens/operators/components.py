"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links join it to.

    ``links`` has the columns ``a`` and ``b``; null ends are left out. Every
    node points to a parent, at first itself. A round offers each node and its
    parent the smallest grandparent among the node's neighbours, and keeps the
    smallest offer. Pointers double their reach in every round, so even a long
    chain takes a number of rounds that grows with the logarithm of its length.
    Rounds end when nothing changes; each round's pointers are stored, so a
    lost executor repeats one round only.
    """
    ends = links.where("a is not null and b is not null").select("a", "b")
    both = materialize(
        ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    pointers = materialize(both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("parent")
    ))
    while True:
        parents = pointers.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        reach = pointers.join(parents, "parent")
        offers = (
            both.join(reach.select(F.col("node").alias("b"), "grandparent"), "b")
            .groupBy("a")
            .agg(F.min("grandparent").alias("offer"))
        )
        known = reach.join(offers, reach["node"] == offers["a"]).select(
            "node", "parent", F.least("grandparent", "offer").alias("best")
        )
        moved = known.select(
            F.explode(
                F.array(
                    F.struct(F.col("node").alias("node"), F.col("best").alias("to"), F.col("parent").alias("old")),
                    F.struct(F.col("parent").alias("node"), F.col("best").alias("to"), F.lit(None).alias("old")),
                )
            ).alias("p")
        )
        updated = materialize(
            moved.groupBy("p.node").agg(F.min("p.to").alias("parent"), F.max("p.old").alias("old"))
        )
        pointers = updated.select("node", "parent")
        if updated.where("parent != old").isEmpty():
            return pointers.withColumnRenamed("parent", "component")
