"""Refunds paired with the purchases that they gave back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.functions.merchants import merchant_of
from ledgerlens.functions.values import MONEY


def refunded_purchases(book: StatementBook) -> DataFrame:
    """:func:`refunds_among` all rows of the ledger."""
    return refunds_among(book.ledger)


def refunds_among(ledger: DataFrame) -> DataFrame:
    """Each refund with the latest earlier purchase of its merchant and amount.

    Purchases and refunds pair up like brackets. The number of purchases so far
    minus that of refunds crosses each level alternately up and down, so a refund
    belongs to the row before it at its level, if there is one. Only merchants
    and amounts with a refund are looked at, and a group holds one folder's
    charges of one amount at one merchant.
    """
    rows = ledger.where("txn_date is not null and payee is not null and amount != 0").select(
        "folder",
        "seq",
        "txn_date",
        merchant_of(F.col("payee")).alias("merchant"),
        F.abs("amount").cast(MONEY).alias("amount"),
        (F.col("amount") > 0).alias("refund"),
    )
    same = ["folder", "merchant", "amount"]
    with_refund = rows.where("refund").select(*same).distinct()
    order = ["txn_date", "refund", "seq"]
    open_now = F.sum(F.when(F.col("refund"), -1).otherwise(1)).over(Window.partitionBy(*same).orderBy(*order))
    levels = rows.join(with_refund, same, "left_semi").withColumn(
        "level", open_now + F.col("refund").cast("int")
    )
    before = F.lag(F.struct("seq", "txn_date")).over(Window.partitionBy(*same, "level").orderBy(*order))
    return levels.withColumn("purchase", before).where("refund and purchase is not null").select(
        "folder",
        F.col("seq").alias("refund_seq"),
        F.col("purchase.seq").alias("purchase_seq"),
        "merchant",
        F.col("purchase.txn_date").alias("purchase_date"),
        F.col("txn_date").alias("refund_date"),
        "amount",
    )
