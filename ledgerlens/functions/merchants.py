"""Merchant names for raw payees.

The default rules are fixed data and compile into one ``CASE WHEN`` chain that
runs inside generated code. A user's own rules are a table of any size, so they
are matched with an equi-join on payee prefixes instead of a rule-by-rule
comparison of every payee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import collapse_whitespace

# The 36 default prefix rules, tried in this order, each mapping a
# case-sensitive payee prefix to a merchant name ('*' is a literal character).
DEFAULT_RULES = (
    ("HOP*", "HOP TRIMET"),
    ("Dropbox", "Dropbox"),
    ("GOOGLE *FI", "Google Fi"),
    ("SAFEWAY", "Safeway"),
    ("NORDSTROM", "Nordstrom"),
    ("NORDRACK", "Nordstrom Rack"),
    ("WALMART", "Walmart"),
    ("TARGET", "Target"),
    ("COSTCO", "Costco"),
    ("WHOLEFDS", "Whole Foods"),
    ("AMAZON", "Amazon"),
    ("AMZN", "Amazon"),
    ("Amazon", "Amazon"),
    ("Kindle", "Kindle"),
    ("Prime Video", "Prime Video"),
    ("EBAY", "eBay"),
    ("PAYPAL", "PayPal"),
    ("QANTAS", "Qantus"),
    ("ALASKA", "Alaska Airlines"),
    ("DELTA", "Delta Airlines"),
    ("UNITED", "United Airlines"),
    ("AMERICAN", "American Airlines"),
    ("SOUTHWEST", "Southwest Airlines"),
    ("UBER", "Uber"),
    ("LYFT", "Lyft"),
    ("DOORDASH", "DoorDash"),
    ("POSTMATE", "Postmate"),
    ("APPLE", "Apple"),
    ("CHEVRON", "Chevron"),
    ("SHELL", "Shell"),
    ("CVS", "CVS"),
    ("WALGREENS", "Walgreens"),
    ("WENDYS", "Wendy's"),
    ("MCDONALDS", "McDonald's"),
    ("BURGER KING", "Burger King"),
    ("THE UPS STORE", "UPS Store"),
)

UNKNOWN_MERCHANT = "Unknown"


def canonical_merchant(payee: Column, rules=DEFAULT_RULES) -> Column:
    """Merchant of the first rule whose prefix starts the raw payee, else null."""
    expr = None
    for prefix, merchant in rules:
        cond = payee.startswith(prefix)
        expr = F.when(cond, F.lit(merchant)) if expr is None else expr.when(cond, F.lit(merchant))
    return expr


def fallback_merchant(payee: Column, matched: Column) -> Column:
    """Final merchant: the rule match, 'Unknown' for a missing payee, else the
    payee with its white space trimmed and collapsed."""
    return (
        F.when(matched.isNotNull(), matched)
        .when(payee.isNull(), F.lit(UNKNOWN_MERCHANT))
        .otherwise(collapse_whitespace(payee))
    )


def merchant_of(payee: Column) -> Column:
    """Default-rule merchant with the fallback applied."""
    return fallback_merchant(payee, canonical_merchant(payee))


def match_custom_rules(payees: DataFrame, rules: DataFrame) -> DataFrame:
    """Best user rule per distinct payee.

    ``payees`` has one ``payee`` column (distinct values); ``rules`` has
    ``rule_id, prefix, merchant, priority``. A rule applies when its prefix
    starts the raw payee; the winner has the lowest priority, ties to the
    lowest rule_id. Every payee comes back, with a null ``rule_merchant`` and
    ``rule_id`` when no rule applies.

    Each payee is expanded to its prefixes of the lengths that rules actually
    use, and those are equi-joined to the rule prefixes, so the work grows
    with payees times distinct prefix lengths, never payees times rules.
    """
    # The distinct prefix lengths are a handful of small integers (bounded by
    # the longest prefix), read once so each payee expands to at most that
    # many candidate keys.
    lengths = sorted(
        r[0] for r in rules.select(F.length("prefix")).distinct().collect() if r[0] is not None
    )
    candidates = payees.where(F.col("payee").isNotNull()).select(
        "payee",
        F.explode(
            F.filter(
                F.array(*[F.lit(n) for n in lengths] or [F.lit(None).cast("int")]),
                lambda n: n <= F.length("payee"),
            )
        ).alias("plen"),
    ).select("payee", F.substring("payee", F.lit(1), F.col("plen")).alias("prefix"))
    hits = candidates.join(rules.select("prefix", "merchant", "priority", "rule_id"), "prefix")
    best = hits.groupBy("payee").agg(
        F.min(F.struct("priority", "rule_id", "merchant")).alias("_best")
    )
    return payees.join(best, "payee", "left").select(
        "payee",
        F.col("_best.merchant").alias("rule_merchant"),
        F.col("_best.rule_id").alias("rule_id"),
    )
