"""A folder's spending forecast broken down by merchant, so that the parts add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.book import StatementBook
from ledgerlens.functions.values import MONEY_SUM, label_month_no, label_year, month_index
from ledgerlens.operators.estimates import HALF_LIFE_MONTHS, forecast_next, monthly_history
from ledgerlens.operators.numbering import number_rows


def _by_merchant(history: DataFrame, months: DataFrame, half_life: int) -> DataFrame:
    """Each merchant's part of the folder's next month, to the cent.

    Parts follow past spending times how regularly the merchant was paid, since money
    spent once is rarely spent again. A month weighs half as much as one ``half_life``
    months later. Cents left over by rounding go to the largest fractions.
    """
    totals = forecast_next(months, half_life).select(
        "folder", F.round(F.col("forecast_spent") * 100).alias("cents"), (F.col("last_year") * 12 + F.col("last_month") - 1).alias("last")
    )
    recent = F.pow(F.lit(0.5), (F.col("last") - F.col("mi")) / half_life)
    weight = F.sum(F.col("spent") * recent) * F.sum(recent)
    weights = history.join(totals, "folder").groupBy("folder", "merchant", "cents").agg(weight.alias("weight"))
    whole = weights.groupBy("folder").agg(F.sum("weight").alias("whole"))
    parts = weights.join(whole, "folder").withColumn("exact", F.col("cents") * F.col("weight") / F.col("whole"))
    parts = parts.withColumn("low", F.floor("exact"))
    ranked = number_rows(parts, ["folder"], [F.desc(F.col("exact") - F.col("low")), F.asc("merchant")], "place")
    left = ranked.groupBy("folder").agg((F.max("cents") - F.sum("low")).alias("left"))
    cents = F.col("low") + (F.col("place") <= F.col("left")).cast("int")
    return ranked.join(left, "folder").select("folder", "merchant", (cents.cast(MONEY_SUM) / 100).cast(MONEY_SUM).alias("forecast"))


def merchant_spend_forecast(book: StatementBook, half_life: int = HALF_LIFE_MONTHS) -> DataFrame:
    """Expected spending of each folder at each merchant in the month after its last statement.

    ``last_forecast`` is what the months before would have forecast for ``last_spent``, the
    spending in the last month; null for folders with one month.
    """
    month = label_month_no(F.col("statement"))
    history = book.expenses_with_merchant.where(month.isNotNull()).groupBy(
        "folder", "merchant", month_index(label_year(F.col("statement")), month).alias("mi")
    ).agg((-F.sum("amount")).cast(MONEY_SUM).alias("spent"))
    months = monthly_history(book)
    last = months.groupBy("folder").agg(F.max("mi").alias("final"), F.count(F.lit(1)).alias("n"))
    earlier = [rows.join(last, "folder").where("mi < final").drop("final", "n") for rows in (history, months)]
    before = _by_merchant(*earlier, half_life).withColumnRenamed("forecast", "last_forecast")
    none = F.lit(0).cast(MONEY_SUM)
    spent = history.join(last, "folder").groupBy("folder", "merchant", "n").agg(
        F.coalesce(F.sum(F.when(F.col("mi") == F.col("final"), F.col("spent"))), none).cast(MONEY_SUM).alias("last_spent")
    )
    found = spent.join(_by_merchant(history, months, half_life), ["folder", "merchant"]).join(before, ["folder", "merchant"], "left")
    return found.select(
        "folder", "merchant", "forecast", "last_spent",
        F.when(F.col("n") > 1, F.coalesce("last_forecast", none)).alias("last_forecast"),
    )


def forecast_errors(forecast: DataFrame, book: StatementBook) -> DataFrame:
    """One row: the summed error of ``last_forecast``, and that of repeating the month before.

    Only folders with three months or more count.
    """
    months = monthly_history(book)
    ranked = months.groupBy("folder").agg(F.sort_array(F.collect_list("mi"), asc=False).alias("mi")).where(F.size("mi") >= 3)
    month = label_month_no(F.col("statement"))
    previous = book.expenses_with_merchant.where(month.isNotNull()).select(
        "folder", "merchant", "amount", month_index(label_year(F.col("statement")), month).alias("at")
    ).join(ranked, "folder").where(F.col("at") == F.col("mi")[1]).groupBy("folder", "merchant").agg((-F.sum("amount")).alias("previous"))
    both = forecast.join(ranked.select("folder"), "folder").join(previous, ["folder", "merchant"], "left")
    return both.agg(
        F.sum(F.abs(F.col("last_forecast") - F.col("last_spent"))).alias("error"),
        F.sum(F.abs(F.coalesce("previous", F.lit(0)) - F.col("last_spent"))).alias("repeated_error"),
    )
