"""Forecasts of what customers will spend.

A customer's purchases arrive at a steady rate of their own, while what a purchase costs differs far
more between purchases than between customers. So the rate is taken from the customer alone, and the
mean amount is drawn towards that of all purchases, the more so the fewer the customer has made.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.money import cents, cents_to_amount

#: A customer's own mean amount counts as much as that of everyone after so many purchases.
EVEN_AFTER = 30


def customer_spend_forecast(purchases: DataFrame, customers: DataFrame, cutoff: datetime.datetime,
                            days: int = 14, even_after: float = EVEN_AFTER) -> DataFrame:
    """``CustID, forecast, actual`` spend of every customer in the ``days`` from ``cutoff`` (UTC) on.

    Forecasts are learned from purchases loaded before ``cutoff``; customers without any are given 0.
    ``actual`` holds what is known of the span by now. Each ``TransID`` counts once. One pass over the
    purchases gives a row per customer, which meets the customer master once.
    """
    day = 86_400_000_000
    start = int(cutoff.replace(tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    at, loaded = F.unix_micros("TransTime"), F.unix_micros("LoadTime")
    once = (purchases.where(F.col("CustID").isNotNull()).groupBy("TransID")
            .agg(F.any_value("CustID").alias("CustID"), F.any_value(at).alias("at"),
                 F.any_value(loaded).alias("loaded"), F.any_value(cents("TransTotal")).alias("cents")))
    known = (F.col("loaded") < start) & (F.col("at") < start)
    span = (F.col("at") >= start) & (F.col("at") < start + days * day)
    per_customer = once.groupBy("CustID").agg(
        F.count(F.when(known, F.col("cents"))).alias("n"), F.sum(F.when(known, F.col("cents"))).alias("spent"),
        F.min(F.when(known, F.col("at"))).alias("first"), F.sum(F.when(span, F.col("cents"))).alias("actual"))
    buyers = customers.select("CustID").join(per_customer, "CustID", "left")
    mean = per_customer.select(F.sum("spent") / F.sum("n")).scalar()
    first = per_customer.select(F.min("first")).scalar()
    amount = (F.coalesce("spent", F.lit(0)) + mean * even_after) / (F.col("n") + even_after)
    share = F.lit(float(days * day)) / (F.lit(start) - first)
    return buyers.select(
        "CustID", F.greatest(F.lit(0.0), F.coalesce(F.col("n") * share * amount / 100, F.lit(0.0))).alias("forecast"),
        F.coalesce(cents_to_amount("actual"), F.lit(0.0)).alias("actual"))
