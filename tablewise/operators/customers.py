"""How customers buy over time: scores, retention, buyers of a span, and spend by salary.

Purchases sharing a ``TransID`` are copies. A single customer may hold a large share of all
purchases, so rows are combined per customer in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.money import cents, cents_to_amount
from tablewise.operators.purchases import overspenders, utc_date
from tablewise.operators.quantiles import values_at

#: Base-2 logarithm of the registers of a buyer summary: a standard error of 0.8 %.
SUMMARY_SIZE = 14


def _transactions(purchases: DataFrame) -> DataFrame:
    """One row per transaction of a known ``CustID``; copies are equal in every column."""
    return (purchases.where(F.col("CustID").isNotNull()).groupBy("TransID")
            .agg(F.any_value("CustID").alias("CustID"), F.any_value("TransTime").alias("TransTime"),
                 F.any_value("TransTotal").alias("TransTotal")))


def _score(measure: str, cuts: list[int]) -> Column:
    """One more than the number of cuts that the value lies above."""
    return sum(((F.col(measure) > F.lit(cut)).cast("int") for cut in cuts), F.lit(1)).cast("int")


def customer_rfm_scores(purchases: DataFrame, customers: DataFrame, bands: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores of every buying customer, from 1 to ``bands``.

    A score is ``floor(bands * w / n) + 1``, with ``w`` of the ``n`` customers strictly lower. That
    equals one more than the number of cuts below the value, the cuts being the values at ranks
    ``ceil(i * n / bands)``; so a handful of exact order statistics replaces a ranking of the table.
    """
    per_customer = (_transactions(purchases).groupBy("CustID")
                    .agg(F.max("TransTime").alias("last_time"), F.count(F.lit(1)).alias("purchases"),
                         F.coalesce(F.sum(cents("TransTotal")), F.lit(0)).alias("_cents"))
                    .join(customers.select("CustID"), "CustID", "left_semi")
                    .withColumn("_time", F.unix_micros("last_time")))
    measures = ["_time", "purchases", "_cents"]
    long = per_customer.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).cast("bigint").alias("value")) for name in measures]))
        .alias("m")).select("m.*")
    found = values_at(long, ["measure"], "value", [i / bands for i in range(1, bands)])
    cuts: dict[str, list] = {name: [] for name in measures}
    for row in found.select("measure", "value").collect():  # bands - 1 values for each measure
        cuts[row.measure].append(row.value)
    return per_customer.select(
        "CustID", "last_time", "purchases", cents_to_amount("_cents").alias("spent"),
        _score("_time", cuts["_time"]).alias("recency"), _score("purchases", cuts["purchases"]).alias("frequency"),
        _score("_cents", cuts["_cents"]).alias("monetary"))


def salary_band_overspend(purchases: DataFrame, customers: DataFrame, width: int = 1000) -> DataFrame:
    """Per salary band of ``width`` (null is one): customers, those whose spend exceeds their salary, and
    their share. Both sides of the join have one row per customer."""
    over = overspenders(purchases, customers).select("CustID", F.lit(1).alias("_over"))
    band = (F.floor(F.col("Salary") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (customers.select("CustID", band.alias("band")).join(over, "CustID", "left").groupBy("band")
            .agg(F.count(F.lit(1)).alias("customers"), F.count("_over").alias("overspenders"))
            .withColumn("share", F.col("overspenders") / F.col("customers")))


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """How many of the buyers who first bought in a week (from Monday, UTC) buy in each later week.

    A buyer's weeks are gathered as a set, one entry per calendar week, so its first week needs no
    join back to its purchases.
    """
    monday = F.date_trunc("week", utc_date("TransTime")).cast("date")
    weeks = (purchases.where(F.col("CustID").isNotNull()).select("CustID", monday.alias("week")).distinct()
             .groupBy("CustID").agg(F.collect_set("week").alias("weeks")))
    seen = (weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
            .groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"))
            .agg(F.count(F.lit(1)).alias("buyers")))
    cohorts = weeks.groupBy(F.array_min("weeks").alias("first_week")).agg(F.count(F.lit(1)).alias("cohort_buyers"))
    return (seen.join(cohorts, "first_week")
            .select("first_week", "weeks_later", "cohort_buyers", "buyers",
                    (F.col("buyers") / F.col("cohort_buyers")).alias("share")))


def buyer_summaries(purchases: DataFrame, size: int = SUMMARY_SIZE, parts: int = 32) -> DataFrame:
    """One mergeable summary of the distinct buyers per UTC day: ``day, buyers``.

    Each scan task sends one summary per day it holds. They are merged in two steps, so that no task
    takes those of all scan tasks.
    """
    days = purchases.select(utc_date("TransTime").alias("day"), "CustID",
                            (F.spark_partition_id() % parts).alias("_part"))
    return (days.groupBy("day", "_part").agg(F.hll_sketch_agg("CustID", size).alias("buyers"))
            .groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers")))


def buyers_in_span(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Estimated distinct buyers of each summarised day and the ``days - 1`` calendar days before it, from
    the summaries alone. They go to each day that they count for, at most ``days`` times."""
    until = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return (summaries.select(until.alias("day"), "buyers")
            .join(summaries.select("day"), "day", "left_semi")
            .groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"))
            .select("day", F.hll_sketch_estimate("buyers").alias("approx_buyers")))


def revenue_restatements(purchases: DataFrame) -> DataFrame:
    """Each purchase day's revenue as it was known after every day of loading.

    Transactions shrink to one row per pair of purchase and load day before they are put in order.
    """
    pairs = (purchases.groupBy("TransID")
             .agg(F.any_value(utc_date("TransTime")).alias("day"), F.any_value(utc_date("LoadTime")).alias("load_day"),
                  F.any_value(cents("TransTotal")).alias("_cents"))
             .groupBy("day", "load_day")
             .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("_cents"), F.lit(0)).alias("_added")))
    day = Window.partitionBy("day")
    known = F.sum("_added").over(day.orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0))
    return (pairs.withColumn("_known", known).withColumn("_all", F.sum("_added").over(day))
            .select("day", "load_day", "purchases", cents_to_amount("_added").alias("added"),
                    cents_to_amount("_known").alias("reported"),
                    F.when(F.col("_all") != 0, F.col("_known") / F.col("_all")).alias("complete")))
