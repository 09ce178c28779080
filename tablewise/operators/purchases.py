"""Customer purchase reporting.

Inputs are purchases (``TransID, CustID, TransTotal, TransNumItems, TransDesc, TransTime,
LoadTime``) and the customer master (``CustID, Name, Age, Address, Salary``, one row per
``CustID``). Money is summed exactly in whole cents (:mod:`tablewise.functions.money`).

Scale notes: a single customer may hold a large share of all purchases, so every per-customer
report aggregates purchases by ``CustID`` first (partial aggregation in each task collapses a
hot customer to one row per task) and only then joins the customer master, one row per
customer on both sides. The join strategy is left to the optimizer: it broadcasts the customer
side only while its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.hashing import uniform
from tablewise.functions.money import cents, cents_to_amount, is_whole_cents, sum_cents
from tablewise.operators.joins import join_small
from tablewise.operators.quantiles import exact_lower_quantile, values_at
from tablewise.schemas import PURCHASES

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]


def utc_date(col: str):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000))
                                 .cast("int"))


def small_purchases(purchases: DataFrame, max_total: float = 100.0) -> DataFrame:
    """Purchases with ``TransTotal <= max_total`` (inclusive; null out), repeats kept."""
    return purchases.where(F.col("TransTotal") <= F.lit(max_total))


def basket_stats(purchases: DataFrame) -> DataFrame:
    """Least, greatest and lower median amount per item count. The item counts are few and their
    groups huge, so ranks are found from counts per amount instead of gathering a group."""
    found = values_at(purchases, ["TransNumItems"], "TransTotal", [0, 0.5, 1])
    return found.groupBy("TransNumItems").agg(*[
        F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
        for q, name in ((0, "MinSpent"), (1, "MaxSpent"), (0.5, "MedianSpent"))])


def exact_basket_median(purchases: DataFrame) -> DataFrame:
    """Exact lower median amount per item count, with the number of non-null amounts."""
    return exact_lower_quantile(purchases, ["TransNumItems"], "TransTotal", 0.5,
                                out_col="MedianSpent")


def spend_per_customer(purchases: DataFrame) -> DataFrame:
    """One row per non-null ``CustID``: rows, non-null amounts, items and exact cents."""
    return (purchases.where(F.col("CustID").isNotNull())
            .groupBy("CustID")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count("TransTotal").alias("priced"),
                 F.sum("TransNumItems").alias("items"),
                 sum_cents("TransTotal").alias("spent_cents")))


def cohort_spend(purchases: DataFrame, customers: DataFrame, min_age: int = 18,
                 max_age: int = 21) -> DataFrame:
    """Items and exact spend per customer aged ``min_age`` to ``max_age`` (inclusive) who made
    at least one of the given purchases."""
    band = customers.where(F.col("Age").between(min_age, max_age)).select("CustID", "Age")
    return (spend_per_customer(purchases).join(band, "CustID", "inner")
            .select("CustID", "Age", F.coalesce("items", F.lit(0)).cast("bigint")
                    .alias("TotalItems"),
                    F.round(cents_to_amount("spent_cents"), 2).alias("TotalSpent")))


def overspenders(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose exact total spend is strictly above their salary."""
    return (spend_per_customer(purchases)
            .join(customers.select("CustID", "Salary", "Address"), "CustID", "inner")
            .where(F.col("spent_cents") > F.col("Salary").cast("bigint") * 100)
            .select("CustID", "Salary", "Address",
                    cents_to_amount("spent_cents").alias("totalExpense")))


def customer_spend_totals(purchases: DataFrame) -> DataFrame:
    """Rows, items and exact spend per non-null ``CustID``, known to the master or not."""
    return spend_per_customer(purchases).select(
        "CustID", "purchases", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(cents_to_amount("spent_cents"), F.lit(0.0)).alias("spent"))


def top_customers_by_spend(purchases: DataFrame, customers: DataFrame,
                           k: int = 100) -> DataFrame:
    """The ``k`` known customers with the greatest exact spend, ties by ``CustID``. The sort is
    a per-task top-k followed by a merge of ``k`` rows per task."""
    totals = (spend_per_customer(purchases).where(F.col("spent_cents").isNotNull())
              .join(customers.select("CustID", "Name"), "CustID", "inner"))
    top = totals.orderBy(F.col("spent_cents").desc(), F.col("CustID").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("spent_cents").desc(),
                                              F.col("CustID").asc()))
    return top.select(rank.cast("int").alias("rank"), "CustID", "Name",
                      cents_to_amount("spent_cents").alias("totalExpense"))


def _buyer_totals(purchases: DataFrame, customers: DataFrame, *cols: str) -> DataFrame:
    return (spend_per_customer(purchases)
            .join(customers.select("CustID", *cols), "CustID", "inner"))


def spend_by_age(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, purchases and exact spend per customer age (null age one group)."""
    return (_buyer_totals(purchases, customers, "Age").groupBy("Age")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("purchases").alias("purchases"),
                 F.sum("spent_cents").alias("_c"))
            .select("Age", "buyers", F.col("purchases").cast("bigint").alias("purchases"),
                    F.coalesce(cents_to_amount("_c"), F.lit(0.0)).alias("spent")))


def age_band_spend(purchases: DataFrame, customers: DataFrame, width: int = 10) -> DataFrame:
    """Buyers, purchases, exact spend and mean priced basket per ``width``-year age band."""
    band = (F.floor(F.col("Age") / F.lit(width)) * F.lit(width)).cast("int")
    return (_buyer_totals(purchases, customers, "Age").withColumn("band", band)
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("purchases").alias("purchases"),
                 F.sum("spent_cents").alias("_c"), F.sum("priced").alias("_priced"))
            .select("band", "buyers", F.col("purchases").cast("bigint").alias("purchases"),
                    F.coalesce(cents_to_amount("_c"), F.lit(0.0)).alias("spent"),
                    F.when(F.col("_priced") > 0,
                           cents_to_amount("_c") / F.col("_priced")).alias("avg_basket")))


def salary_spend_ratio(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact spend over salary per customer with a positive salary and a non-null spend."""
    return (_buyer_totals(purchases, customers, "Salary")
            .where((F.col("Salary") > 0) & F.col("spent_cents").isNotNull())
            .select("CustID", "Salary", cents_to_amount("spent_cents").alias("totalExpense"),
                    (F.col("spent_cents").cast("double")
                     / (F.col("Salary").cast("double") * F.lit(100.0))).alias("ratio")))


def spend_histogram(purchases: DataFrame, width_cents: int = 10000) -> DataFrame:
    """Purchases and exact spend per amount bucket of ``width_cents`` cents, on exact cents."""
    c = cents("TransTotal")
    return (purchases.where(F.col("TransTotal").isNotNull())
            .select(c.alias("_c"))
            .groupBy((F.floor(F.col("_c") / F.lit(width_cents)) * F.lit(width_cents // 100))
                     .cast("bigint").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("_c").alias("_s"))
            .select("bucket", "purchases", cents_to_amount("_s").alias("spent")))


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Rows, items, exact revenue and distinct buyers per UTC day of purchase."""
    return (purchases.groupBy(utc_date("TransTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("TransNumItems").cast("bigint").alias("items"),
                 sum_cents("TransTotal").alias("_c"),
                 F.count_distinct("CustID").alias("buyers"))
            .select("day", "purchases", "items", cents_to_amount("_c").alias("revenue"),
                    "buyers"))


def customer_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Rows per ``CustID`` (null one group) and their share of all rows. The total is a scalar
    subquery, computed once and not joined."""
    total = purchases.select(F.count(F.lit(1))).scalar()
    return (purchases.groupBy("CustID").agg(F.count(F.lit(1)).alias("purchases"))
            .select("CustID", "purchases",
                    (F.col("purchases").cast("double") / total.cast("double")).alias("share")))


def orphan_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases no customer explains: null ``CustID`` or one missing from the master."""
    return (purchases.join(customers.select("CustID"), "CustID", "left_anti")
            .select("TransID", "CustID", "TransTotal",
                    F.when(F.col("CustID").isNull(), F.lit("null_customer"))
                    .otherwise(F.lit("unknown_customer")).alias("reason")))


def first_last_purchase(purchases: DataFrame) -> DataFrame:
    """First and last purchase time, distinct transactions and active UTC days per customer."""
    return (purchases.where(F.col("CustID").isNotNull()).groupBy("CustID")
            .agg(F.min("TransTime").alias("first_time"), F.max("TransTime").alias("last_time"),
                 F.count_distinct("TransID").alias("purchases"),
                 F.count_distinct(utc_date("TransTime")).alias("active_days")))


def purchase_rule_failure(min_total: float = 10.0, max_total: float = 2000.0,
                          min_items: int = 1, max_items: int = 15):
    """The first domain rule a purchase row fails, or null when it passes every rule."""
    total = F.col("TransTotal")
    items = F.col("TransNumItems")
    return (F.when(F.col("CustID").isNull(), F.lit("null_customer"))
            .when(total.isNull(), F.lit("null_total"))
            .when((total < min_total) | (total > max_total) | ~is_whole_cents(total),
                  F.lit("bad_total"))
            .when(items.isNull() | (items < min_items) | (items > max_items),
                  F.lit("bad_items")))


def validate_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchases into (passing rows, failing rows with ``reason``)."""
    tagged = purchases.withColumn("reason", purchase_rule_failure())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def purchase_validation(purchases: DataFrame) -> DataFrame:
    """``TransID`` and the first failed rule of every failing purchase row."""
    return validate_purchases(purchases)[1].select("TransID", "reason")


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``TransID`` (rows sharing a ``TransID`` are copies)."""
    return purchases.dropDuplicates(["TransID"]).select(*PURCHASE_COLUMNS)


def customer_validation(customers: DataFrame) -> DataFrame:
    """Customers failing at least one check, with the failed checks in a fixed order."""
    age, salary = F.col("Age"), F.col("Salary")
    checks = [
        ("name_missing", F.col("Name").isNull()),
        ("age_missing", age.isNull()),
        ("age_out_of_range", (age < 18) | (age > 100)),
        ("salary_missing", salary.isNull()),
        ("salary_out_of_range", (salary < 1000) | (salary > 10000)),
        ("address_missing", F.col("Address").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return (customers.select("CustID", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def late_purchases_audit(purchases: DataFrame, max_delay_minutes: float = 120.0) -> DataFrame:
    """Purchases loaded strictly more than ``max_delay_minutes`` after they happened."""
    delay_us = F.unix_micros("LoadTime") - F.unix_micros("TransTime")
    return (purchases.where(delay_us > F.lit(int(max_delay_minutes * 60_000_000)))
            .select("TransID", "TransTime", "LoadTime",
                    (delay_us / F.lit(60_000_000.0)).alias("delay_minutes")))


SPEND_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def spend_percentiles_approx(purchases: DataFrame, quantiles=SPEND_QUANTILES) -> DataFrame:
    """Quantiles of all amounts, from the counts of each distinct amount."""
    return values_at(purchases, [], "TransTotal", quantiles).select("q", "value")


def distinct_buyers_approx(purchases: DataFrame, rsd: float = 0.02,
                           exact_below: int = 200) -> DataFrame:
    """Estimated distinct buyers per UTC day from a HyperLogLog++ sketch (null buyers are not
    counted, so a day with only unknown buyers gets 0); days whose estimate is under
    ``exact_below`` are recounted exactly, over those days' rows only."""
    dated = purchases.select(utc_date("TransTime").alias("day"), "CustID")
    estimate = dated.groupBy("day").agg(F.approx_count_distinct("CustID", rsd).alias("_est"))
    quiet = estimate.where(F.col("_est") < exact_below).select("day")
    exact = (join_small(dated.where(F.col("CustID").isNotNull()), quiet, "day", "left_semi")
             .groupBy("day").agg(F.count_distinct("CustID").alias("_exact")))
    return (estimate.join(exact, "day", "left")
            .select("day", F.coalesce("_exact", "_est").cast("bigint").alias("approx_buyers")))


def purchase_sample(purchases: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Rows whose ``TransID`` is drawn with probability ``fraction``; the draw depends on
    ``seed`` and ``TransID`` only, so every copy of a transaction shares it."""
    return purchases.where(uniform("TransID", seed, "sample") < F.lit(fraction))


def cohort_spend_by_month(purchases: DataFrame, customers: DataFrame, min_age: int = 18,
                          max_age: int = 21) -> DataFrame:
    """Per UTC calendar month of purchase: buyers aged ``min_age`` to ``max_age``, their
    purchases, items and exact spend. Purchases are first aggregated per (customer, month), so
    the join to the customer master carries one row per active customer and month."""
    month = F.trunc(utc_date("TransTime"), "month")
    per_month = (purchases.where(F.col("CustID").isNotNull())
                 .groupBy("CustID", month.alias("month"))
                 .agg(F.count(F.lit(1)).alias("purchases"), F.sum("TransNumItems").alias("items"),
                      sum_cents("TransTotal").alias("cents")))
    band = customers.where(F.col("Age").between(min_age, max_age)).select("CustID")
    return (per_month.join(band, "CustID", "inner").groupBy("month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.sum("purchases").cast("bigint").alias("purchases"),
                 F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
                 F.coalesce(cents_to_amount(F.sum("cents")), F.lit(0.0)).alias("spent")))


def repeat_buyer_share(purchases: DataFrame, customers: DataFrame, width: int = 10) -> DataFrame:
    """Per ``width``-year age band of known buyers: buyers, buyers active on more than one UTC
    day, and their share. Purchases collapse to distinct (customer, day) pairs map-side, then
    to one row per customer before the join with the customer master."""
    days = (purchases.where(F.col("CustID").isNotNull())
            .select("CustID", utc_date("TransTime").alias("day")).distinct()
            .groupBy("CustID").agg(F.count(F.lit(1)).alias("_days")))
    band = (F.floor(F.col("Age") / F.lit(width)) * F.lit(width)).cast("int")
    return (days.join(customers.select("CustID", "Age"), "CustID", "inner")
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("_days") > 1, F.lit(1))).alias("repeat_buyers"))
            .withColumn("share", F.col("repeat_buyers") / F.col("buyers")))
