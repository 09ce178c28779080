"""Purchase operators on small hand-built tables with odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from tablewise.operators import purchases as ops
from tablewise.operators.quantiles import exact_lower_quantile
from tablewise.plans import spending
from tablewise.schemas import CUSTOMERS, PURCHASE_CORE, PURCHASES, bind_schema

from .conftest import rows

# Made-up customers and purchases for the test.
CUSTOMER_ROWS = [
    (1, "Ann Example", 17, "1 Elm St", 1000),
    (2, "Ben Example", 18, "2 Elm St", 1000),
    (3, "Cam Example", 21, "3 Elm St", 5000),
    (4, "Dee Example", 22, "4 Elm St", 1000),
    (5, "Eli Example", 20, "5 Elm St", 1000),
    (6, "Fay Example", 40, "6 Elm St", 1000),
    (7, None, None, None, None),
]

PURCHASE_ROWS = [
    (1, 1, 10.00, 1, "below the age band"),
    (2, 2, 20.00, 1, "lower age bound"),
    (3, 3, 30.00, 1, "upper age bound"),
    (4, 4, 40.00, 1, "above the age band"),
    (5, 2, 100.00, 2, "on the threshold"),
    (6, 2, 100.01, 2, "just over the threshold"),
    (7, 2, 900.00, 3, "pushes past salary"),
    (8, 99, 50.00, 2, "unknown customer"),
    (9, 6, 367.16, 4, "sums to salary exactly"),
    (10, 6, 379.50, 4, "sums to salary exactly"),
    (11, 6, 253.34, 4, "sums to salary exactly"),
    (12, None, 60.00, None, "no customer, no items"),
    (13, 3, None, 5, "no amount"),
]


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)


@pytest.fixture()
def purchases(spark):
    core = spark.createDataFrame(PURCHASE_ROWS, PURCHASE_CORE)
    return core.select("*", F.to_timestamp(F.lit("2026-01-05 10:00:00")).alias("TransTime"),
                       F.to_timestamp(F.lit("2026-01-05 10:01:00")).alias("LoadTime"))


def test_small_purchases_bound_is_inclusive(purchases):
    got = sorted(r.TransID for r in ops.small_purchases(purchases).collect())
    assert got == [1, 2, 3, 4, 5, 8, 12]


def test_basket_stats_lower_median(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 30.0), (1, 40.0), (2, 50.0),
                                (2, 100.0), (None, 5.0), (3, None)],
                               "TransNumItems int, TransTotal double")
    got = rows(ops.basket_stats(df))
    assert got == [(1, 10.0, 40.0, 20.0), (2, 50.0, 100.0, 50.0), (None, 5.0, 5.0, 5.0)]


def test_exact_median_matches_sorting(spark):
    values = [(g % 3 if g % 7 else None, float((g * 37) % 101)) for g in range(2000)]
    df = spark.createDataFrame(values, "k int, v double")
    got = {r[0]: (r[1], r[2]) for r in exact_lower_quantile(df, ["k"], "v", 0.5,
                                                             buckets=8).collect()}
    groups = {}
    for k, v in values:
        groups.setdefault(k, []).append(v)
    for k, vs in groups.items():
        vs.sort()
        assert got[k] == (len(vs), vs[math.ceil(len(vs) / 2) - 1])


def test_cohort_spend(purchases, customers):
    got = rows(ops.cohort_spend(ops.small_purchases(purchases), customers))
    assert got == [(2, 18, 3, 120.0), (3, 21, 1, 30.0)]


def test_overspenders_exact_tie_is_out(purchases, customers):
    got = rows(ops.overspenders(purchases, customers))
    assert got == [(2, 1000, "2 Elm St", 1120.01)]
    small = rows(ops.overspenders(ops.small_purchases(purchases), customers))
    assert small == []


def test_customer_reports(purchases, customers):
    totals = {r[0]: r[1:] for r in ops.customer_spend_totals(purchases).collect()}
    assert totals[6] == (3, 12, 1000.0) and totals[99] == (1, 2, 50.0)
    assert totals[3] == (2, 6, 30.0) and None not in totals
    top = ops.top_customers_by_spend(purchases, customers, k=2).collect()
    assert [(r.rank, r.CustID) for r in top] == [(1, 2), (2, 6)]
    ratio = {r[0]: r[3] for r in ops.salary_spend_ratio(purchases, customers).collect()}
    assert ratio[6] == 1.0 and ratio[2] > 1
    by_age = {r[0]: r[1:] for r in ops.spend_by_age(purchases, customers).collect()}
    assert by_age[18] == (1, 4, 1120.01)
    bands = {r[0]: r[1:] for r in ops.age_band_spend(purchases, customers).collect()}
    assert bands[10] == (2, 5, 1130.01, 1130.01 / 5)


def test_orphans_and_validation(purchases, customers):
    orphans = {r.TransID: r.reason for r in ops.orphan_purchases(purchases, customers).collect()}
    assert orphans == {8: "unknown_customer", 12: "null_customer"}
    bad = {r.TransID: r.reason for r in ops.purchase_validation(purchases).collect()}
    assert bad == {12: "null_customer", 13: "null_total"}
    checked = {r.CustID: r.reasons for r in ops.customer_validation(customers).collect()}
    assert checked == {1: ["age_out_of_range"],
                       7: ["name_missing", "age_missing", "salary_missing", "address_missing"]}


def test_whole_cents_rule(spark):
    df = spark.createDataFrame([(1, 1, 10.005, 1), (2, 1, 9.99, 1), (3, 1, 2000.0, 16)],
                               "TransID long, CustID long, TransTotal double, TransNumItems int")
    got = {r.TransID: r.reason for r in ops.purchase_validation(df).collect()}
    assert got == {1: "bad_total", 2: "bad_total", 3: "bad_items"}


def test_histogram_on_exact_cents(spark):
    df = spark.createDataFrame([(99.99,), (100.0,), (2000.0,), (None,)], "TransTotal double")
    assert rows(ops.spend_histogram(df)) == [(0, 1, 99.99), (100, 1, 100.0), (2000, 1, 2000.0)]


def test_dedup_and_counts(purchases):
    doubled = purchases.unionByName(purchases.where("TransID < 3"))
    assert ops.dedup_purchases(doubled).count() == purchases.count()
    shares = ops.customer_purchase_counts(doubled).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    assert sum(r.purchases for r in shares) == doubled.count()


def test_times_are_utc(spark, purchases):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = ops.daily_revenue(purchases.withColumn(
            "TransTime", F.to_timestamp(F.lit("2026-01-05 02:00:00+00:00")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(day[0].day) == "2026-01-05"


def test_late_purchases(spark):
    df = spark.createDataFrame([(1,), (2,)], "TransID long").select(
        "TransID", F.to_timestamp(F.lit("2026-01-01 00:00:00")).alias("TransTime"),
        F.when(F.col("TransID") == 1, F.to_timestamp(F.lit("2026-01-01 02:00:00")))
        .otherwise(F.to_timestamp(F.lit("2026-01-01 02:00:01"))).alias("LoadTime"))
    got = ops.late_purchases_audit(df).collect()
    assert [r.TransID for r in got] == [2] and abs(got[0].delay_minutes - 120.0166666) < 1e-4


def test_sample_depends_on_id_only(spark, purchases):
    big = spark.range(20000).select(F.col("id").alias("TransID"))
    a = {r.TransID for r in ops.purchase_sample(big.repartition(3)).collect()}
    b = {r.TransID for r in ops.purchase_sample(big.repartition(11)).collect()}
    assert a == b and abs(len(a) - 200) < 4 * math.sqrt(20000 * 0.01 * 0.99)


def test_percentiles_and_distinct_buyers(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("TransTotal"))
    got = rows(ops.spend_percentiles_approx(df))
    assert got == [(0.1, 100.0), (0.25, 250.0), (0.5, 500.0), (0.75, 750.0), (0.9, 900.0)]
    buyers = spark.range(5000).select((F.col("id") % 1500).alias("CustID"), F.when(
        F.col("id") < 200, F.to_timestamp(F.lit("2026-01-01 05:00:00"))).otherwise(
        F.to_timestamp(F.lit("2026-01-02 05:00:00"))).alias("TransTime"))
    got = {str(r.day): r.approx_buyers for r in ops.distinct_buyers_approx(buyers).collect()}
    assert got["2026-01-01"] == 200 and abs(got["2026-01-02"] - 1500) < 0.15 * 1500


def test_schema_check(spark, purchases):
    assert bind_schema(purchases.withColumn("extra", F.lit(1))).columns == \
        [f.name for f in PURCHASE_CORE.fields]
    with pytest.raises(ValueError, match="TransNumItems"):
        bind_schema(purchases.drop("TransNumItems"))
    with pytest.raises(ValueError, match="TransID"):
        bind_schema(purchases.withColumn("TransID", F.col("TransID").cast("string")))
    typed = bind_schema(purchases.withColumn("TransNumItems", F.col("TransNumItems").cast("short")),
                        PURCHASES)
    assert typed.schema == PURCHASES


def test_approximate_median_is_exact_below_ten_thousand(spark):
    values = [(1, float((i * 7919) % 9973) / 7.0) for i in range(9000)]
    df = spark.createDataFrame(values, "TransNumItems int, TransTotal double").repartition(8)
    got = ops.basket_stats(df).collect()[0].MedianSpent
    ordered = sorted(v for _, v in values)
    assert got == ordered[math.ceil(len(ordered) / 2) - 1]


@pytest.mark.parametrize("q", [0.01, 0.25, 0.5, 0.9, 1.0])
def test_exact_quantile_property(spark, q):
    import random
    rnd = random.Random(int(q * 1000))
    values = [(rnd.choice([1, 2, 3, None]), float(rnd.choice(range(40))) if rnd.random() > 0.05
               else None) for _ in range(3000)]
    values += [(4, 7.5)]
    df = spark.createDataFrame(values, "k int, v double").repartition(5)
    got = {r.k: (r.n, r.value) for r in exact_lower_quantile(df, ["k"], "v", q,
                                                             buckets=6).collect()}
    groups = {}
    for k, v in values:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vs in groups.items():
        vs.sort()
        assert got[k] == (len(vs), vs[max(1, math.ceil(q * len(vs))) - 1])


def test_tables_with_a_missing_or_mistyped_column_fail(spark, workdir):
    good = spark.createDataFrame(PURCHASE_ROWS, PURCHASE_CORE)
    good.drop("TransTotal").write.parquet(f"{workdir}/missing/purchases.parquet")
    good.withColumn("TransTotal", F.lit("ten")).write.parquet(f"{workdir}/mistyped/purchases.parquet")
    good.write.parquet(f"{workdir}/older/purchases.parquet")
    for report in (spending.bind_purchase_schema, spending.small_purchases):
        for case in ("missing", "mistyped"):
            with pytest.raises(ValueError, match="TransTotal"):
                report(spark, f"{workdir}/{case}")
        assert report(spark, f"{workdir}/older").count() > 0
