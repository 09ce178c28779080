"""Hot keys: one table with a third of all registrations, one customer with a third of all
purchases. Results with broadcasts off and skewed partitions split must equal the defaults."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tablewise.operators import graph, model, purchases, tracing

from .conftest import rows

FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture()
def skewed(spark):
    """Made-up event and shop tables in which key 7 holds a third of the rows."""
    people = spark.range(6000).select(
        F.col("id"), F.concat(F.lit("p"), F.col("id").cast("string")).alias("name"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000 + 100)
        .alias("table_i"),
        F.when(F.col("id") % 17 == 0, F.lit("sick")).otherwise(F.lit("not-sick")).alias("test"))
    customers = spark.range(300).select(
        F.col("id").alias("CustID"), F.lit("c").alias("Name"),
        (18 + F.col("id") % 70).cast("int").alias("Age"), F.lit("a").alias("Address"),
        (1000 + F.col("id") * 10).cast("int").alias("Salary"))
    shop = spark.range(9000).select(
        F.col("id").alias("TransID"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 300).alias("CustID"),
        (10 + (F.col("id") * 37) % 1990).cast("double").alias("TransTotal"),
        (1 + F.col("id") % 15).cast("int").alias("TransNumItems"),
        F.lit("d").alias("TransDesc"))
    return people, customers, shop


def _rounded(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows(df)]


@contextmanager
def _settings(spark, settings):
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _both(spark, build):
    default = _rounded(build())
    with _settings(spark, FORCED):
        forced = _rounded(build())
    return default, forced


def test_hot_table(spark, skewed):
    people, _, _ = skewed
    for build in (lambda: tracing.exposed_attendees(people),
                  lambda: tracing.exposure_by_table(people),
                  lambda: tracing.orphan_reports(
                      people.select(F.when(F.col("id") % 10 == 0, F.col("id") + 100000)
                                    .otherwise(F.col("id")).alias("id"), "test",
                                    F.lit(None).cast("timestamp").alias("tested_at"),
                                    F.lit(None).cast("timestamp").alias("received_at")),
                      people.drop("test")),
                  lambda: graph.exposure_components(people)):
        default, forced = _both(spark, build)
        assert default == forced and default


@pytest.mark.parametrize("report", [
    lambda people: tracing.exposed_attendees(people),
    lambda people: tracing.exposed_from_reports(people.drop("test"), people.select("id", "test"))])
def test_hot_table_is_split(spark, skewed, report):
    """The tasks that join the people of a table hold parts of the hot one."""
    with _settings(spark, FORCED | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        found = report(skewed[0])
        found.collect()
        assert "SortMergeJoin(skew=true) [table_i" in found._jdf.queryExecution().executedPlan().toString()


def test_hot_customer(spark, skewed):
    _, customers, shop = skewed
    for build in (lambda: purchases.overspenders(shop, customers),
                  lambda: purchases.cohort_spend(shop, customers),
                  lambda: model.spend_features(shop, customers),
                  lambda: model.spend_item_mean_baseline(model.spend_features(shop, customers))):
        default, forced = _both(spark, build)
        assert default == forced and default
