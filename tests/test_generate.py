"""Generated tables keep their domains and do not depend on partitioning."""

from pyspark.sql import functions as F

from tablewise.sources import generate

from .conftest import rows


def test_domains(spark):
    att = generate.attendees(spark, 4000)
    stats = att.agg(F.min("table_i"), F.max("table_i"), F.count_distinct("test"),
                    F.avg((F.col("test") == "sick").cast("int"))).collect()[0]
    assert stats[0] >= 0 and stats[1] < 800 and stats[2] == 2 and 0.03 < stats[3] < 0.1
    assert generate.reports(att).where(F.col("test") != "sick").count() == 0
    cust = generate.customers(spark, 250)
    c = cust.agg(F.min("Age"), F.max("Age"), F.min("Salary"), F.max("Salary"),
                 F.min(F.length("Name")), F.max(F.length("Name"))).collect()[0]
    assert 18 <= c[0] and c[1] <= 100 and 1000 <= c[2] and c[3] <= 10000
    assert 10 <= c[4] and c[5] <= 20
    assert cust.where(F.col("Address").contains(",")).count() == 0
    pur = generate.purchases(spark, 5000, 250)
    p = pur.agg(F.min("TransTotal"), F.max("TransTotal"), F.min("TransNumItems"),
                F.max("TransNumItems"), F.min(F.length("TransDesc")),
                F.max(F.length("TransDesc")), F.max("CustID")).collect()[0]
    assert 10 <= p[0] and p[1] <= 2000 and p[2] >= 1 and p[3] <= 15
    assert 20 <= p[4] and p[5] <= 50 and p[6] < 250


def test_rows_do_not_depend_on_partitioning(spark):
    a = generate.purchases(spark, 3000, 100).repartition(2)
    b = generate.purchases(spark, 3000, 100).repartition(7)
    assert rows(a) == rows(b)


def test_tracing_invariants_on_generated_event(spark):
    from tablewise.operators import tracing
    att = generate.attendees(spark, 3000, seed=11)
    seating = generate.seating(att)
    reports = generate.reports(att).select(
        "id", "test", F.lit(None).cast("timestamp").alias("tested_at"),
        F.current_timestamp().alias("received_at"))
    assert rows(tracing.exposed_from_reports(seating, reports)) == \
        rows(tracing.exposed_attendees(att))
    assert rows(tracing.reported_attendees(seating, reports)) == \
        rows(tracing.sick_attendees(att).select("id", "table_i"))
    health = tracing.table_health(att).collect()
    assert sum(r.people for r in health) == 3000


def test_basket_bounds_on_generated_purchases(spark):
    from tablewise.operators import purchases as ops
    stats = ops.basket_stats(generate.purchases(spark, 20000, 300)).collect()
    assert len(stats) == 15
    assert all(r.MinSpent <= r.MedianSpent <= r.MaxSpent for r in stats)
