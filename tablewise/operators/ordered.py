"""Calculations in order within a key, for keys of any size.

A window over a key sorts all its rows in one task, which a customer with a tenth of all purchases
would hold up. Here a key's rows are cut into slices along their order (say, hours). Windows run
inside a slice; across slices only one row per slice is ordered. The slice must never fall as the
order rises. Rows whose key is null are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_of(time: str) -> Column:
    """The whole hours since 1970 of an instant, as a slice for rows ordered by it."""
    return F.floor(F.unix_micros(time) / F.lit(3_600_000_000)).cast("bigint")


def running_total(rows: DataFrame, key: str, order: list[str], value: str, part: Column,
                  name: str = "total") -> DataFrame:
    """``rows`` with the sum of ``value`` over the key's rows up to and including each one."""
    cut = rows.where(F.col(key).isNotNull()).withColumn("_slice", part)
    sums = cut.groupBy(key, "_slice").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, "_slice", F.sum("_sum").over(before).alias("_before"))
    inside = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.withColumn(name, F.sum(value).over(inside)).join(sums, [key, "_slice"])
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)) + F.coalesce("_before", F.lit(0)))
            .drop("_slice", "_before"))


def neighbour(rows: DataFrame, key: str, order: str, value: str, part: Column, name: str,
              following: bool = False) -> DataFrame:
    """``rows`` with ``value`` (never null) of the key's row before each one, or after it if
    ``following``; null for the first or last. ``order`` must tell a key's rows apart."""
    cut = rows.where(F.col(key).isNotNull()).withColumn("_slice", part)
    inside = Window.partitionBy(key, "_slice").orderBy(order)
    across = Window.partitionBy(key).orderBy("_slice")
    nearest, step = (F.min_by, F.lead) if following else (F.max_by, F.lag)
    edges = (cut.groupBy(key, "_slice").agg(nearest(value, order).alias("_edge"))
             .select(key, "_slice", step("_edge").over(across).alias("_edge")))
    return (cut.withColumn(name, step(value).over(inside)).join(edges, [key, "_slice"])
            .withColumn(name, F.coalesce(name, "_edge")).drop("_slice", "_edge"))
