"""Exact order statistics per group, without gathering a group in one task.

Each distinct value of a group is counted first, combined in every task. The counts are then cut into
ranges of group and value; a range's total tells which ranks lie in it, so only the ranges that
hold a wanted rank are searched, each in its own task. A huge group spans many ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import stored


def values_at(df: DataFrame, group_cols: Sequence[str], value_col: str, fractions: Sequence[float],
              buckets: int | None = None) -> DataFrame:
    """The value at rank ``ceil(q * n)`` (at least 1) of each group for every fraction ``q``.

    Returns the group columns, ``n`` (non-null values, repeats counted), ``q`` and ``value``. Groups
    without a non-null value have no row; null is a group like any other. ``buckets`` sets the number
    of ranges, by default that of shuffle partitions.
    """
    group = F.struct(*[F.col(name) for name in group_cols] or [F.lit(0)])
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(group.alias("_group"), F.col(value_col).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_count")))
    spread = [buckets] if buckets else []
    counts = stored(counts.repartitionByRange(*spread, "_group", "_value")
                    .withColumn("_range", F.spark_partition_id()), "value-counts")
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.greatest(F.lit(1), F.expr(
        f"({exact.numerator} * n + {exact.denominator - 1}) div {exact.denominator}")).alias("rank"))
        for q, exact in ((q, Fraction(repr(float(q)))) for q in fractions)])
    held = (counts.groupBy("_group", "_range").agg(F.sum("_count").alias("_held"))
            .withColumn("n", F.sum("_held").over(whole))
            .withColumn("_before", F.coalesce(F.sum("_held").over(before), F.lit(0)))
            .withColumn("_wanted", F.explode(wanted))
            .where((F.col("_wanted.rank") > F.col("_before"))
                   & (F.col("_wanted.rank") <= F.col("_before") + F.col("_held")))
            .select(F.col("_group").alias("_of"), F.col("_range").alias("_in"), "n", "_before", "_wanted.*"))
    upto = (Window.partitionBy("_group", "_range", "q").orderBy("_value")
            .rowsBetween(Window.unboundedPreceding, 0))
    found = (counts.join(held, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_in")))
             .withColumn("_upto", F.col("_before") + F.sum("_count").over(upto))
             .where((F.col("_upto") >= F.col("rank")) & (F.col("_upto") - F.col("_count") < F.col("rank"))))
    return found.select(*[F.col(f"_group.{name}").alias(name) for name in group_cols],
                        F.col("n").cast("bigint").alias("n"), "q", F.col("_value").alias("value"))


def exact_lower_quantile(df: DataFrame, group_cols: Sequence[str], value_col: str, q: float = 0.5,
                         buckets: int | None = None, out_col: str = "value") -> DataFrame:
    """One row per group with a non-null value: the group columns, ``n`` and ``out_col``, the value at
    rank ``ceil(q * n)``; for one half that is the lower median."""
    return (values_at(df, group_cols, value_col, [q], buckets)
            .select(*group_cols, "n", F.col("value").alias(out_col)))
