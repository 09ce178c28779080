"""A purchase history on disk, divided by purchase day and loaded batch by batch.

``<folder>/history`` holds every valid transaction once, ``<folder>/quarantine`` every invalid one with
the rule it fails; both are Parquet folders divided by ``day``, the UTC date of the purchase. A load only
ever adds files, and only to the days its batch has purchases for: it looks up which transactions
those days already hold and appends the others. So a batch can be loaded again, also after a
load that stopped half-way, and nothing doubles. Loads into one folder must not run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.money import cents_to_amount, sum_cents
from tablewise.operators.purchases import utc_date, validate_purchases
from tablewise.schemas import PURCHASES
from tablewise.sources.files import exists

_HISTORY = T.StructType([*PURCHASES.fields, T.StructField("day", T.DateType())])
_QUARANTINE = T.StructType([*PURCHASES.fields, T.StructField("reason", T.StringType()),
                            T.StructField("day", T.DateType())])


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The valid purchases loaded so far, with their ``day``; a filter on it skips other days' files."""
    return spark.read.schema(_HISTORY).parquet(f"{folder}/history")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid purchases loaded so far, with ``reason`` and ``day``."""
    return spark.read.schema(_QUARANTINE).parquet(f"{folder}/quarantine")


def _append_new(rows: DataFrame, schema: T.StructType, path: str) -> None:
    """Append the transactions that ``path`` does not hold yet."""
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(["TransID"])
    if exists(spark, path):
        days = [row.day for row in rows.select("day").distinct().collect()]  # one value per calendar day
        held = spark.read.schema(schema).parquet(path).where(F.col("day").isin(days))
        fresh = fresh.join(held.select("TransID"), "TransID", "left_anti")
    # One or a few tasks write each day: small days together, a busy one split by size.
    fresh.select(*schema.names).hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(path)


def load_purchases(batch: DataFrame, folder: str) -> None:
    """Load a batch of purchases into the history in ``folder``."""
    dated = batch.withColumn("day", utc_date("TransTime"))
    good, bad = validate_purchases(dated)
    _append_new(good, _HISTORY, f"{folder}/history")
    _append_new(bad, _QUARANTINE, f"{folder}/quarantine")


def history_by_day(history: DataFrame) -> DataFrame:
    """Purchases, items, exact revenue and the newest load time of each day."""
    return (history.groupBy("day")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("TransNumItems").cast("bigint").alias("items"),
                 cents_to_amount(sum_cents("TransTotal")).alias("revenue"), F.max("LoadTime").alias("last_loaded")))
