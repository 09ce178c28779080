"""Purchase reports over the purchase load stream.

``purchases`` is a streaming DataFrame of purchase rows arriving in load order. Rows sharing a
``TransID`` are copies (same values, same ``LoadTime``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.functions.money import cents, cents_to_amount
from tablewise.operators.ordered import hour_of, running_total
from tablewise.operators.purchases import utc_date
from tablewise.sources.tables import CSV_TIMESTAMP_FORMAT
from tablewise.streaming.snapshots import BatchLog, CombinedTable
from tablewise.streaming.runner import start


def small_purchases_stream(purchases: DataFrame, output: str, checkpoint: str,
                           max_total: float = 100.0,
                           trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Append every purchase with ``TransTotal <= max_total`` to a CSV folder with headers,
    exactly once (repeated input rows stay repeated)."""
    small = purchases.where(F.col("TransTotal") <= F.lit(max_total))
    writer = (small.writeStream.format("csv").outputMode("append").option("path", output)
              .option("header", "true").option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("timestampFormat", CSV_TIMESTAMP_FORMAT))
    return start(writer, checkpoint, trigger,
                 spark=purchases.sparkSession, state_partitions=state_partitions)


def _uncounted(batch: DataFrame, counted: BatchLog, batch_id: int) -> DataFrame:
    """The batch's transactions that no earlier batch had, with their ``load_day``.

    A copy has the load time of its original, so a batch is compared with the days it holds, which file
    statistics find, and a file that arrives late, however late, is counted once."""
    fresh = batch.withColumn("load_day", utc_date("LoadTime")).dropDuplicates(["TransID"])
    seen = counted.read(batch.sparkSession, before=batch_id)
    if seen is None:
        return fresh
    days = [row.load_day for row in batch.select(utc_date("LoadTime").alias("load_day")).distinct().collect()]
    return fresh.join(seen.where(F.col("load_day").isin(days)).select("TransID"), "TransID", "left_anti")


def _spend(output: str) -> CombinedTable:
    return CombinedTable(output, ["CustID"], {"purchases": F.sum, "cents": F.sum})


def customer_spend_stream(purchases: DataFrame, output: str, checkpoint: str,
                          trigger: dict | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Running distinct purchases and exact spend per customer. Each micro-batch is aggregated per
    customer and added to the totals in ``<output>``, which :func:`read_customer_spend` reads; the
    transactions counted so far are kept in ``<output>/counted``."""
    totals, counted = _spend(output), BatchLog(f"{output.rstrip('/')}/counted")
    known = purchases.where(F.col("CustID").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = (_uncounted(batch.select("TransID", "CustID", "TransTotal", "LoadTime"), counted, batch_id)
                 .persist())
        if not fresh.isEmpty():
            totals.add(fresh.select("CustID", F.lit(1).alias("purchases"), cents("TransTotal").alias("cents")),
                       batch_id)
            counted.append(fresh.select("TransID", "load_day"), batch_id)
        fresh.unpersist()

    return start(known.writeStream.foreachBatch(merge), checkpoint, trigger,
                 spark=purchases.sparkSession, state_partitions=state_partitions)


def read_customer_spend(spark, output: str) -> DataFrame:
    return _spend(output).read(spark).select(
        "CustID", F.col("purchases").cast("bigint").alias("purchases"),
        F.coalesce(cents_to_amount("cents"), F.lit(0.0)).alias("spent"))


def overspend_alerts_stream(purchases: DataFrame, customers: DataFrame, output: str, checkpoint: str,
                            trigger: dict | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Alert each customer once, at the purchase that takes their total spend above their salary.

    Purchases count in the order of ``LoadTime``, then ``TransID``, and must arrive in that order; those
    of one micro-batch may be in any. Alerts are appended to ``<output>/alerts``, which
    :func:`read_overspend_alerts` reads. ``<output>/spend`` holds what customers without an alert have spent
    and ``<output>/counted`` the transactions counted so far.

    Only customers who can cross their salary in a micro-batch have their purchases put in order, and
    those of a busy customer are ordered hour by hour, in many tasks.
    """
    output = output.rstrip("/")
    alerts, counted = BatchLog(f"{output}/alerts"), BatchLog(f"{output}/counted")
    spend = CombinedTable(f"{output}/spend", ["CustID"], {"cents": F.sum})
    salaries = customers.where(F.col("Salary").isNotNull()).select("CustID", "Salary")
    limit = F.col("Salary").cast("bigint") * 100

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # read for its load days, then for its transactions
        fresh = (_uncounted(batch, counted, batch_id)
                 .withColumn("cents", F.coalesce(cents("TransTotal"), F.lit(0))).persist())
        nothing_new = fresh.isEmpty()
        batch.unpersist()
        if not nothing_new:
            watched, alerted = salaries, alerts.read(spark, before=batch_id)
            if alerted is not None:
                watched = watched.join(alerted.select("CustID"), "CustID", "left_anti")
            gains = (fresh.groupBy("CustID").agg(F.sum("cents").alias("cents"),
                                                 F.sum(F.greatest("cents", F.lit(0))).alias("most"))
                     .join(watched, "CustID"))
            before = spend.read(spark, before=batch_id)
            known = (gains.withColumn("spent", F.lit(0).cast("bigint")) if before is None else gains.join(
                before.select("CustID", F.col("cents").alias("spent")), "CustID", "left").fillna(0, ["spent"])).persist()
            spend.add(known.select("CustID", "cents"), batch_id)
            near = known.where(F.col("spent") + F.col("most") > limit).select("CustID", "Salary", "spent")
            theirs = fresh.join(near, "CustID").persist()  # running_total reads its rows twice
            ordered = running_total(theirs, "CustID", ["LoadTime", "TransID"], "cents",
                                    hour_of("LoadTime"), name="gained")
            total = F.col("spent") + F.col("gained")
            crossing = (ordered.where(total > limit).groupBy("CustID", "Salary")
                        .agg(F.min(F.struct("LoadTime", "TransID", total.alias("cents"))).alias("at")))
            alerts.append(crossing.select("CustID", "Salary", "at.*"), batch_id)
            counted.append(fresh.select("TransID", "load_day"), batch_id)
            theirs.unpersist()
            known.unpersist()
        fresh.unpersist()

    # A micro-batch reads every column chosen here, whichever of them it uses.
    used = purchases.where(F.col("CustID").isNotNull()).select("TransID", "CustID", "TransTotal", "LoadTime")
    return start(used.writeStream.foreachBatch(merge), checkpoint, trigger,
                 spark=purchases.sparkSession, state_partitions=state_partitions)


def read_overspend_alerts(spark, output: str) -> DataFrame:
    """``CustID, Salary, TransID, alerted_at, spent`` of every alert so far."""
    return BatchLog(f"{output.rstrip('/')}/alerts").read(spark).select(
        "CustID", "Salary", "TransID", F.col("LoadTime").alias("alerted_at"), cents_to_amount("cents").alias("spent"))


def _hours(output: str) -> CombinedTable:
    return CombinedTable(f"{output}/result", ["window_start", "window_end"], {"purchases": F.sum, "cents": F.sum})


def purchases_hourly_stream(purchases: DataFrame, output: str, checkpoint: str,
                            lateness_minutes: int = 120,
                            trigger: dict | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Hourly distinct purchases and exact revenue by purchase time. Rows loaded more than
    ``lateness_minutes`` after the purchase are left out.

    Each micro-batch adds its hours to ``<output>/result``. Rows arrive in load order, so an hour is
    final once any row, late ones and copies included, was loaded ``lateness_minutes`` after its end:
    later rows of that hour would be late. Hours that became final in a batch are appended once to
    ``<output>/final``. ``<output>/counted`` holds the transactions counted so far and
    ``<output>/clock`` the newest load time.
    """
    output = output.rstrip("/")
    hours, counted, final = _hours(output), BatchLog(f"{output}/counted"), BatchLog(f"{output}/final")
    clock = CombinedTable(f"{output}/clock", ["lateness"], {"loaded": F.max})
    lag = int(lateness_minutes) * 60_000_000

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("TransID", "TransTime", "TransTotal", "LoadTime").persist()
        now = batch.select(F.lit(lag).alias("lateness"), F.unix_micros("LoadTime").alias("loaded"))
        newest = now.agg(F.max("loaded")).first()[0]
        if newest is not None:
            earlier = clock.read(spark, before=batch_id)
            before = None if earlier is None else earlier.first().loaded
            on_time = F.unix_micros("LoadTime") - F.unix_micros("TransTime") <= F.lit(lag)
            fresh = _uncounted(batch.where(on_time), counted, batch_id).persist()
            hours.add(fresh.select(F.window("TransTime", "1 hour").alias("w"), F.lit(1).alias("purchases"),
                                   cents("TransTotal").alias("cents"))
                      .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                              "purchases", "cents"), batch_id)
            counted.append(fresh.select("TransID", "load_day"), batch_id)
            clock.add(now, batch_id)
            closes = F.unix_micros("window_end") + F.lit(lag)
            closed = hours.read(spark, before=batch_id + 1).where(closes <= newest)
            final.append(closed if before is None else closed.where(closes > before), batch_id)
            fresh.unpersist()
        batch.unpersist()

    return start(purchases.writeStream.foreachBatch(merge), checkpoint, trigger,
                 spark=purchases.sparkSession, state_partitions=state_partitions)


def read_hourly(spark, output: str, final_only: bool = False) -> DataFrame:
    """The hourly table of :func:`purchases_hourly_stream`: every hour seen so far, or with
    ``final_only`` only the hours that can no longer change."""
    output = output.rstrip("/")
    table = BatchLog(f"{output}/final") if final_only else _hours(output)
    return table.read(spark).select(
        "window_start", "window_end", F.col("purchases").cast("bigint").alias("purchases"),
        F.coalesce(cents_to_amount("cents"), F.lit(0.0)).alias("revenue"))
