"""Contact tracing as illness reports arrive.

``reports`` is a streaming DataFrame (for example ``spark.readStream.schema(REPORTS)
.parquet(folder)``); the seating chart is a static DataFrame. The columns of the seating chart
a stream needs are persisted (memory, spilling to disk) when the stream starts, so micro-batches
join against executor-held blocks instead of rescanning its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.functions.status import NOT_SICK, is_sick
from tablewise.operators.tracing import PERSON_COLUMNS, exposed_attendees
from tablewise.streaming.runner import start
from tablewise.streaming.snapshots import CombinedTable, VersionedTable


def reported_attendees_stream(reports: DataFrame, seating: DataFrame, output: str,
                              checkpoint: str, trigger: dict | None = None,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Append ``id, table_i`` for every (seating row, report) pair as reports arrive. A
    stream-static inner join: no state, exactly-once through the file sink."""
    seats = seating.select("id", "table_i").persist()
    pairs = reports.select("id").join(seats, "id", "inner").select("id", "table_i")
    writer = pairs.writeStream.format("parquet").outputMode("append").option("path", output)
    return start(writer, checkpoint, trigger,
                 spark=reports.sparkSession, state_partitions=state_partitions)


def exposed_from_reports_stream(reports: DataFrame, seating: DataFrame, output: str,
                                checkpoint: str, trigger: dict | None = None,
                                state_partitions: int | None = None) -> StreamingQuery:
    """Keep the exposure list of :func:`tablewise.operators.tracing.exposed_from_reports`
    current. Per micro-batch: merge the batch's statuses into the per-id status table
    (``<output>/status``), find the tables seating the reporting ids, recompute the exposure
    rows of only those tables and replace them in the result table (``<output>/result``)."""
    status_table = CombinedTable(f"{output}/status", ["id", "test"], {"_n": F.max})
    result_table = VersionedTable(f"{output}/result", PERSON_COLUMNS)
    seats = seating.select("id", "name", "table_i").persist()

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        statuses = (batch.select("id", F.coalesce("test", F.lit(NOT_SICK)).alias("test"))
                    .join(seats.select("id"), "id", "left_semi").distinct().persist())
        if statuses.isEmpty():
            statuses.unpersist()
            return
        status_table.add(statuses.withColumn("_n", F.lit(1)), batch_id)
        tables = (seats.join(statuses.select("id").distinct(), "id", "left_semi")
                  .where(F.col("table_i").isNotNull()).select("table_i").distinct())
        at_tables = seats.join(tables, "table_i", "left_semi")
        known = (status_table.read(spark, before=batch_id + 1).select("id", "test")
                 .join(at_tables.select("id").distinct(), "id", "left_semi"))
        people = (at_tables.join(known, "id", "left")
                  .select("id", "name", "table_i",
                          F.coalesce("test", F.lit(NOT_SICK)).alias("test")))
        result_table.replace(exposed_attendees(people), batch_id, replace_on=["table_i"],
                             touched=tables)
        statuses.unpersist()

    return start(reports.writeStream.foreachBatch(merge), checkpoint, trigger,
                 spark=reports.sparkSession, state_partitions=state_partitions)


def _sick_pairs(output: str) -> CombinedTable:
    return CombinedTable(output, ["table_i", "id"], {"received_at": F.min})


def table_concern_stream(reports: DataFrame, seating: DataFrame, output: str,
                         checkpoint: str, trigger: dict | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Tables of concern as sick reports arrive. Each micro-batch adds its pairs of a table and a sick
    person seated there to ``<output>``; :func:`read_table_concern` gives the tables."""
    pairs = _sick_pairs(output)
    seats = seating.where(F.col("table_i").isNotNull()).select("id", "table_i").persist()

    def merge(batch: DataFrame, batch_id: int) -> None:
        sick = (batch.where(is_sick("test")).select("id", "received_at")
                .join(seats, "id", "inner").select("table_i", "id", "received_at").persist())
        if not sick.isEmpty():
            pairs.add(sick, batch_id)
        sick.unpersist()

    return start(reports.writeStream.foreachBatch(merge), checkpoint, trigger,
                 spark=reports.sparkSession, state_partitions=state_partitions)


def read_table_concern(spark: SparkSession, output: str) -> DataFrame:
    """Per table of :func:`table_concern_stream`: the distinct sick people seated there and the arrival of
    the first sick report about one of them."""
    return (_sick_pairs(output).read(spark).groupBy("table_i")
            .agg(F.count(F.lit(1)).alias("sick_people"), F.min("received_at").alias("first_concern_at")))
