"""Starting streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          spark: SparkSession | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with its progress kept in ``checkpoint``. The default trigger processes
    everything available and stops; pass for example ``{"processingTime": "1 minute"}`` to
    keep running.

    ``state_partitions`` (with the stream's ``spark`` session) sets how many partitions the
    stream's state is split into. Spark fixes that number when the checkpoint is first created
    and later starts reuse it, so it is applied only while the query starts; the session's own
    setting is restored afterwards.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True}))
    if state_partitions is None or spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
