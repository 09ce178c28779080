"""Word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.operators.words import explode_tokens
from tablewise.streaming.snapshots import CombinedTable
from tablewise.streaming.runner import start


def _counts(output: str) -> CombinedTable:
    return CombinedTable(output, ["word"], {"count": F.sum})


def word_count_stream(lines: DataFrame, output: str, checkpoint: str,
                      trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Running token counts: each micro-batch counts its own tokens and adds them to the table at
    ``<output>``, which :func:`read_word_count` reads."""
    table = _counts(output)
    batch_tokens = explode_tokens(lines)

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("count")).persist()
        if not counts.isEmpty():
            table.add(counts, batch_id)
        counts.unpersist()

    return start(batch_tokens.writeStream.foreachBatch(merge), checkpoint, trigger,
                 spark=lines.sparkSession, state_partitions=state_partitions)


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    """The word count of all lines that :func:`word_count_stream` has read so far."""
    return _counts(output).read(spark).select("word", F.col("count").cast("bigint").alias("count"))
