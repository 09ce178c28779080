"""Text folders as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as rows ``path, value``: one row per line, without the line
    break. Files are split across tasks, so a folder of any size is read in parallel."""
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value")))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as ``line_id, path, line_no, line`` with 1-based line numbers.

    Large files are split across tasks as usual. Within a split, lines arrive in file order
    and ``monotonically_increasing_id`` numbers them consecutively, so a line's number is its
    position in its split plus the number of lines in the earlier splits of the same file. The
    per-split counts (one row per split) are the only extra shuffle; no file is read whole by
    one task.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("line_id"),
                     F.col("value").alias("line")))
    blocks = lines.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("line_id").alias("_first"))
    earlier = (Window.partitionBy("path").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (lines.join(blocks, ["path", "_block"])
            .select("line_id", "path",
                    (F.col("_before") + F.col("line_id") - F.col("_first") + 1)
                    .cast("int").alias("line_no"), "line"))
