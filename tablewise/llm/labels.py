"""Labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.text import training_rows


def labelled_sample(labels: DataFrame, label: str, folds: int, held_out: int,
                    limit: int) -> DataFrame:
    """``key, label`` (0 or 1) of about ``limit`` labelled training documents at most.

    All of them if there are no more; otherwise those with the lowest hashes of their ids. Labels
    that are null or neither 0 nor 1 are left out; repeated ones count once, 1 before 0.
    """
    known = (labels.select(F.col("doc_id").alias("key"), F.col(label).cast("double").alias("label"))
             .where(F.col("key").isNotNull() & F.col("label").isin(0.0, 1.0))
             .where(training_rows("key", folds, held_out))
             .groupBy("key").agg(F.max("label").alias("label")))
    count = known.count()
    if count <= limit:
        return known
    steps = 1 << 30
    return known.where(F.pmod(F.xxhash64("key"), F.lit(steps)) < int(steps * limit / count))
