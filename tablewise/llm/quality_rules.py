"""Rule-based document filtering with robust multivariate outlier rejection.

Two fixed rules drop very short and very repetitive documents. The rest are judged against their
own kind: for every language and source, a minimum-covariance-determinant estimate describes the
bulk of the documents' statistics, and a document too far from it (by Mahalanobis distance) is
rejected. Outliers cannot pull the estimate towards themselves, since it rests on the closest
``share`` of documents only.

The estimate is found by concentration steps over all documents: measure distances, keep the
closest share per group, and take mean and covariance anew. Each step is two aggregations of a
narrow table, so a source with a third of all documents is combined in every task. Small groups
lean on their language's estimate.

Null languages and sources form groups of their own. Null and empty texts have no words and fail
the first rule.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.statistics import ratios, text_counts
from tablewise.llm.text import read
from tablewise.session import scratch_path

#: The statistics compared, and the least spread each is taken to have: values that differ by
#: less are ordinary even where nearly all documents have the same one.
FEATURES = {"word_length": 0.5, "symbol_rate": 0.08, "duplicate_lines": 0.15, "repeated_words": 0.12,
            "capital_rate": 0.08, "digit_rate": 0.08, "stop_rate": 0.1, "mark_rate": 0.12}


def chi_square_share(x: float, freedom: int) -> float:
    """The share of a chi-square distribution up to ``x``."""
    a, half = freedom / 2, x / 2
    if half <= 0:
        return 0.0
    term = total = math.exp(a * math.log(half) - half - math.lgamma(a + 1))
    n = 1
    while term > 1e-17 * total:
        term *= half / (a + n)
        total += term
        n += 1
    return min(total, 1.0)


def chi_square_value(share: float, freedom: int) -> float:
    """The value up to which ``share`` of a chi-square distribution lies."""
    low, high = 0.0, 1000.0 + 10 * freedom
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < share else (low, middle)
    return high


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center``, with ``whiten`` the lower triangle
    that turns the covariance into the identity."""
    total, at = F.lit(0.0), 0
    for i in range(size):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col("whiten")[at] * (F.col("x")[j] - F.col("center")[j])
            at += 1
        total = total + part * part
    return total


def _estimates(size: int, least: list[float], prior: float, inflate: float):
    lower = np.tril_indices(size)

    def moments(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n, mean = sums[0], sums[1:size + 1] / sums[0]
        square = np.zeros((size, size))
        square[lower] = sums[size + 1:] / n
        square = square + np.tril(square, -1).T
        return n, mean, square - np.outer(mean, mean)

    def estimate(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centers, whitens = [], []
            for own, pooled in zip(frame["own"], frame["pooled"]):
                n, mean, spread = moments(np.asarray(own))
                _, all_mean, all_spread = moments(np.asarray(pooled))
                center = (n * mean + prior * all_mean) / (n + prior)
                cover = inflate * (n * spread + prior * all_spread) / (n + prior)
                cover += np.diag(np.square(least))
                centers.append(center)
                whitens.append(np.linalg.inv(np.linalg.cholesky(cover))[lower])
            yield pd.DataFrame({"kind": frame["kind"], "center": centers, "whiten": whitens})
    return estimate


def robust_estimates(rows: DataFrame, least: list[float], share: float = 0.75, steps: int = 4,
                     prior: float = 30.0) -> DataFrame:
    """Per ``kind``: the ``center`` and ``whiten`` of its documents' bulk.

    ``rows`` has ``kind, pool, x array<double>``; kinds of one pool support each other as if each
    also had ``prior`` of the pool's documents. The first subset are the rows closest to their
    kind's medians, in quartile ranges.
    """
    size = len(least)
    spark = rows.sparkSession
    path = scratch_path(spark, "outliers")
    quartiles = rows.groupBy("kind").agg(*(
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)))
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(least[i]))
              for i in range(size)]
    measured = rows.join(quartiles, "kind").withColumn(
        "distance", sum((((F.col("x")[i] - F.col(f"q{i}")[1]) / spread[i]) ** 2 for i in range(size)),
                        F.lit(0.0)))
    full = chi_square_value(share, size)
    inflate = share / chi_square_share(full, size + 2)
    values = [F.lit(1.0), *(F.col("x")[i] for i in range(size)),
              *(F.col("x")[i] * F.col("x")[j] for i in range(size) for j in range(i + 1))]
    names = [f"s{i}" for i in range(len(values))]
    for step in range(steps + 1):
        bound = measured.groupBy("kind").agg(F.percentile_approx("distance", share, 1000).alias("bound"))
        sums = (measured.join(bound, "kind").where(F.col("distance") <= F.col("bound"))
                .groupBy("kind", "pool").agg(*(F.sum(v).alias(n) for v, n in zip(values, names))))
        sums.write.parquet(f"{path}/sums-{step}")
        sums = spark.read.parquet(f"{path}/sums-{step}")
        pooled = sums.groupBy("pool").agg(F.array(*(F.sum(n) for n in names)).alias("pooled"))
        (sums.select("kind", "pool", F.array(*names).alias("own")).join(pooled, "pool")
         .mapInPandas(_estimates(size, least, prior, inflate),
                      "kind string, center array<double>, whiten array<double>")
         .write.parquet(f"{path}/estimates-{step}"))
        found = spark.read.parquet(f"{path}/estimates-{step}")
        measured = (rows.join(found, "kind")
                    .select("kind", "pool", "x", _distance(size).alias("distance")))
    return found


def judge_documents(docs: DataFrame, least_words: int = 20, most_repeated: int = 30,
                    tail: float = 1e-6) -> DataFrame:
    """Judge every document of ``doc_id, text, lang, source``.

    ``base_failed`` is set below ``least_words`` words or above ``most_repeated`` percent of
    repeated words; ``kept`` is set unless that is so or the document is an outlier, farther out
    than all but ``tail`` of its kind would be by chance.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "rules")
    name = F.concat_ws("\x1f", F.coalesce("lang", F.lit("\x00")), F.coalesce("source", F.lit("\x00")))
    (docs.select(F.col("doc_id").alias("key"), name.alias("kind"),
                 F.coalesce("lang", F.lit("\x00")).alias("pool"), text_counts("text").alias("counts"))
     .write.parquet(path))
    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    rates = ratios("counts")
    x = F.array(*(rates[f] if f == "word_length" else F.sqrt(rates[f]) for f in FEATURES))
    rows = spark.read.parquet(path).withColumn("x", x).withColumn(
        "base_failed", (words < least_words) | (100 * repeated > most_repeated * words))
    passed = rows.where(~F.col("base_failed")).select("kind", "pool", "x")
    estimates = robust_estimates(passed, list(FEATURES.values()))
    size = len(FEATURES)
    inside = _distance(size) <= chi_square_value(1 - tail, size)
    return (rows.join(estimates, "kind", "left")
            .select(F.col("key").alias("doc_id"), "counts.n_words", "counts.word_chars",
                    "counts.n_symbols", "counts.n_dup_lines", "counts.n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
                    _distance(size).alias("distance")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the fixed rules and the outlier test to every document."""
    return judge_documents(read(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
