"""Exact top-k search by inner product with block-at-a-time pruning.

Documents are integer weights per term (the components of a quantised vector). They are dealt to
shards of bounded size; within a shard, ranges of documents in key order form blocks, each with
a forward index (its weights) and the greatest and least weight of every term. For a query, the
sum over its terms of the greatest possible contribution bounds every score in a block. Blocks
are visited in falling order of that bound until it drops below the query's k-th best score, so
the result is exact. Groups of queries meet every shard once; the best k per shard are merged.

Ties go to the smaller key. Weights null, or holding null or non-finite components, take no
part; a shorter vector has weight 0 in its missing terms; exact repeats of a row count once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.text import read

#: Above this, sums of products could lose digits in double precision.
_EXACT = 2.0 ** 53


def quantised(vector: str, steps: int) -> Column:
    """``floor(steps * x)`` of each component, null where the vector takes no part."""
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * F.lit(float(steps)))))


def _matrix(rows: pd.Series, terms: int) -> np.ndarray:
    """One row of weights per document; integers of any size that a double holds exactly."""
    out = np.zeros((len(rows), terms))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def search_shard(query_keys: np.ndarray, queries: np.ndarray, keys: np.ndarray,
                 documents: np.ndarray, k: int, block: int = 512) -> tuple[np.ndarray, ...]:
    """``(query index, key, score)`` of each query's ``k`` best documents other than itself."""
    size = np.abs(queries).max(initial=0) * np.abs(documents).max(initial=0) * queries.shape[1]
    if size >= _EXACT:  # whole numbers instead of doubles: slower, never rounded
        queries, documents = queries.astype(np.int64), documents.astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys, documents = keys[order], documents[order]
    starts = np.arange(0, len(keys), block)
    greatest = np.maximum.reduceat(documents, starts)
    least = np.minimum.reduceat(documents, starts)
    bounds = np.maximum(queries, 0) @ greatest.T + np.minimum(queries, 0) @ least.T
    visit = np.argsort(-bounds, axis=1, kind="stable")
    row = np.arange(len(queries))
    lowest = np.iinfo(np.int64).min if bounds.dtype == np.int64 else -np.inf
    kth = np.full(len(queries), lowest, bounds.dtype)
    best = (np.empty(0, np.int64), np.empty(0, keys.dtype), np.empty(0, bounds.dtype))
    for step in range(len(starts)):
        turn = visit[:, step]
        active = bounds[row, turn] >= kth
        if not active.any():
            break
        found = [best]
        for b in np.unique(turn[active]):
            who = np.flatnonzero(active & (turn == b))
            inside = slice(starts[b], starts[b] + block)
            scores = queries[who] @ documents[inside].T
            hit = (scores >= kth[who, None]) & (keys[inside][None, :] != query_keys[who, None])
            i, j = np.nonzero(hit)
            found.append((who[i], keys[inside][j], scores[i, j]))
        who, key, score = (np.concatenate(part) for part in zip(*found))
        ranked = np.lexsort((key, -score, who))
        who, key, score = who[ranked], key[ranked], score[ranked]
        first = np.searchsorted(who, who)
        rank = np.arange(len(who)) - first
        full = rank == k - 1
        kth[who[full]] = score[full]
        top = rank < k
        best = who[top], key[top], score[top]
    return best


def top_k(queries: DataFrame, documents: DataFrame, k: int, shard_rows: int = 16384,
          group_rows: int = 1024) -> DataFrame:
    """The ``k`` documents with the greatest inner product for each query.

    Both tables have ``key bigint, weights array<bigint>``. Returns ``query_id, rank`` (from 1)
    ``, key, score``; a query meets every document but those with its own key.
    """
    queries = queries.select("key", "weights").dropna().distinct()
    documents = documents.select("key", "weights").dropna().distinct()
    sizes = documents.agg(F.count(F.lit(1)), F.max(F.size("weights"))).first()
    asked = queries.agg(F.count(F.lit(1)), F.max(F.size("weights"))).first()
    terms = max(sizes[1] or 0, asked[1] or 0, 1)
    shards, groups = -(-sizes[0] // shard_rows) or 1, -(-asked[0] // group_rows) or 1
    spread = F.xxhash64("key", "weights")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    left = (queries.withColumn("group", F.pmod(spread, F.lit(groups)))
            .withColumn("shard", every(shards)))
    right = (documents.withColumn("shard", F.pmod(spread, F.lit(shards)))
             .withColumn("group", every(groups)))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "key": [], "score": []}).astype("int64")
        names = asked["key"].to_numpy()
        who, key, score = search_shard(names, _matrix(asked["weights"], terms),
                                       held["key"].to_numpy(), _matrix(held["weights"], terms), k)
        return pd.DataFrame({"query_id": names[who], "key": key, "score": score.astype("int64")})

    found = (left.groupBy("group", "shard").cogroup(right.groupBy("group", "shard"))
             .applyInPandas(search, "query_id bigint, key bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "key", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, to review clusters."""
    vectors = read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("key"), quantised("embedding", 64).alias("weights"))
    found = top_k(vectors.where(F.col("key") % 20 == 0), vectors, k=20)
    return found.withColumnRenamed("key", "vec_id")
