"""Clustering of vectors around centroids: exact k-means with Shallot's search.

Vectors are whole numbers per component. Every vector remembers its nearest centroid, the
second-nearest one, an upper bound of the distance to the former and a lower bound of the distance
to all others. After the centroids have moved, the bounds are moved by as much, and most vectors
are seen to keep their centroid without any distance computed. For the others the search starts
from the closer one of the two remembered centroids. That one's neighbours are visited in order of
their distance from it, until they lie outside a ball around it that reaches as far as anything
closer than the second-nearest centroid found so far could lie; the ball shrinks with every better
find. Bounds are doubles with a margin; whatever they leave open is compared in integers, so the
result is that of a full comparison. Ties go to the smaller centroid number.

Each round reads the vectors with what they remember and writes them anew, without a shuffle. Only
vectors that changed their centroid are summed again; tasks send one sum per batch and centroid.

Vectors that are null, hold null or non-finite components, or have another number of components
than asked for take no part. Rows without an id are clustered but never seed a centroid; rows with
the same id count separately. With fewer vectors than centroids there are fewer centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.text import read
from tablewise.llm.topk import quantised
from tablewise.session import scratch_path
from tablewise.sources.files import remove_own_folder

#: Components stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 26
#: Share by which bounds are widened against rounding.
_MARGIN = 1e-9


def matrix(column: pa.ListArray) -> np.ndarray:
    """The rows of a column of equally long integer lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if np.abs(flat).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST} after scaling")
    return flat.reshape(len(column), -1)


def _squared(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


class Centroids:
    """The centroids of a round, how far each has moved, and their distances from each other."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        k = len(points)
        self.apart = np.sqrt(np.stack([_squared(points - point) for point in points]).astype(float))
        self.near = np.argsort(self.apart, axis=1, kind="stable")
        others = self.apart + np.diag(np.full(k, np.inf))
        self.half = others.min(axis=1) / 2
        moved = np.zeros(k) if before is None else np.sqrt(_squared(points - before).astype(float))
        self.moved = moved * (1 + _MARGIN)
        #: The furthest move of any centroid but the one in question.
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(k)])


def search(points: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray,
           lower: np.ndarray, centroids: Centroids) -> int:
    """Bring what the vectors remember up to date with ``centroids``, in place; returns how many
    distances between a vector and a centroid were computed."""
    upper += centroids.moved[cluster]
    lower -= centroids.others_moved[cluster]
    unsure = np.flatnonzero(upper * (1 + _MARGIN) + _MARGIN >= np.maximum(lower, centroids.half[cluster]))
    x, a, b = points[unsure], cluster[unsure], second[unsure]
    to_a, to_b = _squared(x - centroids.points[a]), _squared(x - centroids.points[b])
    swap = (to_b < to_a) | ((to_b == to_a) & (b < a))
    best, other = np.where(swap, b, a), np.where(swap, a, b)
    to_best, to_other = np.where(swap, to_b, to_a), np.where(swap, to_a, to_b)
    start, reach = best.copy(), np.sqrt(to_best.astype(float))
    computed, active = 2 * len(unsure), np.arange(len(unsure))
    for step in range(len(centroids.points)):
        turn = centroids.near[start[active], step]
        ball = (reach[active] + np.sqrt(to_other[active].astype(float))) * (1 + _MARGIN) + _MARGIN
        inside = centroids.apart[start[active], turn] <= ball
        active, turn = active[inside], turn[inside]
        if not len(active):
            break
        new = (turn != a[active]) & (turn != b[active])
        who, turn = active[new], turn[new]
        distance = _squared(x[who] - centroids.points[turn])
        computed += len(who)
        first = (distance < to_best[who]) | ((distance == to_best[who]) & (turn < best[who]))
        ahead = who[first]
        other[ahead], to_other[ahead] = best[ahead], to_best[ahead]
        best[ahead], to_best[ahead] = turn[first], distance[first]
        next_best = ~first & (distance < to_other[who])
        other[who[next_best]], to_other[who[next_best]] = turn[next_best], distance[next_best]
    cluster[unsure], second[unsure] = best, other
    upper[unsure] = np.sqrt(to_best.astype(float)) * (1 + _MARGIN)
    lower[unsure] = np.sqrt(to_other.astype(float)) * (1 - _MARGIN)
    return computed


_STATE = "key bigint, weights array<int>, cluster int, previous int, second int, upper double, lower double"


def _assign(centroids: Centroids):
    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key, weights, before = batch.column(0), batch.column(1), batch.column(2)
            cluster, second, upper, lower = (
                batch.column(i).to_numpy(zero_copy_only=False).copy() for i in (2, 4, 5, 6))
            cluster = np.maximum(cluster, 0)
            search(matrix(weights), cluster, second, upper, lower, centroids)
            yield pa.RecordBatch.from_arrays(
                [key, weights, pa.array(cluster, pa.int32()), before, pa.array(second, pa.int32()),
                 pa.array(upper), pa.array(lower)],
                ["key", "weights", "cluster", "previous", "second", "upper", "lower"])
    return assigned


def _changes(k: int):
    def changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What moved vectors add to the size and the sums of their new centroid and take from
        those of the old one."""
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column(0))
            points = np.column_stack((np.ones(len(points), np.int64), points))
            now, before = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            sums = np.zeros((k, points.shape[1]), np.int64)
            np.add.at(sums, now, points)
            np.subtract.at(sums, before[before >= 0], points[before >= 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(k), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                ["cluster", "sums"])
    return changes


def k_means(vectors: DataFrame, seeds: np.ndarray, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``key bigint, weights array<int>``) around ``seeds``, one row each.

    Each round assigns every vector to its nearest centroid and moves every centroid that has
    vectors to the floor of their mean; then vectors are assigned once more. Returns ``key, cluster,
    distance`` (squared) and the final centroids.
    """
    spark, k = vectors.sparkSession, len(seeds)
    path = scratch_path(spark, "centroids")
    state = vectors.select(
        "key", "weights", F.lit(-1).alias("cluster"), F.lit(-1).alias("previous"),
        F.lit(min(1, k - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    centroids, totals = Centroids(seeds), np.zeros((k, seeds.shape[1] + 1), object)
    for turn in range(rounds + 1):
        state.mapInArrow(_assign(centroids), _STATE).write.parquet(f"{path}/{turn}")
        state = spark.read.schema(_STATE).parquet(f"{path}/{turn}")
        if turn:
            remove_own_folder(spark, f"{path}/{turn - 1}")
        if turn == rounds:
            break
        changed = (state.where(F.col("cluster") != F.col("previous")).select("weights", "cluster", "previous")
                   .mapInArrow(_changes(k), "cluster int, sums array<bigint>")
                   .select("cluster", F.posexplode("sums").alias("place", "change"))
                   .groupBy("cluster", "place").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change")))
        for cluster, place, change in changed.collect():  # one number per centroid and component
            totals[cluster, place] += int(change)
        points = centroids.points.copy()
        for cluster, (size, *sums) in enumerate(totals):
            if size:
                points[cluster] = [total // size for total in sums]
        centroids = Centroids(points, centroids.points)
    final = centroids.points

    def distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster = batch.column(1).to_numpy(zero_copy_only=False)
                distance = _squared(matrix(batch.column(2)) - final[cluster])
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distance)],
                                                 ["key", "cluster", "distance"])

    return (state.select("key", "cluster", "weights")
            .mapInArrow(distances, "key bigint, cluster int, distance bigint"), final)


def seed_vectors(vectors: DataFrame, count: int, seed: int = 1) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of those."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    drawn = vectors.where(F.col("key").isNotNull()).orderBy(draw, "weights").select("weights").limit(count)
    return np.array([row[0] for row in drawn.collect()], np.int64)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings around 16 centroids; per vector its cluster and squared distance, with
    the inertia of the cluster and of all and a digest of the centroid."""
    vectors = (read(spark, folder, "embeddings")
               .select(F.col("vec_id").alias("key"), quantised("embedding", 64).cast("array<int>").alias("weights"))
               .where(F.size("weights") == 64))
    seeds = seed_vectors(vectors, 16)
    if not len(seeds):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, "
                                         "cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    assigned, centroids = k_means(vectors, seeds)
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(cluster, inertia, sum(sums.values()),
          hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
         for cluster, inertia in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per centroid, so the broadcast is as small as the model.
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select(F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                    "centroid_sha256"))
