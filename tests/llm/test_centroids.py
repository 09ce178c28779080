import hashlib

import numpy as np
import pytest

from tablewise.llm.centroids import Centroids, clustered_vectors, search


def fresh(count, k):
    return (np.zeros(count, np.int64), np.full(count, min(1, k - 1)), np.full(count, np.inf), np.zeros(count))


@pytest.mark.parametrize("k", [1, 2, 7, 40])
@pytest.mark.parametrize("spread", [1, 60])
def test_search_finds_the_nearest_centroid_in_every_round(k, spread):
    draw = np.random.default_rng(k)
    points = draw.integers(-spread, spread + 1, (500, 6))
    state, centroids = fresh(500, k), Centroids(points[:k])
    for _ in range(6):
        search(points, *state, centroids)
        squared = ((points[:, None] - centroids.points[None]) ** 2).sum(axis=2)
        assert (state[0] == squared.argmin(axis=1)).all()  # ties to the smaller number
        moved = centroids.points.copy()
        for i in range(k):
            if (state[0] == i).any():
                moved[i] = points[state[0] == i].sum(axis=0) // (state[0] == i).sum()
        centroids = Centroids(moved, centroids.points)


def test_bounds_spare_distances():
    draw = np.random.default_rng(3)
    centres = draw.integers(-500, 500, (30, 5))
    points = centres[draw.integers(0, 30, 3000)] + draw.integers(-20, 20, (3000, 5))
    state = fresh(3000, 30)
    first = search(points, *state, Centroids(centres))
    again = search(points, *state, Centroids(centres + 1, centres))
    assert first < 3000 * 30 and again < 300


def expected(rows, k=16, rounds=3):
    """The contents of the result, by comparing everything with everything."""
    kept = [(key, [int(np.floor(64 * float(np.float32(x)))) for x in vector]) for key, vector, _ in rows
            if vector is not None and len(vector) == 64 and all(x is not None and np.isfinite(x) for x in vector)]
    points = np.array([vector for _, vector in kept])
    drawn = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest())[:k]
    centroids = points[drawn]
    for turn in range(rounds + 1):
        squared = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = squared.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([points[cluster == i].sum(axis=0) // (cluster == i).sum()
                                  if (cluster == i).any() else centroids[i] for i in range(len(centroids))])
    distance = squared.min(axis=1)
    digests = [hashlib.sha256(",".join(str(x) for x in c).encode()).hexdigest() for c in centroids]
    return sorted((key, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digests[c])
                  for (key, _), c, d in zip(kept, cluster, distance))


def test_clusters_equal_a_full_comparison(spark, workdir):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.float32(draw.normal(i % 5 / 9, 0.1, 64))], 0) for i in range(400)]
    rows += [(400, None, 1), (401, [None] * 64, 1), (402, [float("inf")] * 64, 2), (403, [0.5] * 63, 2),
             (404, rows[5][1], 9), (405, [], 1)]
    (spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
     .selectExpr("*", "'x' as cluster", "1 as distance", "2 as key", "3 as weights").repartition(3)
     .write.parquet(f"{workdir}/embeddings.parquet"))
    assert sorted(tuple(row) for row in clustered_vectors(spark, workdir).collect()) == expected(rows)


def test_few_and_no_vectors(spark, workdir):
    rows = [(1, [0.5] * 64, None), (2, [0.25] * 64, None), (3, [0.25] * 64, None)]
    schema = "vec_id bigint, embedding array<float>, label int"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/few/embeddings.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{workdir}/none/embeddings.parquet")
    assert sorted(tuple(row) for row in clustered_vectors(spark, f"{workdir}/few").collect()) == expected(rows)
    assert clustered_vectors(spark, f"{workdir}/none").count() == 0
