import math
import random

import numpy as np
from pyspark.sql import functions as F

from tablewise.llm import topk


def _brute(rows, k, divisor):
    usable = {(key, tuple(math.floor(64 * x) for x in v)) for key, v in rows
              if key is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q, a in usable:
        if q % divisor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), d) for d, b in usable if d != q)
        found |= {(q, r + 1, d, -s) for r, (s, d) in enumerate(scored[:k])}
    return found


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, [0.5, -0.25, 0.0, 1.0]) for i in range(40)]
    rows += [(400, None), (405, [None, 0.1, 0.2, 0.3]), (410, [math.nan, 0.0, 0.0, 0.0]),
             (415, [math.inf, 0.0, 0.0, 0.0]), (420, []), (None, [0.1] * 4), rows[5], (425, [1.0, 1.0])]
    vectors = (spark.createDataFrame(rows, "key bigint, v array<double>")
               .withColumn("weights", topk.quantised("v", 64)).withColumn("score", F.lit("x")))
    found = topk.top_k(vectors.where("key % 5 = 0"), vectors, 7, shard_rows=90, group_rows=20)
    assert {tuple(r) for r in found.collect()} == _brute(rows, 7, 5)


def test_blocks_below_the_kth_score_are_not_scored():
    keys = np.arange(40)
    documents = np.repeat(np.array([[9.0], [1.0], [5.0], [2.0]]), 10, axis=0)
    who, key, score = topk.search_shard(np.array([100]), np.array([[2.0]]), keys, documents, 3, block=10)
    assert key.tolist() == [0, 1, 2] and score.tolist() == [18.0] * 3


def test_large_weights_stay_exact():
    big = 2.0 ** 30
    _, key, score = topk.search_shard(np.array([9]), np.array([[big, 1.0]]), np.array([1, 2]),
                                      np.array([[big, 1.0], [big, 0.0]]), 1)
    assert key.tolist() == [1] and score.tolist() == [2 ** 60 + 1]


def test_fewer_documents_than_asked_for_and_none(spark):
    one = spark.createDataFrame([(0, [1, 2])], "key bigint, weights array<bigint>")
    assert topk.top_k(one, one, 5).collect() == []
    none = one.limit(0)
    assert topk.top_k(none, none, 5).collect() == []
