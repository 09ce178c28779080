import hashlib

import numpy as np
import pytest

from tablewise.llm import vector_codes
from tablewise.llm.vector_codes import BoxTree, coded_vectors, nearest_entries


def brute_force(points, entries):
    apart = ((points[:, None, :] - entries[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1)


@pytest.mark.parametrize("kind", ["spread", "clustered", "ties"])
@pytest.mark.parametrize("count, entries", [(1, 1), (3, 3), (700, 5), (2000, 64)])
def test_tree_finds_the_entries_of_a_full_comparison(kind, count, entries):
    draw = np.random.default_rng(5)
    points = {"spread": draw.integers(-90, 90, (count, 4)),
              "clustered": draw.integers(-5, 5, (count, 4)) + 400 * draw.integers(0, 4, (count, 1)),
              "ties": draw.integers(0, 2, (count, 4))}[kind]
    book = points[:entries]
    nearest, number, sums, _ = nearest_entries(BoxTree(points, 8), points, book)
    assert (nearest == brute_force(points, book)).all()
    for entry in range(entries):
        assert number[entry] == (nearest == entry).sum()
        assert (sums[entry] == points[nearest == entry].sum(axis=0)).all()


def test_whole_nodes_are_assigned_without_distances():
    draw = np.random.default_rng(5)
    centres = np.array([[0, 0], [1000, 0], [0, 1000], [1000, 1000]])
    points = centres[draw.integers(0, 4, 4096)] + draw.integers(-9, 9, (4096, 2))
    *_, computed = nearest_entries(BoxTree(points, 8), points, centres)
    assert computed < 4096 * 4 / 50


def expected(rows, parts=16, entries=64, rounds=2):
    """The contents of the result, by comparing everything with everything."""
    kept = sorted((key, [int(np.floor(256 * float(np.float32(x)))) for x in vector], label)
                  for key, vector, label in rows
                  if vector is not None and all(x is not None and np.isfinite(x) for x in vector))
    points = np.array([row[1] for row in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        codes = np.stack([brute_force(points[:, p], books[p]) for p in range(parts)], axis=1)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    own = points[codes[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(axis=0) // len(own)
    error = sum(((points[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(parts))
    by_label = {}
    for (_, _, label), one in zip(kept, error):
        by_label[label] = by_label.get(label, 0) + int(one)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return [(key, "".join(f"{c:02x}" for c in code), int(one), by_label[label], digest)
            for (key, _, label), code, one in zip(kept, codes, error)]


def test_codes_equal_a_full_comparison(spark, workdir):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.float32(draw.normal(0, 0.12, 64))], int(i % 3) if i % 7 else None)
            for i in range(300)]
    rows += [(300, None, 1), (301, [None] * 64, 1), (302, [float("nan")] * 64, 2), (303, rows[5][1], 9)]
    (spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
     .selectExpr("*", "'x' as code", "1 as error", "2 as part").repartition(3)
     .write.parquet(f"{workdir}/embeddings.parquet"))
    found = sorted(tuple(row) for row in coded_vectors(spark, workdir).collect())
    assert found == expected(rows)


def test_few_and_no_vectors(spark, workdir):
    rows = [(1, [0.5] * 64, None), (2, [0.25] * 64, None), (2, [0.25] * 64, None)]
    schema = "vec_id bigint, embedding array<float>, label int"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/few/embeddings.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{workdir}/none/embeddings.parquet")
    assert sorted(tuple(row) for row in coded_vectors(spark, f"{workdir}/few").collect()) == expected(rows)
    none = coded_vectors(spark, f"{workdir}/none")
    assert none.count() == 0
    assert none.dtypes == coded_vectors(spark, f"{workdir}/few").dtypes


def test_blocks_do_not_change_the_fit(spark):
    draw = np.random.default_rng(2)
    vectors = spark.createDataFrame([(i, [int(x) for x in draw.integers(-50, 50, 8)]) for i in range(200)],
                                    "key bigint, weights array<int>")
    start = vector_codes.first_codebooks(vectors, parts=2, entries=10)
    whole = vector_codes.fit_codebooks(vectors.repartition(1), start)
    cut = vector_codes.fit_codebooks(vectors.repartition(5), start, block=7, leaf=2)
    assert (whole == cut).all()
