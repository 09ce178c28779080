import hashlib
import random

import pytest

from tablewise.llm.fingerprints import compare_neighbours, fingerprint, fingerprints, likeness
from tests.llm.corpus import ODD, prose


def test_likeness_falls_with_the_share_that_changes():
    draw = random.Random(1)
    for _ in range(20):
        text, other = (prose(draw, 300).encode() for _ in range(2))
        scores = [likeness(fingerprint(text), fingerprint(text[:len(text) - cut] + other[:cut]))
                  for cut in (0, 20, len(text) // 4, len(text))]
        assert scores == sorted(scores, reverse=True)
        assert scores[0] == 1 and scores[1] > 0.9 and scores[2] > scores[3] + 0.15


def test_short_and_long_texts():
    texts = ["", "a", "abc", "short text", "long " * 30_000]
    for text in texts:
        own = fingerprint(text.encode())
        assert len(own) == 2 + 256 * 2 // 4
        assert all(0 <= likeness(own, fingerprint(other.encode())) <= 1 for other in texts)
        assert likeness(own, own) == 1


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_every_document_meets_the_next_one(spark, ranges):
    draw = random.Random(2)
    rows = [(i * 7 % 101, prose(draw, draw.randint(1, 60)) + " ü€") for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "1 as key", "2 as fingerprint", "'x' as task").repartition(4)
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {row.doc_id: row for row in compare_neighbours(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    texts = [text for _, text in sorted(rows)]
    assert sorted(found) == list(range(101))
    for i, text in enumerate(texts):
        following, quarter = texts[(i + 1) % 101], len(text) // 4
        edited = (text[:len(text) - quarter] + following[:quarter]).encode()
        own, changed, other = (fingerprint(data) for data in (text.encode(), edited, following.encode()))
        assert tuple(found[i]) == (i, len(text), hashlib.sha256(edited).hexdigest(), own, changed,
                                   likeness(own, changed), likeness(own, other))


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id bigint, text string"
    found = compare_neighbours(spark.createDataFrame(ODD, schema)).collect()
    assert sorted(row.n_chars for row in found) == sorted(len(text or "") for _, text in ODD)
    assert compare_neighbours(spark.createDataFrame([], schema)).count() == 0
    only, = compare_neighbours(spark.createDataFrame([(1, "by itself")], schema)).collect()
    assert only.near_next == 1
    assert fingerprints(spark.createDataFrame(ODD, schema)).where("fingerprint is null").count() == 0
