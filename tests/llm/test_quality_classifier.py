import random

from pyspark.sql import functions as F

from tablewise.llm import quality_classifier as qc
from tests.llm.corpus import ODD, junk, prose


def test_rules_follow_every_path():
    text = """RandomForestClassificationModel
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 2 <= 0.25)
      Predict: 0.0
     Else (feature 2 > 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
"""
    low, high = (0, True, 1.5), (0, False, 1.5)
    assert qc.tree_rules(text) == {frozenset({low}), frozenset({high}), frozenset({low, (2, True, 0.25)}),
                                   frozenset({low, (2, False, 0.25)})}


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(1)
    rows = [(i, junk(draw) if i % 4 == 0 else prose(draw)) for i in range(240)]
    schema = "doc_id bigint, text string"
    docs = spark.createDataFrame(rows + ODD, schema).withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(240)] +
                                   [(1, None), (None, 1), (3, 7), (5, 1)], "doc_id bigint, quality int")
    found = qc.quality_scores(docs, labels).collect()
    assert len(found) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 240]
    assert len(held) > 40
    assert sum(r.predicted == int(r.doc_id % 4 != 0) for r in held) >= 0.95 * len(held)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.score for r in qc.quality_scores(docs, none).collect()] == [0.5, 0.5]
    assert qc.quality_scores(docs.limit(0), none).collect() == []
