import random

import numpy as np
from pyspark.sql import functions as F

from tablewise.llm import toxicity
from tests.llm.corpus import ODD, RUDE, prose


def test_held_out_accuracy_and_sentences(spark):
    draw = random.Random(2)
    rows = [(i, prose(draw, extra=draw.sample(RUDE, 2) if i % 5 == 0 else ())) for i in range(400)]
    docs = spark.createDataFrame(rows + ODD, "doc_id bigint, text string").withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(2, None), (None, 1)],
                                   "doc_id bigint, toxic int")
    found = toxicity.toxicity_scores(docs, labels).collect()
    assert len(found) == len(rows) + len(ODD)
    known = [r for r in found if r.doc_id is not None and r.doc_id < 400]
    held = [r for r in known if r.held_out]
    assert sum(r.predicted == int(r.doc_id % 5 == 0) for r in held) >= 0.95 * len(held)
    for r in known:
        if r.doc_id % 5 == 0:
            assert any(word in s.text.lower() for s in r.sentences for word in RUDE)
    assert [r.score for r in found if r.doc_id in (9001, 9002)] == [0.0, 0.0]


def test_noisy_or_finds_the_guilty_trait():
    documents = [(1.0, 3, np.array([0, 1]), np.array([1, 2])) for _ in range(30)]
    documents += [(0.0, 3, np.array([1]), np.array([2])) for _ in range(60)]
    bias, weights = toxicity.fit_noisy_or(documents, 2)
    assert bias + weights[1] > 1 and bias + weights[2] < -2


def test_without_toxic_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "Some text. More text."), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert all(r.score < 0.01 and r.sentences == [] for r in toxicity.toxicity_scores(docs, none).collect())
    assert toxicity.toxicity_scores(docs.limit(0), none).collect() == []
