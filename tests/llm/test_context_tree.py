import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.llm import context_tree as ct
from tests.llm.corpus import ODD, prose


def _mixture(history, context, bit_prefix, depth=0):
    """Probability of a one by the textbook recursion: weigh a node against its children."""
    ones = sum(n for c, p, b, n in history if b)
    seen = sum(n for c, p, b, n in history)
    kt = lambda a, b: math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
    own = kt(ones, seen - ones)
    if depth == ct.DEPTH:
        return own, (ones + .5) / (seen + 1)
    inner, child = 0.0, None
    for last in {c[depth] for c, *_ in history}:
        part = [h for h in history if h[0][depth] == last]
        weight, one = _mixture(part, context, bit_prefix, depth + 1)
        inner += weight
        if last == context[depth]:
            child = one
    total = np.logaddexp(own, inner) + math.log(.5)
    estimate = (ones + .5) / (seen + 1)
    share = math.exp(own + math.log(.5) - total)
    return total, share * estimate + (1 - share) * (estimate if child is None else child)


def test_matches_the_recursion():
    words = {b"abab": 5, b"abba": 2, b"b": 9, ct.END: 3}
    events, sizes = ct.byte_events(list(words))
    counts = np.repeat(list(words.values()), sizes).astype(float)
    found = dict(zip(events.tolist(), ct.weigh_contexts(events, counts)))
    for event in set(events.tolist()):
        split = lambda e: [e >> 8 * i & 255 for i in range(ct.DEPTH, 0, -1)]
        total = 0.0
        for place in range(8):
            start = (event & 255) >> (8 - place)
            history = [(split(e), start, (e & 255) >> (7 - place) & 1, n)
                       for e, n in zip(events.tolist(), counts) if (e & 255) >> (8 - place) == start]
            one = _mixture(history, split(event), start)[1]
            total += math.log(one if (event & 255) >> (7 - place) & 1 else 1 - one)
        assert found[event] == pytest.approx(total)


def test_probabilities_of_one_context_sum_to_one():
    draw = np.random.default_rng(1)
    context = 0x2061620000 << 8
    events = np.concatenate((np.arange(256) + context, np.arange(256) + (0x2061 << 32)))
    counts = draw.integers(0, 3, len(events)).astype(float)
    assert np.exp(ct.weigh_contexts(events, counts)[:256]).sum() == pytest.approx(1)


def test_tree_weighed_in_many_tasks(spark):
    draw = random.Random(8)
    events, _ = ct.byte_events([prose(draw, 300).encode() for _ in range(20)])
    events, counts = np.unique(events, return_counts=True)
    counts[::7] = 0
    table = spark.createDataFrame(list(zip(events.tolist(), counts.tolist())), "name bigint, count bigint")
    found = {r.name: r.score for r in ct.weigh_events(table, task_events=100).collect()}
    assert len(events) > 1000
    assert [found[e] for e in events.tolist()] == pytest.approx(ct.weigh_contexts(events, counts.astype(float)).tolist())


@pytest.mark.parametrize("block_bytes", [1 << 26, 5_000, 1])
def test_baseline_matches_brute_force(spark, block_bytes):
    draw = random.Random(6)
    rows = [(i, prose(draw, 60) + " The and OF the") for i in range(150)] + ODD
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("score", F.lit("x"))
    found = ct.score_texts(docs, block_bytes=block_bytes).collect()
    held = {k: k is not None and zlib.crc32(str(k).encode()) % 10 == 0 for k, _ in rows}
    tokens = [(k, (t or "").lower().split() + [None]) for k, t in rows]
    counts = Counter(w for k, ws in tokens if not held[k] for w in ws)
    total, size = sum(counts.values()), len(counts)
    expected = sorted((str(k), held[k], len(ws), sum(counts[w] > 0 for w in ws), total, round(sum(
        math.log10((counts[w] + .1) / (total + .1 * (size + 1))) for w in ws), 4)) for k, ws in tokens)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))
                  for r in found) == expected
    fresh = [r for r in found if r.held_out and r.n_tokens > 20]
    assert fresh and all(r.bits_per_byte < 5 for r in fresh)  # 12 letters and word ends
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in found)


def test_order_of_words_counts(spark):
    draw = random.Random(3)
    words = ["red", "ox", "sat", "by", "an", "elm"]  # made-up texts: always in this order
    shuffled = draw.sample(words, len(words))
    texts = {i: " ".join(words * 5) for i in range(200)}
    held = [i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    texts[held[1]] = " ".join(shuffled * 5)
    found = {r.doc_id: r for r in ct.score_texts(
        spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    plain, mixed = (found[i] for i in held)
    assert plain.base_score == pytest.approx(mixed.base_score)
    assert mixed.score < 5 * plain.score


def test_empty_table(spark):
    assert ct.score_texts(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
