import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.llm import near_copies as nc


def _brute(rows, n, percent):
    sets = {}
    for key, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        grams = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
        sets[key] = grams
    parent = {key: key for key in sets}

    def top(key):
        while parent[key] != key:
            key = parent[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {key: (len(sets[key]), top(key)) for key in sets}


def _rows():
    draw = random.Random(8)
    word = lambda: f"w{draw.randint(0, 3000)}"
    rows, passage = [], [word() for _ in range(60)]
    for base in range(25):
        text = [word() for _ in range(draw.choice([3, 5, 9, 20, 45, 90, 200]))]
        if base % 5 == 0:
            text += passage
        for _ in range(draw.randint(1, 9)):
            rows.append((len(rows), " ".join(text)))
            text = list(text)  # each copy changes the last one, so chains drift apart
            for _ in range(draw.randint(0, max(1, len(text) // 60))):
                text[draw.randrange(len(text))] = word()
            if draw.random() < 0.3:
                text.append(word())
    return rows


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80), (1, 60)])
def test_matches_brute_force(spark, n, percent):
    rows = _rows() + [(900, None), (901, ""), (902, " \n"), (903, "Two Words"), (904, "two words"),
                      (905, "two words more"), (906, "long text " * 20_000)]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, rows[0][1])], "doc_id bigint, text string")
    found = nc.linked_groups(docs.withColumn("node", F.lit("x")), n, percent, bits=20).collect()
    assert len(found) == len(rows) + 4
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None}
    assert got == _brute(rows, n, percent)


def test_copies_changed_too_much_to_link_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for key in range(1, 161):  # made-up copies of one text, most of them too different from all others
        text = list(base)
        for place in draw.sample(range(150), 1 if key % 8 == 0 else 5):
            text[place] = f"new{key}-{place}"
        rows.append((key, " ".join(text)))
    compared = []

    def count_pairs(session, folder, remove=nc.remove_own_folder):
        if "/pairs-" in folder:
            compared.append(session.read.parquet(folder).count())
        remove(session, folder)

    monkeypatch.setattr(nc, "remove_own_folder", count_pairs)
    monkeypatch.setattr(nc, "_may_be_similar", lambda percent: lambda *columns: F.lit(True))
    found = nc.linked_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), bits=20).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute(rows, 4, 85)
    assert 20 <= sum(compared) <= 2 * len(rows)


def test_copies_edited_apart_rarely_meet_again(spark, monkeypatch):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(base))]
    edits = [(draw.randrange(400), f"new{i}") for i in range(130)]
    for key in range(1, 41):  # made-up copies of one text, each with edits that few others have
        text = list(base)
        for place, word in draw.sample(edits, draw.choice([6, 11, 13])):
            text[place] = word
        rows.append((key, " ".join(text)))
    regrouped = []

    def count_rows(session, folder, remove=nc.remove_own_folder):
        if "/members-0" in folder:
            regrouped.append(session.read.parquet(folder).count())
        remove(session, folder)

    monkeypatch.setattr(nc, "remove_own_folder", count_rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = nc.linked_groups(docs, 5, 80, bits=20).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute(rows, 5, 80)
    assert 0 < sum(regrouped) <= 20_000


def test_only_pivots_are_moved_to_their_pairs(spark):
    grams = spark.createDataFrame([(i, bytes([i])) for i in (1, 2, 2, 3, 4)], "node long, grams binary")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (9, 3)], "pivot long, node long")
    found = nc.with_ngrams(pairs, grams)
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 2, b"\2", b"\1"), (1, 2, b"\2", b"\1"), (1, 3, b"\3", b"\1")]


def test_similar_sets_differ_from_a_pivot_in_the_same_ngrams():
    draw = np.random.default_rng(6)

    def changed(grams, most):
        lost, gained = draw.integers(0, int(len(grams) * most) + 2, 2)
        return np.unique(np.concatenate((draw.permutation(grams)[lost:], draw.integers(0, 2 ** 63, gained).astype(np.uint64))))

    for percent in (60, 80, 85):
        seen = 0
        for _ in range(2000):
            pivot = np.unique(draw.integers(0, 2 ** 63, draw.integers(5, 300)).astype(np.uint64))
            a = changed(pivot, 1 - percent / 100)
            b = changed(a, (1 - percent / 100) / 2)
            shared = len(np.intersect1d(a, b))
            found = [nc.differences(pivot, x, ~np.isin(x, np.concatenate((pivot, y))), percent) for x, y in ((a, b), (b, a))]
            if 100 * shared >= percent * (len(a) + len(b) - shared) and not (found[0][0] and found[1][0]):
                seen += 1
                assert len(np.intersect1d(found[0][2], found[1][2]))
        assert seen > 100


def test_similar_sets_always_share_a_signature():
    draw = np.random.default_rng(3)
    for percent in (60, 80, 85, 95):
        scheme = nc.PartitionScheme(percent)
        for size in [*range(1, 60), 100, 333, 1000] * 4:
            a = np.unique(draw.integers(0, 2 ** 63, size).astype(np.uint64))
            changes = size * (100 - percent) // 100
            b = np.unique(np.concatenate((a[draw.permutation(len(a))[changes:]],
                                          draw.integers(0, 2 ** 63, draw.integers(0, 2)).astype(np.uint64))))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= percent * (len(a) + len(b) - shared) and shared < max(len(a), len(b)):
                assert len(np.intersect1d(scheme.signatures(a), scheme.signatures(b)))


def test_sets_have_fewer_signatures_than_ngrams():
    draw = np.random.default_rng(4)
    for percent in (80, 85):
        scheme = nc.PartitionScheme(percent)
        for size in (50, 300, 2000, 9000):
            sets = [np.unique(draw.integers(0, 2 ** 63, size).astype(np.uint64)) for _ in range(20)]
            assert np.mean([len(scheme.signatures(grams)) for grams in sets]) < size


def test_empty_table(spark):
    assert nc.linked_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
