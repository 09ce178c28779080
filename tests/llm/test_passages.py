import hashlib
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tablewise.llm import passages


def _brute(rows, window):
    first = {}
    for key, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            if key is not None:
                run = tuple(words[i:i + window])
                first[run] = min(first.get(run, key), key)
    found = []
    for key, text in rows:
        words = (text or "").split()
        drop = set()
        for i in range(len(words) - window + 1):
            if key is not None and first[tuple(words[i:i + window])] < key:
                drop |= set(range(i, i + window))
        kept = [w for i, w in enumerate(words) if i not in drop]
        found.append((key, len(words), len(drop), " ".join(kept)))
    return sorted(found, key=str)


def _rows():
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)]
    shared = [" ".join(draw.choices(vocabulary, k=n)) for n in (5, 6, 9, 30)]
    rows = []
    for key in range(120):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 40))) for _ in range(3)]
        parts.insert(draw.randint(0, 3), draw.choice(shared))
        rows.append((key, draw.choice(["\n", " ", "\t "]).join(parts)))
    rows += [(200 + i, rows[7][1]) for i in range(30)]
    return rows + [(300, None), (301, ""), (302, " \n"), (3, rows[3][1]), (None, rows[5][1]),
                   (303, "same word " * 5000)]


def test_matches_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("kept", F.lit("x"))
    found = passages.remove_repeats(docs, window=6, anchor=4, bits=16)
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join((r.kept or "").split())) for r in found.collect()]
    assert sorted(got, key=str) == _brute(rows, 6)


def test_a_full_sketch_only_costs_time(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = passages.remove_repeats(docs, window=6, anchor=4, bits=15)
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join((r.kept or "").split())) for r in found.collect()]
    assert sorted(got, key=str) == _brute(rows, 6)


def test_many_texts_are_looked_up_at_a_time(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(words, hashes=passages.word_hashes):
        seen.add(1)
        return hashes(words)

    monkeypatch.setattr(passages, "word_hashes", counted)
    texts = spark.range(400).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(0, 20), i -> i + id)) as text")
    found = passages.remove_repeats(texts.coalesce(1), window=6, anchor=4, bits=16).collect()
    assert sum(r.n_removed for r in found) > 0
    assert 400 < seen.value < 500  # once per text for the sketch, then many texts at once


def test_words_joined_by_one_space(spark):
    texts = ["", "  ", "a b", " a  b\t", "\n\ta\r\n b \x0bc\x0c", "a\tb c", "\u00a0a b\u2003", None]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(passages.single_spaced("text")).collect()
    assert [r[0] for r in found] == ["", "", "a b", "a b", "a b c", "a b c", "\u00a0a b\u2003", None]


def test_white_space_of_kept_parts_stays():
    drop = np.array([False, False, True, True, False])
    assert passages.without(b"\na  b c d\n\te ", drop) == b"a  b e"


def test_report_and_empty_table(spark, workdir):
    text = " ".join(f"v{i}" for i in range(20))
    schema = "doc_id bigint, text string"
    spark.createDataFrame([(1, text), (2, f"new {text}  end")], schema).write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in passages.deduplicated_passages(spark, workdir).collect()}
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in (text, "new end")}
    assert found == {1: (20, 0, digest[text]), 2: (22, 20, digest["new end"])}
    assert passages.remove_repeats(spark.createDataFrame([], schema)).collect() == []


def test_driver_never_holds_the_whole_sketch(spark):
    texts = spark.range(2000).selectExpr("cast(cast(id % 1500 as string) as binary) as text")
    tracemalloc.start()
    try:
        sketch = passages.repeat_sketch(texts, lambda text: np.array([int(text) + 1], np.uint64) << np.uint64(50), 27)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 24_000_000  # its two rows take 33.6 MB
    values = np.arange(1, 1501, dtype=np.uint64) << np.uint64(50)
    assert sketch.holds(values).tolist() == [True] * 500 + [False] * 1000
    sketch.destroy()
