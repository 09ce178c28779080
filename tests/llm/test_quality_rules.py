import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewise.llm import quality_rules as qr
from tablewise.llm import statistics
from tests.llm.corpus import ODD, junk, prose


def _brute(text):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if count[run] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é", "中文", " ", "\n", "\t", "#", "|x", "\xa0", "a b a b a b a b ",
                                 "\x1c", "Zz9. "]), max_size=40).map("".join))
def test_counts_match_brute_force(text):
    assert statistics.count(text.encode())[:5] == _brute(text)


def test_chi_square():
    assert qr.chi_square_share(qr.chi_square_value(0.95, 8), 8) == pytest.approx(0.95)
    assert qr.chi_square_value(0.95, 1) == pytest.approx(3.8415, abs=1e-3)
    assert qr.chi_square_value(0.5, 8) == pytest.approx(7.3441, abs=1e-3)


def test_outliers_go_and_clean_documents_stay(spark):
    draw = random.Random(4)
    rows = [(i, junk(draw) if i % 6 == 0 else prose(draw), "en", "a" if i % 5 else "b") for i in range(300)]
    rows += [(400, "few words", "en", "a"), (401, "one two three four five six seven eight nine ten " * 9, "en", "a"),
             (402, prose(draw), None, None)]
    rows += [(key, text, "en", None) for key, text in ODD]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    found = qr.judge_documents(docs.withColumn("counts", F.lit("x")).withColumn("kind", F.lit(1))).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] == (i % 6 != 0) for i in range(300))
    assert not kept[400] and not kept[401] and kept[402] and not kept[9001]
    assert {r.doc_id for r in found if r.base_failed} >= {400, 401, 9001, 9002, 9003, 9005}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    assert qr.judge_documents(none).collect() == []
