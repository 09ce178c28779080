"""Tokenising and counting words."""

import math

from pyspark.sql import functions as F

from tablewise.operators import words
from tablewise.sources.sinks import write_sorted

from .conftest import rows

LINES = ["a b", "a  b", " a", "a  ", "", " ", "a\tb", None, "Word word WORD", "ΣΟΦΟΣ İz"]


def _lines(spark, values=LINES):
    return spark.createDataFrame([(f"f{i % 2}", v) for i, v in enumerate(values)],
                                 "path string, value string")


def test_tokens_follow_single_space_split(spark):
    got = dict(rows(words.word_count(_lines(spark, LINES[:7]))))
    assert got == {"a": 4, "b": 2, "": 3, "a\tb": 1}


def test_word_count_lines(spark):
    counts = words.word_count(_lines(spark, ["x  x"]))
    assert {r.line for r in words.word_count_lines(counts).collect()} == {"(x,2)", "(,1)"}


def test_ignore_case_is_per_code_point(spark):
    got = dict(rows(words.word_count_ignore_case(_lines(spark))))
    assert got["word"] == 3 and got["σοφοσ"] == 1 and got["iz"] == 1


def test_per_file_and_document_frequency(spark):
    lines = _lines(spark)
    per_file = rows(words.word_count_per_file(lines))
    total = dict(rows(words.word_count(lines)))
    summed = {}
    for _, word, n in per_file:
        summed[word] = summed.get(word, 0) + n
    assert summed == total
    df = {r.word: (r.files, r["count"]) for r in words.word_document_frequency(lines).collect()}
    assert df["a"] == (2, 4) and df["Word"] == (1, 1)


def test_top_words_ties_by_code_point(spark):
    lines = _lines(spark, ["b a c", "b a", "é z"])
    got = [tuple(r) for r in words.top_words(lines, k=4).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1), (4, "z", 1)]


def test_token_audit(spark):
    got = words.token_audit(_lines(spark)).collect()[0].asDict()
    assert got == {"lines": 10, "null_lines": 1, "empty_lines": 1, "blank_lines": 1,
                   "tokens": 15, "empty_tokens": 3, "tab_tokens": 1, "distinct_words": 9}


def test_frequent_and_distinct_estimates(spark):
    text = ["hot " * 30 + "warm " * 5 + " ".join(f"w{i}_{j}" for j in range(20))
            for i in range(300)]
    lines = _lines(spark, text).repartition(5)
    exact = dict(rows(words.word_count(lines)))
    n = sum(exact.values())
    found = dict(rows(words.frequent_words_approx(lines, capacity=50)))
    assert {w for w, c in exact.items() if c >= 0.01 * n} <= set(found)
    for w, c in found.items():
        assert exact[w] >= 0.005 * n and abs(exact[w] - c) <= 0.005 * n
    est = words.distinct_words_approx(lines).collect()[0]
    assert est.tokens == n and abs(est.approx_distinct - len(exact)) <= 0.15 * len(exact)


def _jvm_split(line):
    """split(" ") as the JVM does it: no match keeps the line, trailing empty pieces drop."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_match_single_space_split(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tablewise.functions.tokens import tokens

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=" a\tB", max_size=10), min_size=1, max_size=80))
    def check(lines):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
        got = {r.i: r.t for r in df.select("i", tokens("v").alias("t")).collect()}
        assert [got[i] for i in range(len(lines))] == [_jvm_split(v) for v in lines]

    check()


def test_file_keywords(spark):
    # Made-up files: "all" is in each of them, "b" in two.
    lines = spark.createDataFrame(
        [("x", "all a a b"), ("x", " b a"), ("y", "all b"), ("z", "all c d"), ("w", "all"), ("w", None)],
        "path string, value string")
    once, twice = math.log(5 / 2), math.log(5 / 3)
    assert rows(words.file_keywords(lines, k=2)) == [
        ("x", 1, "a", 3, 1, round(3 * once, 6)), ("x", 2, "b", 2, 2, round(2 * twice, 6)),
        ("y", 1, "b", 1, 2, round(twice, 6)), ("z", 1, "c", 1, 1, round(once, 6)), ("z", 2, "d", 1, 1, round(once, 6))]


def test_top_words_by_basket(spark):
    shop = spark.createDataFrame(
        [(1, "red  Red red"), (1, "blue"), (2, None), (None, "\U0001f600 ￮ ￮"), (None, "\U0001f600 z")],
        "TransNumItems int, TransDesc string")
    found = words.description_top_words_by_basket(shop, k=2)
    # Ties follow code points, in which the emoji comes after the other sign.
    assert rows(found) == [(1, 1, "red", 2, 0.5), (1, 2, "Red", 1, 0.25), (None, 1, "￮", 2, 0.4),
                           (None, 2, "\U0001f600", 2, 0.4)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(TransNumItems")
    assert "row_number(), 2, Partial" in plan[exchange:]  # each task passes on its best words only


def test_word_index_is_searched_without_reading_it_whole(spark, workdir):
    lines = spark.createDataFrame([("f", 2, "b a a"), ("f", 1, "a "), ("g", 1, "A"), ("g", 2, None), ("g", 3, "")],
                                  "path string, line_no int, value string")
    write_sorted(words.word_index(lines), f"{workdir}/index", "word", "path")
    index = spark.read.parquet(f"{workdir}/index")
    assert rows(index) == [("A", "g", 1, [1]), ("a", "f", 3, [1, 2]), ("b", "f", 1, [2])]
    found = index.where(F.col("word") == "a")
    assert rows(found) == [("a", "f", 3, [1, 2])]
    assert "EqualTo(word,a)" in found._jdf.queryExecution().executedPlan().toString()
