"""Word counts over lines of text.

Tokens follow :func:`tablewise.functions.tokens.tokens`. Counting is ``explode`` followed by a
grouped count: each task pre-counts its own tokens, so a very frequent word crosses the shuffle
once per task, not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.tokens import fold_case, tokens
from tablewise.session import stored


def explode_tokens(lines: DataFrame, value_col: str = "value", *keep: str) -> DataFrame:
    """One row per token (column ``word``), carrying the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(tokens(value_col)).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    return explode_tokens(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(<word>,<count>)`` per row of a word count."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","),
                                  F.col("count").cast("string"), F.lit(")")).alias("line"))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    return (explode_tokens(lines, "value", "path").groupBy("path", "word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count_ignore_case(lines: DataFrame) -> DataFrame:
    """Counts of tokens lower-cased code point by code point. Tokens are counted exactly first
    and folded afterwards, so case folding runs once per distinct token."""
    return (word_count(lines).groupBy(fold_case("word").alias("word"))
            .agg(F.sum("count").cast("bigint").alias("count")))


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per token: the number of files containing it and its total count. Counted per
    (file, token) first, then per token, both with map-side combining."""
    return (word_count_per_file(lines).groupBy("word")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("count").cast("bigint").alias("count")))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by word in code point order."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines).where(F.col("word") != "").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "count")


def token_audit(lines: DataFrame) -> DataFrame:
    """Line and token statistics of the input in one row. Token counts are summed per line
    from the token arrays in the same pass as the line counts; only the distinct count needs
    the grouped word count."""
    v = F.col("value")
    toks = F.coalesce(tokens(v), F.array().cast("array<string>"))
    stats = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("null_lines"),
        F.count(F.when(F.length(v) == 0, F.lit(1))).alias("empty_lines"),
        F.count(F.when((F.length(v) > 0) & (F.rtrim(v) == ""), F.lit(1))).alias("blank_lines"),
        F.coalesce(F.sum(F.size(toks)), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.size(F.filter(toks, lambda t: t == ""))), F.lit(0))
        .cast("bigint").alias("empty_tokens"),
        F.coalesce(F.sum(F.size(F.filter(toks, lambda t: t.contains("\t")))), F.lit(0))
        .cast("bigint").alias("tab_tokens"))
    distinct = word_count(lines).select(F.count(F.lit(1))).scalar()
    return stats.select("*", distinct.alias("distinct_words"))


def distinct_words_approx(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens and the exact token count, in one pass."""
    return (explode_tokens(lines)
            .agg(F.approx_count_distinct("word", rsd).alias("approx_distinct"),
                 F.count(F.lit(1)).alias("tokens")))


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary of the ``word`` column with ``capacity`` counters. Each
    counter underestimates its word by at most (task tokens) / (capacity + 1). The task's
    token total is emitted on a row with a null word."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        seen = 0
        for batch in batches:
            words = batch["word"]
            seen += len(words)
            for word, n in words.value_counts(sort=False, dropna=False).items():
                counters[word] = counters.get(word, 0) + int(n)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {w: c - cut for w, c in counters.items() if c > cut}
        rows = [(w, c, 0) for w, c in counters.items()]
        rows.append((None, 0, seen))
        yield pd.DataFrame(rows, columns=["word", "est", "tokens"])
    return run


def frequent_words_approx(lines: DataFrame, threshold: float = 0.01,
                          capacity: int = 400) -> DataFrame:
    """Tokens making up at least ``threshold`` of all tokens, with approximate counts, from one
    bounded-memory pass: each task keeps at most ``capacity`` counters and the summaries (at
    most ``capacity`` rows per task) are merged by summing. The summed count underestimates a
    token by at most N / (capacity + 1), so reporting every token whose estimate reaches
    ``threshold * N - N / (capacity + 1)`` misses no frequent token."""
    summaries = explode_tokens(lines).mapInPandas(
        _misra_gries(capacity), "word string, est long, tokens long")
    merged = summaries.groupBy("word").agg(F.sum("est").alias("est"),
                                           F.sum("tokens").alias("tokens"))
    # The merged summaries hold at most capacity + 1 rows per task, so the total over all of
    # them is a small window; the token pass itself runs once.
    total = F.sum("tokens").over(Window.partitionBy()).cast("double")
    slack = total / F.lit(float(capacity + 1))
    return (merged.withColumn("_floor", total * F.lit(threshold) - slack)
            .where(F.col("word").isNotNull() & (F.col("est") >= F.col("_floor"))
                   & (F.col("est") > 0))
            .select("word", F.col("est").cast("bigint").alias("est_count")))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that characterize each file: ``path, rank, word, count, files, score``.

    A word scores its count in the file times the logarithm of how few of all files have it, so one
    that is in every file scores 0 and is left out. Words are counted per file once and stored; the
    table of files per word is joined to the counts, and Spark splits the partition of a word that
    is in very many files. Ranks are cut to ``k`` in each task before files are brought together.
    """
    counts = stored(word_count_per_file(lines).where(F.col("word") != ""), "file-words")
    spread = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "word-files")
    total = lines.select(F.count_distinct("path")).scalar()
    score = F.round(F.col("count") * F.log((total + 1) / (F.col("files") + 1)), 6)
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).where(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("path", F.col("rank").cast("int").alias("rank"), "word", "count", "files", "score"))


def description_top_words_by_basket(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent description words of each item count, with their share of its words.

    Item counts are few and their groups huge: words are counted per item count first, and every task
    passes on only its best ``k`` words of each.
    """
    counts = stored(explode_tokens(purchases, "TransDesc", "TransNumItems").where(F.col("word") != "")
                    .groupBy("TransNumItems", "word").agg(F.count(F.lit(1)).alias("count")), "basket-words")
    totals = counts.groupBy(F.col("TransNumItems").alias("_items")).agg(F.sum("count").alias("_all"))
    best = Window.partitionBy("TransNumItems").orderBy(F.desc("count"), "word")
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return (top.join(totals, F.col("TransNumItems").eqNullSafe(F.col("_items")))
            .select("TransNumItems", F.col("rank").cast("int").alias("rank"), "word", "count",
                    (F.col("count") / F.col("_all")).alias("share")))


def word_index(lines: DataFrame) -> DataFrame:
    """Where every word stands: ``word, path, count, lines``, the numbers of the lines ascending."""
    return (explode_tokens(lines, "value", "path", "line_no").where(F.col("word") != "")
            .groupBy("word", "path")
            .agg(F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_set("line_no")).alias("lines")))
