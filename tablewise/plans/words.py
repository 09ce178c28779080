"""Word-count reports over ``text_lines`` (and purchase descriptions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import words as ops
from tablewise.session import scratch_path
from tablewise.sources.sinks import write_sorted
from tablewise.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines").select("path", "value")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each space-separated token across all text lines."""
    return ops.word_count(_lines(spark, root))


def word_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """The word count as `(word,count)` lines."""
    return ops.word_count_lines(word_count(spark, root))


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per text file."""
    return ops.word_count_per_file(_lines(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent non-empty tokens."""
    return ops.top_words(_lines(spark, root))


def token_audit(spark: SparkSession, root: str) -> DataFrame:
    """Line and token statistics of the text input, including the odd cases."""
    return ops.token_audit(_lines(spark, root))


def word_count_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """Token counts with letter case folded."""
    return ops.word_count_ignore_case(_lines(spark, root))


def description_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over purchase descriptions."""
    descriptions = read_table(spark, root, "purchases").select(F.col("TransDesc").alias("value"))
    return ops.word_count(descriptions)


def distinct_words_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tokens and the exact token count."""
    return ops.distinct_words_approx(_lines(spark, root))


def frequent_words_approx(spark: SparkSession, root: str) -> DataFrame:
    """Tokens making up at least 1% of all tokens, from one bounded-memory pass."""
    return ops.frequent_words_approx(_lines(spark, root))


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per token, the number of files containing it and its total count."""
    return ops.word_document_frequency(_lines(spark, root))


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that best characterize each text file: frequent in it, rare in the others."""
    return ops.file_keywords(_lines(spark, root))


def description_top_words_by_basket(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent description words of each basket size."""
    return ops.description_top_words_by_basket(read_table(spark, root, "purchases"))


def word_index(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """A search index of all text lines: the files and lines of every word. It is written in order of
    the words, so that looking one up reads only the part of the files that holds it."""
    path = path or scratch_path(spark, "word-index")
    write_sorted(ops.word_index(read_table(spark, root, "text_lines")), path, "word", "path")
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect). DuckDB's string_split keeps trailing empty pieces, so the
# line is right-trimmed of spaces first, as the tokenizer does.

def _tokens_sql(table: str, column: str, *keep: str) -> str:
    kept = "".join(f"{k}, " for k in keep)
    return f"""
SELECT {kept}unnest(CASE WHEN {column} = '' THEN ['']
                         WHEN rtrim({column}, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim({column}, ' '), ' ') END) AS word
FROM {table} WHERE {column} IS NOT NULL
"""


WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_tokens_sql('text_lines', 'value')}) GROUP BY word"

WORD_COUNT_LINES_SQL = f"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({WORD_COUNT_SQL})
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT path, word, count(*) AS count FROM ({_tokens_sql('text_lines', 'value', 'path')})
GROUP BY path, word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) WHERE word <> '' ORDER BY count DESC, word LIMIT 100
"""

TOKEN_AUDIT_SQL = f"""
WITH t AS ({_tokens_sql('text_lines', 'value')})
SELECT (SELECT count(*) FROM text_lines) AS lines,
       (SELECT count(*) FROM text_lines WHERE value IS NULL) AS null_lines,
       (SELECT count(*) FROM text_lines WHERE length(value) = 0) AS empty_lines,
       (SELECT count(*) FROM text_lines WHERE length(value) > 0 AND rtrim(value, ' ') = '') AS blank_lines,
       (SELECT count(*) FROM t) AS tokens,
       (SELECT count(*) FROM t WHERE word = '') AS empty_tokens,
       (SELECT count(*) FROM t WHERE contains(word, chr(9))) AS tab_tokens,
       (SELECT count(DISTINCT word) FROM t) AS distinct_words
"""

DESCRIPTION_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({_tokens_sql('purchases', 'TransDesc')}) GROUP BY word
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path) AS files, count(*) AS count
FROM ({_tokens_sql('text_lines', 'value', 'path')}) GROUP BY word
"""

FILE_KEYWORDS_SQL = f"""
WITH c AS (SELECT path, word, count(*) AS count FROM ({_tokens_sql('text_lines', 'value', 'path')})
           WHERE word <> '' GROUP BY path, word),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
n AS (SELECT count(DISTINCT path) AS n FROM text_lines),
s AS (SELECT path, word, count, files, round(count * ln((n + 1) / (files + 1)), 6) AS score
      FROM c JOIN f USING (word), n)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word,
       count, files, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""

DESCRIPTION_TOP_WORDS_BY_BASKET_SQL = f"""
WITH c AS (SELECT TransNumItems, word, count(*) AS count
           FROM ({_tokens_sql('purchases', 'TransDesc', 'TransNumItems')}) WHERE word <> '' GROUP BY ALL)
SELECT TransNumItems,
       CAST(row_number() OVER (PARTITION BY TransNumItems ORDER BY count DESC, word) AS INTEGER) AS rank,
       word, count, count / sum(count) OVER (PARTITION BY TransNumItems) AS share
FROM c QUALIFY rank <= 10
"""

WORD_INDEX_SQL = f"""
SELECT word, path, count(*) AS count, list_sort(list(DISTINCT line_no)) AS lines
FROM ({_tokens_sql('text_lines', 'value', 'path', 'line_no')}) WHERE word <> '' GROUP BY word, path
"""
