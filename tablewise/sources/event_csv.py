"""Uploaded attendee CSV files held as a table of raw lines (``line_id, path, line_no, line``).

Parsing runs inside Spark on each line independently. Fields are split at commas outside double
quotes, wherever in a field the quotes are, and trimmed of spaces; a field wrapped in quotes loses
them, and a doubled quote inside becomes one. Lines with an unbalanced quote, a field
count other than four, or an id or table that is not a base-10 integer are quarantined with
their path, line number and text. Line 1 of every file is its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A comma and the field after it, with any quoted parts.
_FIELD = r',([^",]*+(?:"[^"]*+"[^",]*+)*+)'
#: A field wrapped in quotes, those inside it doubled.
_WRAPPED = r'\A"[^"]*+(?:""[^"]*+)*+"\z'
_INTEGER = r"\A[+-]?[0-9]+\z"


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def _balanced_quotes(line: Column) -> Column:
    return (F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2 == 0


def _clean(field: Column) -> Column:
    outer = F.trim(field)
    inner = F.replace(F.substring(outer, F.lit(2), F.length(outer) - 2), F.lit('""'), F.lit('"'))
    trimmed = F.trim(F.when(outer.rlike(_WRAPPED), inner).otherwise(outer))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def _integer(col: Column) -> Column:
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def classify_event_lines(event_files: DataFrame) -> DataFrame:
    """Every non-header line with its parsed fields and a ``good`` flag."""
    line = F.col("line")
    parsed = event_files.where(F.col("line_no") != 1).select(
        "path", "line_no", "line",
        _fields(line).alias("_f"), _balanced_quotes(line).alias("_balanced"))
    id_text, table_text = (_clean(F.get("_f", F.lit(i))) for i in (0, 2))
    typed = parsed.select(
        "path", "line_no", "line",
        _integer(id_text).alias("id"), _clean(F.get("_f", F.lit(1))).alias("name"),
        _integer(table_text).alias("table_i"), _clean(F.get("_f", F.lit(3))).alias("test"),
        (F.col("_balanced") & (F.size("_f") == 4) & (F.trim(line) != "")
         & id_text.isNotNull()).alias("_shape_ok"),
        id_text.alias("_id_text"), table_text.alias("_table_text"))
    good = (F.col("_shape_ok") & F.col("id").isNotNull()
            & (F.col("_table_text").isNull() | F.col("table_i").isNotNull()))
    return typed.withColumn("good", F.coalesce(good, F.lit(False)))


def parse_event_lines(event_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(attendee rows ``id, name, table_i, test, path, line_no``, quarantined lines
    ``path, line_no, line``). Both come from one classification of the lines."""
    classified = classify_event_lines(event_files)
    good = classified.where("good").select("id", "name", "table_i", "test", "path", "line_no")
    bad = classified.where(~F.col("good")).select("path", "line_no", "line")
    return good, bad


def parse_event_csv(event_files: DataFrame) -> DataFrame:
    return parse_event_lines(event_files)[0]


def split_event_lines_plain(event_files: DataFrame) -> DataFrame:
    """Each line split at every comma, quotes meaning nothing and fields untrimmed, trailing
    empty fields dropped; an empty line gives one empty field and a line of only commas none."""
    line = F.col("line")
    body = F.regexp_replace(line, r",+\z", "")
    fields = (F.when(line == "", F.array(F.lit("")))
              .when(body == "", F.array().cast("array<string>"))
              .otherwise(F.split(body, ",", -1)))
    return event_files.select("line_id", fields.alias("fields")).select(
        "line_id", "fields", F.size("fields").cast("int").alias("n_fields"))
