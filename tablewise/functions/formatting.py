"""Rendering values into report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or(col: Column | str, missing: str = "null") -> Column:
    """The value as text, ``missing`` when it is null. Integers render in plain decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(missing))


def plain_decimal(col: Column | str) -> Column:
    """A double as plain decimal text, never in exponent notation: values between 1e-3 and
    1e7 keep their shortest round-trip form; others are written out in full."""
    c = F.col(col) if isinstance(col, str) else col
    magnitude = F.abs(c)
    expanded = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c) | (magnitude == F.lit(float("inf"))), c.cast("string"))
            .when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), c.cast("string"))
            .otherwise(expanded))


def person_line(id_col="id", name_col="name", table_col="table_i", test_col="test") -> Column:
    """``Person(<id>,<name>,<table>,<test>)`` with null written as ``null``."""
    return F.concat(F.lit("Person("), text_or(id_col), F.lit(","), text_or(name_col),
                    F.lit(","), text_or(table_col), F.lit(","), text_or(test_col), F.lit(")"))
