"""Word-count tokenisation.

A line is split at every single space character (U+0020), like the JVM's ``split(" ")``:
leading and repeated spaces make empty tokens, trailing spaces make none, an empty line is one
empty token and a line of only spaces has none. Tabs and other white space do not split;
case, punctuation and code points are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(col: Column | str = "value") -> Column:
    """The token array of a line; null for a null line."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c)
    return (F.when(c.isNull(), F.lit(None))
            .when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def fold_case(col: Column | str) -> Column:
    """Lower case applied code point by code point, independent of locale. Capital sigma and
    dotted capital I are mapped first, since whole-string lower-casing treats a final sigma
    and the dotted I specially."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, "Σİ", "σi"))
