"""Statistics of a text that its quality can be judged by.

One pass over the UTF-8 bytes gives them all. A null or empty text has zero in every field.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewise.llm.text import covered, utf8, window_hashes, word_hashes

_SPACE = b"\t\n\x0b\x0c\r "
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".!?"

#: What is counted in each text.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_unique_words", "n_capitals", "n_digits", "n_stops", "n_marks"]


def count(text: bytes, repeat_window: int = 8) -> tuple[int, ...]:
    """The values of :data:`COUNTS`.

    Words' characters are code points. A duplicate line has a word and equals an earlier line.
    Repeated words lie in a window of ``repeat_window`` words that occurs twice or more.
    """
    words = text.split()
    if not words:
        return (0, 0, len(text) - len(text.translate(None, _SYMBOLS)), *[0] * (len(COUNTS) - 3))
    size = len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = window_hashes(word_hashes(words), repeat_window)
    repeated = 0
    if len(windows):
        ordered = np.sort(windows)
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(again):
            repeated = int(covered(np.isin(windows, again), repeat_window, len(words)).sum())
    letters = text.translate(None, _SPACE + _CONTINUATION)
    return (len(words), len(letters), size - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(set(words)),
            size - len(text.translate(None, _CAPITALS)), size - len(text.translate(None, _DIGITS)),
            size - len(text.translate(None, _STOPS)),
            sum(map(letters.count, (b",", b";", b":", b"(", b"@", b"/", b"="))))


def text_counts(text: str | Column) -> Column:
    """A struct of :data:`COUNTS` for a text column."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">")
    def counted(texts: pa.Array) -> pa.Array:
        rows = np.array([count(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], COUNTS)

    return counted(utf8(text))


def ratios(counts: str) -> dict[str, Column]:
    """Rates that do not depend on a text's length, from a struct of counts."""
    c = {name: F.col(f"{counts}.{name}").cast("double") for name in COUNTS}
    words, chars = F.greatest(c["n_words"], F.lit(1.0)), F.greatest(c["word_chars"], F.lit(1.0))
    return {
        "log_words": F.log1p(c["n_words"]),
        "word_length": c["word_chars"] / words,
        "symbol_rate": c["n_symbols"] / words,
        "duplicate_lines": c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1.0)),
        "repeated_words": c["n_repeat_words"] / words,
        "distinct_words": F.log1p(c["n_unique_words"]) / F.greatest(F.log1p(c["n_words"]), F.lit(1.0)),
        "capital_rate": c["n_capitals"] / chars,
        "digit_rate": c["n_digits"] / chars,
        "stop_rate": c["n_stops"] / words,
        "mark_rate": c["n_marks"] / words,
        "line_length": F.log1p(c["n_words"] / F.greatest(c["n_lines"], F.lit(1.0))),
    }
