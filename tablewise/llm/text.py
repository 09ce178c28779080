"""Words, word hashes and table access shared by the text operators.

A word is a maximal run of characters other than space and the control characters 9 to 13,
which is what ``bytes.split()`` finds in UTF-8 text. Hashes are 64 bits wide and the same in
every process; two different words or windows are taken to have different hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct words a process remembers before it starts afresh; bounds its memory.
REMEMBERED = 150_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: ASCII letters to lower case; all other bytes stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_digest, words), "S8", len(words)).view(">u8").astype(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a bucket."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive values; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    rolled = np.zeros(count, np.uint64)
    for i in range(n):
        rolled *= _MULTIPLIER
        rolled += hashes[i:i + count]
    return mix(rolled)


def covered(starts: np.ndarray, n: int, words: int) -> np.ndarray:
    """Which of ``words`` positions lie in a window of ``n`` that begins where ``starts`` is set."""
    edges = np.zeros(words + 1, np.int32)
    at = np.flatnonzero(starts)
    edges[at] += 1
    np.subtract.at(edges, at + n, 1)
    return np.cumsum(edges[:words]) > 0


def utf8(column: str | Column) -> Column:
    """The text as bytes, empty for null."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def training_rows(key: str, folds: int, held_out: int) -> Column:
    """Whether a row belongs to the training part: the CRC-32 of its key's decimal text, modulo
    ``folds``, differs from ``held_out``. Rows without a key belong to it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds != held_out,
                      F.lit(True))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


@contextmanager
def lean_queries(spark: SparkSession, batch_rows: int = 1000) -> Iterator[None]:
    """Settings for an operator that runs several queries one after another over whole texts.

    Spark removes a query's shuffle files when it ends, which otherwise stay until the driver next
    collects garbage, and hands texts to Python in small batches.
    """
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
