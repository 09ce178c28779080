"""Locality-sensitive fingerprints of documents: a quartile digest of hashed byte triplets.

Triplets of bytes at fixed distances from each other are hashed into 256 buckets. The fingerprint
says for each bucket in which quartile of all buckets its count lies (two bits), after a byte for the
text's length on a logarithmic scale. A changed passage moves few buckets to another quartile, so
texts that share most of their content have similar fingerprints. Two fingerprints are compared by
their mean distance in quartiles and a bounded distance in length.

Equal texts have equal fingerprints. A null text counts as empty; all empty texts are alike.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.text import read, utf8
from tablewise.session import stored

_BUCKETS = 256
#: Distances of the second and third byte of a triplet from its first.
_SHAPES = ((3, 7), (5, 11))
_MULTIPLIERS = tuple(np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x2C1B3C6D))
#: Lengths that differ by this factor have neighbouring length codes.
_LENGTH_STEP = 1.3
#: From this many length codes on, lengths count as entirely different.
_FAR = 6
_LENGTH_WEIGHT = 0.4
#: The mean distance of two independent, evenly spread quartiles.
_UNRELATED = 1.25


def bucket_counts(data: bytes) -> np.ndarray:
    """How many triplets of each shape fall into each bucket, in total."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    counts = np.zeros(_BUCKETS, np.int64)
    a, b, c, d = _MULTIPLIERS
    for shape, (second, third) in enumerate(_SHAPES, 1):
        length = len(raw) - third
        if length > 0:
            hashed = raw[:length] * a + raw[second:second + length] * b + raw[third:] * c + np.uint32(shape)
            hashed = (hashed ^ (hashed >> np.uint32(15))) * d
            counts += np.bincount(hashed >> np.uint32(24), minlength=_BUCKETS)
    return counts


def fingerprint(data: bytes) -> str:
    """The fingerprint of a UTF-8 text in lowercase hexadecimal digits."""
    counts = bucket_counts(data)
    ranked = np.sort(counts)
    quartiles = np.searchsorted(ranked[[_BUCKETS // 4 - 1, _BUCKETS // 2 - 1, 3 * _BUCKETS // 4 - 1]], counts)
    packed = quartiles.reshape(-1, 4) @ np.array([64, 16, 4, 1])
    length = min(int(math.log(len(data) or 1, _LENGTH_STEP)), 255)
    return bytes([length, *packed]).hex()


def likeness(left: str, right: str) -> float:
    """1 for equal fingerprints, 0 for those no more alike than of unrelated texts."""
    a, b = (np.frombuffer(bytes.fromhex(side), np.uint8).astype(np.int64) for side in (left, right))
    shift = np.array([[6], [4], [2], [0]])
    apart = np.abs((a[1:] >> shift & 3) - (b[1:] >> shift & 3)).mean()
    length = min(abs(int(a[0]) - int(b[0])), _FAR) / _FAR
    return max(0.0, 1 - float(apart + _LENGTH_WEIGHT * length) / (_UNRELATED + _LENGTH_WEIGHT))


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every text."""
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(data) for data in texts.to_pylist()], pa.string())

    return docs.withColumn(name, digest(utf8(text)))


def with_end_of(text: str, other: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``other``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + other[:quarter]


_COMPARED = ("key bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
_ENDS = ", task int, text string"


def _compare(key: int | None, text: str, own: str, following: str, other: str) -> tuple:
    edited = with_end_of(text, following).encode()
    changed = fingerprint(edited)
    return (key, len(text), hashlib.sha256(edited).hexdigest(), own, changed, likeness(own, changed),
            likeness(own, other))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(columns, schema)],
                                      schema=schema)


_RESULT = pa.schema([
    ("key", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of a task with the next one. The first and the last document also come
    with their texts and without a comparison, to be compared across tasks."""
    schema = _RESULT.append(pa.field("task", pa.int32())).append(pa.field("text", pa.string()))
    task, before = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = fingerprint(text.encode())
            if before is None:
                rows.append((key, None, "first", own, None, None, None, task, text))
            else:
                rows.append((*_compare(*before, text, own), None, None))
            before = key, text, own
        yield _table(rows, schema)
    if before is not None:
        key, text, own = before
        yield _table([(key, None, "last", own, None, None, None, task, text)], schema)


def _across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _table([_compare(*row) for row in zip(*(column.to_pylist() for column in batch.columns))], _RESULT)


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints tell an edited document from another one.

    Every document is compared with itself after its last quarter has been replaced by the start of
    the next document, and with that next document. Documents stand in the order of their ids,
    those without one last and those with the same one by their texts' hashes; the first follows
    the last. Returns ``key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.

    Texts are shuffled once, into ranges of ids. Only the two outer documents of each range travel
    again, to meet those of the neighbouring ranges.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("key"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    order = F.col("key").asc_nulls_last(), F.xxhash64("text")
    inside = stored(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_neighbours, _COMPARED + _ENDS), "neighbours")
    ends = inside.where(F.col("task").isNotNull())
    first = ends.where(F.col("edited_sha256") == "first").select(
        F.col("task").alias("next_task"), F.col("text").alias("following"), F.col("fingerprint").alias("other"))
    tasks = sorted(row[0] for row in first.select("next_task").collect())  # one number per range
    following = spark.createDataFrame(list(zip(tasks, tasks[1:] + tasks[:1])), "task int, next_task int")
    across = (ends.where(F.col("edited_sha256") == "last").join(following, "task").join(first, "next_task")
              .select("key", "text", "fingerprint", "following", "other").mapInArrow(_across, _COMPARED))
    return (inside.where(F.col("task").isNull()).drop("task", "text").unionByName(across)
            .withColumnRenamed("key", key))


def neighbour_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents, and compare each with an edited version of itself and with the
    document after it."""
    return compare_neighbours(read(spark, folder, "documents"))
