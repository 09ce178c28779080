"""Removal of passages that repeat across documents.

A window is a run of consecutive words. Words covered by a window whose word sequence also starts
in a document with a smaller id are removed, so one copy of every repeated passage stays.

Most windows occur once, and shuffling all of them would move far more than the corpus. A
count-min sketch filters them first. Every window is represented by the smallest hash among its
shorter runs of words, which neighbouring windows share; a repeated window repeats it as well.
Tasks count in how many documents each one occurs, in sketches of a fixed number of cells, and
the merged counts can only be too high. A second pass groups exactly the windows estimated
repeated and finds the first document of each, so none is lost. When a corpus outgrows the
sketch, more windows take the exact pass and the result stays the same.

A null text has no words; rows without an id neither lose words nor take any from others; rows
that share an id do not take words from each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.text import covered, read, utf8, window_hashes, word_hashes
from tablewise.session import scratch_path
from tablewise.sources.files import remove_own_folder

#: Odd multipliers that pick a window's cell in each row of the sketch.
_ROWS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
#: The sketch is merged in slices of at most 65,536 cells, whose places fit into 16 bits.
_SLICE_BITS = 12
#: Slices that the driver fetches at a time: 8 MB at most.
_FETCHED = 1024
#: Bytes of text, and one text more at most, whose windows are looked up at a time.
_LOOKED_UP = 250_000


class RepeatSketch:
    """Which cells of each row were counted in two documents or more; a broadcast bitmap per row."""

    def __init__(self, bits: int):
        self.bits = bits
        self.repeated: list[Broadcast] = []

    def cells(self, values: np.ndarray, row: int) -> np.ndarray:
        return (values * _ROWS[row]) >> np.uint64(64 - self.bits)

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Whether each value is estimated to occur in two documents or more."""
        found = np.ones(len(values), bool)
        for row in range(len(_ROWS)):
            cell = self.cells(values, row)
            packed = self.repeated[row].value[(cell >> np.uint64(3)).astype(np.int64)]
            found &= (packed >> (7 - (cell & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        return found

    def destroy(self) -> None:
        """Remove the bitmaps everywhere, once no task needs them any more."""
        for row in self.repeated:
            row.destroy()


def window_anchors(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The smallest hash among the runs of ``anchor`` words in each window."""
    runs = window_hashes(hashes, anchor)
    count = len(hashes) - window + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    smallest = runs[:count].copy()
    for i in range(1, window - anchor + 1):
        np.minimum(smallest, runs[i:i + count], out=smallest)
    return smallest


def _count(sketch: RepeatSketch, values: Callable[[bytes], np.ndarray], flush: int):
    def sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                waiting.append(values(text))
                held += len(waiting[-1])
                if held >= flush:
                    yield from _slices(sketch, np.concatenate(waiting))
                    waiting, held = [], 0
        if held:
            yield from _slices(sketch, np.concatenate(waiting))
    return sketches


def _slices(sketch: RepeatSketch, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The occupied cells of a task's sketch by slice, and those counted more than once."""
    inside = sketch.bits - _SLICE_BITS
    for row in range(len(_ROWS)):
        cells, counts = np.unique(sketch.cells(values, row), return_counts=True)
        edges = np.searchsorted(cells, np.arange(1 << _SLICE_BITS, dtype=np.uint64) << np.uint64(inside))
        names, once, more = [], [], []
        for i, (a, b) in enumerate(zip(edges, [*edges[1:], len(cells)])):
            if a < b:
                local = (cells[a:b] & np.uint64((1 << inside) - 1)).astype(np.uint16)
                names.append(row << _SLICE_BITS | i)
                once.append(local.tobytes())
                more.append(local[counts[a:b] > 1].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())],
            ["slice", "cells", "repeated"])


def _merge(size: int):
    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, cells, repeated in zip(*(column.to_pylist() for column in batch.columns)):
                count = seen.setdefault(name, np.zeros(size, np.uint8))
                cells = np.frombuffer(cells, np.uint16)
                count[cells] = np.minimum(count[cells] + 1, 2)
                count[np.frombuffer(repeated, np.uint16)] = 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.int32()),
             pa.array([np.packbits(count > 1).tobytes() for count in seen.values()], pa.binary())],
            ["slice", "repeated"])
    return merged


def repeat_sketch(texts: DataFrame, values: Callable[[bytes], np.ndarray], bits: int = 28,
                  flush: int = 2_000_000) -> RepeatSketch:
    """Count the distinct 64-bit ``values`` of every text in a table with one binary column; the
    merged sketch has a fixed size of two rows of ``2 ** bits`` bits, with ``bits`` from 15 to 28.

    The driver puts together and sends one row at a time, from a few slices at a time."""
    spark = texts.sparkSession
    sketch = RepeatSketch(bits)
    parts = texts.mapInArrow(_count(sketch, values, flush),
                             "slice int, cells binary, repeated binary")
    size = 1 << bits - _SLICE_BITS
    path = scratch_path(spark, "repeats")
    parts.repartition("slice").mapInArrow(_merge(size), "slice int, repeated binary").write.parquet(path)
    merged = spark.read.schema("slice int, repeated binary").parquet(path)
    slices = 1 << _SLICE_BITS
    for row in range(len(_ROWS)):
        bitmap = np.zeros((slices, size // 8), np.uint8)
        for start in range(row * slices, (row + 1) * slices, _FETCHED):
            for name, repeated in merged.where(F.col("slice").between(start, start + _FETCHED - 1)).collect():
                bitmap[name - row * slices] = np.frombuffer(repeated, np.uint8)
        sketch.repeated.append(spark.sparkContext.broadcast(bitmap.reshape(-1)))
        del bitmap  # before the next row's is made
    remove_own_folder(spark, path)
    return sketch


def remove_repeats(docs: DataFrame, window: int = 13, anchor: int = 8, bits: int = 28,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove repeated passages from every text.

    Returns one row per document: ``key, n_words, n_removed, kept``, the text without the removed
    words. A text that loses nothing stays as it is; otherwise its remaining parts keep their
    white space and are joined by a space.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("key"), utf8(text).alias("text"))

    def anchors(data: bytes) -> np.ndarray:
        return np.unique(window_anchors(word_hashes(data.split()), window, anchor))

    sketch = repeat_sketch(docs.where(F.col("key").isNotNull()).select("text"), anchors, bits)

    def repeated(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows estimated repeated in texts, in order: each one's text, the place of its first
        word in that text, and its hash."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        hashes = word_hashes(list(chain.from_iterable(texts)))
        owner = np.repeat(np.arange(len(texts)), sizes)[:max(0, len(hashes) - window + 1)]
        place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
        likely = (place + window <= sizes[owner]) & sketch.holds(window_anchors(hashes, window, anchor))
        return owner[likely], place[likely], window_hashes(hashes, window)[likely].view(np.int64)

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in _parts(batch):
                owner, _, hashes = repeated([data.split() for data in part.column(1).to_pylist()])
                found.append(_earliest(hashes, part.column(0).to_numpy()[owner]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in _earliest(*map(np.concatenate, zip(*found)))], ["hash", "key"])

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(_parts, batches)):
            keys, texts, firsts = part.columns
            kept = texts.to_pylist()
            words = [data.split() for data in kept]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            removed = np.zeros(len(words), np.int64)
            owner, place, hashes = repeated(words)
            edges = np.searchsorted(owner, np.arange(len(words) + 1))
            for i in np.flatnonzero((edges[1:] > edges[:-1]) & keys.is_valid().to_numpy(zero_copy_only=False)):
                own = slice(edges[i], edges[i + 1])
                first_here = firsts[i].values.to_numpy() if firsts[i].is_valid else np.empty(0, np.int64)
                begins = np.zeros(sizes[i], bool)
                begins[place[own][~np.isin(hashes[own], first_here)]] = True
                drop = covered(begins, window, sizes[i])
                removed[i] = drop.sum()
                if removed[i]:
                    kept[i] = without(kept[i], drop)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(sizes), pa.array(removed), pa.array(kept, pa.binary())],
                ["key", "n_words", "n_removed", "kept"])

    firsts = (docs.where(F.col("key").isNotNull())
              .mapInArrow(candidates, "hash bigint, key bigint")
              .groupBy("hash").agg(F.min("key").alias("key"))
              .groupBy("key").agg(F.collect_list("hash").alias("first_here")))
    return (docs.join(firsts, "key", "left").select("key", "text", "first_here")
            .mapInArrow(strip, "key bigint, n_words bigint, n_removed bigint, kept binary")
            .select(F.col("key").alias(key), "n_words", "n_removed",
                    F.col("kept").cast("string").alias("kept")))


def _earliest(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, with the smallest of its keys."""
    order = np.lexsort((keys, hashes))
    hashes, keys = hashes[order], keys[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return hashes[first], keys[first]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, with ``_LOOKED_UP`` bytes in the second column and one text more at most."""
    part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // _LOOKED_UP
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:]) if b > a)


def without(text: bytes, drop: np.ndarray) -> bytes:
    """The text without the words marked in ``drop``."""
    raw = np.frombuffer(text, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.diff(np.concatenate(([True], space, [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    turn = np.diff(np.concatenate(([True], drop, [True])).astype(np.int8))
    first, last = np.flatnonzero(turn == -1), np.flatnonzero(turn == 1) - 1
    return b" ".join(text[starts[a]:ends[b]] for a, b in zip(first, last))


def single_spaced(text: str) -> Column:
    """The words of a text joined by one space."""
    # Gaps of exactly one space stay as they are, so most texts have little to replace.
    gaps = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.trim(F.regexp_replace(text, gaps, " "))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document has; per document the words
    counted and removed and a SHA-256 digest of what stays."""
    kept = remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(single_spaced("kept").cast("binary"), 256).alias("kept_sha256"))
