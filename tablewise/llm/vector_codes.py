"""Compression of vectors to short codes, with codebooks fitted by dual-tree Lloyd.

Vectors of whole numbers are cut into equal parts. Each part position has a codebook of entries, and
a vector's code names the nearest entry of every part. A round of fitting assigns all parts and
moves every used entry to the floor of its parts' mean.

Parts are assigned a block of vectors at a time. A block has one balanced tree over its parts and
one over the entries; every node knows its bounding box, and nodes over parts also their number
and sum. Both trees are descended together. Of the pairs of a node over parts and a node over
entries, those stay whose boxes are no further apart than the farthest that the nearest entry can
be. Where a single entry is left, the whole node is assigned by its stored sum; what is unsure at the
leaves is compared in integers. The result is that of a full comparison; ties go to the lower entry.

Only sums per entry leave a task. Vectors that are null, hold null or non-finite components, or have
another number of components than asked for take no part; equal rows count separately. With fewer
vectors than entries the codebooks are shorter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.centroids import matrix
from tablewise.llm.text import read
from tablewise.llm.topk import quantised
from tablewise.session import stored


class BoxTree:
    """A balanced tree over points: nodes of equal size, halved across their widest side.

    ``levels`` has, from the root down, each level's ``edges`` (where nodes begin in ``order``), the
    ``low`` and ``high`` corners of their boxes and the ``sums`` of their points.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        count = len(points)
        self.order, self.levels = np.arange(count), []
        for level in range(max(1, count // leaf).bit_length()):
            if level:
                node = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                widest = (high - low).argmax(axis=1)
                self.order = self.order[np.lexsort((inside[np.arange(count), widest[node]], node))]
            edges = (count * np.arange((1 << level) + 1)) >> level
            inside = points[self.order]
            low, high = (part.reduceat(inside, edges[:-1]) for part in (np.minimum, np.maximum))
            self.levels.append((edges, low, high, np.add.reduceat(inside, edges[:-1])))


def nearest_entries(parts: BoxTree, points: np.ndarray, entries: np.ndarray,
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The nearest entry of every point, each entry's number and sum of points, and how many
    distances between a point and an entry were computed."""
    size = 1 << (len(entries) - 1).bit_length()
    padded = np.concatenate((entries, np.repeat(entries[:1], size - len(entries), axis=0)))
    tree = BoxTree(padded, 1)
    number = np.where(tree.order < len(entries), tree.order, 0)
    nearest = np.empty(len(points), np.int64)
    totals = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    steps = max(len(parts.levels), len(tree.levels))
    for step in range(steps):
        edges, low, high, sums = parts.levels[min(step, len(parts.levels) - 1)]
        _, entry_low, entry_high, _ = tree.levels[min(step, len(tree.levels) - 1)]
        gap = np.maximum(np.maximum(entry_low[group] - high[node], low[node] - entry_high[group]), 0)
        span = np.maximum(entry_high[group] - low[node], high[node] - entry_low[group])
        least, most = (np.einsum("ij,ij->i", side, side) for side in (gap, span))
        first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        held = np.diff(np.append(first, len(node)))
        near = least <= np.repeat(np.minimum.reduceat(most, first), held)
        node, group = node[near], group[near]
        if step >= len(tree.levels) - 1:  # groups are single entries
            same = np.concatenate(([True], node[1:] != node[:-1], [True]))
            alone = same[1:] & same[:-1]
            for whole, entry in zip(node[alone], number[group[alone]]):
                nearest[parts.order[edges[whole]:edges[whole + 1]]] = entry
            np.add.at(totals, number[group[alone]],
                      np.column_stack((np.diff(edges)[node[alone]], sums[node[alone]])))
            node, group = node[~alone], group[~alone]
        if not len(node):
            return nearest, totals[:, 0], totals[:, 1:], 0
        if step < steps - 1:
            if step < len(tree.levels) - 1:
                node, group = np.repeat(node, 2), np.column_stack((2 * group, 2 * group + 1)).ravel()
            if step < len(parts.levels) - 1:
                node, group = np.concatenate((2 * node, 2 * node + 1)), np.tile(group, 2)
                order = np.argsort(node, kind="stable")
                node, group = node[order], group[order]
    held = np.diff(edges)[node]
    place = np.repeat(edges[node] - np.concatenate(([0], np.cumsum(held)[:-1])), held) + np.arange(held.sum())
    who, entry = parts.order[place], np.repeat(number[group], held)
    apart = points[who] - entries[entry]
    best = np.full(len(points), np.iinfo(np.int64).max)
    np.minimum.at(best, who, np.einsum("ij,ij->i", apart, apart) * len(entries) + entry)
    unsure = np.unique(who)
    nearest[unsure] = best[unsure] % len(entries)
    np.add.at(totals, nearest[unsure], np.column_stack((np.ones(len(unsure), np.int64), points[unsure])))
    return nearest, totals[:, 0], totals[:, 1:], len(who)


def _blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of a task in blocks, so that trees are as large as memory allows."""
    waiting, held = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            held += batch.num_rows
        if held >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, held = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _each_part(points: np.ndarray, codebooks: np.ndarray, leaf: int) -> Iterator[tuple]:
    width = codebooks.shape[2]
    for part, entries in enumerate(codebooks):
        own = np.ascontiguousarray(points[:, part * width:(part + 1) * width])
        yield part, own, entries, nearest_entries(BoxTree(own, leaf), own, entries)


def _sums(codebooks: np.ndarray, block: int, leaf: int) -> Callable:
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number and sum of the parts assigned to each entry."""
        for table in _blocks(batches, block):
            found = [np.column_stack((np.full(len(count), part), np.arange(len(count)), count, total))
                     for part, _, _, (_, count, total, _) in
                     _each_part(matrix(table.column("weights").combine_chunks()), codebooks, leaf)]
            found = np.concatenate(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0], pa.int32()), pa.array(found[:, 1], pa.int32()),
                 pa.array(found[:, 2:].tolist(), pa.list_(pa.int64()))], ["part", "entry", "sums"])
    return sums


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by part position and entry."""
    rows = vectors.where(F.col("key").isNotNull()).orderBy("key", "weights").select("weights").limit(entries)
    start = np.array([row[0] for row in rows.collect()], np.int64)
    return start.reshape(len(start), parts, -1).transpose(1, 0, 2) if len(start) else start


def fit_codebooks(vectors: DataFrame, codebooks: np.ndarray, rounds: int = 2, block: int = 32_768,
                  leaf: int = 8) -> np.ndarray:
    """Move the entries of ``codebooks`` (part, entry, component) ``rounds`` times to the floor of
    the mean of the parts nearest to them; entries without parts stay."""
    for _ in range(rounds):
        sums = (vectors.select("weights").mapInArrow(_sums(codebooks, block, leaf),
                                                     "part int, entry int, sums array<bigint>")
                .select("part", "entry", F.posexplode("sums").alias("place", "value"))
                .groupBy("part", "entry", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
        totals = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), object)
        for part, entry, place, value in sums.collect():  # as many numbers as the codebooks have
            totals[part, entry, place] = int(value)
        codebooks = codebooks.copy()
        for part, entry in zip(*np.nonzero(totals[:, :, 0])):
            count, *total = totals[part, entry]
            codebooks[part, entry] = [value // count for value in total]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, block: int = 32_768, leaf: int = 8) -> DataFrame:
    """``code`` (the nearest entry of each part, one byte each) and ``error`` (the squared distance to
    those entries) of ``vectors`` beside their other columns but ``weights``."""
    kept = [name for name in vectors.columns if name != "weights"]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, block):
            codes = np.empty((table.num_rows, len(codebooks)), np.uint8)
            error = np.zeros(table.num_rows, np.int64)
            for part, own, entries, (nearest, _, _, _) in _each_part(
                    matrix(table.column("weights").combine_chunks()), codebooks, leaf):
                codes[:, part] = nearest
                apart = own - entries[nearest]
                error += np.einsum("ij,ij->i", apart, apart)
            out = table.select(kept).append_column("code", pa.array([row.tobytes() for row in codes], pa.binary()))
            yield from out.append_column("error", pa.array(error)).combine_chunks().to_batches()

    schema = vectors.select(*kept).withColumns({"code": F.lit(b""), "error": F.lit(0).cast("bigint")}).schema
    return vectors.select(*kept, "weights").mapInArrow(encoded, schema)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compress the embeddings to 16 bytes each; per vector its code and error, with the error of its
    label and a digest of the codebooks."""
    vectors = (read(spark, folder, "embeddings")
               .select(F.col("vec_id").alias("key"), "label",
                       quantised("embedding", 256).cast("array<int>").alias("weights"))
               .where(F.size("weights") == 64))
    start = first_codebooks(vectors, parts=16, entries=64)
    if not len(start):
        return vectors.select(F.col("key").alias("vec_id"), F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"),
                              F.lit(0).cast("bigint").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codebooks = fit_codebooks(vectors, start)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    coded = stored(encode(vectors, codebooks), "vector-codes")
    labels = stored(coded.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error")),
                    "vector-code-labels")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("other")))
            .select(F.col("key").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
