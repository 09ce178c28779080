"""Packing documents into fixed-length training sequences by multiway differencing.

Documents longer than a sequence fill whole sequences first; what is left of every document is
dealt to as few sequences as can hold it. Karmarkar and Karp's differencing repeatedly takes the
two partial partitions with the greatest imbalance and merges them with opposing sides, the
fullest sequences of one with the emptiest of the other, which leaves sequences of nearly equal
length. What still exceeds the capacity of one is cut off and moved to a sequence with room. Pieces
are not cut below a least length; where that leaves a sequence too full, the number of sequences
rises by one.

Work is done on
batches of documents inside the tasks that tokenise them, so nothing is shuffled, no batch
grows with the input and a hot source does not matter. An empty or null text still has its end
token. Repeated rows are packed once each.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.bpe import WordEncoder, encoder, load_vocabulary
from tablewise.llm.text import read, utf8


def difference(lengths: list[int], ways: int) -> list[tuple[int, list[int]]]:
    """Split ``lengths`` into at most ``ways`` sets of nearly equal sum: ``(sum, indices)``.

    A partial partition lists its non-empty sets from the fullest to the emptiest.
    """
    if not lengths:
        return []
    heap = [(-n if ways > 1 else 0, i, [(n, (i,))]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    order = len(heap)
    by_sum = itemgetter(0)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        if len(first) < len(second):
            first, second = second, first
        overlap = max(0, len(first) + len(second) - ways)
        keep = len(first) - overlap
        merged = first[:keep]
        for (a, left), (b, right) in zip(first[keep:], reversed(second[len(second) - overlap:])):
            merged.append((a + b, (left, right)))
        merged += second[:len(second) - overlap]
        merged.sort(key=by_sum, reverse=True)
        emptiest = merged[-1][0] if len(merged) == ways else 0
        heapq.heappush(heap, (emptiest - merged[0][0], order, merged))
        order += 1
    return [(total, _flat(items)) for total, items in heap[0][2]]


def _flat(items: tuple) -> list[int]:
    found, stack = [], [items]
    while stack:
        top = stack.pop()
        if isinstance(top, tuple):
            stack.extend(top)
        else:
            found.append(top)
    return found


def relieve(sets: list[list[tuple[int, int, int]]], capacity: int, least: int) -> bool:
    """Cut what exceeds the capacity off full sets and move it to those with room.

    Sets hold ``(index, start, length)`` and change in place. No part gets shorter than ``least``;
    if that leaves a set too full, the result is false.
    """
    totals = [sum(length for _, _, length in members) for members in sets]
    rooms = [(total - capacity, k) for k, total in enumerate(totals) if total < capacity]
    heapq.heapify(rooms)
    for k in sorted(range(len(sets)), key=totals.__getitem__, reverse=True):
        excess = totals[k] - capacity
        while excess > 0:
            place = max(range(len(sets[k])), key=lambda i: sets[k][i][2])
            index, start, length = sets[k][place]
            room, into = heapq.heappop(rooms) if rooms else (0, k)
            moved = min(max(excess, least), -room, length - least)
            if moved < least:
                return False
            sets[k][place] = (index, start, length - moved)
            sets[into].append((index, start + length - moved, moved))
            if room + moved < 0:
                heapq.heappush(rooms, (room + moved, into))
            excess -= moved
    return True


def pack_pieces(lengths: list[int], capacity: int, least: int) -> list[list[tuple[int, int, int]]]:
    """``(index, start, length)`` of the pieces per sequence, in as few sequences as differencing
    and cuts into parts of ``least`` and more can fill."""
    ways = max(1, -(-sum(lengths) // capacity))
    while True:
        sets = [[(i, 0, lengths[i]) for i in indices] for _, indices in difference(lengths, ways)]
        sets += [[] for _ in range(ways - len(sets))]
        if relieve(sets, capacity, least):
            return [members for members in sets if members]
        ways += 1


_PIECES = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048,
                   batch: int = 512, least: int = 32,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``key, start`` (tokens of its document before it)``, length, ids``
    (little-endian unsigned 32-bit)``, doc_tokens`` (with ``end_id``)``, sequence_id, offset``.
    Only full sequences and what does not fit are cut off, in pieces of ``least`` tokens or more.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(WordEncoder, vocabulary)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 36
        for rows in _batches(batches, batch):
            loose, placed = [], []
            for name, data in rows:
                ids = known.encode(data) + end
                tokens = len(ids) // 4
                full = tokens // capacity * capacity
                for start in range(0, full, capacity):
                    placed.append((name, start, capacity, ids[4 * start:4 * (start + capacity)],
                                   tokens, sequence, 0))
                    sequence += 1
                if full < tokens:
                    loose.append((name, full, ids[4 * full:], tokens))
            for members in pack_pieces([len(ids) // 4 for _, _, ids, _ in loose], capacity, least):
                offset = 0
                for i, start, length in sorted(members):
                    name, full, ids, tokens = loose[i]
                    placed.append((name, full + start, length, ids[4 * start:4 * (start + length)],
                                   tokens, sequence, offset))
                    offset += length
                sequence += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*placed), _PIECES)],
                schema=_PIECES)

    return (docs.select(F.col(key).cast("bigint").alias("key"), utf8(text).alias("text"))
            .mapInArrow(pack, "key bigint, start bigint, length bigint, ids binary, "
                              "doc_tokens bigint, sequence_id bigint, offset bigint")
            .withColumnRenamed("key", key))


def _batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    """Rows in lists of ``size``; a short rest joins the list before it."""
    waiting: list[tuple] = []
    for rows in batches:
        for row in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            waiting.append(row)
            if len(waiting) == 2 * size:
                yield waiting[:size]
                del waiting[:size]
    if waiting:
        yield waiting


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens; per piece its place and the CRC-32 of
    its ids. ``tokenizers`` is the folder of vocabulary files, by default ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read(spark, folder, "documents"), load_vocabulary(path), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
