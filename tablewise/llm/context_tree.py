"""Language-model scores by context-tree weighting.

A text is its words in lower case with a space after each, and an end. Every byte of it is predicted
from up to five bytes before it, across the borders of words, and bit by bit. For each bit,
contexts of all depths form a tree: every node estimates the bit by Krichevsky and Trofimov's rule
from the training texts, and a node's own estimate is mixed with its children's by how well each
has predicted those texts. A context never seen in training is predicted by the longest part of
it that was. A unigram model of the words and ends is scored alongside as a baseline.

Texts are dealt into blocks. A block is reduced to its distinct words and bytes in context with
their counts; these are summed over the corpus, weighed, and joined to the blocks that have them,
where the texts are scored. So neither the model nor the texts need to fit in one task.

Null and empty texts consist of their end. Rows without an id are trained on. Without training
texts every bit has probability one half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.text import LOWER, lean_queries, read, training_rows, utf8, word_hashes
from tablewise.session import scratch_path
from tablewise.sources.files import remove_own_folder

#: Stands for the end of a text among the words.
END = b"\n"
DEPTH = 5
#: Bytes of text whose contexts are held at a time.
SLICE = 2_000_000


def byte_events(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text with the five before it, the latest one first, packed into an
    integer whose lowest byte is the predicted one; and the number of events per text. Before a
    text stand zeros."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    raw = np.frombuffer(b"".join([bytes(DEPTH) + text for text in texts]), np.uint8).astype(np.int64)
    at = np.arange(sizes.sum()) + np.repeat(DEPTH * np.arange(1, len(texts) + 1), sizes)
    events = raw[at]
    for back in range(1, DEPTH + 1):
        events |= raw[at - back] << (8 * (DEPTH + 1 - back))
    return events, sizes


def _names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The events of texts and their number per text, then the words, as negative hashes, and theirs."""
    words = [text.translate(LOWER).split() + [END] for text in texts]
    events, sizes = byte_events([b" ".join(found) for found in words])
    hashes = word_hashes(list(chain.from_iterable(words))) >> np.uint64(2)
    return events, sizes, ~hashes.view(np.int64), np.fromiter(map(len, words), np.int64, len(words))


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of about ``SLICE`` bytes."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return map(slice, edges[:-1], edges[1:])


def _runs(blocks: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each run of equal values with its first place and the one after its last."""
    edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
    return ((int(blocks[a]), a, b) for a, b in zip(edges[:-1], edges[1:]) if b > a)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up, where it is exact to double precision."""
    product = np.ones_like(x)
    for i in range(8):
        product *= x + i
    z = x + 8
    return ((z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
            + 1 / (1260 * z ** 5) - 1 / (1680 * z ** 7) - np.log(product))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted keys and which of them each key is."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new], np.cumsum(new) - 1


def _climb(keys: np.ndarray, seen: np.ndarray, ones: np.ndarray, inner: np.ndarray | None,
           depths: int) -> tuple[list[tuple[np.ndarray, ...]], tuple[np.ndarray, ...]]:
    """Weigh nodes, in the order of their keys, and their ancestors, ``depths`` levels in all; and
    the keys and sums of the level above these."""
    levels = []
    for _ in range(depths):
        own = (_log_gamma(ones + 0.5) + _log_gamma(seen - ones + 0.5) - _log_gamma(seen + 1.0)
               - np.log(np.pi))
        mixed = own if inner is None else np.logaddexp(own, inner) + np.log(0.5)
        share = np.ones_like(own) if inner is None else np.exp(own + np.log(0.5) - mixed)
        keys, parent = _groups(keys >> 8)
        levels.append((seen, (ones + 0.5) / (seen + 1.0), share, parent))
        seen, ones, inner = (np.bincount(parent, v) for v in (seen, ones, mixed))
    return levels, (keys, seen, ones, inner)


#: What stands above a root: nothing mixed yet, all weight left, and an even chance.
TOP = np.zeros(1), np.ones(1), np.full(1, 0.5)


def _descend(levels: list[tuple[np.ndarray, ...]], mixture: np.ndarray, left: np.ndarray,
             final: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Carry the mixture, the weight left for deeper contexts and the prediction down the levels."""
    for seen, estimate, share, parent in reversed(levels):
        before, rest = mixture[parent], left[parent]
        final = np.where(seen > 0, before + rest * estimate, final[parent])
        mixture, left = before + rest * share * estimate, rest * (1 - share)
    return mixture, left, final


def _leaves(events: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of a byte's bits the deepest nodes: keys, times seen, ones; then the order of events
    by node, the node of each in that order, and each event's bit."""
    byte, context = events & 255, events >> 8
    for place in range(8):
        bit = byte >> (7 - place) & 1
        key = (byte >> (8 - place) | 1 << place) << 8 * DEPTH | context
        order = np.argsort(key, kind="stable")
        keys, node = _groups(key[order])
        yield keys, np.bincount(node, counts[order]), np.bincount(node, (counts * bit)[order]), order, node, bit


def _log_chances(final: np.ndarray, order: np.ndarray, node: np.ndarray, bit: np.ndarray) -> np.ndarray:
    one = np.empty(len(order))
    one[order] = final[node]
    return np.log(np.where(bit == 1, one, 1 - one))


def weigh_contexts(events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The natural logarithm of each event's probability after training on ``counts`` of them."""
    total = np.zeros(len(events))
    for keys, seen, ones, *places in _leaves(events, counts):
        levels, _ = _climb(keys, seen, ones, None, DEPTH + 1)
        total += _log_chances(_descend(levels, *TOP)[2], *places)
    return total


_EVENTS = pa.schema([("name", pa.int64()), ("count", pa.int64())])


def _table(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> pa.Table:
    """All rows of a task; Spark may mark columns as never null."""
    return pa.Table.from_batches([pa.RecordBatch.from_arrays(b.columns, schema=schema) for b in batches], schema)


#: Contexts that agree in their latest bytes, so many, are weighed in the same task. Above them a tree
#: has at most 65,536 nodes a level, whatever the corpus.
NEAR = 2
_NODES = pa.schema([("name", pa.int64()), ("a", pa.float64()), ("b", pa.float64()), ("c", pa.float64())])


def _nodes(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    columns = [column.to_numpy() for column in _table(batches, _NODES).columns]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def _node_rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=_NODES)


def _sum_far(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh the deeper contexts: what the nodes of depth ``NEAR`` have seen and their children's weight."""
    events = _table(batches, _EVENTS)
    if events.num_rows:
        for keys, seen, ones, *_ in _leaves(events["name"].to_numpy(), events["count"].to_numpy().astype(float)):
            yield _node_rows(*_climb(keys, seen, ones, None, DEPTH - NEAR)[1])


def _weigh_near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh the short contexts of whole trees; what they pass down to the deeper ones."""
    keys, seen, ones, inner = _nodes(batches)
    if len(keys):
        yield _node_rows(keys, *_descend(_climb(keys, seen, ones, inner, NEAR + 1)[0], *TOP))


def _weigh_far(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Predict events from the deeper contexts and what the short ones have passed down."""
    rows = _table(batches, pa.schema([_EVENTS.field("count"), *_NODES]))
    if rows.num_rows:
        events = rows.filter(pc.is_valid(rows["count"]))
        near, *passed = _nodes(rows.filter(pc.is_null(rows["count"])).drop_columns("count").to_batches())
        names = events["name"].to_numpy()
        total = np.zeros(len(names))
        for keys, seen, ones, *places in _leaves(names, events["count"].to_numpy().astype(float)):
            levels, (above, *_) = _climb(keys, seen, ones, None, DEPTH - NEAR)
            at = np.searchsorted(near, above)
            total += _log_chances(_descend(levels, *(values[at] for values in passed))[2], *places)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total)], ["name", "score"])


def weigh_events(events: DataFrame, task_events: int = 400_000) -> DataFrame:
    """``name, score`` of a stored table of distinct events ``name, count``: :func:`weigh_contexts`,
    with about ``task_events`` of them in a task."""
    nodes = "name bigint, a double, b double, c double"
    tasks = events.count() // task_events + 1
    latest = F.shiftright("name", 8 * (DEPTH + 1 - NEAR))
    passed = (events.repartition(tasks, latest).mapInArrow(_sum_far, nodes)
              .repartition(F.shiftright("name", 8 * NEAR)).mapInArrow(_weigh_near, nodes))
    none = F.lit(None).cast("double")
    both = (events.select(latest.alias("latest"), "count", "name", none.alias("a"), none.alias("b"), none.alias("c"))
            .union(passed.select(F.col("name").bitwiseAND(F.lit((1 << 8 * NEAR) - 1)),
                                 F.lit(None).cast("bigint"), "name", "a", "b", "c")))
    return both.repartition(tasks, "latest").drop("latest").mapInArrow(_weigh_far, "name bigint, score double")


def _finder(names: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Where values stand among sorted names that hold them all; mostly one look into a table tells,
    which is several times faster than a binary search."""
    bits = len(names).bit_length() + 2

    def slots(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)

    table = np.zeros(1 << bits, np.int32)
    table[slots(names)] = np.arange(len(names))

    def find(values: np.ndarray) -> np.ndarray:
        at = table[slots(values)].astype(np.int64)
        missed = np.flatnonzero(names[at] != values)
        at[missed] = np.searchsorted(names, values[missed])
        return at
    return find


def _deal(size: int):
    """Number blocks of about ``size`` bytes of text."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            if batch.num_rows:
                ends = held + np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
                held = ends[-1]
                yield pa.RecordBatch.from_arrays([pa.array(first + ends // size), *batch.columns],
                                                 ["block", "key", "training", "text"])
    return deal


def _count_names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each block's words and events occur in training texts; in other texts they count
    zero times."""
    current, waiting, held = None, [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        names, counts = (np.concatenate(part) for part in zip(*waiting))
        order = np.argsort(names, kind="stable")
        found, place = _groups(names[order])
        return found, np.bincount(place, counts[order]).astype(np.int64)

    def rows() -> pa.RecordBatch:
        names, counts = merged()
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(names), current)), pa.array(names),
                                           pa.array(counts)], ["block", "name", "count"])

    for batch in batches:
        for block, start, end in _runs(batch.column(0).to_numpy()):
            if waiting and block != current:
                yield rows()
                waiting, held = [], 0
            current = block
            run = batch.slice(start, end - start)
            training = run.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in _slices(run.column(3)):
                events, sizes, words, lengths = _names(run.column(3)[part].to_pylist())
                marked = np.concatenate((events << 1 | np.repeat(training[part], sizes),
                                         words << 1 | np.repeat(training[part], lengths)))
                marked, times = np.unique(marked, return_counts=True)
                waiting.append((marked >> 1, times * (marked & 1)))
                held += len(marked)
                if held > 1_500_000:
                    waiting = [merged()]
                    held = len(waiting[0][0])
    if waiting:
        yield rows()


#: What a block knows of its words and events, many to a row.
_LIST = "block bigint, names binary, scores binary, seen binary"


def _lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather ``block, name, score, seen`` by block, which takes a fraction of the space of rows."""
    def gathered(rows: pa.Table) -> pa.RecordBatch:
        blocks, *columns = (column.to_numpy() for column in rows.columns)
        order = np.argsort(blocks, kind="stable")
        runs = list(_runs(blocks[order]))
        return pa.RecordBatch.from_arrays(
            [pa.array([block for block, _, _ in runs], pa.int64()),
             *(pa.array([values[order[a:b]].tobytes() for _, a, b in runs], pa.binary()) for values in columns)],
            ["block", "names", "scores", "seen"])

    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.num_rows
        if held > 200_000:
            yield gathered(pa.Table.from_batches(waiting))
            waiting, held = [], 0
    if held:
        yield gathered(pa.Table.from_batches(waiting))


def _score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score texts by the words and events of their block, whose lists come before them."""
    current, waiting, table = None, [], None
    for batch in batches:
        for block, start, end in _runs(batch.column(0).to_numpy()):
            if block != current:
                current, waiting, table = block, [], None
            run = batch.slice(start, end - start)
            known = run.column(6).null_count
            if known:
                waiting.append([np.frombuffer(b"".join(run.column(i)[:known].to_pylist()), kind)
                                for i, kind in ((1, np.int64), (2, np.float64), (3, np.bool_))])
            if known == len(run):
                continue
            if table is None:
                names, scores, seen = (np.concatenate(part) for part in zip(*waiting))
                waiting, order = [], np.argsort(names)
                names, scores, seen = names[order], scores[order], seen[order]
                table = _finder(names), scores, seen
            find, scores, seen = table
            texts = run.slice(known)
            for part in _slices(texts.column(6)):
                events, sizes, words, lengths = _names(texts.column(6)[part].to_pylist())
                score = np.add.reduceat(scores[find(events)], np.cumsum(sizes) - sizes)
                at, first = find(words), np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [texts.column(4)[part], pc.invert(texts.column(5)[part]), pa.array(lengths),
                     pa.array(np.add.reduceat(seen[at].astype(np.int64), first)),
                     pa.array(np.add.reduceat(scores[at], first)), pa.array(score / np.log(10)),
                     pa.array(sizes)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "bytes"])


def score_texts(docs: DataFrame, folds: int = 10, held_out: int = 0, block_bytes: int = 1 << 26,
                turns: int = 4) -> DataFrame:
    """Score every text of ``doc_id, text``.

    Returns ``doc_id, held_out, n_tokens, n_known`` (seen in training)``, train_tokens, base_score,
    score`` (log10 probabilities) and ``bits_per_byte``, over the bytes that the model reads: words
    with a space after each, and the end. ``block_bytes`` is how much text shares one list of words and
    events. Blocks meet their lists in ``turns`` parts, so that only a part of the texts is being
    shuffled at a time.
    """
    with lean_queries(docs.sparkSession):
        return _score_texts(docs, folds, held_out, block_bytes, turns)


def _score_texts(docs: DataFrame, folds: int, held_out: int, block_bytes: int, turns: int) -> DataFrame:
    spark = docs.sparkSession
    path = scratch_path(spark, "context-tree")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = stored(docs.select(F.col("doc_id").cast("bigint").alias("key"),
                               training_rows("doc_id", folds, held_out).alias("training"), utf8("text").alias("text"))
                   .mapInArrow(_deal(block_bytes), "block bigint, key bigint, training boolean, text binary"), "texts")
    parts = stored(texts.mapInArrow(_count_names, "block bigint, name bigint, count bigint"), "parts")
    names = stored(parts.groupBy("name").agg(F.sum("count").alias("count")), "names")
    words = names.where(F.col("name") < 0)
    totals = words.agg(F.sum("count"), F.count(F.when(F.col("count") > 0, 1))).first()
    trained, distinct = totals[0] or 0, totals[1] or 0
    floor = 0.1 * (distinct + 1) + trained
    scores = stored(weigh_events(names.where(F.col("name") >= 0)).withColumn("seen", F.lit(False))
                    .union(words.select("name", F.log10((F.col("count") + 0.1) / F.lit(floor)), F.col("count") > 0)),
                    "scores")
    # A block's number begins with the scan task it comes from, so a range of numbers is a part of the files.
    tasks = ((texts.agg(F.max("block")).first()[0] or 0) >> 32) + 1
    edges = [(tasks * turn // turns) << 32 for turn in range(turns + 1)]
    for turn, (low, high) in enumerate(zip(edges, edges[1:])):
        here = (F.col("block") >= low) & (F.col("block") < high)
        lists = (parts.where(here).select("block", "name").join(scores, "name")
                 .select("block", "name", "score", "seen").mapInArrow(_lists, _LIST))
        (lists.unionByName(texts.where(here), allowMissingColumns=True)
         .repartition("block").sortWithinPartitions("block", F.col("text").isNotNull())
         .mapInArrow(_score_blocks, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                     "base_score double, score double, bytes bigint")
         .write.parquet(f"{path}/scored/turn={turn}"))
    for name in ("texts", "parts", "names", "scores"):
        remove_own_folder(spark, f"{path}/{name}")
    return spark.read.parquet(f"{path}/scored").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("bigint").alias("train_tokens"),
        "base_score", "score", (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by context-tree weighting and by a unigram model."""
    return score_texts(read(spark, folder, "documents").select("doc_id", "text"))
