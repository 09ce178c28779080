"""Near copies of documents: an exact Jaccard join of n-gram sets by enumerated partitions.

Two documents are linked when their sets of word n-grams have at least a given Jaccard
similarity; the result is the linked groups. Documents with equal sets count as one.

Similar sets have similar sizes, so sizes are divided into bands and only sets of one band or two
neighbouring ones are compared. For a pair of bands, the similarity allows at most ``k``
differing n-grams. All possible n-grams are dealt to ``k + 1 + spare`` partitions: at most ``k``
of them can differ, so the sets agree on more than ``spare`` partitions. The content of each
non-empty partition is a signature. A set with at most ``spare`` empty partitions therefore
shares a signature with every similar set; the few others are dealt anew with another seed.

Most signatures occur once and are dropped by a count-min sketch before anything is shuffled. Of the
remaining sets, a second sketch tells how many n-grams each has that no other has. These count as
differences from every other set, so a set with too many is similar to none and most other pairs
are ruled out by two numbers. The sketch may miss such n-grams but never makes one up.

All documents of a signature are first compared with one pivot, the one with the fewest n-grams of its
own. Two of them that are similar are then both linked to the pivot, or they differ from it in many of
the same n-grams; in how many at least follows from their sizes and differences. The documents are
grouped again by these differences, without the commonest: the rarest one that two similar documents
share has all their other shared ones above it, so it ranks as high as they must share differences.
What edits change at random is rare, so documents that were only edited apart rarely meet again. Those
that do are compared with a few pivots at a time while they are not yet known to be connected. Every
link is found by an exact comparison, and none between groups is lost.

Null, empty and wordless texts have no n-grams and link with nothing; a text of fewer than ``n``
words has its whole sequence as its only n-gram. Rows without an id take no part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.passages import repeat_sketch
from tablewise.llm.text import LOWER, lean_queries, mix, read, utf8, window_hashes, word_hashes
from tablewise.operators.graph import connected_labels
from tablewise.session import scratch_path
from tablewise.sources.files import remove_own_folder

_SEEDS = 4


def ngrams(text: bytes, n: int) -> np.ndarray:
    """The sorted distinct hashes of a text's n-grams, ASCII letters in lower case."""
    hashes = word_hashes(text.translate(LOWER).split())
    return np.unique(window_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def _name(grams: np.ndarray) -> int | None:
    """What equal sets have in common: a hash of the whole set."""
    return int(mix(mix(grams).sum(keepdims=True)).view(np.int64)[0]) if len(grams) else None


class PartitionScheme:
    """How sets are dealt to partitions for a similarity of ``percent`` of 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.ends = [0]  # the largest size of each band; band 0 is empty

    def band(self, size: int) -> int:
        while self.ends[-1] < size:
            self.ends.append((self.ends[-1] + 1) * 100 // self.percent)
        return int(np.searchsorted(self.ends, size))

    @lru_cache(maxsize=None)
    def partitions(self, band: int) -> tuple[int, int]:
        """``(differences, spare)`` allowed between sets of ``band`` and the next one."""
        while len(self.ends) < band + 2:
            self.band(self.ends[-1] + 1)
        most = (self.ends[band] + self.ends[band + 1]) * (100 - self.percent) // (100 + self.percent)
        least = self.ends[band - 1] + 1 if band else 1
        for spare in range(2 * least):  # the fewest spare partitions that nine in ten sets keep to
            n = most + 1 + spare
            empty = n * (1 - 1 / n) ** least
            variance = n * (n - 1) * (1 - 2 / n) ** least + empty - empty ** 2
            if spare + 0.5 >= empty + 1.3 * math.sqrt(max(variance, 0)):
                return most, spare
        return most, 0

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """All signatures of a set; two sets that are similar but not equal share one."""
        if not len(grams):
            return grams
        own = self.band(len(grams))
        found = []
        for band in (own - 1, own):
            most, spare = self.partitions(band)
            if most == 0:
                continue  # only equal sets are similar
            n = most + 1 + spare
            for seed in range(_SEEDS):
                dealt = grams if seed == 0 else np.sort(mix(grams + np.uint64(seed)))
                part = ((dealt >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
                starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
                content = np.add.reduceat(mix(dealt + np.uint64(0x632BE59BD9B4E019)), starts)
                name = part[starts] + np.uint64((band * _SEEDS + seed) << 32)
                found.append(mix(content ^ mix(name + np.uint64(1))))
                if n - len(starts) <= spare:
                    break
            else:
                found.append(mix(np.array([band + 1], np.uint64)))
        return np.unique(np.concatenate(found)) if found else grams[:0]


_BUCKETS = 256


def profile(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each of a few buckets. The profiles of two sets cannot differ by
    more than the sets do, so most pairs that are not similar are told apart without the sets."""
    counts = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=_BUCKETS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _may_be_similar(percent: int):
    @F.arrow_udf("boolean")
    def possible(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, _BUCKETS).astype(np.int64)
                for side in (left, right))
        apart = np.abs(a - b).sum(axis=1)
        return pa.array((100 + percent) * apart <= (100 - percent) * sizes.to_numpy(zero_copy_only=False))
    return possible


def _similar(percent: int):
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((a, b)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())
    return similar


def differences(pivot: np.ndarray, grams: np.ndarray, own: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray]:
    """Whether a set is similar to its pivot, how far it is from it, and the n-grams that only one of
    them has. ``own`` marks the set's n-grams that no other set has, which are left out.

    Two sets similar to each other, of which at most one is similar to the pivot, have at least
    ``(distance + other distance) / (200 + 2 * percent)`` of these in common, and that is more than none.
    A set similar to the pivot that has too few for any set that is not gets none.
    """
    both = np.sort(np.concatenate((pivot, grams)))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    apart = len(both) - 2 * shared
    similar = 100 * shared >= percent * (len(both) - shared)
    distance = (100 + percent) * apart - (100 - percent) * len(grams)
    found = np.setxor1d(pivot, grams[~own], assume_unique=True)
    if similar and (200 + 2 * percent) * len(found) <= distance + (100 - percent) * len(pivot):
        found = found[:0]
    return similar, distance, found


def with_ngrams(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """``pivot, node`` pairs with the n-grams of the node (``grams``) and of the pivot (``others``).

    Few sets are pivots, so the rest is left out before the second join, which would move every set."""
    others = grams.select(F.col("node").alias("pivot"), F.col("grams").alias("others"))
    others = others.join(pairs.select("pivot").distinct(), "pivot", "left_semi")
    return pairs.join(grams, "node").join(others, "pivot").select("pivot", "node", "grams", "others")


def linked_groups(docs: DataFrame, n: int = 4, percent: int = 85, bits: int = 27,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` in 100.

    Returns one row per document: ``key, n_shingles`` (the size of its set)``, component_id`` (the
    smallest key reachable by links).
    """
    with lean_queries(docs.sparkSession):
        return _linked_groups(docs, n, percent, bits, key, text)


def _linked_groups(docs: DataFrame, n: int, percent: int, bits: int, key: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    path = scratch_path(spark, "near-copies")
    scheme = PartitionScheme(percent)
    docs = docs.select(F.col(key).cast("bigint").alias("key"), utf8(text).alias("text"))
    keyed = docs.where(F.col("key").isNotNull())

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def drop(*names: str) -> None:
        """Remove tables of this run that no later step reads."""
        for name in names:
            remove_own_folder(spark, f"{path}/{name}")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document its set's hash and size, and its signatures, which only the first of equal
        sets in a batch lists."""
        for batch in batches:
            nodes, sizes, lists, seen = [], [], [], set()
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = ngrams(data, n)
                node = _name(grams)
                new = name is not None and node is not None and node not in seen
                if new:
                    seen.add(node)
                nodes.append(node)
                sizes.append(len(grams))
                lists.append(scheme.signatures(grams).tobytes() if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(lists, pa.binary())], ["key", "node", "size", "signatures"])

    measured = stored(docs.mapInArrow(
        measure, "key bigint, node bigint, size bigint, signatures binary"), "documents")
    listed = measured.where(F.col("key").isNotNull() & F.col("signatures").isNotNull())
    sketch = repeat_sketch(listed.select("signatures"), lambda data: np.frombuffer(data, np.uint64), bits)

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The signatures estimated to occur again, with the sets that have them."""
        for batch in batches:
            lists = [np.frombuffer(data, np.uint64) for data in batch.column(2).to_pylist()]
            if lists:
                found = np.concatenate(lists)
                owner = np.repeat(np.arange(len(lists)), [len(part) for part in lists])
                again = sketch.holds(found)
                owner = pa.array(owner[again])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[again].view(np.int64)), batch.column(0).take(owner),
                     batch.column(1).take(owner)], ["signature", "node", "size"])

    one = Window.partitionBy("signature")
    members = F.count(F.lit(1)).over(one)
    shared = stored(
        listed.select("node", "size", "signatures")
        .mapInArrow(repeated, "signature bigint, node bigint, size bigint")
        .repartition("signature").distinct()
        .withColumn("members", members).where(F.col("members") > 1).drop("members"), "shared")

    measured = stored(measured.select("key", "node", "size"), "sizes")
    drop("documents")
    sketch.destroy()
    sets = (measured.where(F.col("key").isNotNull() & F.col("node").isNotNull())
            .groupBy("node").agg(F.min("key").alias("first")))

    def collect_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngrams(text, n) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(grams) for grams in found], pa.int64()),
                 pa.array([grams.tobytes() for grams in found], pa.binary())], ["node", "grams"])

    wanted = stored(shared.select("node").distinct().join(sets, "node")
                    .select(F.col("first").alias("key")), "wanted")
    grams = stored(keyed.join(wanted, "key", "left_semi").select("text")
                   .mapInArrow(collect_grams, "node bigint, grams binary"), "grams")
    common = repeat_sketch(grams.select("grams"), lambda data: np.frombuffer(data, np.uint64), bits)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets that can be similar to another, with the number of n-grams of their own."""
        for batch in batches:
            rows = []
            for node, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.frombuffer(data, np.uint64)
                own = int(np.count_nonzero(~common.holds(found)))
                if 100 * (len(found) - own) >= percent * len(found):
                    rows.append((node, own, profile(found)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["node", "own", "profile"])

    traits = stored(grams.mapInArrow(describe, "node bigint, own bigint, profile binary")
                    .dropDuplicates(["node"]), "traits")
    most_shared = F.least(F.col("size") - F.col("own"), F.col("pivot.size") - F.col("pivot.own"))
    possible = 100 * most_shared >= percent * (F.col("size") + F.col("pivot.size") - most_shared)
    rest = F.col("size") - F.col("own")
    to_any = 100 * rest >= percent * F.greatest(F.col("size") + F.min("own").over(one), F.min("size").over(one) + F.col("own"))
    compared = stored(  # without sets similar to none here; of two sets alone, only their own similarity matters
        shared.join(traits.select("node", "own"), "node")
        .withColumn("pivot", F.min(F.struct("own", "node", "size")).over(one)).withColumn("members", members)
        .withColumn("to_any", to_any).where("to_any").where((F.col("node") != F.col("pivot.node")) & ((F.col("members") > 2) | possible))
        .select("node", F.col("pivot.node").alias("pivot")).distinct(), "pairs-0")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set against its pivot, with a signature for each difference by which to group it again."""
        for batch in batches:
            rows = []
            for name, data, base in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(),
                                        batch.column(3).to_pylist()):
                found = np.frombuffer(data, np.uint64)
                similar, distance, apart = differences(
                    np.frombuffer(base, np.uint64), found, ~common.holds(found), percent)
                names = mix(apart ^ mix(np.array([name], np.int64).view(np.uint64))).view(np.int64)
                rows.append((similar, len(found), distance, names))
            if rows:
                kinds = (pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *map(pa.array, zip(*rows), kinds)],
                    ["pivot", "node", "similar", "size", "distance", "signatures"])

    compared = stored(
        with_ngrams(compared, grams)
        .mapInArrow(compare, "pivot bigint, node bigint, similar boolean, size bigint, distance bigint, "
                             "signatures array<bigint>"), "differences")
    common.destroy()
    drop("wanted", "shared", "pairs-0")

    def connected(links: DataFrame) -> DataFrame:
        return connected_labels(links.select(F.col("node").alias("id"), F.col("pivot").alias("table_i")).unionByName(
            links.select(F.col("pivot").alias("id"), F.col("pivot").alias("table_i")))).select(
                F.col("id").alias("node"), "label")

    def labelled(sets: DataFrame) -> DataFrame:
        return sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))

    def still_apart(members: DataFrame) -> DataFrame:
        """The members of signatures whose sets are not yet all known to be connected."""
        return (members.withColumn("apart", F.min("label").over(one) != F.max("label").over(one))
                .where("apart").drop("apart"))

    links = compared.where("similar").select("pivot", "node").distinct()
    labels = connected(links)
    rarest_last = Window.partitionBy("pivot", "node").orderBy(F.desc("members"), "signature")
    reach = (200 + 2 * percent) * F.col("rank") - F.col("distance")  # how far another set may be from the pivot

    def of_others(value: Callable[[Column], Column], column: Column) -> Column:
        """Over the sets that one may newly be linked to; those similar to the pivot are linked already."""
        return F.when(F.col("similar"), value(F.when(~F.col("similar"), column)).over(one)).otherwise(value(column).over(one))

    met = (compared.select("pivot", "node", "similar", "size", "distance", F.explode("signatures").alias("signature"))
           .withColumn("members", members).where(F.col("members") > 1)
           .withColumn("rank", F.row_number().over(rarest_last))
           .withColumn("nearest", of_others(F.min, F.col("distance"))).withColumn("farthest", of_others(F.max, reach))
           .where((reach >= F.col("nearest")) & (F.col("distance") <= F.col("farthest"))))
    left = stored(still_apart(labelled(met.select("signature", "node", "size", "distance", "rank")))
                  .withColumn("place", F.row_number().over(one.orderBy("distance", "node")))
                  .withColumn("members", members), "members-0")

    done, width, turn = 0, 1, 1
    while done < (left.agg(F.max("members")).first()[0] or 0) - 1:
        pivots = left.where((F.col("place") > done) & (F.col("place") <= done + width)).select(
            "signature", F.col("node").alias("pivot"), F.col("place").alias("from"), F.col("size").alias("pivot_size"),
            F.col("distance").alias("pivot_distance"), F.col("rank").alias("pivot_rank"), F.col("label").alias("pivot_label"))
        most_shared = F.least("rank", "pivot_rank")
        pairs = (left.join(pivots, "signature")
                 .where((F.col("place") > F.col("from")) & (F.col("label") != F.col("pivot_label"))
                        & ((200 + 2 * percent) * most_shared >= F.col("distance") + F.col("pivot_distance")))
                 .select("pivot", "node", (F.col("size") + F.col("pivot_size")).alias("sizes")).distinct())
        other = traits.select(F.col("node").alias("pivot"), F.col("profile").alias("other"))
        pairs = stored(pairs.join(traits, "node").join(other, "pivot")
                       .where(_may_be_similar(percent)("profile", "other", "sizes"))
                       .select("pivot", "node"), f"pairs-{turn}")
        found = stored(with_ngrams(pairs, grams)
                       .where(_similar(percent)("grams", "others")).select("pivot", "node").distinct(), f"links-{turn}")
        drop(f"pairs-{turn}")
        if not found.isEmpty():
            links = links.unionByName(found)
            labels = connected(links)
        left = stored(still_apart(labelled(left.where(F.col("members") > done + width + 1).drop("label"))), f"members-{turn}")
        drop(f"members-{turn - 1}")
        done, width, turn = done + width, 8 * width, turn + 1

    drop("traits", "grams")
    grouped = labelled(sets)
    joined = grouped.join(grouped.groupBy("label").agg(F.min("first").alias("component_id")), "label")
    return (measured.join(joined.select("node", "component_id"), "node", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles are at least 85 % alike."""
    return linked_groups(read(spark, folder, "documents"))
