"""WARC files and a Merkle audit of their replicas.

Pages are written as WARC response records, end to end in files of a bounded number of records. An
audit reads the stored bytes back. Records are found by the line that opens each, not by the lengths
in their headers, so one damaged record does not hide those after it, and a large file is read in
several tasks. Every record has a digest. Records are hashed in ordered ranges of offsets, ranges
into files, files into buckets and buckets into one root. Two replicas with equal roots are equal;
otherwise only branches with different hashes are followed down to the damaged records.

A null payload is an empty record and a null page id is left out of the header. Repeated pages are
separate records. A page that itself holds a record's opening line counts as two records in every
replica. If damage hides the opening line of a record, it counts as the end of the record before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.session import scratch_path

#: Keys of the branches at each level, from the root to the ranges, and what orders a
#: branch's children.
LEVELS = [([], "bucket"), (["bucket"], "file"), (["bucket", "file"], "span"),
          (["bucket", "file", "span"], "offset")]

#: The line that opens a record, and what ends it.
OPENING, ENDING = "WARC/1.1\r\n", "\r\n\r\n"


def warc_record(url: str | Column, payload: str | Column, captured: str,
                page_id: str | Column | None = None) -> Column:
    """The bytes of one response record: headers, a blank line, the payload, two line ends."""
    body = F.coalesce((F.col(payload) if isinstance(payload, str) else payload).cast("binary"),
                      F.lit(b""))
    target = F.regexp_replace(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")),
                              r"[\r\n]", " ")
    digest = F.sha2(body, 256)
    number = F.lit(None) if page_id is None else F.col(page_id) if isinstance(page_id, str) else page_id
    head = F.concat(
        F.lit(OPENING),
        F.coalesce(F.concat(F.lit("X-Page-ID: "), number.cast("string"), F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Type: response\r\nWARC-Record-ID: <urn:sha256:"),
        F.sha2(F.concat_ws(" ", target, digest), 256),
        F.lit(">\r\nWARC-Date: " + captured + "\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), digest,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit(ENDING.encode()))


def write_archive(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z",
                  records_per_file: int = 50_000) -> None:
    """Write ``page_id, url, html`` as WARC files into a new folder.

    Every task writes the pages it reads, so nothing is shuffled.
    """
    record = warc_record("url", "html", captured, "page_id")
    unended = F.substring(record, F.lit(1), F.octet_length(record) - len(ENDING))
    (pages.select(unended.cast("string").alias("record")).write
     .option("lineSep", ENDING).option("maxRecordsPerFile", records_per_file).text(folder))


def archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """The stored records, without their opening lines: ``file, block, place, record``.

    ``block`` and ``place`` order the records of a file. What lies before the first opening line, in
    sound files nothing, is a record as well. Names of files lose the identifier of the job that
    wrote them.
    """
    return (spark.read.option("lineSep", OPENING).text(folder)
            .select(F.regexp_replace("_metadata.file_name", "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
                    .alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("place"),
                    F.col("value").cast("binary").alias("record")))


def archive_manifest(records: DataFrame) -> DataFrame:
    """Where each stored record lies: ``file, offset, length, page_id, digest``.

    Records are hashed where they are read, so their bytes are never shuffled.
    """
    head = F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1)
    page_id = F.regexp_extract(head, r"(?:^|\n)X-Page-ID: (-?[0-9]+)(?:\r|$)", 1).try_cast("bigint")
    hashed = records.select("file", "block", "place", page_id.alias("page_id"),
                            F.octet_length("record").cast("bigint").alias("bytes"),
                            F.sha2("record", 256).alias("digest"))
    before = (Window.partitionBy("file").orderBy("block", "place")
              .rowsBetween(Window.unboundedPreceding, -1))
    opening = F.lit(len(OPENING))
    placed = hashed.withColumn("before", F.sum(F.col("bytes") + opening).over(before))
    return (placed.where("before is not null or bytes > 0")
            .select("file", F.coalesce(F.col("before") - opening, F.lit(0)).alias("offset"),
                    F.when(F.col("before").isNull(), F.col("bytes"))
                    .otherwise(F.col("bytes") + opening).alias("length"), "page_id", "digest"))


def hash_tree(manifest: DataFrame, span_bytes: int = 1 << 20, buckets: int = 1024) -> list[DataFrame]:
    """The tree of a manifest, root first: a table of branch hashes per level, then the records.

    Each level is written to the shared scratch folder and read back when the audit needs it.
    """
    spark = manifest.sparkSession
    root = scratch_path(spark, "fixity")

    def stored(level: DataFrame, name: str) -> DataFrame:
        level.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    leaves = manifest.withColumns({
        "bucket": F.pmod(F.crc32(F.col("file").cast("binary")), F.lit(buckets)),
        "span": F.floor(F.col("offset") / F.lit(span_bytes)),
        "hash": F.sha2(F.concat_ws(":", "offset", "length", "digest"), 256)})
    levels = [stored(leaves, "records")]
    for n, (keys, order) in reversed(list(enumerate(LEVELS))):
        children = F.array_sort(F.collect_list(F.struct(F.col(order), F.col("hash"))))
        joined = F.array_join(F.transform(
            children, lambda c: F.concat_ws("=", c[order].cast("string"), c["hash"])), "\n")
        branch = levels[0].groupBy(*keys).agg(F.sha2(joined, 256).alias("hash"))
        levels.insert(0, stored(branch, f"level-{n}"))
    return levels


def _pair(original: DataFrame, replica: DataFrame, keys: list[str]) -> DataFrame:
    """Pair the records that agree in ``keys``, repeated ones in the order of their offsets; those
    without a partner stand alone."""
    sides = [side.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy(f"{name}.offset")))
             .select(F.struct(*keys, "n").alias(f"{name}_key"), name)
             for side, name in ((original, "original"), (replica, "replica"))]
    return sides[0].join(sides[1], F.col("original_key").eqNullSafe(F.col("replica_key")), "full")


def audit(original: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """The records that differ between two trees: ``file, offset, status`` (``altered``,
    ``missing`` from the replica or ``extra`` in it) with both digests and the page's id.

    In ranges that differ, records are matched by page and digest wherever they lie, so one that
    was only shifted by damage before it is sound. What is left is matched by page.
    """
    suspects = None
    for n, (keys, order) in enumerate(LEVELS[:-1]):
        children = [*keys, order]
        left, right = original[n + 1], replica[n + 1]
        if n == 0 and original[0].exceptAll(replica[0]).isEmpty() and not original[0].isEmpty():
            left, right = left.limit(0), right.limit(0)
        elif suspects is not None:
            left = left.join(suspects, keys, "left_semi")
            right = right.join(suspects, keys, "left_semi")
        a = left.select(*children, F.col("hash").alias("original"))
        b = right.select(*children, F.col("hash").alias("replica"))
        suspects = a.join(b, children, "full").where(
            ~F.col("original").eqNullSafe(F.col("replica"))).select(*children)
    fields = ["file", "page_id", "digest"]
    a, b = (tree[-1].join(suspects, LEVELS[-1][0], "left_semi")
            .select(*fields, F.struct("offset", "length", *fields).alias(name))
            for tree, name in ((original, "original"), (replica, "replica")))
    unmatched = _pair(a, b, fields).where(F.col("original").isNull() | F.col("replica").isNull())
    a, b = (unmatched.where(F.col(name).isNotNull()).select(f"{name}.file", f"{name}.page_id", name)
            for name in ("original", "replica"))
    status = (F.when(F.col("replica").isNull(), "missing")
              .when(F.col("original").isNull(), "extra").otherwise("altered"))
    return _pair(a, b, fields[:2]).select(
        *(F.coalesce(f"original.{name}", f"replica.{name}").alias(name) for name in ("file", "offset")),
        status.alias("status"),
        *(F.coalesce(f"original.{name}", f"replica.{name}").alias(name) for name in ("page_id", "length")),
        F.col("original.digest").alias("expected_sha256"),
        F.col("replica.digest").alias("found_sha256"))
