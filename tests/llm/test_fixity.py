import hashlib
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from tablewise.llm import fixity

# Made-up pages: some empty, one null, two alike, one very long and one that holds a record's first line.
PAGES = [(i, f"http://a.example/{i}", f"<p>page {i} é</p>" * (i % 7)) for i in range(60)]
PAGES += [(60, None, None), (None, "http://b.example/", "x"), (5, "http://a.example/5", "again"),
          (5, "http://a.example/5", "again"), (61, "http://a.example/\r\n61", "long " * 200_000),
          (62, "http://a.example/62", "before WARC/1.1\r\nafter")]


def _write(spark, rows, folder):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
    fixity.write_archive(pages.withColumn("digest", F.lit("x")), folder, records_per_file=16)
    return folder


def _tree(spark, folder):
    manifest = fixity.archive_manifest(fixity.archived_records(spark, folder))
    return fixity.hash_tree(manifest, span_bytes=1000, buckets=4)


def _audit(spark, workdir, rows, changed):
    trees = [_tree(spark, _write(spark, r, f"{workdir}/{name}"))
             for name, r in (("original", rows), ("replica", changed))]
    return fixity.audit(*trees)


def _files(folder):
    return sorted(Path(folder).glob("part-*"), key=lambda path: path.name[-8:])


def _page(data, number):
    """Where the record of a page starts and ends in the bytes of a file."""
    start = data.index(b"WARC/1.1\r\nX-Page-ID: %d\r" % number)
    return start, data.index(b"\r\n\r\nWARC/1.1", start) + 4


def _audit_damage(spark, workdir, damage):
    """Audit a copy of the stored files after ``damage`` changed the bytes of the second one."""
    original, replica = _write(spark, PAGES, f"{workdir}/original"), f"{workdir}/replica"
    shutil.copytree(original, replica, ignore=shutil.ignore_patterns(".*"))
    path = _files(replica)[1]
    path.write_bytes(damage(path.read_bytes()))
    found = fixity.audit(_tree(spark, original), _tree(spark, replica)).collect()
    return sorted((r.page_id or -1, r.status) for r in found), found


def test_record_bytes(spark):
    row = spark.range(1).select(fixity.warc_record(F.lit("http://a/"), F.lit("é"), "2020-01-01T00:00:00Z")
                                .alias("r")).first()
    digest = hashlib.sha256("é".encode()).hexdigest()
    head, body = bytes(row.r).split(b"\r\n\r\n", 1)
    assert body == "é\r\n\r\n".encode()
    assert head.startswith(b"WARC/1.1\r\n") and head.endswith(b"Content-Length: 2")
    assert f"WARC-Payload-Digest: sha256:{digest}".encode() in head


def test_files_hold_whole_records(spark, workdir):
    """A plain reader that trusts the headers' lengths finds every page in the stored files."""
    bodies = []
    for path in _files(_write(spark, PAGES, f"{workdir}/archive")):
        data = path.read_bytes()
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            length = int(head.rsplit(b"Content-Length: ", 1)[1])
            bodies.append(rest[:length].decode())
            assert rest[length:length + 4] == b"\r\n\r\n"
            data = rest[length + 4:]
    assert bodies == [html or "" for _, _, html in PAGES]


def test_manifest_gives_places_of_bytes(spark, workdir):
    pages = [page for page in PAGES if page[0] != 61]
    folder = _write(spark, pages, f"{workdir}/archive")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # several tasks for a file
    try:
        manifest = (fixity.archive_manifest(fixity.archived_records(spark, folder))
                    .orderBy("file", "offset").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = {f"part-00000-{path.name[-8:]}": path.read_bytes() for path in _files(folder)}
    end = dict.fromkeys(files, 0)
    for r in manifest:
        data = files[r.file][r.offset:r.offset + r.length]
        assert r.offset == end[r.file] and data.startswith(b"WARC/1.1\r\n")
        assert hashlib.sha256(data[10:]).hexdigest() == r.digest
        end[r.file] += r.length
    assert end == {name: len(data) for name, data in files.items()}
    assert len(manifest) == len(pages) + 1


def test_equal_replicas(spark, workdir):
    assert _audit(spark, f"{workdir}/a", PAGES, PAGES).collect() == []
    assert _audit(spark, f"{workdir}/b", [], []).collect() == []


def test_flipped_byte_in_a_file(spark, workdir):
    def flip(data):
        start, end = _page(data, 20)
        return data[:end - 9] + bytes([data[end - 9] ^ 0x80]) + data[end - 8:]
    damage, found = _audit_damage(spark, workdir, flip)
    assert damage == [(20, "altered")]
    assert found[0].expected_sha256 != found[0].found_sha256


def test_broken_header_in_a_file(spark, workdir):
    def misstate(data):
        start, end = _page(data, 20)
        return data[:start] + data[start:end].replace(b"Content-Length: ", b"Content-Length: 9") + data[end:]
    assert _audit_damage(spark, f"{workdir}/a", misstate)[0] == [(20, "altered")]

    def hide(data):
        start, _ = _page(data, 20)
        return data[:start] + b"?" + data[start + 1:]
    assert _audit_damage(spark, f"{workdir}/b", hide)[0] == [(19, "altered"), (20, "missing")]


def test_cut_end_of_a_file(spark, workdir):
    def cut(data):
        return data[:_page(data, 29)[1] - 12]
    assert _audit_damage(spark, workdir, cut)[0] == [(29, "altered"), (30, "missing"), (31, "missing")]


def test_missing_and_extra_records(spark, workdir):
    more = [*PAGES, (2000, "http://c.example/", "new")]
    found = _audit(spark, f"{workdir}/a", PAGES, more).collect()
    assert [(r.page_id, r.status) for r in found] == [(2000, "extra")]
    found = _audit(spark, f"{workdir}/b", more, PAGES).collect()
    assert [(r.page_id, r.status) for r in found] == [(2000, "missing")]
    assert {r.status for r in _audit(spark, f"{workdir}/c", PAGES, []).collect()} == {"missing"}


def test_damage_that_shifts_later_records(spark, workdir):
    def shift(data):
        _, end = _page(data, 17)
        start, stop = _page(data, 25)
        return data[:end] + b"WARC/1.1\r\nX-Page-ID: 900\r\n\r\ninserted\r\n\r\n" + data[end:start] + data[stop:]
    assert _audit_damage(spark, workdir, shift)[0] == [(25, "missing"), (900, "extra")]
