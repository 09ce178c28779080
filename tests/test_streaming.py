"""Streams over small made-up arrival files, stopped and restarted midway."""

import os

import pytest
from pyspark.sql import functions as F

from tablewise.operators import purchases as batch_purchases
from tablewise.operators import tracing as batch_tracing
from tablewise.operators import words as batch_words
from tablewise.schemas import PURCHASES, REPORTS, SEATING, TEXT_LINES
from tablewise.sources.tables import read_csv_table
from tablewise.streaming import purchases, tracing, words
from tablewise.streaming.snapshots import CombinedTable, VersionedTable

from .conftest import rows


def _replay(spark, batches, schema, workdir, start):
    """Land each batch as its own file, run the stream after the first half and again after
    the rest, both times from the same checkpoint."""
    landing = f"{workdir}/landing"
    os.makedirs(landing, exist_ok=True)
    half = len(batches) // 2
    for group in (batches[:half], batches[half:]):
        for i, data in enumerate(group):
            n = len(os.listdir(landing))
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{workdir}/tmp{n}")
            part = [f for f in os.listdir(f"{workdir}/tmp{n}") if f.endswith(".parquet")][0]
            os.replace(f"{workdir}/tmp{n}/{part}", f"{landing}/b{n:03d}.parquet")
            os.utime(f"{landing}/b{n:03d}.parquet", (1_000_000 + n, 1_000_000 + n))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        query = start(stream, f"{workdir}/out", f"{workdir}/checkpoint")
        query.awaitTermination()


def _ts(day, hour, minute=0):
    import datetime
    return datetime.datetime(2026, 2, day, hour, minute)


# Made-up seating chart and reports for the test.
SEATS = [(1, "Ada", 10), (2, "Bo", 10), (3, "Cy", 20), (4, "Di", 20), (5, "Ed", 30),
         (5, "Ed", 40), (6, "Flo", None), (7, "Gus", 40)]
REPORT_BATCHES = [
    [(1, "sick", _ts(15, 1), _ts(15, 2)), (9, "sick", None, _ts(15, 3))],
    [(3, " SICK", _ts(15, 2), _ts(15, 4)), (6, "sick", None, _ts(15, 5))],
    [(2, "not-sick", None, _ts(16, 1)), (3, "not-sick", None, _ts(16, 2))],
    [(5, "sick", _ts(16, 1), _ts(16, 3)), (2, "Sick", None, _ts(16, 4)), (7, None, None, _ts(16, 5))],
]


def test_reported_and_exposed_streams(spark, workdir):
    seating = spark.createDataFrame(SEATS, SEATING)
    every = [r for b in REPORT_BATCHES for r in b]
    all_reports = spark.createDataFrame(every, REPORTS)
    _replay(spark, REPORT_BATCHES, REPORTS, f"{workdir}/a",
            lambda s, o, c: tracing.reported_attendees_stream(s, seating, o, c))
    assert rows(spark.read.parquet(f"{workdir}/a/out")) == \
        rows(batch_tracing.reported_attendees(seating, all_reports))
    _replay(spark, REPORT_BATCHES, REPORTS, f"{workdir}/b",
            lambda s, o, c: tracing.exposed_from_reports_stream(s, seating, o, c))
    result = VersionedTable(f"{workdir}/b/out/result", []).read(spark)
    assert rows(result.select("id", "name", "table_i", "test")) == \
        rows(batch_tracing.exposed_from_reports(seating, all_reports))
    _replay(spark, REPORT_BATCHES, REPORTS, f"{workdir}/c",
            lambda s, o, c: tracing.table_concern_stream(s, seating, o, c))
    concern = rows(tracing.read_table_concern(spark, f"{workdir}/c/out"))
    assert concern == [(10, 2, _ts(15, 2)), (20, 1, _ts(15, 4)), (30, 1, _ts(16, 3)),
                       (40, 1, _ts(16, 3))]


def _purchase(tid, cust, total, trans, load):
    return (tid, cust, total, 1, f"d{tid}", trans, load)


PURCHASE_BATCHES = [
    [_purchase(1, 1, 50.0, _ts(1, 0, 10), _ts(1, 0, 11)),
     _purchase(1, 1, 50.0, _ts(1, 0, 10), _ts(1, 0, 11)),
     _purchase(2, 2, 150.0, _ts(1, 0, 20), _ts(1, 0, 30))],
    [_purchase(3, None, 20.0, _ts(1, 1, 5), _ts(1, 1, 6)),
     _purchase(4, 1, None, _ts(1, 1, 10), _ts(1, 1, 12))],
    [_purchase(5, 2, 99.99, _ts(1, 0, 50), _ts(1, 2, 50)),
     _purchase(6, 2, 10.0, _ts(1, 0, 40), _ts(1, 3, 0))],
    [_purchase(7, 3, 100.0, _ts(1, 5, 0), _ts(1, 5, 1)),
     _purchase(7, 3, 100.0, _ts(1, 5, 0), _ts(1, 5, 1))],
]


def test_purchase_streams(spark, workdir):
    every = spark.createDataFrame([r for b in PURCHASE_BATCHES for r in b], PURCHASES)
    _replay(spark, PURCHASE_BATCHES, PURCHASES, f"{workdir}/a",
            lambda s, o, c: purchases.small_purchases_stream(s, o, c))
    back = read_csv_table(spark, f"{workdir}/a/out", PURCHASES, trim=False, multi_line=True)
    assert rows(back) == rows(batch_purchases.small_purchases(every))
    _replay(spark, PURCHASE_BATCHES, PURCHASES, f"{workdir}/b",
            lambda s, o, c: purchases.customer_spend_stream(s, o, c))
    got = rows(purchases.read_customer_spend(spark, f"{workdir}/b/out"))
    expected = batch_purchases.customer_spend_totals(batch_purchases.dedup_purchases(every))
    assert got == rows(expected.select("CustID", "purchases", "spent"))
    _replay(spark, PURCHASE_BATCHES, PURCHASES, f"{workdir}/c",
            lambda s, o, c: purchases.purchases_hourly_stream(s, o, c))
    hourly = rows(purchases.read_hourly(spark, f"{workdir}/c/out"))
    assert hourly == [(_ts(1, 0), _ts(1, 1), 3, 299.99), (_ts(1, 1), _ts(1, 2), 2, 20.0),
                      (_ts(1, 5), _ts(1, 6), 1, 100.0)]
    # The newest row was loaded at 05:01, so hours ending by 03:01 are final, once each.
    final = rows(purchases.read_hourly(spark, f"{workdir}/c/out", final_only=True))
    assert final == hourly[:2]


def test_late_file_is_counted_once(spark, workdir):
    # Made-up purchases; the last file was loaded 90 minutes before the one ahead of it.
    late = [_purchase(8, 1, 5.0, _ts(1, 1), _ts(1, 1, 20)), _purchase(2, 2, 150.0, _ts(1, 0, 20), _ts(1, 0, 30))]
    batches = [PURCHASE_BATCHES[0], [_purchase(9, 1, 7.5, _ts(1, 2), _ts(1, 2, 50))], late, late]
    _replay(spark, batches, PURCHASES, workdir,
            lambda s, o, c: purchases.customer_spend_stream(s, o, c))
    assert rows(purchases.read_customer_spend(spark, f"{workdir}/out")) == [(1, 3, 62.5), (2, 1, 150.0)]


def test_purchase_exactly_two_hours_late_is_on_time(spark, workdir):
    batches = [[_purchase(1, 1, 10.0, _ts(1, 4), _ts(1, 4))], [_purchase(2, 1, 10.0, _ts(1, 4), _ts(1, 4))],
               [_purchase(3, 1, 20.0, _ts(1, 2), _ts(1, 4))], [_purchase(4, 1, 40.0, _ts(1, 1, 59), _ts(1, 4))]]
    _replay(spark, batches, PURCHASES, workdir,
            lambda s, o, c: purchases.purchases_hourly_stream(s, o, c))
    assert rows(purchases.read_hourly(spark, f"{workdir}/out")) == [
        (_ts(1, 2), _ts(1, 3), 1, 20.0), (_ts(1, 4), _ts(1, 5), 2, 20.0)]


def test_late_rows_and_copies_make_hours_final(spark, workdir):
    on_time = _purchase(1, 1, 10.0, _ts(1, 10, 30), _ts(1, 10, 40))
    # Made-up rows: one far too late to count, loaded at 12:59, then another at 14:00, then a copy of it.
    late, later = _purchase(2, 1, 20.0, _ts(1, 1), _ts(1, 12, 59)), _purchase(3, 1, 20.0, _ts(1, 1), _ts(1, 14))
    hour = (_ts(1, 10), _ts(1, 11), 1, 10.0)
    for name, batches, final in (("open", [[on_time], [late]], []), ("final", [[on_time], [late], [later], [later]], [hour])):
        _replay(spark, batches, PURCHASES, f"{workdir}/{name}",
                lambda s, o, c: purchases.purchases_hourly_stream(s, o, c))
        assert rows(purchases.read_hourly(spark, f"{workdir}/{name}/out")) == [hour]
        assert rows(purchases.read_hourly(spark, f"{workdir}/{name}/out", final_only=True)) == final


def test_word_count_stream(spark, workdir):
    batches = [[(1, "f", 1, "a b"), (2, "f", 2, "")], [(3, "f", 3, "  b")],
               [(4, "g", 1, None), (5, "g", 2, "a a ")], [(6, "g", 3, "Z")]]
    _replay(spark, batches, TEXT_LINES, workdir,
            lambda s, o, c: words.word_count_stream(s, o, c))
    lines = spark.createDataFrame([r for b in batches for r in b], TEXT_LINES)
    got = words.read_word_count(spark, f"{workdir}/out")
    assert rows(got) == rows(batch_words.word_count(lines))


def test_replayed_batch_gives_the_same_version(spark, workdir):
    table = VersionedTable(f"{workdir}/t", ["k"])
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0)
    second = spark.createDataFrame([("b", 5), ("c", 1)], "k string, n long")
    table.replace(second, 1)
    table.replace(second, 1)
    assert rows(table.read(spark)) == [("a", 1), ("b", 5), ("c", 1)]
    assert rows(table.read(spark, before=1)) == [("a", 1), ("b", 2)]
    assert len(table.versions(spark)) == 3


def test_replayed_batch_is_combined_once(spark, workdir):
    for fold in (2, 20):
        table = CombinedTable(f"{workdir}/{fold}", ["k"], {"n": F.sum}, fold=fold)
        assert table.read(spark) is None
        table.add(spark.createDataFrame([("a", 1), ("b", 2), ("b", 0)], "k string, n long"), 0)
        second = spark.createDataFrame([("a", 5), ("c", 1)], "k string, n long")
        table.add(second, 1)
        table.add(second, 1)
        assert rows(table.read(spark)) == [("a", 6), ("b", 2), ("c", 1)]
        assert rows(table.read(spark, before=1)) == [("a", 1), ("b", 2)]
        table.add(spark.createDataFrame([("b", 1)], "k string, n long"), 2)
        assert rows(table.read(spark)) == [("a", 6), ("b", 3), ("c", 1)]


# Made-up purchases of customers 1 (salary 100), 2 (50), 3 (none known) and 4 (10).
ALERT_BATCHES = [
    [_purchase(1, 1, 60.0, _ts(1, 0), _ts(1, 1)), _purchase(1, 1, 60.0, _ts(1, 0), _ts(1, 1)),
     _purchase(2, 1, 40.0, _ts(1, 0), _ts(1, 2)), _purchase(3, 3, 900.0, _ts(1, 0), _ts(1, 2))],
    [_purchase(5, 2, 45.0, _ts(1, 3), _ts(1, 4)), _purchase(4, 2, 20.0, _ts(1, 3), _ts(1, 4)),
     _purchase(6, 2, 70.0, _ts(1, 3), _ts(1, 3)), _purchase(7, None, 70.0, _ts(1, 3), _ts(1, 3))],
    [_purchase(8, 1, None, _ts(1, 5), _ts(1, 5)), _purchase(9, 1, 0.01, _ts(1, 5), _ts(1, 6)),
     _purchase(10, 2, 70.0, _ts(1, 3), _ts(1, 6))],
    [_purchase(9, 1, 0.01, _ts(1, 5), _ts(1, 6)), _purchase(11, 9, 500.0, _ts(1, 7), _ts(1, 7)),
     _purchase(12, 4, 10.0, _ts(1, 7), _ts(1, 7))],
]


def test_overspend_alerts(spark, workdir):
    buyers = spark.createDataFrame([(1, 100), (2, 50), (3, None), (4, 10)], "CustID long, Salary int")
    # Customer 1 reaches the salary with purchase 2 and passes it with 9; a tie is no alert.
    expected = [(1, 100, 9, _ts(1, 6), 100.01), (2, 50, 6, _ts(1, 3), 70.0)]
    for name, batches in {"many": ALERT_BATCHES, "one": [[row for batch in ALERT_BATCHES for row in batch]]}.items():
        _replay(spark, batches, PURCHASES, f"{workdir}/{name}",
                lambda s, o, c: purchases.overspend_alerts_stream(s, buyers, o, c))
        assert rows(purchases.read_overspend_alerts(spark, f"{workdir}/{name}/out")) == expected


def test_alerts_read_each_purchase_once(spark, workdir):
    buyers = spark.createDataFrame([(1, 100), (2, 50), (3, None), (4, 10)], "CustID long, Salary int")
    queries = []

    def start(stream, output, checkpoint):
        queries.append(purchases.overspend_alerts_stream(stream, buyers, output, checkpoint))
        return queries[-1]

    _replay(spark, ALERT_BATCHES, PURCHASES, workdir, start)
    read = [progress.numInputRows for query in queries for progress in query.recentProgress]
    assert sum(read) == sum(map(len, ALERT_BATCHES))


def test_alerts_with_repeated_customers_and_empty_values(spark, workdir):
    # Made-up purchases without an amount or a customer, and a customer who is listed twice.
    buyers = spark.createDataFrame([(1, 10), (1, 10), (None, 1), (2, None)], "CustID long, Salary int")
    batches = [[_purchase(1, 1, None, _ts(1, 0), _ts(1, 1)), _purchase(2, None, 50.0, _ts(1, 0), _ts(1, 1))],
               [_purchase(3, None, 50.0, _ts(1, 2), _ts(1, 2))],
               [_purchase(4, 2, 50.0, _ts(1, 3), _ts(1, 3))], [_purchase(5, 1, 20.0, _ts(1, 4), _ts(1, 4))]]
    _replay(spark, batches, PURCHASES, workdir,
            lambda s, o, c: purchases.overspend_alerts_stream(s, buyers, o, c))
    found = rows(purchases.read_overspend_alerts(spark, f"{workdir}/out"))
    assert found == [(1, 10, 5, _ts(1, 4), 20.0)]


def test_state_partitions_are_fixed_in_the_checkpoint(spark, workdir):
    import json
    before = spark.conf.get("spark.sql.shuffle.partitions")
    _replay(spark, PURCHASE_BATCHES[:2], PURCHASES, workdir,
            lambda s, o, c: purchases.customer_spend_stream(s, o, c, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with open(f"{workdir}/checkpoint/offsets/0") as fh:
        metadata = json.loads(fh.read().splitlines()[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"
