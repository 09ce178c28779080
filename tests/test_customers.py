"""Customer reports on made-up purchases worked out by hand."""

import datetime
import random

import pytest

from tablewise.operators import customers as ops
from tablewise.operators.forecast import customer_spend_forecast as ops_forecast
from tablewise.schemas import PURCHASES
from tablewise.sources.files import list_names
from tablewise.sources.history import history_by_day, load_purchases, read_history, read_quarantine

from .conftest import rows

DATE = datetime.date


def _at(month, day, hour=12):
    return datetime.datetime(2026, month, day, hour)


def _row(trans_id, customer, total, at, loaded=None, items=1):
    return trans_id, customer, total, items, "made up", at, loaded or at


def _customers(spark, *ids):
    return spark.createDataFrame([(i, 1000) for i in ids], "CustID long, Salary int")


def test_scores_of_five_customers(spark):
    shop = spark.createDataFrame(
        [_row(10 * c + i, c, 10.0 * (6 - c), _at(1, c)) for c in range(1, 6) for i in range(min(c, 3))]
        + [_row(10, 1, 50.0, _at(1, 1)), _row(99, None, 5.0, _at(2, 1)), _row(98, 77, 5.0, _at(2, 1))], PURCHASES)
    got = rows(ops.customer_rfm_scores(shop, _customers(spark, 1, 2, 3, 4, 5, 6)))
    # Spend: 50, 2 x 40, 3 x 30, 3 x 20, 3 x 10. Three customers share the most purchases.
    assert got == [(1, _at(1, 1), 1, 50.0, 1, 1, 2), (2, _at(1, 2), 2, 80.0, 2, 2, 4),
                   (3, _at(1, 3), 3, 90.0, 3, 3, 5), (4, _at(1, 4), 3, 60.0, 4, 3, 3),
                   (5, _at(1, 5), 3, 30.0, 5, 3, 1)]


def test_scores_are_ranks_without_a_global_window(spark):
    draw = random.Random(4)
    shop = spark.createDataFrame([_row(i, draw.randint(1, 37), float(draw.randint(1, 9)), _at(1, draw.randint(1, 28)))
                                  for i in range(150)], PURCHASES)
    found = ops.customer_rfm_scores(shop, _customers(spark, *range(1, 38)))
    got = found.collect()
    for value, score in (("last_time", "recency"), ("purchases", "frequency"), ("spent", "monetary")):
        for row in got:
            lower = sum(other[value] < row[value] for other in got)
            assert row[score] == 5 * lower // len(got) + 1
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_customers_have_no_scores(spark):
    assert ops.customer_rfm_scores(spark.createDataFrame([], PURCHASES), _customers(spark, 1)).count() == 0


def test_retention(spark):
    shop = spark.createDataFrame([
        _row(1, 1, 5.0, _at(1, 5)), _row(2, 1, 5.0, _at(1, 11, 23)), _row(3, 1, None, _at(1, 20)),
        _row(4, 2, 5.0, _at(1, 7)), _row(5, 3, 5.0, _at(1, 12)), _row(6, None, 5.0, _at(1, 5))], PURCHASES)
    monday, next_monday = DATE(2026, 1, 5), DATE(2026, 1, 12)
    assert rows(ops.buyer_retention(shop)) == [(monday, 0, 2, 2, 1.0), (monday, 2, 2, 1, 0.5),
                                               (next_monday, 0, 1, 1, 1.0)]


def test_restatements(spark):
    shop = spark.createDataFrame([
        _row(1, 1, 10.0, _at(1, 1)), _row(1, 1, 10.0, _at(1, 1)), _row(2, None, 30.0, _at(1, 1), _at(1, 3)),
        _row(3, 1, None, _at(1, 1), _at(1, 4)), _row(4, 1, None, _at(1, 2))], PURCHASES)
    first, second = DATE(2026, 1, 1), DATE(2026, 1, 2)
    assert rows(ops.revenue_restatements(shop)) == [
        (first, first, 1, 10.0, 10.0, 0.25), (first, DATE(2026, 1, 3), 1, 30.0, 40.0, 1.0),
        (first, DATE(2026, 1, 4), 1, 0.0, 40.0, 1.0), (second, second, 1, 0.0, 0.0, None)]


def test_buyers_of_a_span_come_from_summaries(spark, workdir):
    draw = random.Random(6)
    shop = [_row(i, draw.choice([None, *range(4000)]), 5.0, _at(draw.choice([1, 2]), draw.randint(1, 28)))
            for i in range(12_000)] + [_row(0, None, 5.0, _at(3, 31))]
    ops.buyer_summaries(spark.createDataFrame(shop, PURCHASES).repartition(6)).write.parquet(f"{workdir}/days")
    got = dict(rows(ops.buyers_in_span(spark.read.parquet(f"{workdir}/days"), days=30)))
    assert set(got) == {row[5].date() for row in shop}
    for day, estimate in got.items():
        exact = len({row[1] for row in shop if row[1] is not None and 0 <= (day - row[5].date()).days < 30})
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


@pytest.fixture()
def batches():
    """Made-up loads: the second has a late purchase of the first day, and one that breaks a rule."""
    return [[_row(1, 1, 10.0, _at(1, 1)), _row(1, 1, 10.0, _at(1, 1)), _row(2, 2, 20.0, _at(1, 2)),
             _row(3, None, 20.0, _at(1, 2))],
            [_row(4, 1, 30.5, _at(1, 1), _at(1, 3), items=4), _row(5, 1, 5.0, _at(1, 3)), _row(6, 2, 11.0, _at(1, 3))]]


def _files(spark, folder):
    """The files of each day."""
    return {day: sorted(name for name, _ in list_names(spark, f"{folder}/{day}"))
            for day, is_folder in list_names(spark, folder) if is_folder and day.startswith("day=")}


def test_history_load(spark, workdir, batches):
    first, second = (spark.createDataFrame(batch, PURCHASES) for batch in batches)
    load_purchases(first, workdir)
    before = _files(spark, f"{workdir}/history")
    assert set(before) == {"day=2026-01-01", "day=2026-01-02"}
    load_purchases(second, workdir)
    after = _files(spark, f"{workdir}/history")
    assert after["day=2026-01-02"] == before["day=2026-01-02"]  # no purchases of that day
    assert set(before["day=2026-01-01"]) < set(after["day=2026-01-01"])
    for batch in (second, first, first.unionByName(second)):  # again, also after a load that stopped half-way
        load_purchases(batch, workdir)
    assert _files(spark, f"{workdir}/history") == after
    assert rows(history_by_day(read_history(spark, workdir))) == [
        (DATE(2026, 1, 1), 2, 5, 40.5, _at(1, 3)), (DATE(2026, 1, 2), 1, 1, 20.0, _at(1, 2)),
        (DATE(2026, 1, 3), 1, 1, 11.0, _at(1, 3))]
    assert rows(read_quarantine(spark, workdir).select("TransID", "reason")) == [(3, "null_customer"), (5, "bad_total")]


def test_forecast(spark):
    # Made-up purchases from 1 January on; the forecast is made on the 11th for the two days after.
    cutoff = _at(1, 11, 0)
    shop = [_row(i, 1, 10.0, _at(1, 1 + i, 0)) for i in range(10)] + [_row(20, 2, 40.0, _at(1, 5))]
    later = [_row(30, 1, 7.0, _at(1, 11)), _row(31, 1, None, _at(1, 12)), _row(32, 2, 9.0, _at(1, 13, 0)),
             _row(33, 3, 5.0, _at(1, 11, 0)), _row(34, 1, 900.0, _at(1, 9), _at(1, 11))]
    buyers = _customers(spark, 1, 2, 3, 4)
    found = rows(ops_forecast(spark.createDataFrame(shop + later + later, PURCHASES), buyers, cutoff, 2, even_after=1))
    mean = 140 / 11
    assert [row[0] for row in found] == [1, 2, 3, 4]
    assert [row[1] for row in found] == pytest.approx([0.2 * 10 * (100 + mean) / 11, 0.2 * (40 + mean) / 2, 0, 0])
    assert [row[2] for row in found] == [7.0, 0.0, 5.0, 0.0]
    # What is loaded at the cutoff or later changes no forecast.
    alone = rows(ops_forecast(spark.createDataFrame(shop, PURCHASES), buyers, cutoff, 2, even_after=1))
    assert [row[:2] for row in alone] == [row[:2] for row in found]
    assert {row[1] for row in ops_forecast(spark.createDataFrame([], PURCHASES), buyers, cutoff).collect()} == {0.0}
