"""Contact-tracing operators on small hand-built tables with odd rows."""

from pyspark.sql import functions as F

from tablewise.operators import tracing
from tablewise.schemas import ATTENDEES, REPORTS, SEATING

from .conftest import rows

# Made-up registrations for the test, with odd statuses, a repeat and null seats.
ATTENDEE_ROWS = [
    (1, "Ada", 10, "sick"),
    (2, 'Bo "B", Jr', 10, "not-sick"),
    (3, "Cy", 10, " SICK"),
    (4, "Di", 10, "not-sick"),
    (4, "Di", 10, "not-sick"),
    (5, "Ed", 20, "not-sick"),
    (6, "Flo", 20, "healthy"),
    (7, "Gus", 30, "Healthy"),
    (8, "Hal", 40, "sick"),
    (9, "Ivy", 40, None),
    (10, "Jo", 50, ""),
    (11, "Kit", 50, "healthy"),
    (12, None, None, "sick"),
    (13, "Lu", None, "not-sick"),
]


def _attendees(spark):
    return spark.createDataFrame(ATTENDEE_ROWS, ATTENDEES)


def _seating(spark):
    return _attendees(spark).drop("test")


def _reports(spark):
    return spark.createDataFrame(
        [(1, "sick", None, None), (1, "sick", None, None), (5, "not-sick", None, None),
         (8, "sick", None, None), (8, "not-sick", None, None), (99, "sick", None, None),
         (11, None, None, None)],
        REPORTS).withColumn("received_at", F.current_timestamp())


def test_sick_attendees_is_exact_match(spark):
    got = rows(tracing.sick_attendees(_attendees(spark)))
    assert [r[0] for r in got] == [1, 8, 12]


def test_sick_attendee_lines_write_nulls_empty(spark):
    got = sorted(r.line for r in tracing.sick_attendee_lines(_attendees(spark)).collect())
    assert got == ["1,Ada,10,sick", "12,,,sick", "8,Hal,40,sick"]


def test_reported_attendees_multiply_and_ignore_value(spark):
    got = rows(tracing.reported_attendees(_seating(spark), _reports(spark)))
    assert got == [(1, 10), (1, 10), (5, 20), (8, 40), (8, 40), (11, 50)]


def test_reported_attendee_lines_format(spark):
    seating = spark.createDataFrame([(1, "A", None)], SEATING)
    lines = tracing.reported_attendee_lines(seating, _reports(spark)).collect()
    assert [r.line for r in lines] == ["ID: 1, Table: null (Sick)"] * 2


def test_exposed_attendees(spark):
    got = rows(tracing.exposed_attendees(_attendees(spark)))
    assert [r[0] for r in got] == [2, 4, 9]


def test_exposed_attendee_lines(spark):
    got = sorted(r.line for r in tracing.exposed_attendee_lines(_attendees(spark)).collect())
    assert got == ['Person(2,Bo "B", Jr,10,not-sick)', "Person(4,Di,10,not-sick)",
                   "Person(9,Ivy,40,null)"]


def test_table_health_default_and_strict(spark):
    att = _attendees(spark)
    got = {r[0]: (r[1], r[2]) for r in tracing.table_health(att).collect()}
    assert got == {10: (5, "concern"), 20: (2, "healthy"), 30: (1, "healthy"),
                   40: (2, "concern"), 50: (2, "concern"), None: (2, "concern")}
    strict = {r[0]: r[2] for r in tracing.table_health(att, healthy_values=("healthy",)).collect()}
    assert strict[20] == "concern" and strict[30] == "healthy"
    assert sum(r[1] for r in tracing.table_health(att).collect()) == len(ATTENDEE_ROWS)


def test_table_health_lines(spark):
    lines = {r.line for r in tracing.table_health_lines(
        tracing.table_health(_attendees(spark))).collect()}
    assert "Table: 20, People: 2, Flag: healthy" in lines
    assert "Table: null, People: 2, Flag: concern" in lines


def test_exposed_from_reports_keeps_conflicts(spark):
    got = rows(tracing.exposed_from_reports(_seating(spark), _reports(spark)))
    assert [(r[0], r[3]) for r in got] == [(2, "not-sick"), (3, "not-sick"), (4, "not-sick"),
                                           (8, "not-sick"), (9, "not-sick")]


def test_exposed_from_reports_equals_exposed_when_derived(spark):
    att = spark.createDataFrame([r for r in ATTENDEE_ROWS if r[3] is not None], ATTENDEES)
    seating = att.drop("test").distinct()
    reports = att.where(F.col("test") != "not-sick").select(
        "id", "test", F.lit(None).cast("timestamp").alias("tested_at"),
        F.current_timestamp().alias("received_at")).distinct()
    derived = tracing.exposed_from_reports(seating, reports)
    assert {r[0] for r in derived.collect()} >= {r[0] for r in
                                                  tracing.exposed_attendees(att).collect()
                                                  if r[3] == "not-sick"}


def test_per_table_counts(spark):
    att = _attendees(spark)
    assert rows(tracing.sick_tables(att)) == [(10, 2), (40, 1)]
    occ = {r[0]: (r[1], r[2]) for r in tracing.table_occupancy(att).collect()}
    assert occ[10] == (5, 4) and occ[None] == (2, 2)
    by_table = {r[0]: r[1:] for r in tracing.exposure_by_table(att).collect()}
    assert by_table[10] == (5, 2, 2) and by_table[40] == (2, 1, 1) and by_table[20] == (2, 0, 0)
    assert None not in by_table
    assert sum(v[2] for v in by_table.values()) == tracing.exposed_attendees(att).count()


def test_distinct_and_audit(spark):
    att = _attendees(spark)
    assert tracing.distinct_attendees(att).count() == len(set(ATTENDEE_ROWS))
    audit = {r[0]: (r[1], r[2]) for r in tracing.status_values_audit(att).collect()}
    assert audit[" SICK"] == ("sick", 1) and audit[None] == (None, 1) and audit[""] == ("", 1)


def test_report_checks(spark):
    rep = _reports(spark)
    assert rows(tracing.report_conflicts(rep)) == [(8, 1, 1)]
    assert [r[0] for r in tracing.orphan_reports(rep, _seating(spark)).collect()] == [99]
    assert tracing.distinct_reports(rep.withColumn("received_at", F.lit(None).cast("timestamp"))
                                    ).count() == 6


def test_late_reports_strict_bound(spark):
    reports = spark.createDataFrame([(1, "sick"), (2, "sick"), (3, "sick")], "id long, test string")
    reports = reports.select(
        "id", "test",
        F.when(F.col("id") == 3, F.lit(None)).otherwise(
            F.to_timestamp(F.lit("2026-02-15 00:00:00"))).alias("tested_at"),
        F.when(F.col("id") == 1, F.to_timestamp(F.lit("2026-02-17 00:00:00")))
        .otherwise(F.to_timestamp(F.lit("2026-02-17 00:00:01"))).alias("received_at"))
    got = tracing.late_reports(reports).collect()
    assert [r.id for r in got] == [2] and abs(got[0].delay_hours - (48 + 1 / 3600)) < 1e-9


def test_attendee_seating_mismatch(spark):
    att = spark.createDataFrame([(1, "a", 1, "x"), (1, "a", 2, "x"), (2, "b", 3, "x"),
                                 (3, "c", None, "x")], ATTENDEES)
    seat = spark.createDataFrame([(1, "a", 2), (1, "a", 1), (2, "b", 4), (4, "d", 5)], SEATING)
    got = {r[0]: tuple(r[1:]) for r in tracing.attendee_seating_mismatch(att, seat).collect()}
    assert got == {2: (True, True, [3], [4]), 3: (True, False, [], []),
                   4: (False, True, [], [5])}


def test_sick_attendees_on_another_column(spark):
    got = tracing.sick_attendees(_attendees(spark), status_col="table_i").collect()
    assert got == []


def test_attendee_csv_reader(spark, workdir):
    import pytest
    from tablewise.sources.tables import read_csv_table
    path = f"{workdir}/attendees.csv"
    with open(path, "w") as fh:
        fh.write('id,name,table_i,test\n1, Ada ,10,sick\n2,"Bo ""B"", Jr",10, SICK\n3,Cy,,\n')
    got = rows(read_csv_table(spark, path, ATTENDEES))
    assert got == [(1, "Ada", 10, "sick"), (2, 'Bo "B", Jr', 10, "SICK"), (3, "Cy", None, None)]
    with open(path, "a") as fh:
        fh.write("4,Di,10,sick,extra\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, ATTENDEES).collect()
