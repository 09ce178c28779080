"""Contact tracing at a seated event.

Inputs are the registration table (``id, name, table_i, test``), the seating chart
(``id, name, table_i``) and illness reports (``id, test, tested_at, received_at``). Statuses are
compared after trimming surrounding spaces and control characters and lower-casing, except in
:func:`sick_attendees`, which matches the text exactly.

Scale notes: every per-table question is one shuffle on ``table_i`` with map-side partial
aggregation, so a head table holding a large share of all rows is pre-combined in every task
before the exchange. "Shares a table with a sick person" is a left-semi join against the
distinct sick tables; adaptive execution splits a skewed table's partition of the large side.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.binomial import at_least
from tablewise.functions.formatting import person_line, text_or
from tablewise.functions.status import (
    DEFAULT_HEALTHY_VALUES, NOT_SICK, SICK, is_one_of, is_sick, normalize_status,
)
from tablewise.operators.ordered import hour_of, neighbour
from tablewise.session import stored

PERSON_COLUMNS = ["id", "name", "table_i", "test"]


def sick_attendees(attendees: DataFrame, status_col: str = "test") -> DataFrame:
    """Registrations whose status is exactly ``sick`` (case and spaces matter), repeats kept."""
    return (attendees.where(F.col(status_col).cast("string") == F.lit(SICK))
            .select(*PERSON_COLUMNS))


def sick_attendee_lines(attendees: DataFrame) -> DataFrame:
    """:func:`sick_attendees` as comma-joined lines; null fields are written empty."""
    rows = sick_attendees(attendees)
    return rows.select(F.concat_ws(",", *[text_or(c, "") for c in PERSON_COLUMNS]).alias("line"))


def reported_attendees(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """One ``id, table_i`` row per pair of a seating row and a report with the same id. The
    report's value is ignored and repeats multiply, so this is an inner join, not a semi-join."""
    return (seating.select("id", "table_i")
            .join(reports.select("id"), "id", "inner")
            .select("id", "table_i"))


def reported_attendee_lines(seating: DataFrame, reports: DataFrame) -> DataFrame:
    rows = reported_attendees(seating, reports)
    return rows.select(F.concat(F.lit("ID: "), text_or("id"), F.lit(", Table: "),
                                text_or("table_i"), F.lit(" (Sick)")).alias("line"))


def sick_tables(attendees: DataFrame, sick: Column | None = None) -> DataFrame:
    """Non-null tables with at least one sick row, with the number of sick rows there."""
    sick = is_sick("test") if sick is None else sick
    return (attendees.where(sick & F.col("table_i").isNotNull())
            .groupBy("table_i").agg(F.count(F.lit(1)).alias("sick_rows")))


def exposed_attendees(attendees: DataFrame, sick: Column | None = None) -> DataFrame:
    """Distinct not-sick rows (all four columns compared, null equal to null) seated at a
    non-null table that also holds a sick row.

    The sick tables are stored first: if they are few, no one is shuffled by table, and otherwise Spark
    can split a hot table. Rows are then dealt out by all their columns before repeats are removed;
    dealt by table, as the join leaves them, a hot table would again be one task."""
    sick = is_sick("test") if sick is None else sick
    flagged = attendees.select(*PERSON_COLUMNS, sick.alias("_sick"))
    tables = stored(flagged.where(F.col("_sick") & F.col("table_i").isNotNull())
                    .select("table_i").distinct(), "sick-tables")
    return (flagged.where(~F.col("_sick"))
            .join(tables, "table_i", "left_semi")
            .select(*PERSON_COLUMNS)
            .repartition(*PERSON_COLUMNS)
            .distinct())


def exposed_attendee_lines(attendees: DataFrame) -> DataFrame:
    return exposed_attendees(attendees).select(person_line().alias("line"))


def table_health(attendees: DataFrame,
                 healthy_values: Iterable[str] = DEFAULT_HEALTHY_VALUES,
                 trim_controls: bool = True) -> DataFrame:
    """Rows per table (null ``table_i`` is one group) and ``healthy`` when every row's status is
    one of ``healthy_values``, else ``concern``. One aggregation, one shuffle."""
    ok = is_one_of("test", healthy_values, trim_controls)
    return (attendees.groupBy("table_i")
            .agg(F.count(F.lit(1)).alias("people"), F.bool_and(ok).alias("_all_ok"))
            .select("table_i", "people",
                    F.when(F.col("_all_ok"), F.lit("healthy")).otherwise(F.lit("concern"))
                    .alias("flag")))


def table_health_lines(health: DataFrame) -> DataFrame:
    """``Table: <table_i>, People: <people>, Flag: <flag>`` per row of a health table."""
    return health.select(F.concat(F.lit("Table: "), text_or("table_i"), F.lit(", People: "),
                                  text_or("people"), F.lit(", Flag: "), F.col("flag"))
                         .alias("line"))


def seating_with_status(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """Each seating row with its reported status: one row per matching report, or one row with
    ``not-sick`` when there is none; a null report status also becomes ``not-sick``. Reports
    without a seat are dropped. Conflicting reports are kept side by side."""
    return (seating.select("id", "name", "table_i")
            .join(reports.select("id", F.col("test").alias("_reported")), "id", "left")
            .select("id", "name", "table_i",
                    F.coalesce(F.col("_reported"), F.lit(NOT_SICK)).alias("test")))


def exposed_from_reports(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """:func:`exposed_attendees` over the seating chart with statuses taken from reports."""
    return exposed_attendees(seating_with_status(seating, reports))


def table_occupancy(attendees: DataFrame) -> DataFrame:
    """Registrations and distinct ids per table (null ``table_i`` one group)."""
    return (attendees.groupBy("table_i")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("people")))


def distinct_attendees(attendees: DataFrame) -> DataFrame:
    return attendees.select(*PERSON_COLUMNS).distinct()


def exposure_by_table(attendees: DataFrame) -> DataFrame:
    """Per non-null table: rows, sick rows and exposed attendees (distinct not-sick rows when
    the table has a sick row). Both sides of the final join hold one row per table."""
    flagged = (attendees.where(F.col("table_i").isNotNull())
               .select(*PERSON_COLUMNS, is_sick("test").alias("_sick")))
    counts = flagged.groupBy("table_i").agg(
        F.count(F.lit(1)).alias("people"),
        F.count(F.when(F.col("_sick"), F.lit(1))).alias("sick"))
    distinct_well = (flagged.where(~F.col("_sick")).select(*PERSON_COLUMNS).distinct()
                     .groupBy("table_i").agg(F.count(F.lit(1)).alias("_well")))
    return (counts.join(distinct_well, "table_i", "left")
            .select("table_i", "people", "sick",
                    F.when(F.col("sick") > 0, F.coalesce(F.col("_well"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("exposed")))


def report_conflicts(reports: DataFrame) -> DataFrame:
    """Ids with at least one ``sick`` and one ``not-sick`` report, with both counts."""
    status = F.lower(F.trim("test"))
    return (reports.groupBy("id")
            .agg(F.count(F.when(status == SICK, F.lit(1))).alias("sick_reports"),
                 F.count(F.when(status == NOT_SICK, F.lit(1))).alias("not_sick_reports"))
            .where((F.col("sick_reports") > 0) & (F.col("not_sick_reports") > 0)))


def orphan_reports(reports: DataFrame, seating: DataFrame) -> DataFrame:
    """Reports whose id has no seating row, repeats kept. The seating ids are de-duplicated
    first (combined map-side), so an id repeated many times is one row in the anti-join."""
    return (reports.join(seating.select("id").distinct(), "id", "left_anti")
            .select("id", "test", "tested_at", "received_at"))


def status_values_audit(attendees: DataFrame) -> DataFrame:
    """Each stored status value (null one group), its normalised form and its frequency.
    Normalisation runs after the aggregation, once per distinct value."""
    return (attendees.groupBy("test").agg(F.count(F.lit(1)).alias("rows"))
            .select("test", normalize_status("test").alias("normalized"), "rows"))


def attendee_seating_mismatch(attendees: DataFrame, seating: DataFrame) -> DataFrame:
    """Ids whose presence or set of non-null tables differs between registrations and the
    seating chart. Tables are gathered per id with ``collect_set``, which combines map-side,
    then the two per-id tables are joined."""
    def per_id(df: DataFrame, flag: str, tables: str) -> DataFrame:
        return (df.groupBy("id")
                .agg(F.array_sort(F.collect_set("table_i")).alias(tables))
                .withColumn(flag, F.lit(True)))
    a = per_id(attendees, "in_attendees", "attendee_tables")
    s = per_id(seating, "in_seating", "seating_tables")
    empty = F.array().cast("array<bigint>")
    joined = a.join(s, "id", "full_outer").select(
        "id",
        F.coalesce("in_attendees", F.lit(False)).alias("in_attendees"),
        F.coalesce("in_seating", F.lit(False)).alias("in_seating"),
        F.coalesce("attendee_tables", empty).alias("attendee_tables"),
        F.coalesce("seating_tables", empty).alias("seating_tables"))
    return joined.where((F.col("in_attendees") != F.col("in_seating"))
                        | (F.col("attendee_tables") != F.col("seating_tables")))


def late_reports(reports: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Reports received strictly more than ``max_delay_hours`` after the test was taken."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("tested_at")
    return (reports.where(F.col("tested_at").isNotNull()
                          & (delay_us > F.lit(int(max_delay_hours * 3_600_000_000))))
            .select("id", "test", "tested_at", "received_at",
                    (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours")))


def distinct_reports(reports: DataFrame) -> DataFrame:
    return reports.select("id", "test", "tested_at", "received_at").distinct()


def report_lag_by_day(reports: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Per UTC day of arrival: reports, reports with a test time, mean and greatest delay in
    hours between test and arrival, and reports later than ``max_delay_hours``."""
    delay = (F.unix_micros("received_at") - F.unix_micros("tested_at")) / F.lit(3_600_000_000.0)
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return (reports.select(day.alias("day"), delay.alias("_delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("reports"), F.count("_delay").alias("timed"),
                 F.avg("_delay").alias("mean_delay_hours"),
                 F.max("_delay").alias("max_delay_hours"),
                 F.count(F.when(F.col("_delay") > max_delay_hours, F.lit(1))).alias("late")))


def concern_by_hour(reports: DataFrame, seating: DataFrame) -> DataFrame:
    """Per UTC hour of report arrival: sick reports received, and tables that became a concern
    in that hour (their earliest sick report from a seated person arrived then). Both sides
    are per-hour aggregates, joined on the hour."""
    hour = F.timestamp_seconds(
        F.floor(F.unix_micros("received_at") / F.lit(3_600_000_000)) * F.lit(3600))
    sick = reports.where(is_sick("test")).select("id", "received_at")
    per_hour = (sick.groupBy(hour.alias("hour"))
                .agg(F.count(F.lit(1)).alias("sick_reports")))
    seats = seating.where(F.col("table_i").isNotNull()).select("id", "table_i").distinct()
    onset = (sick.join(seats, "id").groupBy("table_i")
             .agg(F.min("received_at").alias("received_at"))
             .groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("new_tables")))
    return (per_hour.join(onset, "hour", "full_outer")
            .select("hour", F.coalesce("sick_reports", F.lit(0)).cast("bigint")
                    .alias("sick_reports"),
                    F.coalesce("new_tables", F.lit(0)).cast("bigint").alias("new_tables")))


def exposure_notices(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per exposed person and table (as :func:`exposed_from_reports`): ``id, name,
    table_i``, the distinct sick people seated there and the arrival of the first sick report
    among them, ready for notification batches. Both sides of the final join hold at most one
    row per (person, table) and per table."""
    seats = seating.where(F.col("table_i").isNotNull()).select("id", "table_i").distinct()
    cases = (reports.where(is_sick("test")).select("id", "received_at")
             .join(seats, "id").groupBy("table_i")
             .agg(F.count_distinct("id").alias("sick_people"),
                  F.min("received_at").alias("first_sick_report_at")))
    exposed = exposed_from_reports(seating, reports).select("id", "name", "table_i").distinct()
    return exposed.join(cases, "table_i").select(
        "id", "name", "table_i", "sick_people", "first_sick_report_at")


def attendee_status_history(reports: DataFrame) -> DataFrame:
    """One row per period of equal status of an attendee: ``id, status, valid_from, valid_to``.

    A report holds from its test, or from its arrival if the test has no time. Of several for one
    instant the last received counts, then the greatest status. Null and empty statuses say nothing.
    Since reports are put in order of the tests, a late report of an older test fills its own place.
    """
    instants = (reports.select("id", normalize_status("test").alias("status"), "received_at",
                               F.coalesce("tested_at", "received_at").alias("valid_from"))
                .where(F.col("status") != "")
                .groupBy("id", "valid_from")
                .agg(F.max(F.struct("received_at", "status")).getField("status").alias("status")))
    hour = hour_of("valid_from")
    changes = (neighbour(instants, "id", "valid_from", "status", hour, "_before")
               .where(~F.col("status").eqNullSafe(F.col("_before"))).drop("_before"))
    return (neighbour(changes, "id", "valid_from", "valid_from", hour, "valid_to", following=True)
            .select("id", "status", "valid_from", "valid_to"))


def outbreak_tables(attendees: DataFrame) -> DataFrame:
    """How likely each table's number of sick people, or a higher one, is by chance.

    A person counts once per table and is sick there if any of their rows is. Returns ``table_i,
    people, sick, expected, p_value`` for tables with a sick person; by chance, everyone is sick with
    the same probability, the share of the sick among all.
    """
    seats = (attendees.where(F.col("table_i").isNotNull()).groupBy("id", "table_i")
             .agg(F.bool_or(is_sick("test")).alias("_sick")))
    tables = seats.groupBy("table_i").agg(F.count(F.lit(1)).alias("people"), F.count_if("_sick").alias("sick"))
    rate = tables.select(F.sum("sick") / F.sum("people")).scalar()

    @F.arrow_udf("double")
    def by_chance(people: pa.Array, sick: pa.Array, rates: pa.Array) -> pa.Array:
        people, sick = people.to_numpy(zero_copy_only=False), sick.to_numpy(zero_copy_only=False)
        found = np.empty(len(people))
        for size in np.unique(people):  # one distribution for all tables of a size
            same = people == size
            found[same] = at_least(int(size), rates[0].as_py(), sick[same])
        return pa.array(found)

    return (tables.where(F.col("sick") > 0).withColumn("_rate", rate)
            .select("table_i", "people", "sick", (F.col("people") * F.col("_rate")).alias("expected"),
                    by_chance("people", "sick", "_rate").alias("p_value")))
