"""Contact-tracing reports over ``attendees``, ``seating``, ``reports`` and ``event_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.functions.status import HEALTHY
from tablewise.operators import graph, tracing
from tablewise.sources import event_csv
from tablewise.sources.tables import read_table


def sick_attendees(spark: SparkSession, root: str) -> DataFrame:
    """Registrations whose status is exactly `sick`: the event's first screening list."""
    return tracing.sick_attendees(read_table(spark, root, "attendees"))


def sick_attendee_lines(spark: SparkSession, root: str) -> DataFrame:
    """The screening list as comma-joined text lines."""
    return tracing.sick_attendee_lines(read_table(spark, root, "attendees"))


def reported_attendees(spark: SparkSession, root: str) -> DataFrame:
    """The table of every seated person who filed an illness report, one row per seat-
    report pair."""
    return tracing.reported_attendees(read_table(spark, root, "seating"),
                                      read_table(spark, root, "reports"))


def reported_attendee_lines(spark: SparkSession, root: str) -> DataFrame:
    """Reported seats as `ID: <id>, Table: <table> (Sick)` lines."""
    return tracing.reported_attendee_lines(read_table(spark, root, "seating"),
                                           read_table(spark, root, "reports"))


def exposed_attendees(spark: SparkSession, root: str) -> DataFrame:
    """Attendees not sick themselves who sat at a table with a sick person."""
    return tracing.exposed_attendees(read_table(spark, root, "attendees"))


def exposed_attendee_lines(spark: SparkSession, root: str) -> DataFrame:
    """The exposure list as `Person(...)` lines."""
    return tracing.exposed_attendee_lines(read_table(spark, root, "attendees"))


def table_health(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table, flagged healthy only when every status there is healthy or not-
    sick."""
    return tracing.table_health(read_table(spark, root, "attendees"))


def table_health_strict(spark: SparkSession, root: str) -> DataFrame:
    """The table check counting only `healthy` as healthy."""
    return tracing.table_health(read_table(spark, root, "attendees"), healthy_values=(HEALTHY,))


def table_health_lines(spark: SparkSession, root: str) -> DataFrame:
    """The table check as `Table: ..., People: ..., Flag: ...` lines."""
    return tracing.table_health_lines(table_health(spark, root))


def exposed_from_reports(spark: SparkSession, root: str) -> DataFrame:
    """Exposure traced from the seating chart and illness reports, unreported people
    counted as not-sick."""
    return tracing.exposed_from_reports(read_table(spark, root, "seating"),
                                        read_table(spark, root, "reports"))


def sick_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables with at least one sick registration and how many there are."""
    return tracing.sick_tables(read_table(spark, root, "attendees"))


def table_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Registrations and distinct people per table, exposing crowded tables and repeats."""
    return tracing.table_occupancy(read_table(spark, root, "attendees"))


def distinct_attendees(spark: SparkSession, root: str) -> DataFrame:
    """Attendee registrations with exact repeats removed."""
    return tracing.distinct_attendees(read_table(spark, root, "attendees"))


def exposure_by_table(spark: SparkSession, root: str) -> DataFrame:
    """People, sick registrations and exposed attendees per table, for the daily overview."""
    return tracing.exposure_by_table(read_table(spark, root, "attendees"))


def report_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Attendees with both sick and not-sick reports, for manual follow-up."""
    return tracing.report_conflicts(read_table(spark, root, "reports"))


def orphan_reports(spark: SparkSession, root: str) -> DataFrame:
    """Illness reports whose attendee has no seat and so cannot be traced."""
    return tracing.orphan_reports(read_table(spark, root, "reports"),
                                  read_table(spark, root, "seating"))


def status_values_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw status value, its normalised form and its frequency."""
    return tracing.status_values_audit(read_table(spark, root, "attendees"))


def attendee_seating_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """People whose registrations and seating records disagree on presence or tables."""
    return tracing.attendee_seating_mismatch(read_table(spark, root, "attendees"),
                                             read_table(spark, root, "seating"))


def late_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports that arrived more than two days after the test."""
    return tracing.late_reports(read_table(spark, root, "reports"))


def distinct_reports(spark: SparkSession, root: str) -> DataFrame:
    """Illness reports with exact repeats removed."""
    return tracing.distinct_reports(read_table(spark, root, "reports"))


def exposure_components(spark: SparkSession, root: str) -> DataFrame:
    """Each person's cluster of people linked through shared tables, and whether it holds
    a case."""
    return graph.exposure_components(read_table(spark, root, "attendees"))


def exposure_hops(spark: SparkSession, root: str) -> DataFrame:
    """Fewest table-sharing steps from any sick person, for everyone reachable."""
    return graph.exposure_hops(read_table(spark, root, "attendees"))


def report_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Reports per arrival day with the test-to-arrival delay, to watch reporting lag."""
    return tracing.report_lag_by_day(read_table(spark, root, "reports"))


def exposure_notices(spark: SparkSession, root: str) -> DataFrame:
    """Each exposed person and table with the sick people there and the first sick report."""
    return tracing.exposure_notices(read_table(spark, root, "seating"),
                                    read_table(spark, root, "reports"))


def concern_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sick reports and newly concerned tables per hour of arrival, to size tracing
    shifts."""
    return tracing.concern_by_hour(read_table(spark, root, "reports"),
                                   read_table(spark, root, "seating"))


def exposure_component_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster of people linked through shared tables: size, tables, sick
    registrations."""
    return graph.exposure_component_summary(read_table(spark, root, "attendees"))


def parse_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded attendee CSV lines parsed into typed rows; malformed lines left out."""
    return event_csv.parse_event_csv(read_table(spark, root, "event_files"))


def split_event_lines_plain(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines split at every comma, quotes ignored, as the simplest screens read
    them."""
    return event_csv.split_event_lines_plain(read_table(spark, root, "event_files"))


def exposed_from_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Exposure traced straight from uploaded attendee CSV lines."""
    rows = event_csv.parse_event_csv(read_table(spark, root, "event_files"))
    return tracing.exposed_attendees(rows)


def table_health_from_event_files(spark: SparkSession, root: str) -> DataFrame:
    """The table check straight from uploaded attendee CSV lines."""
    rows = event_csv.parse_event_csv(read_table(spark, root, "event_files"))
    return tracing.table_health(rows, trim_controls=False)


def attendee_status_history(spark: SparkSession, root: str) -> DataFrame:
    """One health timeline per attendee from repeated, late and contradictory illness reports."""
    return tracing.attendee_status_history(read_table(spark, root, "reports"))


def outbreak_tables(spark: SparkSession, root: str) -> DataFrame:
    """How unlikely each table's number of sick people is by chance, to find where illness spread."""
    return tracing.outbreak_tables(read_table(spark, root, "attendees"))


# Reference SQL (DuckDB dialect) over the tables registered as views.

_NORM = r"lower(regexp_replace(test, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'))"

SICK_ATTENDEES_SQL = "SELECT id, name, table_i, test FROM attendees WHERE test = 'sick'"

SICK_ATTENDEE_LINES_SQL = """
SELECT concat_ws(',', CAST(id AS VARCHAR), coalesce(name, ''),
                 coalesce(CAST(table_i AS VARCHAR), ''), test) AS line
FROM attendees WHERE test = 'sick'
"""

REPORTED_ATTENDEES_SQL = """
SELECT s.id AS id, s.table_i AS table_i FROM seating s JOIN reports r ON s.id = r.id
"""

REPORTED_ATTENDEE_LINES_SQL = """
SELECT 'ID: ' || CAST(s.id AS VARCHAR) || ', Table: ' || coalesce(CAST(s.table_i AS VARCHAR), 'null')
       || ' (Sick)' AS line
FROM seating s JOIN reports r ON s.id = r.id
"""

EXPOSED_ATTENDEES_SQL = f"""
WITH f AS (SELECT *, coalesce({_NORM} = 'sick', false) AS sick FROM attendees)
SELECT DISTINCT id, name, table_i, test FROM f
WHERE NOT sick AND table_i IN (SELECT table_i FROM f WHERE sick AND table_i IS NOT NULL)
"""

EXPOSED_ATTENDEE_LINES_SQL = f"""
SELECT 'Person(' || CAST(id AS VARCHAR) || ',' || coalesce(name, 'null') || ','
       || coalesce(CAST(table_i AS VARCHAR), 'null') || ',' || coalesce(test, 'null') || ')' AS line
FROM ({EXPOSED_ATTENDEES_SQL}) e
"""


def _health_sql(values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"""
SELECT table_i, count(*) AS people,
       CASE WHEN bool_and(coalesce({_NORM} IN ({listed}), false)) THEN 'healthy'
            ELSE 'concern' END AS flag
FROM attendees GROUP BY table_i
"""


TABLE_HEALTH_SQL = _health_sql(("healthy", "not-sick"))
TABLE_HEALTH_STRICT_SQL = _health_sql(("healthy",))

TABLE_HEALTH_LINES_SQL = f"""
SELECT 'Table: ' || coalesce(CAST(table_i AS VARCHAR), 'null') || ', People: '
       || CAST(people AS VARCHAR) || ', Flag: ' || flag AS line
FROM ({TABLE_HEALTH_SQL}) h
"""

EXPOSED_FROM_REPORTS_SQL = f"""
WITH p AS (
  SELECT s.id, s.name, s.table_i, coalesce(r.test, 'not-sick') AS test
  FROM seating s LEFT JOIN reports r ON s.id = r.id
), f AS (SELECT *, coalesce({_NORM} = 'sick', false) AS sick FROM p)
SELECT DISTINCT id, name, table_i, test FROM f
WHERE NOT sick AND table_i IN (SELECT table_i FROM f WHERE sick AND table_i IS NOT NULL)
"""

SICK_TABLES_SQL = f"""
SELECT table_i, count(*) AS sick_rows FROM attendees
WHERE coalesce({_NORM} = 'sick', false) AND table_i IS NOT NULL GROUP BY table_i
"""

TABLE_OCCUPANCY_SQL = """
SELECT table_i, count(*) AS rows, count(DISTINCT id) AS people FROM attendees GROUP BY table_i
"""

DISTINCT_ATTENDEES_SQL = "SELECT DISTINCT id, name, table_i, test FROM attendees"

EXPOSURE_BY_TABLE_SQL = f"""
WITH f AS (SELECT *, coalesce({_NORM} = 'sick', false) AS sick FROM attendees
           WHERE table_i IS NOT NULL),
c AS (SELECT table_i, count(*) AS people, count(*) FILTER (WHERE sick) AS sick
      FROM f GROUP BY table_i),
w AS (SELECT table_i, count(*) AS well FROM (SELECT DISTINCT id, name, table_i, test FROM f
                                              WHERE NOT sick) GROUP BY table_i)
SELECT c.table_i, c.people, c.sick,
       CAST(CASE WHEN c.sick > 0 THEN coalesce(w.well, 0) ELSE 0 END AS BIGINT) AS exposed
FROM c LEFT JOIN w ON c.table_i = w.table_i
"""

REPORT_CONFLICTS_SQL = """
SELECT id, count(*) FILTER (WHERE lower(trim(test)) = 'sick') AS sick_reports,
       count(*) FILTER (WHERE lower(trim(test)) = 'not-sick') AS not_sick_reports
FROM reports GROUP BY id
HAVING count(*) FILTER (WHERE lower(trim(test)) = 'sick') > 0
   AND count(*) FILTER (WHERE lower(trim(test)) = 'not-sick') > 0
"""

ORPHAN_REPORTS_SQL = """
SELECT id, test, tested_at, received_at FROM reports r
WHERE NOT EXISTS (SELECT 1 FROM seating s WHERE s.id = r.id)
"""

STATUS_VALUES_AUDIT_SQL = f"""
SELECT test, {_NORM} AS normalized, count(*) AS rows FROM attendees GROUP BY test
"""

ATTENDEE_SEATING_MISMATCH_SQL = """
WITH a AS (SELECT id, coalesce(list_sort(list_distinct(list(table_i) FILTER (WHERE table_i IS NOT NULL))), []::BIGINT[]) AS t
           FROM attendees GROUP BY id),
s AS (SELECT id, coalesce(list_sort(list_distinct(list(table_i) FILTER (WHERE table_i IS NOT NULL))), []::BIGINT[]) AS t
      FROM seating GROUP BY id)
SELECT coalesce(a.id, s.id) AS id, a.id IS NOT NULL AS in_attendees, s.id IS NOT NULL AS in_seating,
       coalesce(a.t, []::BIGINT[]) AS attendee_tables, coalesce(s.t, []::BIGINT[]) AS seating_tables
FROM a FULL OUTER JOIN s ON a.id = s.id
WHERE (a.id IS NULL) <> (s.id IS NULL) OR coalesce(a.t, []::BIGINT[]) <> coalesce(s.t, []::BIGINT[])
"""

LATE_REPORTS_SQL = """
SELECT id, test, tested_at, received_at,
       (epoch_us(received_at) - epoch_us(tested_at)) / 3600000000.0 AS delay_hours
FROM reports
WHERE tested_at IS NOT NULL AND epoch_us(received_at) - epoch_us(tested_at) > CAST(48 AS BIGINT) * 3600000000
"""

DISTINCT_REPORTS_SQL = "SELECT DISTINCT id, test, tested_at, received_at FROM reports"

REPORT_LAG_BY_DAY_SQL = """
WITH r AS (SELECT CAST(received_at AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(tested_at)) / 3600000000.0 AS delay
           FROM reports)
SELECT day, count(*) AS reports, count(delay) AS timed, avg(delay) AS mean_delay_hours,
       max(delay) AS max_delay_hours, count(*) FILTER (WHERE delay > 48) AS late
FROM r GROUP BY day
"""

CONCERN_BY_HOUR_SQL = f"""
WITH sick AS (SELECT id, received_at FROM reports WHERE coalesce({_NORM} = 'sick', false)),
per_hour AS (SELECT date_trunc('hour', received_at) AS hour, count(*) AS sick_reports
             FROM sick GROUP BY 1),
onset AS (SELECT date_trunc('hour', first) AS hour, count(*) AS new_tables FROM (
            SELECT s.table_i, min(k.received_at) AS first
            FROM sick k JOIN (SELECT DISTINCT id, table_i FROM seating WHERE table_i IS NOT NULL) s
              ON k.id = s.id GROUP BY s.table_i) GROUP BY 1)
SELECT coalesce(p.hour, o.hour) AS hour, CAST(coalesce(p.sick_reports, 0) AS BIGINT) AS sick_reports,
       CAST(coalesce(o.new_tables, 0) AS BIGINT) AS new_tables
FROM per_hour p FULL OUTER JOIN onset o ON p.hour = o.hour
"""

EXPOSURE_NOTICES_SQL = f"""
WITH cases AS (
  SELECT s.table_i, count(DISTINCT s.id) AS sick_people, min(r.received_at) AS first_sick_report_at
  FROM reports r JOIN (SELECT DISTINCT id, table_i FROM seating WHERE table_i IS NOT NULL) s
    ON r.id = s.id
  WHERE coalesce({_NORM} = 'sick', false)
  GROUP BY s.table_i),
exposed AS (SELECT DISTINCT id, name, table_i FROM ({EXPOSED_FROM_REPORTS_SQL}) e)
SELECT e.id, e.name, e.table_i, c.sick_people, c.first_sick_report_at
FROM exposed e JOIN cases c ON e.table_i = c.table_i
"""

ATTENDEE_STATUS_HISTORY_SQL = f"""
WITH r AS (SELECT id, {_NORM} AS status, coalesce(tested_at, received_at) AS valid_from, received_at FROM reports),
one AS (SELECT DISTINCT ON (id, valid_from) id, valid_from, status FROM r WHERE status <> ''
        ORDER BY id, valid_from, received_at DESC, status DESC),
p AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY valid_from) AS before FROM one)
SELECT id, status, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to
FROM p WHERE status IS DISTINCT FROM before
"""

OUTBREAK_TABLES_SQL = f"""
WITH p AS (SELECT id, table_i, bool_or(coalesce({_NORM} = 'sick', false)) AS sick FROM attendees
           WHERE table_i IS NOT NULL GROUP BY id, table_i),
r AS (SELECT count(*) FILTER (sick) / count(*) AS rate FROM p),
t AS (SELECT table_i, count(*) AS people, count(*) FILTER (sick) AS sick FROM p GROUP BY table_i)
SELECT table_i, people, sick, people * rate AS expected,
       list_sum(list_transform(range(sick, people + 1), lambda k: exp(
           lgamma(people + 1) - lgamma(k + 1) - lgamma(people - k + 1) + k * ln(rate)
           + (people - k) * ln(1 - rate)))) AS p_value
FROM t, r WHERE sick > 0
"""
