"""Each report against its reference SQL, run by DuckDB over the same Parquet tables."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from tablewise.plans import customers, modelling, spending, tracing, words

TABLES = ["attendees", "seating", "reports", "customers", "purchases", "text_lines",
          "event_files"]

PAIRS = [
    (spending.purchase_history_load, spending.PURCHASE_HISTORY_SQL),
    (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (customers.salary_band_overspend, customers.SALARY_BAND_OVERSPEND_SQL),
    (customers.buyer_retention, customers.BUYER_RETENTION_SQL),
    (customers.revenue_restatements, customers.REVENUE_RESTATEMENTS_SQL),
    (tracing.attendee_status_history, tracing.ATTENDEE_STATUS_HISTORY_SQL),
    (tracing.outbreak_tables, tracing.OUTBREAK_TABLES_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
    (words.description_top_words_by_basket, words.DESCRIPTION_TOP_WORDS_BY_BASKET_SQL),
    (words.word_index, words.WORD_INDEX_SQL),
    (tracing.sick_attendees, tracing.SICK_ATTENDEES_SQL),
    (tracing.sick_attendee_lines, tracing.SICK_ATTENDEE_LINES_SQL),
    (tracing.reported_attendees, tracing.REPORTED_ATTENDEES_SQL),
    (tracing.reported_attendee_lines, tracing.REPORTED_ATTENDEE_LINES_SQL),
    (tracing.exposed_attendees, tracing.EXPOSED_ATTENDEES_SQL),
    (tracing.exposed_attendee_lines, tracing.EXPOSED_ATTENDEE_LINES_SQL),
    (tracing.table_health, tracing.TABLE_HEALTH_SQL),
    (tracing.table_health_strict, tracing.TABLE_HEALTH_STRICT_SQL),
    (tracing.table_health_lines, tracing.TABLE_HEALTH_LINES_SQL),
    (tracing.exposed_from_reports, tracing.EXPOSED_FROM_REPORTS_SQL),
    (tracing.sick_tables, tracing.SICK_TABLES_SQL),
    (tracing.table_occupancy, tracing.TABLE_OCCUPANCY_SQL),
    (tracing.distinct_attendees, tracing.DISTINCT_ATTENDEES_SQL),
    (tracing.exposure_by_table, tracing.EXPOSURE_BY_TABLE_SQL),
    (tracing.report_conflicts, tracing.REPORT_CONFLICTS_SQL),
    (tracing.orphan_reports, tracing.ORPHAN_REPORTS_SQL),
    (tracing.status_values_audit, tracing.STATUS_VALUES_AUDIT_SQL),
    (tracing.attendee_seating_mismatch, tracing.ATTENDEE_SEATING_MISMATCH_SQL),
    (tracing.late_reports, tracing.LATE_REPORTS_SQL),
    (tracing.distinct_reports, tracing.DISTINCT_REPORTS_SQL),
    (tracing.report_lag_by_day, tracing.REPORT_LAG_BY_DAY_SQL),
    (tracing.concern_by_hour, tracing.CONCERN_BY_HOUR_SQL),
    (tracing.exposure_notices, tracing.EXPOSURE_NOTICES_SQL),
    (spending.small_purchases, spending.SMALL_PURCHASES_SQL),
    (spending.exact_basket_median, spending.EXACT_BASKET_MEDIAN_SQL),
    (spending.cohort_spend, spending.COHORT_SPEND_SQL),
    (spending.cohort_spend_by_month, spending.COHORT_SPEND_BY_MONTH_SQL),
    (spending.repeat_buyer_share, spending.REPEAT_BUYER_SHARE_SQL),
    (spending.small_purchase_cohort_report, spending.SMALL_PURCHASE_COHORT_REPORT_SQL),
    (spending.overspenders, spending.OVERSPENDERS_SQL),
    (spending.overspenders_small, spending.OVERSPENDERS_SMALL_SQL),
    (spending.bind_purchase_schema, spending.BIND_PURCHASE_SCHEMA_SQL),
    (spending.customer_spend_totals, spending.CUSTOMER_SPEND_TOTALS_SQL),
    (spending.top_customers_by_spend, spending.TOP_CUSTOMERS_BY_SPEND_SQL),
    (spending.spend_by_age, spending.SPEND_BY_AGE_SQL),
    (spending.age_band_spend, spending.AGE_BAND_SPEND_SQL),
    (spending.salary_spend_ratio, spending.SALARY_SPEND_RATIO_SQL),
    (spending.spend_histogram, spending.SPEND_HISTOGRAM_SQL),
    (spending.daily_revenue, spending.DAILY_REVENUE_SQL),
    (spending.customer_purchase_counts, spending.CUSTOMER_PURCHASE_COUNTS_SQL),
    (spending.orphan_purchases, spending.ORPHAN_PURCHASES_SQL),
    (spending.first_last_purchase, spending.FIRST_LAST_PURCHASE_SQL),
    (spending.purchase_validation, spending.PURCHASE_VALIDATION_SQL),
    (spending.dedup_purchases, spending.DEDUP_PURCHASES_SQL),
    (spending.customer_validation, spending.CUSTOMER_VALIDATION_SQL),
    (spending.late_purchases_audit, spending.LATE_PURCHASES_AUDIT_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_lines, words.WORD_COUNT_LINES_SQL),
    (words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.token_audit, words.TOKEN_AUDIT_SQL),
    (words.description_word_count, words.DESCRIPTION_WORD_COUNT_SQL),
    (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (modelling.spend_features, modelling.SPEND_FEATURES_SQL),
    (modelling.spend_item_mean_baseline, modelling.SPEND_ITEM_MEAN_BASELINE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _canon(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("plan, sql", PAIRS, ids=[p.__name__ for p, _ in PAIRS])
def test_matches_reference_sql(spark, scale, plan, sql):
    folder, con = scale
    got = _canon(plan(spark, folder).collect())
    expected = _canon(con.execute(sql).fetchall())
    assert got == expected
