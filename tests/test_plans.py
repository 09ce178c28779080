"""Physical plan shape: pushdown, pruning, partial aggregation, no Python in the hot path."""

import os

import pytest

from tablewise.plans import spending, tracing, words

JVM_ONLY = [tracing.exposed_attendees, tracing.table_health, tracing.exposed_from_reports,
            spending.cohort_spend, spending.overspenders, spending.exact_basket_median,
            words.word_count, words.top_words]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("plan", JVM_ONLY, ids=[p.__name__ for p in JVM_ONLY])
def test_no_python_evaluation(spark, folder, plan):
    text = _plan(plan(spark, folder))
    assert "Python" not in text and "ArrowEval" not in text


def test_table_health_is_one_shuffle(spark, folder):
    text = _plan(tracing.table_health(spark, folder))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_count" in text and "partial_min" in text


def test_cohort_filters_reach_the_scan(spark, folder):
    text = _plan(spending.cohort_spend(spark, folder))
    assert "PushedFilters: [IsNotNull(TransTotal), LessThanOrEqual(TransTotal,100.0)" in text
    assert "GreaterThanOrEqual(Age,18), LessThanOrEqual(Age,21)" in text
    assert "ReadSchema: struct<CustID:bigint,TransTotal:double,TransNumItems:int>" in text
