"""Reports on how customers buy over time, over ``purchases`` and ``customers``."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewise.operators import customers as ops
from tablewise.operators.forecast import customer_spend_forecast as customer_forecast
from tablewise.session import stored
from tablewise.sources.tables import read_table


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customers")


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 by how recently, how often and for how much they
    bought, to choose whom to address."""
    return ops.customer_rfm_scores(_purchases(spark, root), _customers(spark, root))


def salary_band_overspend(spark: SparkSession, root: str) -> DataFrame:
    """Customers and overspenders per salary band of 1,000, to see where overspending concentrates."""
    return ops.salary_band_overspend(_purchases(spark, root), _customers(spark, root))


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each week's new buyers buy again in each later week."""
    return ops.buyer_retention(_purchases(spark, root))


def buyers_last_30_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers of the 30 days up to each day, estimated from one stored summary per day."""
    return ops.buyers_in_span(stored(ops.buyer_summaries(_purchases(spark, root)), "buyer-summaries"), days=30)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue as known after every day of loading, to correct figures already reported."""
    return ops.revenue_restatements(_purchases(spark, root))


def customer_spend_forecast(spark: SparkSession, root: str,
                            cutoff: datetime.datetime = datetime.datetime(2026, 3, 18)) -> DataFrame:
    """What each customer is expected to spend in the two weeks from ``cutoff`` on, beside what they spent."""
    return customer_forecast(_purchases(spark, root), _customers(spark, root), cutoff, days=14)


# Reference SQL (DuckDB dialect) over the tables registered as views.

_CENTS = "CAST(round(TransTotal * 100) AS BIGINT)"

CUSTOMER_RFM_SCORES_SQL = f"""
WITH t AS (SELECT DISTINCT ON (TransID) * FROM purchases),
c AS (SELECT CustID, max(TransTime) AS last_time, count(*) AS purchases,
             coalesce(CAST(sum({_CENTS}) AS BIGINT), 0) AS cents
      FROM t WHERE CustID IN (SELECT CustID FROM customers) GROUP BY CustID),
n AS (SELECT count(*) AS n FROM c)
SELECT CustID, last_time, purchases, cents / 100.0 AS spent,
       CAST(5 * (rank() OVER (ORDER BY last_time) - 1) // n + 1 AS INTEGER) AS recency,
       CAST(5 * (rank() OVER (ORDER BY purchases) - 1) // n + 1 AS INTEGER) AS frequency,
       CAST(5 * (rank() OVER (ORDER BY cents) - 1) // n + 1 AS INTEGER) AS monetary
FROM c, n
"""

SALARY_BAND_OVERSPEND_SQL = f"""
WITH s AS (SELECT CustID, sum({_CENTS}) AS cents FROM purchases GROUP BY CustID)
SELECT CAST(floor(Salary / 1000) * 1000 AS BIGINT) AS band, count(*) AS customers,
       count(CASE WHEN s.cents > CAST(Salary AS BIGINT) * 100 THEN 1 END) AS overspenders,
       count(CASE WHEN s.cents > CAST(Salary AS BIGINT) * 100 THEN 1 END) / count(*) AS share
FROM customers c LEFT JOIN s ON c.CustID = s.CustID GROUP BY 1
"""

BUYER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT CustID, CAST(date_trunc('week', TransTime) AS DATE) AS week
           FROM purchases WHERE CustID IS NOT NULL),
f AS (SELECT *, min(week) OVER (PARTITION BY CustID) AS first_week FROM w),
b AS (SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS buyers
      FROM f GROUP BY ALL)
SELECT first_week, weeks_later, max(CASE WHEN weeks_later = 0 THEN buyers END) OVER (PARTITION BY first_week)
       AS cohort_buyers, buyers, buyers / cohort_buyers AS share
FROM b
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (TransID) * FROM purchases),
p AS (SELECT CAST(TransTime AS DATE) AS day, CAST(LoadTime AS DATE) AS load_day, count(*) AS purchases,
             coalesce(CAST(sum({_CENTS}) AS BIGINT), 0) AS added FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(added) OVER (PARTITION BY day ORDER BY load_day) AS BIGINT) AS known,
             CAST(sum(added) OVER (PARTITION BY day) AS BIGINT) AS every FROM p)
SELECT day, load_day, purchases, added / 100.0 AS added, known / 100.0 AS reported,
       CASE WHEN every <> 0 THEN known / every END AS complete
FROM r
"""
