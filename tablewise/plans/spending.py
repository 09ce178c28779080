"""Purchase reports over ``purchases`` and ``customers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import purchases as ops
from tablewise.schemas import COHORT, PURCHASE_CORE, PURCHASES, bind_schema
from tablewise.session import scratch_path
from tablewise.sources.history import history_by_day, load_purchases, read_history
from tablewise.sources.sinks import preview, publish_single_csv, write_csv_folder
from tablewise.sources.tables import read_csv_table, read_table


def _p(spark, root):
    return read_table(spark, root, "purchases")


def _c(spark, root):
    return read_table(spark, root, "customers")


def small_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases of at most 100. Reading the table fails, before any row is read, when a purchase
    column is missing or has a type that does not convert."""
    return ops.small_purchases(_p(spark, root))


def basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Least, greatest and median amount per basket size, over small purchases."""
    return ops.basket_stats(ops.small_purchases(_p(spark, root)))


def basket_stats_all(spark: SparkSession, root: str) -> DataFrame:
    """Least, greatest and median amount per basket size, over all purchases."""
    return ops.basket_stats(_p(spark, root))


def exact_basket_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median of small purchases per basket size, checking the approximation."""
    return ops.exact_basket_median(ops.small_purchases(_p(spark, root)))


def cohort_spend(spark: SparkSession, root: str) -> DataFrame:
    """Small-purchase items and exact spend per customer aged 18 to 21."""
    return ops.cohort_spend(ops.small_purchases(_p(spark, root)), _c(spark, root))


def small_purchase_cohort_report(spark: SparkSession, root: str,
                                 work: str | None = None) -> DataFrame:
    """Two stages joined by files: the small purchases are written as a CSV folder, read back
    with the declared schema, and the youth-cohort result is published as one CSV file, which
    is then read back and returned."""
    work = work or scratch_path(spark, "cohort_report")
    folder, target = f"{work}/small_purchases", f"{work}/cohort_spend.csv"
    write_csv_folder(ops.small_purchases(bind_schema(_p(spark, root), PURCHASES)), folder)
    reread = read_csv_table(spark, folder, PURCHASES, trim=False, multi_line=True)
    publish_single_csv(ops.cohort_spend(reread, _c(spark, root)), target)
    return read_csv_table(spark, target, COHORT)


def cohort_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Youth-cohort buyers, purchases, items and spend per calendar month."""
    return ops.cohort_spend_by_month(_p(spark, root), _c(spark, root))


def repeat_buyer_share(spark: SparkSession, root: str) -> DataFrame:
    """Buyers active on more than one day, and their share, per age band."""
    return ops.repeat_buyer_share(_p(spark, root), _c(spark, root))


def overspenders(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose exact total spend is strictly above their salary."""
    return ops.overspenders(_p(spark, root), _c(spark, root))


def overspenders_small(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose small purchases alone exceed their salary."""
    return ops.overspenders(ops.small_purchases(_p(spark, root)), _c(spark, root))


def bind_purchase_schema(spark: SparkSession, root: str) -> DataFrame:
    """The purchase table checked and cast to its five report columns."""
    return bind_schema(_p(spark, root), PURCHASE_CORE)


def preview_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Twenty purchase rows rendered as text with long values shortened."""
    return preview(_p(spark, root))


def customer_spend_totals(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, items and exact spend per buying customer."""
    return ops.customer_spend_totals(_p(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The 100 known customers with the greatest spend, for account review."""
    return ops.top_customers_by_spend(_p(spark, root), _c(spark, root))


def spend_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, purchases and spend per customer age."""
    return ops.spend_by_age(_p(spark, root), _c(spark, root))


def age_band_spend(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, purchases, spend and average basket per ten-year age band."""
    return ops.age_band_spend(_p(spark, root), _c(spark, root))


def salary_spend_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's spend relative to salary, the measure behind overspending."""
    return ops.salary_spend_ratio(_p(spark, root), _c(spark, root))


def spend_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and spend per 100-wide amount bucket."""
    return ops.spend_histogram(_p(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, items, purchases and buyers per day of purchase."""
    return ops.daily_revenue(_p(spark, root))


def customer_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per customer and their share, exposing outsized accounts."""
    return ops.customer_purchase_counts(_p(spark, root))


def orphan_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases no customer record explains, with the reason."""
    return ops.orphan_purchases(_p(spark, root), _c(spark, root))


def first_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """First and last purchase time, transactions and active days per customer."""
    return ops.first_last_purchase(_p(spark, root))


def purchase_validation(spark: SparkSession, root: str) -> DataFrame:
    """Purchases failing a domain rule, with the first rule failed."""
    return ops.purchase_validation(_p(spark, root))


def dedup_purchases(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction, removing repeated loads."""
    return ops.dedup_purchases(_p(spark, root))


def customer_validation(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose fields break a domain rule, with every rule failed."""
    return ops.customer_validation(_c(spark, root))


def late_purchases_audit(spark: SparkSession, root: str) -> DataFrame:
    """Purchases loaded more than two hours after they happened."""
    return ops.late_purchases_audit(_p(spark, root))


def spend_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Deciles and quartiles of purchase amounts."""
    return ops.spend_percentiles_approx(_p(spark, root))


def distinct_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per day, exact on quiet days."""
    return ops.distinct_buyers_approx(_p(spark, root))


def purchase_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of transactions."""
    return ops.purchase_sample(_p(spark, root))


def purchase_history_load(spark: SparkSession, root: str, folder: str | None = None,
                          days: int = 31) -> DataFrame:
    """Load the purchases into a clean history divided by purchase day, ``days`` days of loading at a
    time, and report what each day holds."""
    folder, purchases = folder or scratch_path(spark, "purchase-history"), _p(spark, root)
    day = F.unix_date(ops.utc_date("LoadTime"))
    first, last = purchases.agg(F.min(day), F.max(day)).first()
    for start in range(first or 0, (last or 0) + 1, days):
        load_purchases(purchases.where(day.between(start, start + days - 1)), folder)
    return history_by_day(read_history(spark, folder))


# Reference SQL (DuckDB dialect) over the tables registered as views.

_CENTS = "CAST(round(TransTotal * 100) AS BIGINT)"

SMALL_PURCHASES_SQL = """
SELECT TransID, CustID, TransTotal, TransNumItems, TransDesc, TransTime, LoadTime
FROM purchases WHERE TransTotal <= 100
"""

EXACT_BASKET_MEDIAN_SQL = """
SELECT TransNumItems, count(TransTotal) AS n, quantile_disc(TransTotal, 0.5) AS MedianSpent
FROM purchases WHERE TransTotal <= 100 GROUP BY TransNumItems
"""

_PER_CUSTOMER = f"""
SELECT CustID, count(*) AS purchases, count(TransTotal) AS priced,
       CAST(sum(TransNumItems) AS BIGINT) AS items, CAST(sum({_CENTS}) AS BIGINT) AS cents
FROM {{source}} WHERE CustID IS NOT NULL GROUP BY CustID
"""

COHORT_SPEND_SQL = f"""
WITH t AS ({_PER_CUSTOMER.format(source="(SELECT * FROM purchases WHERE TransTotal <= 100)")})
SELECT t.CustID, c.Age, CAST(coalesce(t.items, 0) AS BIGINT) AS TotalItems,
       round(t.cents / 100.0, 2) AS TotalSpent
FROM t JOIN customers c ON t.CustID = c.CustID WHERE c.Age BETWEEN 18 AND 21
"""

SMALL_PURCHASE_COHORT_REPORT_SQL = COHORT_SPEND_SQL


def _overspenders_sql(source: str) -> str:
    return f"""
WITH t AS ({_PER_CUSTOMER.format(source=source)})
SELECT t.CustID, c.Salary, c.Address, t.cents / 100.0 AS totalExpense
FROM t JOIN customers c ON t.CustID = c.CustID WHERE t.cents > CAST(c.Salary AS BIGINT) * 100
"""


OVERSPENDERS_SQL = _overspenders_sql("purchases")
OVERSPENDERS_SMALL_SQL = _overspenders_sql("(SELECT * FROM purchases WHERE TransTotal <= 100)")

BIND_PURCHASE_SCHEMA_SQL = """
SELECT TransID, CustID, TransTotal, TransNumItems, TransDesc FROM purchases
"""

CUSTOMER_SPEND_TOTALS_SQL = f"""
WITH t AS ({_PER_CUSTOMER.format(source="purchases")})
SELECT CustID, purchases, CAST(coalesce(items, 0) AS BIGINT) AS items,
       coalesce(cents / 100.0, 0.0) AS spent FROM t
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH t AS ({_PER_CUSTOMER.format(source="purchases")})
SELECT CAST(row_number() OVER (ORDER BY t.cents DESC, t.CustID) AS INTEGER) AS rank,
       t.CustID, c.Name, t.cents / 100.0 AS totalExpense
FROM t JOIN customers c ON t.CustID = c.CustID WHERE t.cents IS NOT NULL
ORDER BY t.cents DESC, t.CustID LIMIT 100
"""

SPEND_BY_AGE_SQL = f"""
WITH t AS ({_PER_CUSTOMER.format(source="purchases")})
SELECT c.Age, count(*) AS buyers, CAST(sum(t.purchases) AS BIGINT) AS purchases,
       coalesce(sum(t.cents) / 100.0, 0.0) AS spent
FROM t JOIN customers c ON t.CustID = c.CustID GROUP BY c.Age
"""

AGE_BAND_SPEND_SQL = f"""
WITH t AS ({_PER_CUSTOMER.format(source="purchases")})
SELECT CAST(floor(c.Age / 10) * 10 AS INTEGER) AS band, count(*) AS buyers,
       CAST(sum(t.purchases) AS BIGINT) AS purchases,
       coalesce(sum(t.cents) / 100.0, 0.0) AS spent,
       CASE WHEN sum(t.priced) > 0 THEN (sum(t.cents) / 100.0) / sum(t.priced) END AS avg_basket
FROM t JOIN customers c ON t.CustID = c.CustID GROUP BY 1
"""

SALARY_SPEND_RATIO_SQL = f"""
WITH t AS ({_PER_CUSTOMER.format(source="purchases")})
SELECT t.CustID, c.Salary, t.cents / 100.0 AS totalExpense,
       CAST(t.cents AS DOUBLE) / (CAST(c.Salary AS DOUBLE) * 100.0) AS ratio
FROM t JOIN customers c ON t.CustID = c.CustID
WHERE c.Salary > 0 AND t.cents IS NOT NULL
"""

SPEND_HISTOGRAM_SQL = f"""
SELECT CAST(floor({_CENTS} / 10000) * 100 AS BIGINT) AS bucket, count(*) AS purchases,
       CAST(sum({_CENTS}) AS BIGINT) / 100.0 AS spent
FROM purchases WHERE TransTotal IS NOT NULL GROUP BY 1
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(TransTime AS DATE) AS day, count(*) AS purchases,
       CAST(sum(TransNumItems) AS BIGINT) AS items,
       CAST(sum({_CENTS}) AS BIGINT) / 100.0 AS revenue, count(DISTINCT CustID) AS buyers
FROM purchases GROUP BY 1
"""

CUSTOMER_PURCHASE_COUNTS_SQL = """
SELECT CustID, count(*) AS purchases,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM purchases) AS share
FROM purchases GROUP BY CustID
"""

ORPHAN_PURCHASES_SQL = """
SELECT TransID, CustID, TransTotal,
       CASE WHEN CustID IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM purchases p WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.CustID = p.CustID)
"""

FIRST_LAST_PURCHASE_SQL = """
SELECT CustID, min(TransTime) AS first_time, max(TransTime) AS last_time,
       count(DISTINCT TransID) AS purchases, count(DISTINCT CAST(TransTime AS DATE)) AS active_days
FROM purchases WHERE CustID IS NOT NULL GROUP BY CustID
"""

PURCHASE_VALIDATION_SQL = """
SELECT TransID, reason FROM (
  SELECT TransID, CASE
    WHEN CustID IS NULL THEN 'null_customer'
    WHEN TransTotal IS NULL THEN 'null_total'
    WHEN TransTotal < 10 OR TransTotal > 2000
         OR abs(TransTotal * 100 - round(TransTotal * 100)) >= 1e-6 THEN 'bad_total'
    WHEN TransNumItems IS NULL OR TransNumItems < 1 OR TransNumItems > 15 THEN 'bad_items'
  END AS reason FROM purchases) WHERE reason IS NOT NULL
"""

DEDUP_PURCHASES_SQL = """
SELECT DISTINCT ON (TransID) TransID, CustID, TransTotal, TransNumItems, TransDesc, TransTime,
       LoadTime FROM purchases
"""

CUSTOMER_VALIDATION_SQL = """
SELECT CustID, reasons FROM (
  SELECT CustID, list_filter([
    CASE WHEN Name IS NULL THEN 'name_missing' END,
    CASE WHEN Age IS NULL THEN 'age_missing' END,
    CASE WHEN Age < 18 OR Age > 100 THEN 'age_out_of_range' END,
    CASE WHEN Salary IS NULL THEN 'salary_missing' END,
    CASE WHEN Salary < 1000 OR Salary > 10000 THEN 'salary_out_of_range' END,
    CASE WHEN Address IS NULL THEN 'address_missing' END], lambda x: x IS NOT NULL) AS reasons
  FROM customers) WHERE len(reasons) > 0
"""

LATE_PURCHASES_AUDIT_SQL = """
SELECT TransID, TransTime, LoadTime,
       (epoch_us(LoadTime) - epoch_us(TransTime)) / 60000000.0 AS delay_minutes
FROM purchases WHERE epoch_us(LoadTime) - epoch_us(TransTime) > CAST(120 AS BIGINT) * 60000000
"""

COHORT_SPEND_BY_MONTH_SQL = f"""
WITH m AS (SELECT CustID, date_trunc('month', TransTime)::DATE AS month, count(*) AS purchases,
                  sum(TransNumItems) AS items, sum({_CENTS}) AS cents
           FROM purchases WHERE CustID IS NOT NULL GROUP BY 1, 2)
SELECT m.month, count(*) AS buyers, CAST(sum(m.purchases) AS BIGINT) AS purchases,
       CAST(coalesce(sum(m.items), 0) AS BIGINT) AS items,
       coalesce(CAST(sum(m.cents) AS BIGINT) / 100.0, 0.0) AS spent
FROM m JOIN customers c ON m.CustID = c.CustID WHERE c.Age BETWEEN 18 AND 21 GROUP BY m.month
"""

REPEAT_BUYER_SHARE_SQL = """
WITH d AS (SELECT CustID, count(DISTINCT CAST(TransTime AS DATE)) AS days
           FROM purchases WHERE CustID IS NOT NULL GROUP BY CustID)
SELECT CAST(floor(c.Age / 10) * 10 AS INTEGER) AS band, count(*) AS buyers,
       count(*) FILTER (WHERE d.days > 1) AS repeat_buyers,
       count(*) FILTER (WHERE d.days > 1) / count(*) AS share
FROM d JOIN customers c ON d.CustID = c.CustID GROUP BY 1
"""

PURCHASE_HISTORY_SQL = f"""
SELECT CAST(TransTime AS DATE) AS day, count(*) AS purchases, CAST(sum(TransNumItems) AS BIGINT) AS items,
       CAST(sum({_CENTS}) AS BIGINT) / 100.0 AS revenue, max(LoadTime) AS last_loaded
FROM (SELECT DISTINCT ON (TransID) * FROM purchases)
WHERE CustID IS NOT NULL AND TransTotal BETWEEN 10 AND 2000 AND TransNumItems BETWEEN 1 AND 15
  AND abs(TransTotal * 100 - round(TransTotal * 100)) < 1e-6
GROUP BY 1
"""
