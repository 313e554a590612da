"""Look-back jobs over the stored tables: rating drift, ratings at a time, backtests and roll rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.rules import severity
from riskbeam.operators import changes as ch
from riskbeam.operators import lookback
from riskbeam.operators import rating as rating_ops
from riskbeam.operators import repayments as rp
from riskbeam.plans.changes import DEFAULT_PREVIOUS_RUN, ratings_history_append
from riskbeam.plans.repayments import REPAYMENT_CURRENT_STATE_SQL
from riskbeam.sources.storage import stored
from riskbeam.sources.tables import rating_feeds, read_table

DEFAULT_NEXT_RUN = "2024-12-31 00:00:00"

# Reference SQL (DuckDB): monthly moves of loans between days-past-due buckets, default months.
ROLL_RATES_SQL = f"""
WITH c AS ({REPAYMENT_CURRENT_STATE_SQL}),
m AS (SELECT CAST(unnest(generate_series(DATE '2022-02-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS m),
d AS (
  SELECT LOAN_ID, m, coalesce(max(CASE WHEN PAID_TS IS NULL OR PAID_TS >= m THEN m - DUE_DATE END), 0) AS dpd
  FROM c JOIN m ON DUE_DATE < m GROUP BY LOAN_ID, m
),
b AS (SELECT LOAN_ID, m, CASE WHEN dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
        WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS bucket FROM d),
r AS (SELECT a.m AS month_start, a.bucket AS from_bucket, z.bucket AS to_bucket, count(*) AS loans
      FROM b a JOIN b z ON a.LOAN_ID = z.LOAN_ID AND z.m = a.m + INTERVAL 1 MONTH GROUP BY ALL)
SELECT *, loans / sum(loans) OVER (PARTITION BY month_start, from_bucket) AS share FROM r
"""


def rating_drift_by_segment(
    spark: SparkSession, tables_dir: str, from_run: str = DEFAULT_PREVIOUS_RUN, to_run: str = DEFAULT_NEXT_RUN
) -> DataFrame:
    """Share of customers whose label rose or fell between two runs of the ratings history, per segment."""
    history = ratings_history_append(spark, tables_dir, second_run=DEFAULT_NEXT_RUN)
    return lookback.rating_drift(history, from_run, to_run)


def txn_rating_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with the customer's label as it stood then, beside today's."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    versions = ch.history(customers, read_table(spark, tables_dir, "customer_updates"))
    kept = ["valid_from", "valid_to", "is_current"]
    rated = rating_ops.classify(rating_ops.customer_profiles(versions, business, flags, balances, keep=kept))
    levels = rated.select(
        F.col("ID").cast("bigint").alias("ID"), *(F.col(c).cast("timestamp_ntz").alias(c) for c in kept[:2]),
        F.col("is_current").cast("boolean").alias("is_current"), severity().alias("level"),
    )
    return lookback.txn_ratings(read_table(spark, tables_dir, "account_txns"), levels.distinct())


def rating_backtest(
    spark: SparkSession, tables_dir: str, from_date: date = date(2024, 1, 1), to_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Per risk label, how many customers in good standing later fell more than 90 days behind."""
    report = rating_ops.rate_customers(*rating_feeds(spark, tables_dir))
    current = stored(rp.current_state(read_table(spark, tables_dir, "loan_repayments")), "instalments")
    return lookback.rating_backtest(report, current, from_date, to_date)


def delinquency_roll_rates(
    spark: SparkSession, tables_dir: str, first_month: date = date(2022, 2, 1), last_month: date = date(2024, 12, 1)
) -> DataFrame:
    """Month by month, how loans move between days-past-due buckets."""
    current = stored(rp.current_state(read_table(spark, tables_dir, "loan_repayments")), "instalments")
    return lookback.roll_rates(current, first_month, last_month)
