"""Summaries of the rated report and the long risk-profile table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskbeam.functions.times import run_stamp
from riskbeam.operators import feeds as feed_ops
from riskbeam.operators import rating as rating_ops
from riskbeam.operators import reports as rep
from riskbeam.plans.ratings import RATED_ROWS_SQL, RATING_RULE_FLAGS_SQL, RULE_PREDICATES_SQL
from riskbeam.sources.tables import rating_feeds

_REPORT = f"({RATED_ROWS_SQL})"

# Reference SQL (DuckDB): rows and customers per label, every label present.
RATING_COUNTS_BY_LABEL_SQL = f"""
WITH r AS {_REPORT}, l AS (SELECT * FROM (VALUES ('High'), ('Medium'), ('Low')) t(ratings))
SELECT l.ratings, count(r.ratings) AS rows, count(DISTINCT r.ID) AS customers
FROM l LEFT JOIN r ON l.ratings = r.ratings GROUP BY l.ratings
"""

# Reference SQL (DuckDB): rated rows per business country and label.
RATING_COUNTS_BY_COUNTRY_SQL = f"""
SELECT CUSTOMER_COUNTRY_OF_BUSINESS, ratings, count(*) AS rows FROM {_REPORT} r GROUP BY ALL
"""

# Reference SQL (DuckDB): rated rows and customers per line of business and label.
RATING_COUNTS_BY_INDUSTRY_SQL = f"""
SELECT CUSTOMER_LOB, ratings, count(*) AS rows, count(DISTINCT ID) AS customers FROM {_REPORT} r GROUP BY ALL
"""

# Reference SQL (DuckDB): label mix per income band of 50000.
INCOME_BAND_RATING_MIX_SQL = f"""
WITH b AS (
  SELECT CASE WHEN isnan(TRY_CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL
              ELSE CAST(floor(TRY_CAST(AMT_INCOME_TOTAL AS DOUBLE) / 50000) * 50000 AS BIGINT) END AS band_start,
         ratings
  FROM {_REPORT} r
), c AS (SELECT band_start, ratings, count(*) AS rows FROM b GROUP BY ALL)
SELECT band_start, ratings, rows, rows / sum(rows) OVER (PARTITION BY band_start) AS share FROM c
"""

# Reference SQL (DuckDB): how often each rule holds and decides.
RATING_RULE_HIT_COUNTS_SQL = f"""
WITH f AS ({RATING_RULE_FLAGS_SQL})
SELECT 'R1' AS rule, count_if(r1) AS true_rows, count_if(deciding_rule = 'R1') AS deciding_rows FROM f
UNION ALL SELECT 'R2', count_if(r2), count_if(deciding_rule = 'R2') FROM f
UNION ALL SELECT 'R3', count_if(r3), count_if(deciding_rule = 'R3') FROM f
UNION ALL SELECT 'R4', count_if(r4), count_if(deciding_rule = 'R4') FROM f
UNION ALL SELECT 'fallback',
  count_if(NOT (coalesce(r1, false) OR coalesce(r2, false) OR coalesce(r3, false) OR coalesce(r4, false))),
  count_if(deciding_rule = 'fallback') FROM f
"""

# Reference SQL (DuckDB): row counts through the rating job.
RECONCILE_RATING_COUNTS_SQL = f"""
WITH r AS {_REPORT}
SELECT (SELECT count(*) FROM customer_details) AS customer_rows,
       (SELECT count(*) FROM loan_details) AS flag_rows,
       (SELECT count(*) FROM loan_balances) AS balance_rows,
       (SELECT count(*) FROM customer_lob) AS business_rows,
       (SELECT count(DISTINCT ID) FROM customer_details) AS customer_ids,
       (SELECT count(*) FROM loan_balances b LEFT JOIN loan_details f ON b.ID = f.ID) AS account_rows,
       (SELECT count(*) FROM r) AS rated_rows,
       (SELECT count(DISTINCT ID) FROM r) AS rated_ids,
       (SELECT count(*) FROM r WHERE ratings = 'High') AS high,
       (SELECT count(*) FROM r WHERE ratings = 'Medium') AS medium,
       (SELECT count(*) FROM r WHERE ratings = 'Low') AS low
"""

# Reference SQL (DuckDB): the long risk profile, with the run stamp as a parameter.
RISK_PROFILE_LONG_SQL = f"""
WITH j AS (SELECT *, {RULE_PREDICATES_SQL} FROM {_REPORT} r)
SELECT DISTINCT *, '{{upd_ts}}' AS upd_ts FROM (
  SELECT ID, 'LOAN_DEFAULT' AS risk_type, FLAG_LOAN_DEFAULT AS detail FROM j WHERE r1
  UNION ALL SELECT ID, 'RISK_COUNTRY', CUSTOMER_COUNTRY_OF_BUSINESS FROM j WHERE r2
  UNION ALL SELECT ID, 'AGE', AGE_IN_YEARS FROM j WHERE r3
  UNION ALL SELECT ID, 'ASSET_COVER',
    CAST((CAST(FD_AMT AS BIGINT) + CAST(SB_CURRENT_BALANCE AS BIGINT) + CAST(RD_BALANCE AS BIGINT))
      - (CAST(PERSONAL_LOAN_BALANCE AS BIGINT) + CAST(OD_CURRENT_OUTSTANDING AS BIGINT))
      - CAST(PERSONAL_LOAN_BALANCE AS BIGINT) AS VARCHAR) FROM j WHERE r4
) x
"""


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    profiles = rating_ops.customer_profiles(customers, business, flags, balances)
    return rating_ops.classify(profiles)


def rating_counts_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated rows and distinct customers per risk label."""
    return rep.counts_by_label(_report(spark, tables_dir))


def rating_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated rows per business country and label."""
    return rep.counts_by(_report(spark, tables_dir), "CUSTOMER_COUNTRY_OF_BUSINESS")


def rating_counts_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated rows and customers per line of business and label."""
    return rep.counts_by(_report(spark, tables_dir), "CUSTOMER_LOB", with_customers=True)


def income_band_rating_mix(spark: SparkSession, tables_dir: str, width: float = 50000) -> DataFrame:
    """How labels spread across income bands of ``width``."""
    return rep.income_band_mix(_report(spark, tables_dir), width)


def rating_rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each rule holds and how often it decides the label."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    return rep.rule_hit_counts(rating_ops.rule_flags(customers, business, flags, balances))


def reconcile_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts from the feeds to the rated rows and label totals, as one row."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    accounts = feed_ops.raw_accounts(balances, flags)
    report = _report(spark, tables_dir)
    return rep.reconcile_counts(customers, business, flags, balances, accounts, report)


def risk_profile_long(spark: SparkSession, tables_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """One row per rated customer and risk reason found, with the update time."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    profiles = rating_ops.customer_profiles(customers, business, flags, balances)
    return rep.risk_profile_long(profiles, run_stamp(run_ts))
