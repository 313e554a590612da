"""KYC review jobs over the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskbeam.operators import kyc
from riskbeam.operators import rating as rating_ops
from riskbeam.plans.ratings import RATED_ROWS_SQL
from riskbeam.sources.tables import case_aware, rating_feeds, read_table

# Reviews older than this many months before the reference time are overdue.
DEFAULT_REVIEW_MONTHS = 12
DEFAULT_REVIEW_AS_OF = datetime(2025, 1, 1)

# DuckDB expression reading REVIEW_TS the way the jobs do.
_REVIEW_TS_SQL = (
    "CASE WHEN regexp_full_match(REVIEW_TS, '[0-9]{1,12}') "
    "THEN try_strptime(rpad(REVIEW_TS, 12, '0'), '%Y%m%d%H%M') END"
)

# Reference SQL (DuckDB): review times read and marked.
NORMALIZE_REVIEW_TIMES_SQL = f"""
WITH t AS (SELECT REVIEW_ID, ID, REVIEW_TS AS raw_ts, {_REVIEW_TS_SQL} AS parsed_ts FROM kyc_reviews)
SELECT REVIEW_ID, ID, raw_ts AS REVIEW_TS, parsed_ts AS review_ts,
  strftime(parsed_ts, '%Y-%m-%d %H:%M:%S') || '.000' AS review_text, parsed_ts IS NOT NULL AS valid FROM t
"""

# Reference SQL (DuckDB): each customer's latest readable review.
KYC_LATEST_REVIEW_SQL = f"""
WITH t AS (
  SELECT ID, REVIEW_ID, {_REVIEW_TS_SQL} AS review_ts,
    upper(trim(KYC_RATING, ' ')) AS kyc_rating, upper(trim(PEP_FLAG, ' ')) AS pep_flag,
    upper(trim(SANCTIONS_HIT, ' ')) AS sanctions_hit, upper(trim(DOC_STATUS, ' ')) AS doc_status
  FROM kyc_reviews
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY review_ts DESC, REVIEW_ID DESC) AS n
  FROM t WHERE review_ts IS NOT NULL
)
SELECT ID, REVIEW_ID, review_ts, kyc_rating, pep_flag, sanctions_hit, doc_status FROM r WHERE n = 1
"""

# Reference SQL (DuckDB): overdue or missing reviews at the default reference time.
KYC_OVERDUE_REVIEWS_SQL = f"""
WITH l AS (SELECT ID, max({_REVIEW_TS_SQL}) AS last_review_ts FROM kyc_reviews GROUP BY ID),
c AS (SELECT DISTINCT ID FROM customer_details WHERE ID IS NOT NULL)
SELECT c.ID, l.last_review_ts FROM c LEFT JOIN l ON c.ID = l.ID
WHERE l.last_review_ts IS NULL
   OR l.last_review_ts < TIMESTAMP '{DEFAULT_REVIEW_AS_OF:%Y-%m-%d %H:%M:%S}' - INTERVAL {DEFAULT_REVIEW_MONTHS} MONTH
"""

# Reference SQL (DuckDB): politically exposed or sanctioned customers.
KYC_WATCHLIST_SQL = f"""
SELECT ID, coalesce(pep_flag = 'Y', false) AS pep, coalesce(sanctions_hit = 'Y', false) AS sanctions, review_ts
FROM ({KYC_LATEST_REVIEW_SQL}) x WHERE pep_flag = 'Y' OR sanctions_hit = 'Y'
"""


def normalize_review_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact KYC review times as timestamps, unreadable ones marked invalid."""
    return kyc.normalize_review_times(read_table(case_aware(spark), tables_dir, "kyc_reviews"))


def kyc_latest_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most recent readable KYC review, codes normalised."""
    return kyc.latest_reviews(read_table(spark, tables_dir, "kyc_reviews"))


def kyc_overdue_reviews(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_REVIEW_AS_OF,
    months: int = DEFAULT_REVIEW_MONTHS,
) -> DataFrame:
    """Customers whose last readable review is older than ``months`` before ``as_of``, or missing."""
    return kyc.overdue_reviews(
        read_table(spark, tables_dir, "customer_details"), read_table(spark, tables_dir, "kyc_reviews"), as_of, months
    )


def kyc_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose latest review marks them politically exposed or sanctioned."""
    return kyc.watchlist(kyc.latest_reviews(read_table(spark, tables_dir, "kyc_reviews")))


def kyc_rating_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose computed label contradicts their latest KYC rating."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    report = rating_ops.classify(rating_ops.customer_profiles(customers, business, flags, balances))
    return kyc.rating_disagreements(report, kyc.latest_reviews(read_table(spark, tables_dir, "kyc_reviews")))


# Reference SQL (DuckDB): computed labels that contradict the latest KYC rating.
KYC_RATING_DISAGREEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT TRY_CAST(ID AS BIGINT) AS ID, ratings FROM ({RATED_ROWS_SQL}) q),
l AS ({KYC_LATEST_REVIEW_SQL})
SELECT r.ID, r.ratings, l.kyc_rating FROM r JOIN l ON r.ID = l.ID
WHERE (r.ratings = 'Low' AND l.kyc_rating = 'HIGH') OR (r.ratings = 'High' AND l.kyc_rating = 'LOW')
"""


# Reference SQL (DuckDB): reviews falling due per month and whether they were redone.
KYC_REVIEW_BACKLOG_SQL = f"""
WITH r AS (SELECT ID, REVIEW_ID, {_REVIEW_TS_SQL} AS ts FROM kyc_reviews),
d AS (
  SELECT CAST(ts + INTERVAL 12 MONTH AS TIMESTAMP) AS due_ts,
    lead(ts) OVER (PARTITION BY ID ORDER BY ts, REVIEW_ID) AS next_ts
  FROM r WHERE ts IS NOT NULL AND ID IS NOT NULL
)
SELECT CAST(date_trunc('month', due_ts) AS DATE) AS due_month, count(*) AS reviews_due,
  count(*) FILTER (WHERE next_ts <= due_ts) AS on_time, count(*) FILTER (WHERE next_ts > due_ts) AS late,
  count(*) FILTER (WHERE next_ts IS NULL) AS not_done
FROM d GROUP BY ALL
"""


def kyc_review_backlog(spark: SparkSession, tables_dir: str, period_months: int = DEFAULT_REVIEW_MONTHS) -> DataFrame:
    """Reviews falling due per month, and how many were redone on time, late or not yet."""
    return kyc.review_backlog(read_table(spark, tables_dir, "kyc_reviews"), period_months)
