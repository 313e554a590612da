"""Transaction jobs over the stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskbeam.operators import sessions
from riskbeam.operators import transactions as tx
from riskbeam.sources.publish import merge_into
from riskbeam.sources.storage import new_work_dir
from riskbeam.sources.tables import read_table

# Defaults for the parameterised screens.
DEFAULT_MIN_CREDIT_MINOR = 500_000
DEFAULT_DORMANT_AS_OF = datetime(2025, 1, 1)
DEFAULT_DORMANT_DAYS = 90
DEFAULT_TOP_K = 100

_DEDUP = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TXN_ID) AS __n FROM account_txns) WHERE __n = 1)"
_CR = "upper(trim(DIRECTION, ' ')) = 'CR'"
_DR = "upper(trim(DIRECTION, ' ')) = 'DR'"
_RISKY = """(SELECT COUNTRY_CODE AS code, min(trim(CUSTOMER_COUNTRY_OF_BUSINESS, ' ')) AS country FROM customer_lob
  WHERE trim(CUSTOMER_COUNTRY_OF_BUSINESS, ' ') IN ('LIBYA', 'HAITI', 'CHAD') AND COUNTRY_CODE IS NOT NULL
  GROUP BY COUNTRY_CODE)"""

# Reference SQL (DuckDB): one row per transaction id.
TXN_DEDUP_SQL = f"SELECT * EXCLUDE (__n) FROM {_DEDUP} d"

# Reference SQL (DuckDB): daily credits and debits per customer and currency.
DAILY_TXN_TOTALS_SQL = f"""
SELECT ID, CAST(TXN_TS AS DATE) AS txn_date, CURRENCY,
  CAST(coalesce(sum(CASE WHEN {_CR} THEN AMOUNT_MINOR END), 0) AS BIGINT) AS credit_minor,
  CAST(coalesce(sum(CASE WHEN {_DR} THEN AMOUNT_MINOR END), 0) AS BIGINT) AS debit_minor,
  count(*) AS txns
FROM {_DEDUP} d GROUP BY ALL
"""

# Reference SQL (DuckDB): hourly counts, credits and debits per customer and currency.
HOURLY_TXN_COUNTS_SQL = f"""
SELECT ID, date_trunc('hour', TXN_TS) AS window_start, CURRENCY, count(*) AS txns,
  CAST(coalesce(sum(CASE WHEN {_CR} THEN AMOUNT_MINOR END), 0) AS BIGINT) AS credit_minor,
  CAST(coalesce(sum(CASE WHEN {_DR} THEN AMOUNT_MINOR END), 0) AS BIGINT) AS debit_minor
FROM {_DEDUP} d GROUP BY ALL
"""

# Reference SQL (DuckDB): 30-day trailing debit totals per transaction.
ROLLING_30D_TXN_TOTALS_SQL = f"""
WITH d AS {_DEDUP}
SELECT a.TXN_ID, a.ID, a.CURRENCY, a.TXN_TS,
  CAST(coalesce(sum(CASE WHEN b.TXN_ID IS NOT NULL THEN b.AMOUNT_MINOR END), 0) AS BIGINT) AS rolling_debit_minor,
  count(b.TXN_ID) AS rolling_debits
FROM d a LEFT JOIN d b ON a.ID = b.ID AND a.CURRENCY = b.CURRENCY
  AND upper(trim(b.DIRECTION, ' ')) = 'DR'
  AND b.TXN_TS > a.TXN_TS - INTERVAL 30 DAY AND b.TXN_TS <= a.TXN_TS
GROUP BY a.TXN_ID, a.ID, a.CURRENCY, a.TXN_TS
"""

# Reference SQL (DuckDB): monthly AML summary per customer and currency.
AML_MONTHLY_SUMMARY_SQL = f"""
SELECT ID, CAST(date_trunc('month', TXN_TS) AS DATE) AS month, CURRENCY,
  CAST(coalesce(sum(CASE WHEN {_CR} THEN AMOUNT_MINOR END), 0) AS BIGINT) AS credit_minor,
  CAST(coalesce(sum(CASE WHEN {_DR} THEN AMOUNT_MINOR END), 0) AS BIGINT) AS debit_minor,
  count_if(CHANNEL = 'CASH_DEPOSIT') AS cash_deposits,
  CAST(coalesce(sum(CASE WHEN CHANNEL = 'CASH_DEPOSIT' THEN AMOUNT_MINOR END), 0) AS BIGINT) AS cash_deposit_minor,
  count_if(r.code IS NOT NULL) AS risk_country_txns
FROM {_DEDUP} d LEFT JOIN {_RISKY} r ON d.COUNTERPARTY_COUNTRY_CODE = r.code
GROUP BY ALL
"""

# Reference SQL (DuckDB): near-threshold cash deposits, default parameters.
STRUCTURING_ALERTS_SQL = f"""
SELECT ID, CURRENCY, CAST(TXN_TS AS DATE) AS txn_date, count(*) AS deposits, sum(AMOUNT_MINOR) AS total_minor
FROM {_DEDUP} d
WHERE CHANNEL = 'CASH_DEPOSIT' AND {_CR} AND AMOUNT_MINOR >= 900000 AND AMOUNT_MINOR < 1000000
GROUP BY ALL HAVING count(*) >= 3
"""

# Reference SQL (DuckDB): same-day pass-through of large credits.
RAPID_PASS_THROUGH_SQL = f"""
SELECT ID, txn_date, CURRENCY, credit_minor, debit_minor, debit_minor / credit_minor AS out_share
FROM ({DAILY_TXN_TOTALS_SQL}) t
WHERE credit_minor >= {DEFAULT_MIN_CREDIT_MINOR} AND debit_minor >= 0.9 * credit_minor
"""

# Reference SQL (DuckDB): transactions with a high-risk counterparty country.
RISK_COUNTRY_COUNTERPARTY_TXNS_SQL = f"""
SELECT TXN_ID, ID, TXN_TS, DIRECTION, AMOUNT_MINOR, CURRENCY, COUNTERPARTY_COUNTRY_CODE, r.country
FROM {_DEDUP} d JOIN {_RISKY} r ON d.COUNTERPARTY_COUNTRY_CODE = r.code
"""

# Reference SQL (DuckDB): flows per counterparty code, currency and direction.
COUNTERPARTY_COUNTRY_EXPOSURE_SQL = f"""
SELECT COUNTERPARTY_COUNTRY_CODE, CURRENCY, DIRECTION, count(*) AS txns, sum(AMOUNT_MINOR) AS total_minor,
  count(DISTINCT ID) AS customers
FROM {_DEDUP} d GROUP BY ALL
"""

# Reference SQL (DuckDB): top customers by volume per currency.
TOP_CUSTOMERS_BY_VOLUME_SQL = f"""
SELECT * FROM (
  SELECT CURRENCY, ID, total_minor, CAST(rank() OVER (PARTITION BY CURRENCY ORDER BY total_minor DESC) AS INTEGER) AS rank
  FROM (SELECT CURRENCY, ID, sum(AMOUNT_MINOR) AS total_minor FROM {_DEDUP} d GROUP BY ALL)
) WHERE rank <= {DEFAULT_TOP_K}
"""

# Reference SQL (DuckDB): dormant savings customers at the default time.
DORMANT_ACCOUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT ID FROM loan_details WHERE upper(trim(IS_SB_ACCOUNT, ' ')) = 'Y' AND ID IS NOT NULL),
l AS (SELECT ID, max(TXN_TS) AS last_txn_ts FROM account_txns
      WHERE TXN_TS < TIMESTAMP '{DEFAULT_DORMANT_AS_OF:%Y-%m-%d %H:%M:%S}' GROUP BY ID)
SELECT s.ID, l.last_txn_ts FROM s LEFT JOIN l ON s.ID = l.ID
WHERE l.last_txn_ts IS NULL
   OR l.last_txn_ts < TIMESTAMP '{DEFAULT_DORMANT_AS_OF:%Y-%m-%d %H:%M:%S}' - INTERVAL {DEFAULT_DORMANT_DAYS} DAY
"""

# Reference SQL (DuckDB): late arrivals per transaction day (one day allowed).
LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(TXN_TS AS DATE) AS txn_date, count(*) AS rows,
  count_if(LOAD_TS - TXN_TS > INTERVAL 1 DAY) AS late_rows,
  CAST(floor(max(epoch_us(LOAD_TS) - epoch_us(TXN_TS)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM account_txns GROUP BY ALL
"""


def _dedup(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct transactions with their customer, currency, amount and the given columns."""
    return tx.dedup(read_table(spark, tables_dir, "account_txns"), "ID", "CURRENCY", "AMOUNT_MINOR", *columns)


def txn_dedup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the deduplicated transactions table and return it.

    Merging into an existing table (by default a fresh one in the shared
    checkpoint folder) keeps one row per TXN_ID, so reruns and split
    deliveries leave the same rows.
    """
    table = table or new_work_dir(spark, "txn-dedup")
    return merge_into(spark, table, read_table(spark, tables_dir, "account_txns"), tx.dedup)


def daily_txn_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's credits and debits per day and currency."""
    return tx.daily_totals(_dedup(spark, tables_dir, "TXN_TS", "DIRECTION"))


def rolling_30d_txn_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every transaction, the customer's same-currency debits over the preceding 30 days."""
    return tx.rolling_debits(read_table(spark, tables_dir, "account_txns"), days=30)


def aml_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly AML summary per customer and currency."""
    columns = ["TXN_TS", "DIRECTION", "CHANNEL", "COUNTERPARTY_COUNTRY_CODE"]
    return tx.aml_monthly(_dedup(spark, tables_dir, *columns), read_table(spark, tables_dir, "customer_lob"))


def structuring_alerts(
    spark: SparkSession, tables_dir: str, threshold_minor: int = 1_000_000, band: float = 0.1, min_count: int = 3
) -> DataFrame:
    """Customer days with several cash deposits just under the reporting threshold."""
    return tx.structuring(_dedup(spark, tables_dir, "TXN_TS", "DIRECTION", "CHANNEL"), threshold_minor, band, min_count)


def rapid_pass_through(
    spark: SparkSession, tables_dir: str, min_credit_minor: int = DEFAULT_MIN_CREDIT_MINOR, ratio: float = 0.9
) -> DataFrame:
    """Customer days where large credits are almost all paid out the same day."""
    return tx.pass_through(tx.daily_totals(_dedup(spark, tables_dir, "TXN_TS", "DIRECTION")), min_credit_minor, ratio)


def risk_country_counterparty_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose counterparty sits in a high-risk country."""
    txns = _dedup(spark, tables_dir, "TXN_TS", "DIRECTION", "COUNTERPARTY_COUNTRY_CODE")
    return tx.risk_country_txns(txns, read_table(spark, tables_dir, "customer_lob"))


def counterparty_country_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows per counterparty business code, currency and direction."""
    return tx.counterparty_exposure(_dedup(spark, tables_dir, "COUNTERPARTY_COUNTRY_CODE", "DIRECTION"))


def top_customers_by_volume(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The top ``k`` customers by transaction volume per currency, ties kept."""
    return tx.top_customers(_dedup(spark, tables_dir), k)


def dormant_accounts(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_DORMANT_AS_OF, days: int = DEFAULT_DORMANT_DAYS
) -> DataFrame:
    """Savings customers with no transaction in the ``days`` before ``as_of``."""
    return tx.dormant(read_table(spark, tables_dir, "loan_details"), read_table(spark, tables_dir, "account_txns"),
                      as_of, days)


def late_arrival_report(spark: SparkSession, tables_dir: str, late_after: timedelta = timedelta(days=1)) -> DataFrame:
    """Per transaction day, how many rows arrived late and the worst delay."""
    return tx.late_arrivals(read_table(spark, tables_dir, "account_txns"), late_after)


# Reference SQL (DuckDB): flows with high-risk-country counterparties per customer and currency.
RISK_COUNTRY_SHARE_SQL = f"""
SELECT ID, CURRENCY, count(*) AS txns, sum(AMOUNT_MINOR) AS total_minor,
  count(r.code) AS risk_country_txns,
  CAST(coalesce(sum(CASE WHEN r.code IS NOT NULL THEN AMOUNT_MINOR END), 0) AS BIGINT) AS risk_country_minor,
  CASE WHEN sum(AMOUNT_MINOR) > 0
       THEN coalesce(sum(CASE WHEN r.code IS NOT NULL THEN AMOUNT_MINOR END), 0) / sum(AMOUNT_MINOR)
       ELSE 0.0 END AS risk_country_share
FROM {_DEDUP} d LEFT JOIN {_RISKY} r ON d.COUNTERPARTY_COUNTRY_CODE = r.code
GROUP BY ID, CURRENCY
"""


def risk_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's flows per currency and the share going to or from high-risk countries."""
    txns = _dedup(spark, tables_dir, "COUNTERPARTY_COUNTRY_CODE")
    return tx.risk_country_share(txns, read_table(spark, tables_dir, "customer_lob"))


# Reference SQL (DuckDB): velocity alerts with the default parameters.
TXN_VELOCITY_ALERTS_SQL = f"""
WITH d AS (
  SELECT ID, CURRENCY, CAST(TXN_TS AS DATE) AS txn_date, count(*) AS txns, sum(AMOUNT_MINOR) AS volume_minor
  FROM {_DEDUP} x GROUP BY ALL
), s AS (
  SELECT a.*,
    coalesce((SELECT sum(b.txns) FROM d b WHERE b.ID = a.ID AND b.CURRENCY = a.CURRENCY
              AND b.txn_date >= a.txn_date - 30 AND b.txn_date < a.txn_date), 0) / 30 AS avg_txns,
    coalesce((SELECT sum(b.volume_minor) FROM d b WHERE b.ID = a.ID AND b.CURRENCY = a.CURRENCY
              AND b.txn_date >= a.txn_date - 30 AND b.txn_date < a.txn_date), 0) / 30 AS avg_volume_minor
  FROM d a
)
SELECT ID, txn_date, CURRENCY, txns, volume_minor, avg_txns, avg_volume_minor,
  txns >= 5 AND txns > 5.0 * avg_txns AS count_spike,
  volume_minor >= 1000000 AND volume_minor > 5.0 * avg_volume_minor AS volume_spike
FROM s
WHERE (txns >= 5 AND txns > 5.0 * avg_txns) OR (volume_minor >= 1000000 AND volume_minor > 5.0 * avg_volume_minor)
"""


def txn_velocity_alerts(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Customer days whose transaction count or volume jumps far above their own recent average."""
    return tx.velocity_alerts(_dedup(spark, tables_dir, "TXN_TS"), factor=factor)


# Reference SQL (DuckDB): large first payments to new payees, default factor 3.
FIRST_SEEN_PAYEES_SQL = f"""
WITH d AS {_DEDUP},
deb AS (SELECT * FROM d WHERE {_DR} AND COUNTERPARTY_ID IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY ID, COUNTERPARTY_ID ORDER BY TXN_TS, TXN_ID) AS n FROM deb),
u AS (SELECT ID, CURRENCY, avg(AMOUNT_MINOR) AS avg_debit_minor FROM d WHERE {_DR} GROUP BY ID, CURRENCY)
SELECT f.TXN_ID, f.ID, f.COUNTERPARTY_ID, f.TXN_TS, f.CURRENCY, f.AMOUNT_MINOR, u.avg_debit_minor,
  CASE WHEN u.avg_debit_minor = 0 THEN NULL ELSE f.AMOUNT_MINOR / u.avg_debit_minor END AS ratio
FROM f JOIN u ON f.ID = u.ID AND f.CURRENCY = u.CURRENCY
WHERE f.n = 1 AND f.AMOUNT_MINOR >= 3.0 * u.avg_debit_minor
"""


def first_seen_payees(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Large first payments to counterparties the customer never paid before."""
    txns = _dedup(spark, tables_dir, "TXN_TS", "DIRECTION", "COUNTERPARTY_ID")
    return tx.first_seen_payees(txns, factor)


# Reference SQL (DuckDB): reactivated dormant customers, default parameters.
DORMANT_REACTIVATION_SQL = f"""
WITH d AS (
  SELECT ID, CAST(TXN_TS AS DATE) AS txn_date, count(*) AS txns, sum(AMOUNT_MINOR) AS volume_minor
  FROM {_DEDUP} x GROUP BY ALL
), g AS (SELECT *, lag(txn_date) OVER (PARTITION BY ID ORDER BY txn_date) AS previous_txn_date FROM d)
SELECT ID, txn_date, previous_txn_date, CAST(txn_date - previous_txn_date AS INTEGER) AS gap_days, txns, volume_minor
FROM g WHERE txn_date - previous_txn_date >= 90 AND volume_minor >= 1000000
"""


def dormant_reactivation(spark: SparkSession, tables_dir: str, quiet_days: int = 90) -> DataFrame:
    """Customers silent for months who suddenly move a large volume in a day."""
    return tx.dormant_reactivations(_dedup(spark, tables_dir, "TXN_TS"), quiet_days)


# Reference SQL (DuckDB): bursts of activity with the default gap.
ACTIVITY_SESSIONS_SQL = f"""
WITH g AS (
  SELECT *, coalesce(TXN_TS - lag(TXN_TS) OVER w > INTERVAL 6 HOUR, true) AS begins
  FROM {_DEDUP} d WINDOW w AS (PARTITION BY ID ORDER BY TXN_TS, TXN_ID)
), s AS (SELECT *, count_if(begins) OVER (PARTITION BY ID ORDER BY TXN_TS, TXN_ID) AS burst FROM g)
SELECT ID, min(TXN_TS) AS session_start, max(TXN_TS) AS session_end, count(*) AS txns,
  list_sort(list(DISTINCT CHANNEL)) AS channels, count(DISTINCT COUNTERPARTY_ID) AS counterparties
FROM s GROUP BY ID, burst
"""


def activity_sessions(spark: SparkSession, tables_dir: str, gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Each customer's transactions in bursts separated by quiet hours."""
    return sessions.activity_bursts(_dedup(spark, tables_dir, "TXN_TS", "CHANNEL", "COUNTERPARTY_ID"), gap)
