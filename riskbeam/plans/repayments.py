"""Repayment jobs: current instalment state and delinquency at a date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskbeam.operators import repayments as rp
from riskbeam.sources.publish import merge_into
from riskbeam.sources.storage import new_work_dir
from riskbeam.sources.tables import read_table

# Reference date for delinquency measures when the caller gives none.
DEFAULT_AS_OF = date(2024, 7, 1)

# Reference SQL (DuckDB): latest delivery per instalment.
REPAYMENT_CURRENT_STATE_SQL = """
SELECT REPAYMENT_ID, LOAN_ID, ID, LOAN_TYPE, INSTALMENT_NO, DUE_DATE, AMOUNT_DUE, PAID_TS, AMOUNT_PAID, LOAD_TS
FROM (SELECT *, row_number() OVER (PARTITION BY REPAYMENT_ID ORDER BY LOAD_TS DESC) AS n
      FROM loan_repayments WHERE REPAYMENT_ID IS NOT NULL) WHERE n = 1
"""

_CURRENT = f"({REPAYMENT_CURRENT_STATE_SQL})"
_AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

# Reference SQL (DuckDB): per-customer punctuality at the default date.
LATE_REPAYMENT_SUMMARY_SQL = f"""
WITH d AS (
  SELECT *, CASE WHEN CAST(PAID_TS AS DATE) < {_AS_OF} THEN CAST(PAID_TS AS DATE) END AS paid_date
  FROM {_CURRENT} c WHERE DUE_DATE < {_AS_OF}
)
SELECT ID, count(*) AS due,
  count_if(paid_date IS NOT NULL AND paid_date <= DUE_DATE) AS on_time,
  count_if(paid_date IS NOT NULL AND paid_date > DUE_DATE) AS late,
  count_if(paid_date IS NULL) AS unpaid,
  count(*) FILTER (WHERE paid_date IS NOT NULL AND AMOUNT_PAID < AMOUNT_DUE) AS partial,
  CAST(max(CASE WHEN paid_date > DUE_DATE THEN paid_date - DUE_DATE END) AS INTEGER) AS max_days_late
FROM d GROUP BY ID
"""

# Reference SQL (DuckDB): instalments missed at the default date.
MISSED_INSTALMENTS_SQL = f"""
SELECT REPAYMENT_ID, LOAN_ID, ID, DUE_DATE, AMOUNT_DUE, CAST({_AS_OF} - DUE_DATE AS INTEGER) AS days_past_due
FROM {_CURRENT} c WHERE DUE_DATE < {_AS_OF} AND (PAID_TS IS NULL OR PAID_TS >= {_AS_OF})
"""

# Reference SQL (DuckDB): loans by days-past-due bucket at the default date
# (ID and LOAN_TYPE as the smallest of the loan's values).
DELINQUENCY_BUCKETS_SQL = f"""
WITH d AS (
  SELECT *, (PAID_TS IS NULL OR PAID_TS >= {_AS_OF}) AS unpaid, {_AS_OF} - DUE_DATE AS dpd
  FROM {_CURRENT} c WHERE DUE_DATE < {_AS_OF}
), l AS (
  SELECT LOAN_ID, min(ID) AS ID, min(LOAN_TYPE) AS LOAN_TYPE, count_if(unpaid) AS unpaid_instalments,
    CAST(coalesce(sum(CASE WHEN unpaid THEN AMOUNT_DUE ELSE 0 END), 0) AS BIGINT) AS unpaid_amount,
    CAST(coalesce(max(CASE WHEN unpaid THEN dpd END), 0) AS INTEGER) AS dpd
  FROM d GROUP BY LOAN_ID
)
SELECT *, CASE WHEN dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
               WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS bucket FROM l
"""

# Reference SQL (DuckDB): loans and totals per customer.
LOANS_PER_CUSTOMER_SQL = f"""
SELECT ID, count(DISTINCT LOAN_ID) AS loans, list_sort(list_distinct(list(upper(trim(LOAN_TYPE, ' '))))) AS loan_types,
  sum(AMOUNT_DUE) AS total_due, coalesce(sum(AMOUNT_PAID), 0) AS total_paid
FROM {_CURRENT} c GROUP BY ID
"""


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.current_state(read_table(spark, tables_dir, "loan_repayments"))


def repayment_current_state(spark: SparkSession, tables_dir: str, state_table: str | None = None) -> DataFrame:
    """Merge the repayment deliveries into the current-state table and return it.

    The table (by default a fresh one in the shared checkpoint folder) keeps
    one row per instalment; merging the same deliveries again, in any order
    or split into several batches, leaves the same rows.
    """
    table = state_table or new_work_dir(spark, "repayment-state")
    deliveries = read_table(spark, tables_dir, "loan_repayments")
    return merge_into(spark, table, deliveries, rp.current_state)


def late_repayment_summary(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: instalments due before ``as_of`` on time, late, unpaid, partial, worst delay."""
    return rp.late_summary(_current(spark, tables_dir), as_of)


def missed_instalments(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Instalments due before ``as_of`` and unpaid then, with days past due."""
    return rp.missed(_current(spark, tables_dir), as_of)


def delinquency_buckets(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each loan's days-past-due bucket at ``as_of``, with unpaid count and amount."""
    return rp.delinquency(_current(spark, tables_dir), as_of)


def loans_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's loans, loan types and totals due and paid."""
    return rp.loans_per_customer(_current(spark, tables_dir))
