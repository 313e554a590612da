"""Customer change-feed jobs: apply, history, re-rating and the customer profile."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.rules import label_of, severity
from riskbeam.functions.times import run_stamp
from riskbeam.operators import changes as ch
from riskbeam.operators import kyc
from riskbeam.operators import rating as rating_ops
from riskbeam.operators import repayments as rp
from riskbeam.operators import transactions as tx
from riskbeam.plans.kyc import KYC_LATEST_REVIEW_SQL
from riskbeam.plans.ratings import RATED_ROWS_SQL
from riskbeam.plans.repayments import DEFAULT_AS_OF, LATE_REPAYMENT_SUMMARY_SQL, LOANS_PER_CUSTOMER_SQL
from riskbeam.plans.transactions import STRUCTURING_ALERTS_SQL, TXN_DEDUP_SQL
from riskbeam.sources.filesystem import FileSystem
from riskbeam.sources.publish import finish_replacing, merge_into, replace_table
from riskbeam.sources.storage import join_path, new_work_dir
from riskbeam.sources.tables import rating_feeds, read_table

# Run stamps used when a caller re-rates without naming the runs.
DEFAULT_PREVIOUS_RUN = "2024-06-30 00:00:00"

_COLS = (
    "ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, NAME_INCOME_TYPE, "
    "NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, AGE_IN_DAYS, AGE_IN_YEARS, DAYS_EMPLOYED, "
    "FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS, COUNTRY_CODE"
)

# Reference SQL (DuckDB): each customer's current row after the change feed.
CUSTOMER_CHANGE_APPLY_SQL = f"""
WITH ch AS (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY CHANGE_TS DESC, CHANGE_ID DESC) AS n
  FROM customer_updates WHERE OP IN ('I', 'U', 'D') AND ID IS NOT NULL
), base AS (SELECT DISTINCT {_COLS} FROM customer_details WHERE ID IS NOT NULL)
SELECT {_COLS} FROM base WHERE ID NOT IN (SELECT ID FROM ch)
UNION ALL
SELECT {_COLS} FROM ch WHERE n = 1 AND OP <> 'D'
"""

# Reference SQL (DuckDB): every customer version with its validity interval.
CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH ch AS (
  SELECT *,
    lead(CHANGE_TS) OVER (PARTITION BY ID ORDER BY CHANGE_TS, CHANGE_ID) AS valid_to,
    sum(CASE WHEN OP <> 'D' THEN 1 ELSE 0 END) OVER (PARTITION BY ID ORDER BY CHANGE_TS, CHANGE_ID) AS version,
    last_value(OP) OVER (PARTITION BY ID ORDER BY CHANGE_TS, CHANGE_ID
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_op
  FROM customer_updates WHERE OP IN ('I', 'U', 'D') AND ID IS NOT NULL
), first AS (SELECT ID, min(CHANGE_TS) AS first_ts FROM ch GROUP BY ID),
base AS (SELECT DISTINCT {_COLS} FROM customer_details WHERE ID IS NOT NULL)
SELECT {_COLS}, 0 AS version, CAST(NULL AS TIMESTAMP) AS valid_from, f.first_ts AS valid_to,
  f.first_ts IS NULL AS is_current
FROM base LEFT JOIN first f USING (ID)
UNION ALL
SELECT {_COLS}, CAST(version AS INTEGER), CHANGE_TS, valid_to, valid_to IS NULL AND last_op <> 'D'
FROM ch WHERE OP <> 'D'
"""


# Reference SQL (DuckDB): the wide customer profile at the default reference date.
CUSTOMER_360_SQL = f"""
WITH ids AS (SELECT DISTINCT ID FROM customer_details WHERE ID IS NOT NULL),
r AS (SELECT TRY_CAST(ID AS BIGINT) AS ID,
        max(CASE ratings WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 END) AS sev
      FROM ({RATED_ROWS_SQL}) q GROUP BY 1),
k AS ({KYC_LATEST_REVIEW_SQL}),
lp AS ({LOANS_PER_CUSTOMER_SQL}),
ls AS ({LATE_REPAYMENT_SUMMARY_SQL}),
t AS (SELECT ID, count(*) AS txns, count(DISTINCT CURRENCY) AS currencies FROM ({TXN_DEDUP_SQL}) d GROUP BY ID),
s AS (SELECT ID, count(*) AS structuring_days FROM ({STRUCTURING_ALERTS_SQL}) a GROUP BY ID)
SELECT ids.ID,
  CASE r.sev WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' END AS worst_rating,
  k.kyc_rating, coalesce(lp.loans, 0) AS loans, coalesce(ls.late, 0) AS late, coalesce(ls.unpaid, 0) AS unpaid,
  coalesce(t.txns, 0) AS txns, coalesce(t.currencies, 0) AS currencies,
  coalesce(s.structuring_days, 0) AS structuring_days
FROM ids LEFT JOIN r ON ids.ID = r.ID LEFT JOIN k ON ids.ID = k.ID LEFT JOIN lp ON ids.ID = lp.ID
  LEFT JOIN ls ON ids.ID = ls.ID LEFT JOIN t ON ids.ID = t.ID LEFT JOIN s ON ids.ID = s.ID
"""


def _base_and_changes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "customer_details"), read_table(spark, tables_dir, "customer_updates")


def merge_changes(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of state rows into the customer state table; returns the visible customers."""
    state = merge_into(spark, table, batch.select(*ch.STATE_COLUMNS), ch.reduce_state)
    return ch.visible_customers(state)


def customer_change_apply(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the change feed into the customer table; each customer's current row.

    The table (by default a fresh one in the shared checkpoint folder) is
    seeded with the base feed and then merged with the changes; merging the
    same changes again, or in other batches or orders, changes nothing.
    """
    customers, changes = _base_and_changes(spark, tables_dir)
    table = table or new_work_dir(spark, "customer-table")
    batch = ch.change_state(changes)
    finish_replacing(spark, table)
    if not FileSystem(spark).exists(table):
        # A new table is seeded with the base feed in the same write.
        batch = ch.base_state(customers).unionByName(batch)
    return merge_changes(spark, table, batch)


def customer_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer with valid_from, valid_to and is_current."""
    return ch.history(*_base_and_changes(spark, tables_dir))


def _rate(spark: SparkSession, tables_dir: str, customers: DataFrame, run_ts) -> DataFrame:
    _, business, flags, balances = rating_feeds(spark, tables_dir)
    return rating_ops.rate_customers(customers, business, flags, balances, run_ts=run_ts)


def incremental_rating_refresh(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str | None = None,
    prev_ts: datetime | str = DEFAULT_PREVIOUS_RUN,
    table: str | None = None,
) -> DataFrame:
    """Refresh the ratings table after customer changes, re-rating only changed customers.

    The previous run's table (the customer table before the changes, i.e. the
    base feed with exact copies collapsed, rated at ``prev_ts``) is written
    first unless it already exists. Only customers touched by a change are re-rated; their
    rows replace the old ones (deleted customers lose theirs), everything else
    is carried over untouched. The result equals a full re-rate on the
    applied customers, with ``run_ts`` on the changed rows.
    """
    customers, changes = _base_and_changes(spark, tables_dir)
    table = table or new_work_dir(spark, "ratings-table")
    finish_replacing(spark, table)
    if not FileSystem(spark).exists(table):
        before = ch.visible_customers(ch.base_state(customers))
        replace_table(_rate(spark, tables_dir, before, run_stamp(prev_ts)), table)
    touched = ch.changed_ids(changes)
    applied = ch.visible_customers(ch.reduce_state(ch.change_state(changes)))  # a last change tells the whole row
    refreshed = _rate(spark, tables_dir, applied, run_stamp(run_ts))
    touched_text = touched.select(F.col("ID").cast("string").alias("ID"))
    kept = spark.read.parquet(table).join(touched_text, "ID", "left_anti")
    replace_table(kept.unionByName(refreshed), table)
    return spark.read.parquet(table)


def rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose label sets differ before and after the change feed."""
    customers, changes = _base_and_changes(spark, tables_dir)
    stamp = run_stamp(DEFAULT_PREVIOUS_RUN)
    before = _rate(spark, tables_dir, customers, stamp)
    after = _rate(spark, tables_dir, ch.apply_changes(customers, changes), stamp)
    return ch.rating_changes(before, after)


def _run_folder(stamp: str) -> str:
    return "run=" + re.sub(r"[^0-9A-Za-z]", "", stamp)


def append_run(df: DataFrame, history_table: str, stamp: str) -> None:
    """Add one run's rows to the history table; rerunning a run replaces its rows.

    Each run is one partition folder, so plain Spark reads the history with each
    row once (and a ``run`` column).
    """
    replace_table(df, join_path(history_table, _run_folder(stamp)), aside=f"{history_table}_archive")


def read_history(spark: SparkSession, history_table: str) -> DataFrame | None:
    """The history table: the rows of every run."""
    return spark.read.parquet(history_table).drop("run") if FileSystem(spark).exists(history_table) else None


def ratings_history_append(
    spark: SparkSession,
    tables_dir: str,
    first_run: str = DEFAULT_PREVIOUS_RUN,
    second_run: datetime | str | None = None,
    history_table: str | None = None,
) -> DataFrame:
    """Run 1 on the base feed, run 2 (twice) after the change feed; the history table."""
    customers, changes = _base_and_changes(spark, tables_dir)
    history_table = history_table or new_work_dir(spark, "ratings-history")
    stamp1, stamp2 = run_stamp(first_run), run_stamp(second_run)
    append_run(_rate(spark, tables_dir, customers, stamp1), history_table, stamp1)
    applied = ch.apply_changes(customers, changes)
    for _ in range(2):
        append_run(_rate(spark, tables_dir, applied, stamp2), history_table, stamp2)
    return read_history(spark, history_table)


def customer_360(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One wide profile row per customer from ratings, KYC, loans and transactions.

    Every source is first aggregated to one row per customer (partial
    aggregation absorbs the busiest customer), then the aggregates are joined
    on ID, which they are all partitioned by.
    """
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    ids = customers.select("ID").filter(F.col("ID").isNotNull()).distinct()
    report = rating_ops.classify(rating_ops.customer_profiles(customers, business, flags, balances))
    worst = report.groupBy(F.col("ID").try_cast("bigint").alias("ID")).agg(label_of(F.max(severity())).alias("worst_rating"))
    latest = kyc.latest_reviews(read_table(spark, tables_dir, "kyc_reviews")).select("ID", "kyc_rating")
    current = rp.current_state(read_table(spark, tables_dir, "loan_repayments"))
    loans = rp.loans_per_customer(current).select("ID", "loans")
    late = rp.late_summary(current, as_of).select("ID", "late", "unpaid")
    activity = tx.activity(read_table(spark, tables_dir, "account_txns"))
    out = ids
    for part in [worst, latest, loans, late, activity]:
        out = out.join(part, "ID", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("ID").cast("bigint").alias("ID"),
        "worst_rating",
        "kyc_rating",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ["loans", "late", "unpaid", "txns", "currencies", "structuring_days"]],
    )


def rating_label_history(
    spark: SparkSession,
    tables_dir: str,
    first_run: str = DEFAULT_PREVIOUS_RUN,
    second_run: datetime | str | None = None,
) -> DataFrame:
    """How each customer's labels moved across the runs kept in the ratings history.

    Builds the history as ``ratings_history_append`` does (the base feed, then
    the feed after the change feed) and reports, per customer and run, the
    labels, the previous run's labels and whether they changed.
    """
    history = ratings_history_append(spark, tables_dir, first_run=first_run, second_run=second_run)
    return ch.label_history(history)
