"""Data-quality jobs over the stored rating feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.operators import quality as q
from riskbeam.schemas import FEED_SCHEMAS
from riskbeam.sources.publish import replace_table
from riskbeam.sources.storage import join_path, new_work_dir
from riskbeam.sources.tables import rating_feeds, read_table

FEED_KEYS = {"customer_details": "ID", "customer_lob": "COUNTRY_CODE", "loan_details": "ID", "loan_balances": "ID"}


def _profile_sql_for(feed: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        c = f'"{f.name}"'
        if isinstance(f.dataType, T.StringType):
            padded = f"count_if({c} LIKE ' %' OR {c} LIKE '% ')"
            blank = f"count_if(trim({c}, ' ') = '')"
        else:
            padded = blank = "0"
        parts.append(
            f"SELECT '{feed}' AS feed, '{f.name}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"{padded} AS padded, {blank} AS blank, count(DISTINCT {c}) AS distinct_values FROM {feed}"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): per-column profile of the four feeds, one SELECT per
# column generated from the declared feed schemas.
FEED_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql_for(n, s) for n, s in FEED_SCHEMAS.items())

# Reference SQL (DuckDB): keys delivered more than once per feed.
DUPLICATE_FEED_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, t.k AS key_value, t.rows, d.distinct_rows, d.distinct_rows > 1 AS conflicting
FROM (SELECT {key} AS k, count(*) AS rows FROM {feed} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2) t
JOIN (SELECT {key} AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {feed} WHERE {key} IS NOT NULL) x
      GROUP BY {key}) d ON t.k = d.k"""
    for feed, key in FEED_KEYS.items()
)

_FINITE_AGE = (
    "coalesce(regexp_full_match(trim(AGE_IN_YEARS, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim(AGE_IN_YEARS, ' ') AS DOUBLE)), false)"
)

# Reference SQL (DuckDB): distinct customer rows with validation reasons.
QUARANTINE_INVALID_CUSTOMERS_SQL = f"""
WITH r AS (SELECT *, count(*) AS copies FROM customer_details GROUP BY ALL),
v AS (SELECT ID, count(*) AS n FROM r WHERE ID IS NOT NULL GROUP BY ID),
k AS (SELECT DISTINCT COUNTRY_CODE FROM customer_lob WHERE COUNTRY_CODE IS NOT NULL),
a AS (
  SELECT r.ID, r.AGE_IN_YEARS, r.COUNTRY_CODE, r.copies,
    list_sort(list_filter([
      CASE WHEN v.n > 1 THEN 'conflicting_id' END,
      CASE WHEN NOT {_FINITE_AGE} THEN 'bad_age' END,
      CASE WHEN r.ID IS NULL THEN 'null_id' END,
      CASE WHEN k.COUNTRY_CODE IS NULL THEN 'unknown_country_code' END], lambda x: x IS NOT NULL)) AS reasons
  FROM r LEFT JOIN v ON r.ID = v.ID LEFT JOIN k ON r.COUNTRY_CODE = k.COUNTRY_CODE
)
SELECT *, CASE WHEN len(reasons) > 0 THEN 'quarantined' ELSE 'valid' END AS status FROM a
"""

# Reference SQL (DuckDB): customers without a rating and the missing feed.
UNRATED_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT ID FROM customer_details WHERE ID IS NOT NULL),
f AS (SELECT DISTINCT ID FROM loan_details WHERE ID IS NOT NULL),
b AS (SELECT DISTINCT ID FROM loan_balances WHERE ID IS NOT NULL)
SELECT c.ID,
  CASE WHEN f.ID IS NULL AND b.ID IS NULL THEN 'no_flags_no_balances'
       WHEN f.ID IS NULL THEN 'no_flags' ELSE 'no_balances' END AS reason
FROM c LEFT JOIN f ON c.ID = f.ID LEFT JOIN b ON c.ID = b.ID
WHERE f.ID IS NULL OR b.ID IS NULL
"""

# Reference SQL (DuckDB): account rows with a null or unknown customer ID.
ORPHAN_ACCOUNT_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, ID, count(*) AS rows FROM {feed} t
WHERE ID IS NULL OR NOT EXISTS (SELECT 1 FROM customer_details c WHERE c.ID = t.ID) GROUP BY ID"""
    for feed in ["loan_details", "loan_balances"]
)

# Reference SQL (DuckDB): customer business codes unknown to the lookup.
UNKNOWN_BUSINESS_CODES_SQL = """
SELECT COUNTRY_CODE, count(*) AS rows, count(DISTINCT ID) AS customers FROM customer_details c
WHERE COUNTRY_CODE IS NULL OR NOT EXISTS (SELECT 1 FROM customer_lob l WHERE l.COUNTRY_CODE = c.COUNTRY_CODE)
GROUP BY COUNTRY_CODE
"""

# Reference SQL (DuckDB): ages in years that disagree with ages in days.
AGE_CONSISTENCY_CHECK_SQL = f"""
SELECT ID, AGE_IN_YEARS, AGE_IN_DAYS, AGE_IN_DAYS / 365.25 AS years_from_days FROM customer_details
WHERE AGE_IN_DAYS IS NOT NULL AND {_FINITE_AGE}
  AND abs(TRY_CAST(trim(AGE_IN_YEARS, ' ') AS DOUBLE) - AGE_IN_DAYS / 365.25) > 0.1
"""

# Reference SQL (DuckDB): negative-balance flags that contradict the balance.
BALANCE_FLAG_MISMATCH_SQL = """
SELECT * FROM (
  SELECT f.ID, f.FLAG_NEGATIVE_BALANCE, b.SB_CURRENT_BALANCE,
    CASE WHEN upper(trim(f.FLAG_NEGATIVE_BALANCE, ' ')) = 'Y' AND b.SB_CURRENT_BALANCE >= 0 THEN 'flag_without_debit'
         WHEN upper(trim(f.FLAG_NEGATIVE_BALANCE, ' ')) = 'N' AND b.SB_CURRENT_BALANCE < 0 THEN 'debit_without_flag'
    END AS kind
  FROM loan_details f JOIN loan_balances b ON f.ID = b.ID
) WHERE kind IS NOT NULL
"""

# Reference SQL (DuckDB): distinct customer rows with their copy counts.
DISTINCT_CUSTOMER_ROWS_SQL = "SELECT *, count(*) AS copies FROM customer_details GROUP BY ALL"


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, padding, blanks and distinct values for every column of the four feeds."""
    return q.union_all([q.column_profile(read_table(spark, tables_dir, n), n) for n in FEED_SCHEMAS])


def duplicate_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once per feed and whether the copies conflict."""
    return q.union_all(
        [q.duplicate_keys(read_table(spark, tables_dir, n), n, key) for n, key in FEED_KEYS.items()]
    )


def quarantine_invalid_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split distinct customer rows into a clean table and a quarantine table.

    One pass writes the annotated rows partitioned by status, so the clean
    customers land in ``status=valid`` and the quarantined rows, with their
    reasons, in ``status=quarantined``, replacing the tables of an earlier run under ``out_dir``
    (by default a fresh folder in the shared checkpoint folder). The result reads both back, so
    every input row is accounted for in exactly one of them.
    """
    customers, business, _, _ = rating_feeds(spark, tables_dir)
    annotated = q.annotate_customers(customers, business)
    out_dir = out_dir or new_work_dir(spark, "customer-quarantine")
    path = join_path(out_dir, "customers_by_status")
    replace_table(annotated, path, partition_by=["status"])
    return spark.read.parquet(path).select(
        "ID", "AGE_IN_YEARS", "COUNTRY_CODE", F.col("copies").cast("bigint").alias("copies"), "reasons", "status"
    )


def unrated_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who get no rating, and which account feed is missing."""
    customers, _, flags, balances = rating_feeds(spark, tables_dir)
    return q.unrated_customers(customers, flags, balances)


def orphan_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows whose customer ID is null or unknown."""
    customers, _, flags, balances = rating_feeds(spark, tables_dir)
    return q.orphan_rows(customers, flags, "loan_details").unionByName(
        q.orphan_rows(customers, balances, "loan_balances")
    )


def unknown_business_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business codes used by customers that the lookup does not know."""
    customers, business, _, _ = rating_feeds(spark, tables_dir)
    return q.unknown_business_codes(customers, business)


def age_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows whose age in years disagrees with their age in days."""
    return q.age_inconsistencies(read_table(spark, tables_dir, "customer_details"))


def balance_flag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose negative-balance flag contradicts their savings balance."""
    _, _, flags, balances = rating_feeds(spark, tables_dir)
    return q.balance_flag_mismatches(flags, balances)


def distinct_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer feed without exact re-deliveries, with copy counts."""
    return q.distinct_rows(read_table(spark, tables_dir, "customer_details"))
