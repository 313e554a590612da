"""Rating jobs over stored feed tables.

Each job takes a ``SparkSession`` and the folder holding the tables, reads the
feeds it needs and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.functions.rules import DEFAULT_AGE_LIMIT, DEFAULT_RISK_COUNTRIES, standard_rules
from riskbeam.functions.text import trim_columns as trim_all
from riskbeam.operators import feeds as feed_ops
from riskbeam.operators import rating as rating_ops
from riskbeam.schemas import BUSINESS_SCHEMA, CUSTOMER_SCHEMA
from riskbeam.sources.tables import rating_feeds, read_table

# Reference SQL (DuckDB) for the 37 profile columns of every rated row.
# Spark's and DuckDB's ``trim(x, ' ')`` both strip U+0020 alone.
PROFILE_COLUMNS_SQL = """
WITH acc AS (
  SELECT f.ID AS ID, f.IS_SB_ACCOUNT, f.IS_OD_ACCOUNT, f.IS_RD_ACCOUNT,
         f.FLAG_NEGATIVE_BALANCE, f.FLAG_PERSONAL_LOAN, f.FLAG_LOAN_DEFAULT,
         b.FD_AMT, b.RD_BALANCE, b.SB_CURRENT_BALANCE, b.SB_QUARTELY_BALANCE,
         b.OD_CURRENT_OUTSTANDING, b.OD_LIMIT, b.PERSONAL_LOAN_BALANCE
  FROM loan_balances b LEFT JOIN loan_details f ON b.ID = f.ID
), prof AS (
  SELECT trim(CAST(c.ID AS VARCHAR), ' ') AS ID,
         trim(c.CODE_GENDER, ' ') AS CODE_GENDER,
         trim(c.FLAG_OWN_CAR, ' ') AS FLAG_OWN_CAR,
         trim(c.FLAG_OWN_REALTY, ' ') AS FLAG_OWN_REALTY,
         CAST(c.CNT_CHILDREN AS VARCHAR) AS CNT_CHILDREN,
         CAST(c.AMT_INCOME_TOTAL AS VARCHAR) AS AMT_INCOME_TOTAL,
         trim(c.NAME_INCOME_TYPE, ' ') AS NAME_INCOME_TYPE,
         trim(c.NAME_EDUCATION_TYPE, ' ') AS NAME_EDUCATION_TYPE,
         trim(c.NAME_FAMILY_STATUS, ' ') AS NAME_FAMILY_STATUS,
         trim(c.NAME_HOUSING_TYPE, ' ') AS NAME_HOUSING_TYPE,
         CAST(c.AGE_IN_DAYS AS VARCHAR) AS AGE_IN_DAYS,
         trim(c.AGE_IN_YEARS, ' ') AS AGE_IN_YEARS,
         CAST(c.DAYS_EMPLOYED AS VARCHAR) AS DAYS_EMPLOYED,
         CAST(c.FLAG_MOBIL AS VARCHAR) AS FLAG_MOBIL,
         CAST(c.FLAG_WORK_PHONE AS VARCHAR) AS FLAG_WORK_PHONE,
         CAST(c.FLAG_PHONE AS VARCHAR) AS FLAG_PHONE,
         CAST(c.FLAG_EMAIL AS VARCHAR) AS FLAG_EMAIL,
         trim(c.OCCUPATION_TYPE, ' ') AS OCCUPATION_TYPE,
         CAST(c.CNT_FAM_MEMBERS AS VARCHAR) AS CNT_FAM_MEMBERS,
         CAST(l.COUNTRY_CODE AS VARCHAR) AS COUNTRY_CODE,
         trim(l.CUSTOMER_COUNTRY_OF_BUSINESS, ' ') AS CUSTOMER_COUNTRY_OF_BUSINESS,
         trim(l.CUSTOMER_LOB, ' ') AS CUSTOMER_LOB,
         trim(l.CUSTOMER_BUSINESS_ADDRESS, ' ') AS CUSTOMER_BUSINESS_ADDRESS,
         trim(l.BUSINESS_TYPE, ' ') AS BUSINESS_TYPE,
         trim(a.IS_SB_ACCOUNT, ' ') AS IS_SB_ACCOUNT,
         trim(a.IS_OD_ACCOUNT, ' ') AS IS_OD_ACCOUNT,
         trim(a.IS_RD_ACCOUNT, ' ') AS IS_RD_ACCOUNT,
         trim(a.FLAG_NEGATIVE_BALANCE, ' ') AS FLAG_NEGATIVE_BALANCE,
         trim(a.FLAG_PERSONAL_LOAN, ' ') AS FLAG_PERSONAL_LOAN,
         trim(a.FLAG_LOAN_DEFAULT, ' ') AS FLAG_LOAN_DEFAULT,
         CAST(a.FD_AMT AS VARCHAR) AS FD_AMT,
         CAST(a.RD_BALANCE AS VARCHAR) AS RD_BALANCE,
         CAST(a.SB_CURRENT_BALANCE AS VARCHAR) AS SB_CURRENT_BALANCE,
         CAST(a.SB_QUARTELY_BALANCE AS VARCHAR) AS SB_QUARTELY_BALANCE,
         CAST(a.OD_CURRENT_OUTSTANDING AS VARCHAR) AS OD_CURRENT_OUTSTANDING,
         CAST(a.OD_LIMIT AS VARCHAR) AS OD_LIMIT,
         CAST(a.PERSONAL_LOAN_BALANCE AS VARCHAR) AS PERSONAL_LOAN_BALANCE
  FROM customer_details c
  LEFT JOIN customer_lob l ON c.COUNTRY_CODE = l.COUNTRY_CODE
  JOIN acc a ON c.ID = a.ID
)
SELECT * FROM prof
"""

# Reference SQL (DuckDB) for the labelled profiles, before the run stamp.
CLASSIFY_RISK_SQL = f"""
SELECT *,
  CASE WHEN FLAG_LOAN_DEFAULT = 'Y' THEN 'High'
       WHEN CUSTOMER_COUNTRY_OF_BUSINESS IN ('LIBYA', 'HAITI', 'CHAD') THEN 'High'
       WHEN abs(TRY_CAST(AGE_IN_YEARS AS DOUBLE)) > 60 AND FLAG_LOAN_DEFAULT <> 'Y' THEN 'Medium'
       ELSE 'Low' END AS ratings
FROM ({PROFILE_COLUMNS_SQL}) p
"""

# Reference SQL (DuckDB) for the report, with the run stamp as a parameter.
CUSTOMER_RISK_RATINGS_SQL = f"SELECT *, '{{upd_ts}}' AS upd_ts FROM ({CLASSIFY_RISK_SQL}) r"

# The report's rows without the run stamp, for summaries built on it.
RATED_ROWS_SQL = CLASSIFY_RISK_SQL

# The four rule predicates over the report's text columns, as SQL select items.
RULE_PREDICATES_SQL = """
    FLAG_LOAN_DEFAULT = 'Y' AS r1,
    CUSTOMER_COUNTRY_OF_BUSINESS IN ('LIBYA', 'HAITI', 'CHAD') AS r2,
    abs(TRY_CAST(AGE_IN_YEARS AS DOUBLE)) > 60 AND FLAG_LOAN_DEFAULT <> 'Y' AS r3,
    (TRY_CAST(FD_AMT AS DOUBLE) + TRY_CAST(SB_CURRENT_BALANCE AS DOUBLE) + TRY_CAST(RD_BALANCE AS DOUBLE))
      - (TRY_CAST(PERSONAL_LOAN_BALANCE AS DOUBLE) + TRY_CAST(OD_CURRENT_OUTSTANDING AS DOUBLE))
      > TRY_CAST(PERSONAL_LOAN_BALANCE AS DOUBLE) AS r4
"""

# Reference SQL (DuckDB) for the per-row rule truth values.
RATING_RULE_FLAGS_SQL = f"""
WITH t AS (SELECT ID, ratings, {RULE_PREDICATES_SQL} FROM ({RATED_ROWS_SQL}) q)
SELECT ID, r1, r2, r3, r4,
  CASE WHEN r1 THEN 'R1' WHEN r2 THEN 'R2' WHEN r3 THEN 'R3' WHEN r4 THEN 'R4' ELSE 'fallback' END
    AS deciding_rule,
  ratings
FROM t
"""

# Reference SQL (DuckDB) for the asset-cover rule on the stored balances.
RULE_ASSET_COVER_SQL = """
SELECT ID, FD_AMT, SB_CURRENT_BALANCE, RD_BALANCE, PERSONAL_LOAN_BALANCE, OD_CURRENT_OUTSTANDING,
  (FD_AMT + SB_CURRENT_BALANCE + RD_BALANCE) - (PERSONAL_LOAN_BALANCE + OD_CURRENT_OUTSTANDING)
    > PERSONAL_LOAN_BALANCE AS covered
FROM loan_balances
"""

# Reference SQL (DuckDB) for the left join that exposes balances without flags.
JOIN_BALANCES_FLAGS_SQL = """
SELECT b.ID AS bal_id, f.ID AS flag_id, f.IS_SB_ACCOUNT, f.IS_OD_ACCOUNT, f.IS_RD_ACCOUNT,
  f.FLAG_NEGATIVE_BALANCE, f.FLAG_PERSONAL_LOAN, f.FLAG_LOAN_DEFAULT,
  b.FD_AMT, b.RD_BALANCE, b.SB_CURRENT_BALANCE, b.SB_QUARTELY_BALANCE,
  b.OD_CURRENT_OUTSTANDING, b.OD_LIMIT, b.PERSONAL_LOAN_BALANCE
FROM loan_balances b LEFT JOIN loan_details f ON b.ID = f.ID
"""


def _trimmed_select(table: str, columns: list[tuple[str, bool]]) -> str:
    items = ", ".join(
        f"trim(CAST({c} AS VARCHAR), ' ') AS {c}" if text else f"CAST({c} AS VARCHAR) AS {c}" for c, text in columns
    )
    return f"SELECT {items} FROM {table}"


_CUSTOMER_TEXT = [(f.name, isinstance(f.dataType, T.StringType)) for f in CUSTOMER_SCHEMA.fields]
_BUSINESS_TEXT = [(f.name, isinstance(f.dataType, T.StringType)) for f in BUSINESS_SCHEMA.fields]

# Reference SQL (DuckDB): the cleaned customer feed.
CUSTOMER_FEED_SQL = _trimmed_select("customer_details", _CUSTOMER_TEXT)

# Reference SQL (DuckDB): the cleaned business lookup.
BUSINESS_FEED_SQL = _trimmed_select("customer_lob", _BUSINESS_TEXT)

# Reference SQL (DuckDB): the cleaned accounts table.
ACCOUNT_FEED_SQL = """
SELECT CAST(f.ID AS VARCHAR) AS ID,
  trim(f.IS_SB_ACCOUNT, ' ') AS IS_SB_ACCOUNT, trim(f.IS_OD_ACCOUNT, ' ') AS IS_OD_ACCOUNT,
  trim(f.IS_RD_ACCOUNT, ' ') AS IS_RD_ACCOUNT, trim(f.FLAG_NEGATIVE_BALANCE, ' ') AS FLAG_NEGATIVE_BALANCE,
  trim(f.FLAG_PERSONAL_LOAN, ' ') AS FLAG_PERSONAL_LOAN, trim(f.FLAG_LOAN_DEFAULT, ' ') AS FLAG_LOAN_DEFAULT,
  CAST(b.FD_AMT AS VARCHAR) AS FD_AMT, CAST(b.RD_BALANCE AS VARCHAR) AS RD_BALANCE,
  CAST(b.SB_CURRENT_BALANCE AS VARCHAR) AS SB_CURRENT_BALANCE, CAST(b.SB_QUARTELY_BALANCE AS VARCHAR) AS SB_QUARTELY_BALANCE,
  CAST(b.OD_CURRENT_OUTSTANDING AS VARCHAR) AS OD_CURRENT_OUTSTANDING, CAST(b.OD_LIMIT AS VARCHAR) AS OD_LIMIT,
  CAST(b.PERSONAL_LOAN_BALANCE AS VARCHAR) AS PERSONAL_LOAN_BALANCE
FROM loan_balances b LEFT JOIN loan_details f ON b.ID = f.ID
"""

# Reference SQL (DuckDB): the KYC review table as cleaned text.
TRIM_REVIEW_COLUMNS_SQL = _trimmed_select(
    "kyc_reviews",
    [("REVIEW_ID", False), ("ID", False), ("REVIEW_TS", True), ("KYC_RATING", True), ("PEP_FLAG", True),
     ("SANCTIONS_HIT", True), ("DOC_STATUS", True), ("NOTES", True)],
)

# Reference SQL (DuckDB): the flags feed with a run stamp, given as a parameter.
STAMP_RUN_SQL = "SELECT *, '{upd_ts}' AS upd_ts FROM loan_details"


def customer_risk_ratings(spark: SparkSession, tables_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Rate every customer present in both account feeds; the 39-column text report."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    return rating_ops.rate_customers(customers, business, flags, balances, run_ts=run_ts)


def configurable_risk_rating(
    spark: SparkSession,
    tables_dir: str,
    risk_countries: Sequence[str] = DEFAULT_RISK_COUNTRIES,
    age_limit: float = DEFAULT_AGE_LIMIT,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """The standard report with the risk countries and age limit as parameters."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    rules = standard_rules(risk_countries, age_limit)
    return rating_ops.rate_customers(customers, business, flags, balances, run_ts=run_ts, rules=rules)


def rating_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's truth value and the deciding rule for every rated row."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    return rating_ops.rule_flags(customers, business, flags, balances)


def customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned customer feed."""
    return feed_ops.customer_feed(read_table(spark, tables_dir, "customer_details"))


def business_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned business lookup."""
    return feed_ops.business_feed(read_table(spark, tables_dir, "customer_lob"))


def account_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances joined to flags, cleaned into one accounts table."""
    return feed_ops.account_feed(
        read_table(spark, tables_dir, "loan_balances"), read_table(spark, tables_dir, "loan_details")
    )


def join_balances_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances left-joined to flags, values as given, both keys visible."""
    return feed_ops.join_balances_flags(
        read_table(spark, tables_dir, "loan_balances"), read_table(spark, tables_dir, "loan_details")
    )


def trim_review_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KYC review table with every column as cleaned text."""
    return trim_all(read_table(spark, tables_dir, "kyc_reviews"))


def rule_asset_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset-cover rule for every balances row, as exact integer arithmetic."""
    b = read_table(spark, tables_dir, "loan_balances")
    assets = F.col("FD_AMT") + F.col("SB_CURRENT_BALANCE") + F.col("RD_BALANCE")
    debts = F.col("PERSONAL_LOAN_BALANCE") + F.col("OD_CURRENT_OUTSTANDING")
    return b.select(
        "ID",
        "FD_AMT",
        "SB_CURRENT_BALANCE",
        "RD_BALANCE",
        "PERSONAL_LOAN_BALANCE",
        "OD_CURRENT_OUTSTANDING",
        ((assets - debts) > F.col("PERSONAL_LOAN_BALANCE")).alias("covered"),
    )


def stamp_loan_details(spark: SparkSession, tables_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """The flags feed with the run's time stamp on every row."""
    return rating_ops.stamp_run(read_table(spark, tables_dir, "loan_details"), run_ts)

