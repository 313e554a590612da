"""The rating job's individual steps as jobs of their own.

Each step of the report (a join, a projection, a single rule) can be run
and inspected on its own; together they make up ``customer_risk_ratings``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions import rules
from riskbeam.functions.text import trim_columns
from riskbeam.operators import rating as rating_ops
from riskbeam.operators.joins import key_pair
from riskbeam.plans.publishing import read_report
from riskbeam.plans.ratings import PROFILE_COLUMNS_SQL
from riskbeam.schemas import BUSINESS_COLUMNS
from riskbeam.sources.publish import replace_table
from riskbeam.sources.storage import new_work_dir
from riskbeam.sources.tables import rating_feeds, read_table

# Reference SQL (DuckDB): customers left-joined to the business lookup, both keys visible.
JOIN_CUSTOMER_BUSINESS_SQL = """
SELECT c.ID, c.COUNTRY_CODE AS customer_code, l.COUNTRY_CODE AS business_code,
  l.CUSTOMER_COUNTRY_OF_BUSINESS, l.CUSTOMER_LOB, l.CUSTOMER_BUSINESS_ADDRESS, l.BUSINESS_TYPE
FROM customer_details c LEFT JOIN customer_lob l ON c.COUNTRY_CODE = l.COUNTRY_CODE
"""

# Reference SQL (DuckDB): the default-flag rule on every flags row.
RULE_LOAN_DEFAULT_SQL = """
SELECT ID, FLAG_LOAN_DEFAULT, trim(FLAG_LOAN_DEFAULT, ' ') = 'Y' AS loan_default FROM loan_details
"""

# Reference SQL (DuckDB): the risk-country rule on every business row.
RULE_RISK_COUNTRY_SQL = """
SELECT COUNTRY_CODE, CUSTOMER_COUNTRY_OF_BUSINESS,
  trim(CUSTOMER_COUNTRY_OF_BUSINESS, ' ') IN ('LIBYA', 'HAITI', 'CHAD') AS risk_country
FROM customer_lob
"""

# Reference SQL (DuckDB): customers with their business profile as cleaned text.
CUSTOMER_BUSINESS_COLUMNS_SQL = """
SELECT trim(CAST(c.ID AS VARCHAR), ' ') AS ID, trim(c.CODE_GENDER, ' ') AS CODE_GENDER,
  trim(c.FLAG_OWN_CAR, ' ') AS FLAG_OWN_CAR, trim(c.FLAG_OWN_REALTY, ' ') AS FLAG_OWN_REALTY,
  CAST(c.CNT_CHILDREN AS VARCHAR) AS CNT_CHILDREN, CAST(c.AMT_INCOME_TOTAL AS VARCHAR) AS AMT_INCOME_TOTAL,
  trim(c.NAME_INCOME_TYPE, ' ') AS NAME_INCOME_TYPE, trim(c.NAME_EDUCATION_TYPE, ' ') AS NAME_EDUCATION_TYPE,
  trim(c.NAME_FAMILY_STATUS, ' ') AS NAME_FAMILY_STATUS, trim(c.NAME_HOUSING_TYPE, ' ') AS NAME_HOUSING_TYPE,
  CAST(c.AGE_IN_DAYS AS VARCHAR) AS AGE_IN_DAYS, trim(c.AGE_IN_YEARS, ' ') AS AGE_IN_YEARS,
  CAST(c.DAYS_EMPLOYED AS VARCHAR) AS DAYS_EMPLOYED, CAST(c.FLAG_MOBIL AS VARCHAR) AS FLAG_MOBIL,
  CAST(c.FLAG_WORK_PHONE AS VARCHAR) AS FLAG_WORK_PHONE, CAST(c.FLAG_PHONE AS VARCHAR) AS FLAG_PHONE,
  CAST(c.FLAG_EMAIL AS VARCHAR) AS FLAG_EMAIL, trim(c.OCCUPATION_TYPE, ' ') AS OCCUPATION_TYPE,
  CAST(c.CNT_FAM_MEMBERS AS VARCHAR) AS CNT_FAM_MEMBERS, CAST(l.COUNTRY_CODE AS VARCHAR) AS COUNTRY_CODE,
  trim(l.CUSTOMER_COUNTRY_OF_BUSINESS, ' ') AS CUSTOMER_COUNTRY_OF_BUSINESS, trim(l.CUSTOMER_LOB, ' ') AS CUSTOMER_LOB,
  trim(l.CUSTOMER_BUSINESS_ADDRESS, ' ') AS CUSTOMER_BUSINESS_ADDRESS, trim(l.BUSINESS_TYPE, ' ') AS BUSINESS_TYPE
FROM customer_details c LEFT JOIN customer_lob l ON c.COUNTRY_CODE = l.COUNTRY_CODE
"""

# Reference SQL (DuckDB): the age rule on every rated row.
RULE_AGE_SQL = f"""
SELECT ID, AGE_IN_YEARS, FLAG_LOAN_DEFAULT,
  abs(TRY_CAST(AGE_IN_YEARS AS DOUBLE)) > 60 AND FLAG_LOAN_DEFAULT <> 'Y' AS senior_age
FROM ({PROFILE_COLUMNS_SQL}) p
"""


def join_customer_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers left-joined to the business lookup on COUNTRY_CODE, values as given.

    Both codes stay visible, so customers whose code the lookup lacks show a
    null ``business_code``; a code listed twice in the lookup doubles its
    customers.
    """
    customers, business, _, _ = rating_feeds(spark, tables_dir)
    c = customers.alias("c")
    lookup = business.select(*BUSINESS_COLUMNS).alias("l")
    ck, lk = key_pair(c, "COUNTRY_CODE", lookup, "COUNTRY_CODE")
    return c.join(lookup, ck == lk, "left").select(
        F.col("c.ID").alias("ID"),
        F.col("c.COUNTRY_CODE").alias("customer_code"),
        F.col("l.COUNTRY_CODE").alias("business_code"),
        *[F.col(f"l.{n}") for n in BUSINESS_COLUMNS[1:]],
    )


def customer_business_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with their business profile as cleaned text (24 columns, code from the lookup)."""
    customers, business, _, _ = rating_feeds(spark, tables_dir)
    return trim_columns(rating_ops.enrich_customers(customers, business))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 37 profile columns of every rated row: customers, business, flags and amounts as text."""
    return rating_ops.customer_profiles(*rating_feeds(spark, tables_dir))


def rule_loan_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-flag rule for every flags row."""
    flags = read_table(spark, tables_dir, "loan_details")
    return flags.select("ID", "FLAG_LOAN_DEFAULT", rules.loan_default().alias("loan_default"))


def rule_risk_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk-country rule for every business lookup row."""
    business = read_table(spark, tables_dir, "customer_lob")
    return business.select("COUNTRY_CODE", "CUSTOMER_COUNTRY_OF_BUSINESS", rules.risk_country().alias("risk_country"))


def rule_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age rule for every rated row (it needs the age and the default flag together)."""
    profiles = rating_ops.customer_profiles(*rating_feeds(spark, tables_dir))
    return profiles.select("ID", "AGE_IN_YEARS", "FLAG_LOAN_DEFAULT", rules.senior_age().alias("senior_age"))


def classify_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every rated row with its label, before the run stamp is added."""
    return rating_ops.classify(rating_ops.customer_profiles(*rating_feeds(spark, tables_dir)))


def sink_overwrite(
    spark: SparkSession, tables_dir: str, target: str | None = None, run_ts: datetime | str | None = None
) -> DataFrame:
    """Write the report as CSV with a header, replacing what ``target`` held."""
    target = target or new_work_dir(spark, "report-sink")
    report = rating_ops.rate_customers(*rating_feeds(spark, tables_dir), run_ts=run_ts)
    replace_table(report, target, "csv")
    return read_report(spark, target, "csv")
