"""Column layouts and declared types of the rating feeds and the report.

The feeds keep their historical upper-case names, including the
``SB_QUARTELY_BALANCE`` spelling, because downstream readers depend on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Customer feed: demographics and the business-profile code, in delivery order.
CUSTOMER_COLUMNS = [
    "ID",
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "CNT_CHILDREN",
    "AMT_INCOME_TOTAL",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
    "AGE_IN_DAYS",
    "AGE_IN_YEARS",
    "DAYS_EMPLOYED",
    "FLAG_MOBIL",
    "FLAG_WORK_PHONE",
    "FLAG_PHONE",
    "FLAG_EMAIL",
    "OCCUPATION_TYPE",
    "CNT_FAM_MEMBERS",
    "COUNTRY_CODE",
]

# Business lookup keyed by COUNTRY_CODE (a business profile, not a country).
BUSINESS_COLUMNS = [
    "COUNTRY_CODE",
    "CUSTOMER_COUNTRY_OF_BUSINESS",
    "CUSTOMER_LOB",
    "CUSTOMER_BUSINESS_ADDRESS",
    "BUSINESS_TYPE",
]

# Account and loan flags per customer.
FLAG_COLUMNS = [
    "IS_SB_ACCOUNT",
    "IS_OD_ACCOUNT",
    "IS_RD_ACCOUNT",
    "FLAG_NEGATIVE_BALANCE",
    "FLAG_PERSONAL_LOAN",
    "FLAG_LOAN_DEFAULT",
]

# Amounts per customer, whole currency units.
BALANCE_COLUMNS = [
    "FD_AMT",
    "RD_BALANCE",
    "SB_CURRENT_BALANCE",
    "SB_QUARTELY_BALANCE",
    "OD_CURRENT_OUTSTANDING",
    "OD_LIMIT",
    "PERSONAL_LOAN_BALANCE",
]

ACCOUNT_COLUMNS = ["ID"] + FLAG_COLUMNS + BALANCE_COLUMNS

# The published report: customers without their code, the business lookup,
# the flags and amounts, the label and the run stamp.
REPORT_COLUMNS = (
    [c for c in CUSTOMER_COLUMNS if c != "COUNTRY_CODE"]
    + BUSINESS_COLUMNS
    + FLAG_COLUMNS
    + BALANCE_COLUMNS
    + ["ratings", "upd_ts"]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("CODE_GENDER", T.StringType()),
        T.StructField("FLAG_OWN_CAR", T.StringType()),
        T.StructField("FLAG_OWN_REALTY", T.StringType()),
        T.StructField("CNT_CHILDREN", T.LongType()),
        T.StructField("AMT_INCOME_TOTAL", T.DoubleType()),
        T.StructField("NAME_INCOME_TYPE", T.StringType()),
        T.StructField("NAME_EDUCATION_TYPE", T.StringType()),
        T.StructField("NAME_FAMILY_STATUS", T.StringType()),
        T.StructField("NAME_HOUSING_TYPE", T.StringType()),
        T.StructField("AGE_IN_DAYS", T.LongType()),
        T.StructField("AGE_IN_YEARS", T.StringType()),
        T.StructField("DAYS_EMPLOYED", T.LongType()),
        T.StructField("FLAG_MOBIL", T.LongType()),
        T.StructField("FLAG_WORK_PHONE", T.LongType()),
        T.StructField("FLAG_PHONE", T.LongType()),
        T.StructField("FLAG_EMAIL", T.LongType()),
        T.StructField("OCCUPATION_TYPE", T.StringType()),
        T.StructField("CNT_FAM_MEMBERS", T.LongType()),
        T.StructField("COUNTRY_CODE", T.LongType()),
    ]
)

BUSINESS_SCHEMA = T.StructType(
    [T.StructField("COUNTRY_CODE", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS[1:]]
)

FLAGS_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FLAG_COLUMNS]
)

BALANCES_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in BALANCE_COLUMNS]
)

# Declared contracts of the four rating feeds, by feed name.
FEED_SCHEMAS = {
    "customer_details": CUSTOMER_SCHEMA,
    "customer_lob": BUSINESS_SCHEMA,
    "loan_details": FLAGS_SCHEMA,
    "loan_balances": BALANCES_SCHEMA,
}
