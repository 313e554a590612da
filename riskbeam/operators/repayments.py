"""Loan repayments: current state per instalment and delinquency measures.

The current state keeps, per instalment, the delivery with the latest arrival.
It is computed with ``max`` over a struct led by the arrival time, which
aggregates partially on every executor: replays and corrections collapse
before the shuffle, whatever order or batch split the deliveries came in.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.text import clean_text

REPAYMENT_COLUMNS = [
    "REPAYMENT_ID",
    "LOAN_ID",
    "ID",
    "LOAN_TYPE",
    "INSTALMENT_NO",
    "DUE_DATE",
    "AMOUNT_DUE",
    "PAID_TS",
    "AMOUNT_PAID",
    "LOAD_TS",
]


def current_state(deliveries: DataFrame) -> DataFrame:
    """One row per instalment: the delivery with the latest ``LOAD_TS``."""
    others = [c for c in REPAYMENT_COLUMNS if c not in ("REPAYMENT_ID", "LOAD_TS")]
    latest = F.max(F.struct("LOAD_TS", *others))
    return (
        deliveries.filter(F.col("REPAYMENT_ID").isNotNull())
        .groupBy("REPAYMENT_ID")
        .agg(latest.alias("s"))
        .select("REPAYMENT_ID", *[F.col(f"s.{c}") for c in others], F.col("s.LOAD_TS"))
        .select(*REPAYMENT_COLUMNS)
    )


def _paid_by(as_of: date) -> Column:
    """Date of payment when it happened before ``as_of``, else null."""
    paid = F.to_date("PAID_TS")
    return F.when(paid < F.lit(as_of), paid)


def late_summary(current: DataFrame, as_of: date) -> DataFrame:
    """Per customer, instalments due before ``as_of``: on time, late, unpaid, partial, worst delay."""
    due = current.filter(F.col("DUE_DATE") < F.lit(as_of)).withColumn("paid_date", _paid_by(as_of))
    paid = F.col("paid_date").isNotNull()
    delay = F.datediff("paid_date", "DUE_DATE")
    return due.groupBy("ID").agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(paid & (delay <= 0)).alias("on_time"),
        F.count_if(paid & (delay > 0)).alias("late"),
        F.count_if(~paid).alias("unpaid"),
        F.count_if(paid & (F.col("AMOUNT_PAID") < F.col("AMOUNT_DUE"))).alias("partial"),
        F.max(F.when(paid & (delay > 0), delay)).cast("int").alias("max_days_late"),
    )


def missed(current: DataFrame, as_of: date) -> DataFrame:
    """Instalments due before ``as_of`` and not paid by then, with days past due."""
    unpaid = F.col("PAID_TS").isNull() | (F.col("PAID_TS") >= F.lit(as_of).cast("timestamp_ntz"))
    return current.filter((F.col("DUE_DATE") < F.lit(as_of)) & unpaid).select(
        "REPAYMENT_ID",
        "LOAN_ID",
        "ID",
        "DUE_DATE",
        "AMOUNT_DUE",
        F.datediff(F.lit(as_of), F.col("DUE_DATE")).cast("int").alias("days_past_due"),
    )


def bucket_of(dpd: Column) -> Column:
    return (
        F.when(dpd <= 0, "current")
        .when(dpd <= 30, "1-30")
        .when(dpd <= 60, "31-60")
        .when(dpd <= 90, "61-90")
        .otherwise("90+")
    )


def delinquency(current: DataFrame, as_of: date) -> DataFrame:
    """Per loan with instalments due before ``as_of``: unpaid count and amount, days past due, bucket."""
    due = current.filter(F.col("DUE_DATE") < F.lit(as_of))
    unpaid = F.col("PAID_TS").isNull() | (F.col("PAID_TS") >= F.lit(as_of).cast("timestamp_ntz"))
    dpd = F.datediff(F.lit(as_of), F.col("DUE_DATE"))
    agg = due.groupBy("LOAN_ID").agg(
        F.min("ID").alias("ID"),
        F.min("LOAN_TYPE").alias("LOAN_TYPE"),
        F.count_if(unpaid).alias("unpaid_instalments"),
        F.sum(F.when(unpaid, F.col("AMOUNT_DUE")).otherwise(F.lit(0))).cast("bigint").alias("unpaid_amount"),
        F.coalesce(F.max(F.when(unpaid, dpd)), F.lit(0)).cast("int").alias("dpd"),
    )
    return agg.select("LOAN_ID", "ID", "LOAN_TYPE", "unpaid_instalments", "unpaid_amount", "dpd",
                      bucket_of(F.col("dpd")).alias("bucket"))


def loans_per_customer(current: DataFrame) -> DataFrame:
    """Per customer: distinct loans, sorted cleaned loan types, totals due and paid."""
    return current.groupBy("ID").agg(
        F.count_distinct("LOAN_ID").alias("loans"),
        F.array_sort(F.collect_set(clean_text("LOAN_TYPE"))).alias("loan_types"),
        F.sum("AMOUNT_DUE").cast("bigint").alias("total_due"),
        F.coalesce(F.sum("AMOUNT_PAID"), F.lit(0)).cast("bigint").alias("total_paid"),
    )
