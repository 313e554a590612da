"""Loan default jobs over the stored tables: survival by label and paths to default."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.rules import label_of, severity
from riskbeam.operators import defaults
from riskbeam.operators import rating as rating_ops
from riskbeam.operators import repayments as rp
from riskbeam.sources.storage import stored
from riskbeam.sources.tables import rating_feeds, read_table

DEFAULT_AS_OF = date(2025, 1, 1)


def default_survival_curves(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per risk label, the share of loans that survive without default to each age."""
    report = rating_ops.rate_customers(*rating_feeds(spark, tables_dir))
    labels = report.groupBy(F.col("ID").try_cast("bigint").alias("ID")).agg(label_of(F.max(severity())).alias("ratings"))
    current = rp.current_state(read_table(spark, tables_dir, "loan_repayments"))
    return defaults.survival_curves(defaults.observed_loans(current, as_of), labels)


def paths_to_default(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF, min_percent: float = 2
) -> DataFrame:
    """Sequences of late and partial payments that often come before a loan default."""
    current = stored(rp.current_state(read_table(spark, tables_dir, "loan_repayments")), "instalments")
    loans = stored(defaults.observed_loans(current, as_of).select("LOAN_ID", "ended", "defaulted"), "loans")
    events = defaults.loan_events(current, loans)
    return defaults.frequent_paths(events, loans.filter("defaulted").count(), min_percent)
