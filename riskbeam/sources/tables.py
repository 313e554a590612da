"""Reading the stored feed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet scans prune columns and push filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def case_aware(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` that takes columns whose names differ only by case for different ones.

    Spark otherwise refuses to write a table that has both. The setting counts
    for all of a session's queries, so ``spark`` itself stays as it is.
    """
    aware = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            aware.conf.set(key, value)
    aware.conf.set("spark.sql.caseSensitive", True)
    return aware


def rating_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four rating feeds: customers, business lookup, flags, balances."""
    return (
        read_table(spark, tables_dir, "customer_details"),
        read_table(spark, tables_dir, "customer_lob"),
        read_table(spark, tables_dir, "loan_details"),
        read_table(spark, tables_dir, "loan_balances"),
    )
