"""Removing customers from a table, and mentions of them in the rows that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def erased_customers(changes: DataFrame) -> DataFrame:
    """``ID`` of every customer whose last valid change is a deletion."""
    valid = changes.filter(F.col("OP").isin("I", "U", "D") & F.col("ID").isNotNull())
    last = valid.groupBy("ID").agg(F.max_by("OP", F.struct("CHANGE_TS", "CHANGE_ID")).alias("op"))
    return last.filter("op = 'D'").select("ID")


def _gone(table: DataFrame, erased: DataFrame, column: str) -> DataFrame:
    """``erased`` as values of ``column``, which may hold IDs as text."""
    return erased.select(F.col("ID").cast(table.schema[column].dataType).alias(column))


def without_customers(table: DataFrame, erased: DataFrame, column: str = "ID") -> DataFrame:
    """``table`` without the rows of ``erased`` customers; repeated rows and null IDs stay."""
    return table.join(_gone(table, erased, column), column, "left_anti").select(*table.columns)


def mentions(table: DataFrame, erased: DataFrame, column: str) -> DataFrame:
    """The rows of ``table`` whose ``column`` names an erased customer."""
    return table.join(_gone(table, erased, column), column, "left_semi")


def blanked(table: DataFrame, erased: DataFrame, column: str) -> DataFrame:
    """``table`` with null in ``column`` where it names an erased customer."""
    marked = _gone(table, erased, column).withColumn("_gone", F.lit(True))
    kept = F.when(F.col("_gone").isNull(), F.col(column)).alias(column)
    return table.join(marked, column, "left").select(*(kept if c == column else c for c in table.columns))
