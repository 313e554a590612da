"""Bursts of activity: a customer's transactions grouped by the quiet time between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def activity_bursts(txns: DataFrame, gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """One row per burst: a customer's transactions each at most ``gap`` after the one before.

    Spark's session windows sort all of a customer's transactions in one task.
    Here bursts are found inside each hour first; the first transaction of an hour
    continues the burst of the hours before it or begins one, which takes one row
    per customer and hour to tell. Only hours that continue a burst are joined back.
    """

    def begins(earlier: Column) -> Column:
        return earlier.isNull() | (F.col("TXN_TS") - earlier > F.lit(gap))

    hour = F.date_trunc("hour", "TXN_TS").alias("hour")
    inside = Window.partitionBy("ID", "hour").orderBy("TXN_TS")
    rows = txns.select("*", hour).filter(F.col("ID").isNotNull() & F.col("hour").isNotNull()).withColumn("earlier", F.lag("TXN_TS").over(inside))
    late = F.when(F.col("earlier").isNotNull() & begins(F.col("earlier")), F.col("TXN_TS"))
    rows = rows.withColumns({"begun": F.max(late).over(inside), "first": F.first("TXN_TS").over(inside)}).drop("earlier")
    hours = rows.groupBy("ID", "hour").agg(
        F.min("TXN_TS").alias("TXN_TS"), F.max("TXN_TS").alias("last"), F.max("begun").alias("last_begun")
    ).drop("hour")  # known from TXN_TS
    by_hour = Window.partitionBy("ID").orderBy("TXN_TS")
    hours = hours.withColumn("first_begun", F.when(begins(F.lag("last").over(by_hour)), F.col("TXN_TS")))
    latest = F.last(F.coalesce("last_begun", "first_begun"), True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    continued = hours.withColumn("burst", latest).filter(F.col("first_begun").isNull()).select("ID", hour, "burst")
    placed = rows.join(continued, ["ID", "hour"], "left").withColumn("session_start", F.coalesce("begun", "burst", "first"))
    return placed.groupBy("ID", "session_start").agg(
        F.max("TXN_TS").alias("session_end"), F.count(F.lit(1)).alias("txns"),
        F.array_sort(F.collect_set("CHANNEL")).alias("channels"), F.count_distinct("COUNTERPARTY_ID").alias("counterparties"),
    )
