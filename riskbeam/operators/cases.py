"""Alert days of many kinds bundled into cases, and the transactions that belong to a case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bundle_alerts(alerts: DataFrame, kinds: Sequence[str], quiet_days: int = 30) -> DataFrame:
    """One row per case: ``ID``, ``opened``, ``last_alert`` and the days with an alert of each kind.

    ``alerts`` has ``ID``, ``day`` and ``kind``; repeated rows count once, and
    rows without a customer or a day are in no case. A case goes on as long as
    each alert day is at most ``quiet_days`` days after the one before. Alerts are
    reduced to a row per customer and day first, so a window never holds more rows
    than there are days.
    """
    known = alerts.filter(F.col("ID").isNotNull() & F.col("day").isNotNull())
    flags = [F.max((F.col("kind") == kind).cast("int")).alias(kind) for kind in kinds]
    days = known.groupBy("ID", "day").agg(*flags)
    by_day = Window.partitionBy("ID").orderBy("day")
    quiet = F.datediff("day", F.lag("day").over(by_day))
    begun = days.withColumn("begun", F.when(quiet.isNull() | (quiet > quiet_days), F.col("day")))
    cases = begun.withColumn("opened", F.last("begun", ignorenulls=True).over(by_day)).groupBy("ID", "opened")
    return cases.agg(F.max("day").alias("last_alert"), *(F.sum(kind).alias(kind) for kind in kinds))


def case_transactions(cases: DataFrame, txns: DataFrame) -> DataFrame:
    """``txns`` dated from a case's first to its last alert day, with the case's ``opened``.

    Cases are spread to their days, so that transactions meet them by customer
    and day; a busy customer's transactions are not gathered in one task.
    """
    days = F.explode(F.sequence("opened", "last_alert")).alias("day")
    covered = cases.select("ID", "opened", days)
    dated = txns.withColumn("day", F.to_date("TXN_TS"))
    return covered.join(dated, ["ID", "day"]).select("opened", *txns.columns)
