"""Loan defaults: survival by age and label, and what tends to happen before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.sources.storage import stored

# An instalment not paid this many days after its due date is a default.
DEFAULT_DAYS = 91


def observed_loans(current: DataFrame, as_of: date) -> DataFrame:
    """Each loan begun before ``as_of``: ``LOAN_ID``, ``ID``, ``began``, ``ended`` and whether it ``defaulted``.

    A loan ends with its first default. Without one it ends when its last
    instalment could have defaulted, or is still running at ``as_of``. A partial
    payment counts as paid.
    """
    limit = F.date_add("DUE_DATE", DEFAULT_DAYS)
    unpaid = F.col("PAID_TS").isNull() | (F.col("PAID_TS") >= limit.cast("timestamp_ntz"))
    loans = current.groupBy("LOAN_ID").agg(
        F.min("ID").alias("ID"), F.min("DUE_DATE").alias("began"), F.max(limit).alias("last"),
        F.min(F.when(unpaid & (limit <= F.lit(as_of)), limit)).alias("default"),
    )
    ended = F.coalesce("default", F.least(F.lit(as_of), F.col("last")))
    return loans.filter(F.col("began") < F.lit(as_of)).select(
        "LOAN_ID", "ID", "began", ended.alias("ended"), F.col("default").isNotNull().alias("defaulted")
    )


def survival_curves(loans: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label and age in 30-day steps, the share of loans that survive it without default.

    The estimate is Kaplan and Meier's: at each age the loans that reached it
    are at risk, so a loan still running counts for as long as it was seen.
    ``labels`` has one row per ``ID``. Loans are counted by label and age first.
    """
    age = F.floor(F.datediff("ended", "began") / 30).cast("int").alias("age")
    counts = loans.join(labels, "ID", "left").groupBy("ratings", age).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("defaulted").alias("defaults")
    )
    counts = stored(counts, "loans-by-age")
    ages = counts.groupBy("ratings").agg(F.max("age").alias("oldest"))
    ages = ages.select("ratings", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    same = ages["ratings"].eqNullSafe(counts["ratings"]) & (ages["age"] == counts["age"])
    every = ages.join(counts, same, "left").select(
        ages["ratings"], ages["age"], *(F.coalesce(c, F.lit(0)).alias(c) for c in ("loans", "defaults"))
    )
    label = Window.partitionBy("ratings")
    at_risk = every.withColumn("at_risk", F.sum("loans").over(label.orderBy(F.desc("age"))))
    lasted = 1 - F.col("defaults") / F.col("at_risk")
    return at_risk.select("ratings", "age", "at_risk", "defaults", F.product(lasted).over(label.orderBy("age")).alias("survival"))


def loan_events(current: DataFrame, loans: DataFrame) -> DataFrame:
    """Each loan's late and partial payments before it ended, in time order: ``LOAN_ID``, ``defaulted``, ``events``."""
    late = F.datediff(F.to_date("PAID_TS"), F.col("DUE_DATE"))
    event = (
        F.when(late > 60, "61-90").when(late > 30, "31-60").when(late > 0, "1-30")
        .when(F.col("AMOUNT_PAID") < F.col("AMOUNT_DUE"), "partial")
    )
    paid = current.filter(F.col("PAID_TS").isNotNull()).select("LOAN_ID", "REPAYMENT_ID", "PAID_TS", event.alias("event"))
    paid = paid.filter(F.col("event").isNotNull()).join(loans, "LOAN_ID")
    paid = paid.filter(F.col("PAID_TS") < F.col("ended").cast("timestamp_ntz"))
    steps = F.array_sort(F.collect_list(F.struct("PAID_TS", "REPAYMENT_ID", "event")))
    return paid.groupBy("LOAN_ID", "defaulted").agg(F.transform(steps, lambda s: s["event"]).alias("events"))


def frequent_paths(events: DataFrame, defaulted_loans: int, min_percent: float) -> DataFrame:
    """Sequences of events that at least ``min_percent`` percent of the defaulted loans show, of any length.

    A loan shows a path if its events include it in order, others in between or
    not. Paths grow by one event a round, and only from frequent ones, since a
    path is never more frequent than the same path less an event. What a loan has
    left after a path's earliest occurrence decides how it can go on, so loans
    with the same rest are one row with their number.
    """
    least = max(1, -(-defaulted_loans * min_percent // 100))
    rows = events.groupBy(F.lit("").alias("path"), F.col("events").alias("rest")).agg(
        F.count_if("defaulted").alias("defaulted"), F.count(F.lit(1)).alias("loans")
    )
    found = None
    while True:
        following = rows.select("*", F.explode(F.array_distinct("rest")).alias("event"))
        after = F.array_position("rest", F.col("event")).cast("int") + 1
        rows = following.select(
            F.concat_ws(">", F.nullif("path", F.lit("")), "event").alias("path"),
            F.slice("rest", after, F.size("rest")).alias("rest"), "defaulted", "loans",
        )
        rows = stored(rows.groupBy("path", "rest").agg(*(F.sum(c).alias(c) for c in ("defaulted", "loans"))), "paths")
        paths = rows.groupBy("path").agg(*(F.sum(c).alias(c) for c in ("defaulted", "loans")))
        paths = stored(paths.filter(F.col("defaulted") >= least), "frequent-paths")
        found = paths if found is None else found.unionByName(paths)
        if paths.isEmpty():
            return found.withColumn("default_rate", F.col("defaulted") / F.col("loans"))
        rows = rows.join(paths.select("path"), "path", "left_semi")
