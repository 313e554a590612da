"""Looking back at ratings and loans: how labels moved, held at a time, and foretold defaults."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.rules import label_of, severity
from riskbeam.operators import repayments as rp
from riskbeam.operators.transactions import dedup
from riskbeam.sources.storage import stored

SEGMENT = ["CUSTOMER_COUNTRY_OF_BUSINESS", "CUSTOMER_LOB"]


def rating_drift(history: DataFrame, from_run: str, to_run: str) -> DataFrame:
    """Per business country and industry: customers whose label rose or fell between two runs.

    A customer's label in a run is the highest of its rows there; its segments
    are those of its ``from_run`` rows, and it counts once in each. Customers
    rated in only one of the runs don't count. Both tables are summed up per
    customer before they meet.
    """
    before = history.filter(F.col("upd_ts") == from_run)
    levels = before.groupBy("ID").agg(F.max(severity()).alias("then"))
    later = history.filter(F.col("upd_ts") == to_run).groupBy("ID").agg(F.max(severity()).alias("now"))
    moved = before.select("ID", *SEGMENT).distinct().join(levels, "ID").join(later, "ID")
    counted = moved.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("now") > F.col("then")).alias("rose"),
        F.count_if(F.col("now") < F.col("then")).alias("fell"),
    )
    shares = [(F.col(c) / F.col("customers")).alias(f"{c}_share") for c in ("rose", "fell")]
    return counted.select("*", *shares)


def txn_ratings(txns: DataFrame, versions: DataFrame) -> DataFrame:
    """Each transaction once, with its customer's label when it happened and today's.

    ``versions`` has ``ID``, ``valid_from``, ``valid_to``, ``is_current`` and
    ``level`` (the severity of the version's highest label, or null). It is
    stored with one row for each customer, so Spark can split the customer with
    the most transactions in the join. Unknown or unrated customers have null labels.
    """
    held = F.struct("valid_from", "valid_to", "level")
    by_id = versions.filter(F.col("level").isNotNull()).groupBy("ID").agg(
        F.collect_list(held).alias("levels"), F.max(F.when(F.col("is_current"), F.col("level"))).alias("now")
    )
    by_id = stored(by_id, "rating-versions")

    def holds(v):
        begun = v["valid_from"].isNull() | (v["valid_from"] <= F.col("TXN_TS"))
        return begun & (v["valid_to"].isNull() | (F.col("TXN_TS") < v["valid_to"]))

    then = F.array_max(F.transform(F.filter("levels", holds), lambda v: v["level"]))
    return dedup(txns, "ID", "TXN_TS").join(by_id, "ID", "left").select(
        "TXN_ID", "ID", "TXN_TS", label_of(then).alias("rating_then"), label_of(F.col("now")).alias("rating_now")
    )


def rating_backtest(report: DataFrame, current: DataFrame, from_date: date, to_date: date, days: int = 90) -> DataFrame:
    """Per label: customers in good standing at ``from_date`` and how many of them defaulted by ``to_date``.

    Customers are those with an instalment due in the period and none more than
    ``days`` past due when it begins. One defaulted if an instalment due in the
    period was not paid, or more than ``days`` late. A customer without a
    rating has a null label.
    """
    late = F.col("PAID_TS").isNull() | (F.datediff(F.to_date("PAID_TS"), F.col("DUE_DATE")) > days)
    in_period = F.col("DUE_DATE").between(F.lit(from_date), F.date_sub(F.lit(to_date), 1))
    due = current.filter(in_period & F.col("ID").isNotNull())
    behind = rp.missed(current, from_date).filter(F.col("days_past_due") > days).select("ID").distinct()
    customers = due.groupBy("ID").agg(F.max(late).alias("defaulted")).join(behind, "ID", "left_anti")
    labels = report.groupBy(F.col("ID").try_cast("bigint").alias("ID")).agg(label_of(F.max(severity())).alias("ratings"))
    counted = customers.join(labels, "ID", "left").groupBy("ratings").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("defaulted").alias("defaulted")
    )
    return counted.withColumn("default_rate", F.col("defaulted") / F.col("customers"))


def roll_rates(current: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Per month and days-past-due bucket: the buckets that its loans are in one month later.

    An instalment becomes a row for each month start at which it is overdue, which
    is few for most. A loan's bucket follows from its oldest one; without any it
    is current. The next bucket is that of the loan's next month.
    """
    month = F.make_ym_interval(F.lit(0), F.lit(1))
    starts = F.sequence(F.lit(first_month), (F.lit(last_month) + month).cast("date"), month)

    def unpaid(m):
        return (m > F.col("DUE_DATE")) & (F.col("PAID_TS").isNull() | (F.col("PAID_TS") >= m.cast("timestamp_ntz")))

    overdue = current.select("LOAN_ID", "DUE_DATE", F.explode(F.filter(starts, unpaid)).alias("m"))
    overdue = overdue.groupBy("LOAN_ID", "m").agg(F.min("DUE_DATE").alias("oldest"))
    loans = current.groupBy("LOAN_ID").agg(F.min("DUE_DATE").alias("first"))
    every = loans.select("LOAN_ID", F.explode(F.filter(starts, lambda m: m > F.col("first"))).alias("m"))
    days = F.coalesce(F.datediff("m", "oldest"), F.lit(0))
    buckets = every.join(overdue, ["LOAN_ID", "m"], "left")
    buckets = buckets.select("LOAN_ID", "m", rp.bucket_of(days).alias("from_bucket"))
    following = F.lead("from_bucket").over(Window.partitionBy("LOAN_ID").orderBy("m"))
    moved = buckets.withColumn("to_bucket", following).filter(F.col("m") <= F.lit(last_month))
    counted = moved.groupBy(F.col("m").alias("month_start"), "from_bucket", "to_bucket")
    counted = counted.agg(F.count(F.lit(1)).alias("loans"))
    whole = F.sum("loans").over(Window.partitionBy("month_start", "from_bucket"))
    return counted.withColumn("share", F.col("loans") / whole)
