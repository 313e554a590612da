"""Know-your-customer reviews: readable review times and each customer's latest review."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.text import clean_text
from riskbeam.functions.times import compact_time, ntz_literal, review_text
from riskbeam.operators.ordering import next_and_running


def normalize_review_times(reviews: DataFrame) -> DataFrame:
    """Compact review times read as timestamps; unreadable ones marked invalid.

    One projection over the source columns: the output has both ``REVIEW_TS``
    and ``review_ts``. Later steps can tell them apart, and write them, if
    ``reviews`` was read by a case-aware session (``sources.tables.case_aware``).
    """
    ts = compact_time(reviews["REVIEW_TS"])
    return reviews.select(
        reviews["REVIEW_ID"],
        reviews["ID"],
        reviews["REVIEW_TS"],
        ts.alias("review_ts"),
        review_text(ts).alias("review_text"),
        ts.isNotNull().alias("valid"),
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each customer's most recent readable review, with normalised codes.

    ``max`` over a struct ordered (time, review id) picks the latest review
    and breaks ties by the higher id. It aggregates partially on every
    executor, so a customer with very many reviews costs one small struct per
    task before the shuffle.
    """
    readable = reviews.select(
        "ID",
        compact_time("REVIEW_TS").alias("review_ts"),
        "REVIEW_ID",
        clean_text("KYC_RATING").alias("kyc_rating"),
        clean_text("PEP_FLAG").alias("pep_flag"),
        clean_text("SANCTIONS_HIT").alias("sanctions_hit"),
        clean_text("DOC_STATUS").alias("doc_status"),
    ).filter(F.col("review_ts").isNotNull() & F.col("ID").isNotNull())
    best = F.max(F.struct("review_ts", "REVIEW_ID", "kyc_rating", "pep_flag", "sanctions_hit", "doc_status"))
    return readable.groupBy("ID").agg(best.alias("r")).select(
        "ID", "r.REVIEW_ID", "r.review_ts", "r.kyc_rating", "r.pep_flag", "r.sanctions_hit", "r.doc_status"
    )


def months_before(as_of: datetime, months: int) -> datetime:
    """``as_of`` moved back by calendar months; a day past the month's end clamps to it."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_first = datetime(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - datetime(year, month, 1)).days
    return as_of.replace(year=year, month=month, day=min(as_of.day, last_day))


def overdue_reviews(customers: DataFrame, reviews: DataFrame, as_of: datetime, months: int) -> DataFrame:
    """Customers whose last readable review is older than ``months`` before ``as_of``, or missing."""
    cutoff = months_before(as_of, months)
    last = (
        reviews.select("ID", compact_time("REVIEW_TS").alias("ts"))
        .filter(F.col("ts").isNotNull())
        .groupBy("ID")
        .agg(F.max("ts").alias("last_review_ts"))
    )
    ids = customers.select("ID").filter(F.col("ID").isNotNull()).distinct()
    return ids.join(last, "ID", "left").filter(
        F.col("last_review_ts").isNull() | (F.col("last_review_ts") < ntz_literal(cutoff))
    )


def watchlist(latest: DataFrame) -> DataFrame:
    """Customers whose latest review marks them politically exposed or as a sanctions hit."""
    pep = F.coalesce(F.col("pep_flag") == "Y", F.lit(False))
    sanctions = F.coalesce(F.col("sanctions_hit") == "Y", F.lit(False))
    return latest.filter(pep | sanctions).select("ID", pep.alias("pep"), sanctions.alias("sanctions"), "review_ts")


def rating_disagreements(report: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct (customer, label) pairs contradicting the latest KYC rating."""
    pairs = report.select(F.col("ID").try_cast("bigint").alias("ID"), "ratings").distinct()
    j = pairs.join(latest.select("ID", "kyc_rating"), "ID", "inner")
    return j.filter(
        ((F.col("ratings") == "Low") & (F.col("kyc_rating") == "HIGH"))
        | ((F.col("ratings") == "High") & (F.col("kyc_rating") == "LOW"))
    ).select("ID", "ratings", "kyc_rating")


def review_backlog(reviews: DataFrame, period_months: int = 12) -> DataFrame:
    """Per month in which reviews fall due: how many were redone on time, late or not yet.

    Every readable review makes the next one due ``period_months`` later.
    The customer's next readable review decides whether the due review was
    on time, late or is still missing; it is found per customer and month
    bucket, so no task holds a whole customer's history.
    """
    readable = reviews.select("ID", "REVIEW_ID", compact_time("REVIEW_TS").alias("ts")).filter(
        F.col("ts").isNotNull() & F.col("ID").isNotNull()
    )
    due = next_and_running(readable, ["ID"], "ts", "REVIEW_ID", next_name="next_ts", unit="month").select(
        (F.col("ts") + F.make_ym_interval(F.lit(0), F.lit(period_months))).alias("due_ts"), "next_ts"
    )
    return due.groupBy(F.trunc(F.to_date("due_ts"), "month").alias("due_month")).agg(
        F.count(F.lit(1)).alias("reviews_due"),
        F.count_if(F.col("next_ts") <= F.col("due_ts")).alias("on_time"),
        F.count_if(F.col("next_ts") > F.col("due_ts")).alias("late"),
        F.count_if(F.col("next_ts").isNull()).alias("not_done"),
    )
