"""Account transactions: replay removal, flows, AML screens and rankings.

The busiest customer holds about a tenth of all transactions and one
counterparty code most of the rest, so every job here either aggregates with
map-side partial aggregation (hot groups collapse on each executor before the
shuffle), broadcasts a provably small lookup, or splits hot groups explicitly
(time buckets for the rolling window, salted buckets for the top-k).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.rules import DEFAULT_RISK_COUNTRIES
from riskbeam.functions.text import clean_text, strip_spaces
from riskbeam.functions.times import ntz_literal
from riskbeam.sources.storage import stored

TXN_COLUMNS = [
    "TXN_ID",
    "ID",
    "ACCOUNT_TYPE",
    "TXN_TS",
    "LOAD_TS",
    "DIRECTION",
    "AMOUNT_MINOR",
    "CURRENCY",
    "CHANNEL",
    "COUNTERPARTY_ID",
    "COUNTERPARTY_COUNTRY_CODE",
    "REMARKS",
]


def dedup(txns: DataFrame, *columns: str) -> DataFrame:
    """One row per TXN_ID with the given columns (default: all); copies sharing an id are identical replays.

    Because copies are identical, they collapse as equal rows. That needs no
    sort, and later filters move below it to the scan.
    """
    return txns.select("TXN_ID", *columns).distinct() if columns else txns.distinct()


def _is(direction: str) -> Column:
    return clean_text("DIRECTION") == F.lit(direction)


def _sum_if(cond: Column, value: str = "AMOUNT_MINOR") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint")


def daily_totals(txns: DataFrame) -> DataFrame:
    """Credits, debits and count per customer, calendar day and currency."""
    return (
        txns.withColumn("txn_date", F.to_date("TXN_TS"))
        .groupBy("ID", "txn_date", "CURRENCY")
        .agg(
            _sum_if(_is("CR")).alias("credit_minor"),
            _sum_if(_is("DR")).alias("debit_minor"),
            F.count(F.lit(1)).alias("txns"),
        )
    )


def hourly_totals(txns: DataFrame) -> DataFrame:
    """Count, credits and debits per customer, hour of transaction time and currency.

    Hours are those of the wall-clock times given, whatever the session's time zone.
    """
    midnight = F.to_date("TXN_TS").cast("timestamp_ntz")
    hour = midnight + F.make_dt_interval(F.lit(0), F.hour("TXN_TS"))
    return (
        txns.withColumn("window_start", hour)
        .groupBy("ID", "window_start", "CURRENCY")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            _sum_if(_is("CR")).alias("credit_minor"),
            _sum_if(_is("DR")).alias("debit_minor"),
        )
    )


def sums_until(events: DataFrame, wanted: Column) -> DataFrame:
    """The ``wanted`` events with ``s_amt`` and ``s_cnt``: ``w_amt`` and ``w_cnt`` summed up to and including their time ``at``.

    Sums are those of all events of an ``ID`` and ``CURRENCY``. ``bucket`` is the
    time bucket of ``at``: a window inside each bucket and one over the
    buckets' totals, so no task holds a customer's whole history. Events with a
    null among these are left out. Only buckets with wanted events and a sum
    other than zero before them are joined back to the events.
    """
    keys = ["ID", "CURRENCY", "bucket"]
    # Filtered alike before any other step, events and totals can share a shuffle.
    events = events.filter(F.col("ID").isNotNull() & F.col("CURRENCY").isNotNull() & F.col("bucket").isNotNull())
    buckets = events.groupBy(*keys).agg(
        F.sum("w_amt").alias("b_amt"), F.sum("w_cnt").alias("b_cnt"), F.bool_or(wanted).alias("wanted")
    )
    before = Window.partitionBy("ID", "CURRENCY").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys, "wanted", F.sum("b_amt").over(before).alias("pre_amt"), F.sum("b_cnt").over(before).alias("pre_cnt")
    )
    buckets = buckets.filter(F.col("wanted") & ((F.col("pre_amt") != 0) | (F.col("pre_cnt") != 0))).drop("wanted")
    within = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {f"s_{x}": F.coalesce(f"pre_{x}", F.lit(0)) + F.col(f"in_{x}") for x in ("amt", "cnt")}
    events = events.select("*", F.sum("w_amt").over(within).alias("in_amt"), F.sum("w_cnt").over(within).alias("in_cnt"))
    return events.filter(wanted).join(buckets, keys, "left").withColumns(sums).drop("in_amt", "in_cnt", "pre_amt", "pre_cnt")


def rolling_debits(txns: DataFrame, days: int = 30, bucket: str = "hour") -> DataFrame:
    """Each transaction's same-currency debit total over ``(TXN_TS - days, TXN_TS]``.

    A plain window partitioned by customer would send the busiest customer's
    whole history to one task. Instead the total is a running sum: a debit adds
    its amount at its time and takes it away again ``days`` later.

    Both events are cut into time buckets; a window within each (customer,
    currency, bucket) gives the sum inside the bucket, and a window over the
    per-bucket totals (a few thousand rows per customer a year) gives the sum
    before it. So no task holds a customer's whole history; no row is skipped or
    sampled. Replayed transactions (same TXN_ID) count once.
    """
    debit, time = _is("DR"), F.col("TXN_TS")
    times = F.when(debit, F.array(time, time + F.make_dt_interval(F.lit(days)))).otherwise(F.array(time))
    keys = ["ID", "CURRENCY", "bucket"]
    events = (
        txns.select(
            "TXN_ID", "ID", "CURRENCY", F.posexplode(times).alias("over", "at"),
            F.coalesce(F.when(debit, F.col("AMOUNT_MINOR")), F.lit(0)).alias("w_amt"),
            F.when(debit, 1).otherwise(0).cast("bigint").alias("w_cnt"),
        )
        .withColumn("bucket", F.date_trunc(bucket, "at"))
        .repartition(*keys)
    )
    # Replays are identical rows, so their events share the bucket: they are
    # collapsed inside the bucket partitions, without a shuffle on TXN_ID.
    events = events.groupBy(*keys, "TXN_ID", "at", "over").agg(F.max("w_amt").alias("w_amt"), F.max("w_cnt").alias("w_cnt"))
    sign = 1 - 2 * F.col("over")
    events = events.withColumns({"w_amt": sign * F.col("w_amt"), "w_cnt": sign * F.col("w_cnt")})
    return sums_until(events, F.col("over") == 0).select(
        "TXN_ID", "ID", "CURRENCY", F.col("at").alias("TXN_TS"),
        F.col("s_amt").alias("rolling_debit_minor"), F.col("s_cnt").alias("rolling_debits"),
    )


def risky_codes(business: DataFrame, countries: Sequence[str] = DEFAULT_RISK_COUNTRIES) -> DataFrame:
    """Business codes whose cleaned country is on the risk list; one row per code.

    The smallest matching country text is kept when a code is listed twice.
    The result is a few rows of a fixed lookup, which Spark broadcasts by its
    size, so the counterparty code that dominates the transactions is never a
    hot shuffle key.
    """
    country = strip_spaces("CUSTOMER_COUNTRY_OF_BUSINESS")
    codes = (
        business.filter(country.isin(*countries) & F.col("COUNTRY_CODE").isNotNull())
        .groupBy(F.col("COUNTRY_CODE").alias("__code"))
        .agg(F.min(country).alias("country"))
    )
    return codes


def aml_monthly(txns: DataFrame, business: DataFrame) -> DataFrame:
    """Per customer, month and currency: flows, cash deposits and risk-country counterparties."""
    codes = risky_codes(business).select("__code", F.lit(True).alias("__risky"))
    t = txns.join(codes, txns["COUNTERPARTY_COUNTRY_CODE"] == codes["__code"], "left")
    cash = F.col("CHANNEL") == F.lit("CASH_DEPOSIT")
    return (
        t.withColumn("month", F.trunc(F.to_date("TXN_TS"), "month"))
        .groupBy("ID", "month", "CURRENCY")
        .agg(
            _sum_if(_is("CR")).alias("credit_minor"),
            _sum_if(_is("DR")).alias("debit_minor"),
            F.count_if(cash).alias("cash_deposits"),
            _sum_if(cash).alias("cash_deposit_minor"),
            F.count_if(F.col("__risky").isNotNull()).alias("risk_country_txns"),
        )
    )


def _near_threshold(threshold_minor: int, band: float) -> Column:
    """Whether a row is a cash deposit just under the threshold."""
    return (
        (F.col("CHANNEL") == F.lit("CASH_DEPOSIT"))
        & _is("CR")
        & (F.col("AMOUNT_MINOR") >= F.lit(threshold_minor * (1 - band)))
        & (F.col("AMOUNT_MINOR") < F.lit(threshold_minor))
    )


def near_threshold_deposits(txns: DataFrame, threshold_minor: int = 1_000_000, band: float = 0.1) -> DataFrame:
    """The cash deposits just under the threshold."""
    return txns.filter(_near_threshold(threshold_minor, band))


def structuring(
    txns: DataFrame, threshold_minor: int = 1_000_000, band: float = 0.1, min_count: int = 3
) -> DataFrame:
    """Customer days with at least ``min_count`` cash deposits just under the threshold."""
    return (
        near_threshold_deposits(txns, threshold_minor, band)
        .groupBy("ID", "CURRENCY", F.to_date("TXN_TS").alias("txn_date"))
        .agg(F.count(F.lit(1)).alias("deposits"), F.sum("AMOUNT_MINOR").cast("bigint").alias("total_minor"))
        .filter(F.col("deposits") >= min_count)
    )


def activity(txns: DataFrame) -> DataFrame:
    """Per customer: transactions, currencies and days of structuring, replays ignored.

    Days come first, one row per customer, currency and day, so the table is
    read and shuffled once for all three.
    """
    near = _near_threshold(1_000_000, 0.1)
    columns = ["ID", "CURRENCY", "TXN_TS", "DIRECTION", "CHANNEL", "AMOUNT_MINOR"]
    days = dedup(txns, *columns).groupBy("ID", "CURRENCY", F.to_date("TXN_TS").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(near).alias("deposits")
    )
    return days.groupBy("ID").agg(
        F.sum("n").alias("txns"),
        F.count_distinct("CURRENCY").alias("currencies"),
        F.count_if(F.col("deposits") >= 3).alias("structuring_days"),
    )


def pass_through(daily: DataFrame, min_credit_minor: int, ratio: float = 0.9) -> DataFrame:
    """Days where large credits are nearly all paid out again the same day."""
    return daily.filter(
        (F.col("credit_minor") >= F.lit(min_credit_minor))
        & (F.col("debit_minor") >= F.lit(ratio) * F.col("credit_minor"))
    ).select(
        "ID",
        "txn_date",
        "CURRENCY",
        "credit_minor",
        "debit_minor",
        F.try_divide(F.col("debit_minor"), F.col("credit_minor")).alias("out_share"),
    )


def risk_country_txns(txns: DataFrame, business: DataFrame) -> DataFrame:
    """Transactions whose counterparty code is a high-risk country."""
    codes = risky_codes(business)
    return txns.join(codes, txns["COUNTERPARTY_COUNTRY_CODE"] == codes["__code"], "inner").select(
        "TXN_ID", "ID", "TXN_TS", "DIRECTION", "AMOUNT_MINOR", "CURRENCY", "COUNTERPARTY_COUNTRY_CODE", "country"
    )


def counterparty_exposure(txns: DataFrame) -> DataFrame:
    """Flows per counterparty code, currency and direction, with distinct customers."""
    return txns.groupBy("COUNTERPARTY_COUNTRY_CODE", "CURRENCY", "DIRECTION").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("AMOUNT_MINOR").cast("bigint").alias("total_minor"),
        F.count_distinct("ID").alias("customers"),
    )


def top_customers(txns: DataFrame, k: int = 100, salt_buckets: int = 64) -> DataFrame:
    """Top ``k`` customers by volume per currency, ties at the edge kept.

    A window over a whole currency would run in one task. Customers are first
    ranked inside salted buckets of each currency: a customer in the global
    top ``k`` has fewer than ``k`` larger totals anywhere, so it also ranks
    within ``k`` in its bucket. Only those candidates (at most about
    ``k x salt_buckets`` per currency) reach the final per-currency ranking.
    """
    totals = txns.groupBy("CURRENCY", "ID").agg(F.sum("AMOUNT_MINOR").cast("bigint").alias("total_minor"))
    salted = totals.withColumn("__salt", F.pmod(F.xxhash64("ID"), F.lit(salt_buckets)))
    local = Window.partitionBy("CURRENCY", "__salt").orderBy(F.col("total_minor").desc())
    candidates = salted.withColumn("__r", F.rank().over(local)).filter(F.col("__r") <= k)
    final = Window.partitionBy("CURRENCY").orderBy(F.col("total_minor").desc())
    return candidates.select(
        "CURRENCY", "ID", "total_minor", F.rank().over(final).cast("int").alias("rank")
    ).filter(F.col("rank") <= k)


def dormant(flags: DataFrame, txns: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Savings customers with no transaction in ``[as_of - days, as_of)``, with their last one."""
    start = as_of - timedelta(days=days)
    savers = flags.filter((clean_text("IS_SB_ACCOUNT") == "Y") & F.col("ID").isNotNull()).select("ID").distinct()
    ts = F.col("TXN_TS")
    activity = (
        txns.filter(ts < ntz_literal(as_of))
        .groupBy("ID")
        .agg(F.max("TXN_TS").alias("last_txn_ts"))
    )
    j = savers.join(activity, "ID", "left")
    return j.filter(F.col("last_txn_ts").isNull() | (F.col("last_txn_ts") < ntz_literal(start)))


def late_arrivals(txns: DataFrame, late_after: timedelta = timedelta(days=1)) -> DataFrame:
    """Per transaction day: rows, rows arriving later than ``late_after`` and the worst delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("TXN_TS"), F.col("LOAD_TS"))
    limit_us = int(late_after.total_seconds() * 1_000_000)
    return txns.groupBy(F.to_date("TXN_TS").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > F.lit(limit_us)).alias("late_rows"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def risk_country_share(txns: DataFrame, business: DataFrame) -> DataFrame:
    """Per customer and currency: total flows and the part with high-risk-country counterparties."""
    codes = risky_codes(business).select("__code", F.lit(True).alias("__risky"))
    t = txns.join(codes, txns["COUNTERPARTY_COUNTRY_CODE"] == codes["__code"], "left")
    risky = F.col("__risky").isNotNull()
    out = t.groupBy("ID", "CURRENCY").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("AMOUNT_MINOR").cast("bigint").alias("total_minor"),
        F.count_if(risky).alias("risk_country_txns"),
        _sum_if(risky).alias("risk_country_minor"),
    )
    return out.withColumn(
        "risk_country_share",
        F.when(F.col("total_minor") > 0, F.col("risk_country_minor") / F.col("total_minor")).otherwise(F.lit(0.0)),
    )


def velocity_alerts(
    txns: DataFrame, factor: float = 5.0, min_txns: int = 5, min_volume_minor: int = 1_000_000, days: int = 30
) -> DataFrame:
    """Customer days whose activity jumps far above the customer's own trailing daily average.

    Daily totals per customer and currency come first (partially aggregated),
    so the trailing window runs over at most one row per customer, currency
    and day. The trailing average spreads the previous ``days`` days' totals
    over all ``days`` days, quiet days counting as zero. A day is flagged when
    its count reaches ``min_txns`` and exceeds ``factor`` times the average
    count, or its volume reaches ``min_volume_minor`` and exceeds ``factor``
    times the average volume.
    """
    daily = txns.withColumn("txn_date", F.to_date("TXN_TS")).groupBy("ID", "CURRENCY", "txn_date").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("AMOUNT_MINOR").cast("bigint").alias("volume_minor")
    )
    day_no = F.datediff(F.col("txn_date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("ID", "CURRENCY").orderBy(day_no).rangeBetween(-days, -1)
    scored = daily.select(
        "*",
        (F.coalesce(F.sum("txns").over(trailing), F.lit(0)) / F.lit(days)).alias("avg_txns"),
        (F.coalesce(F.sum("volume_minor").over(trailing), F.lit(0)) / F.lit(days)).alias("avg_volume_minor"),
    )
    count_spike = (F.col("txns") >= min_txns) & (F.col("txns") > F.lit(factor) * F.col("avg_txns"))
    volume_spike = (F.col("volume_minor") >= min_volume_minor) & (
        F.col("volume_minor") > F.lit(factor) * F.col("avg_volume_minor")
    )
    return scored.select(
        "ID", "txn_date", "CURRENCY", "txns", "volume_minor", "avg_txns", "avg_volume_minor",
        count_spike.alias("count_spike"), volume_spike.alias("volume_spike"),
    ).filter(F.col("count_spike") | F.col("volume_spike"))


def first_seen_payees(txns: DataFrame, factor: float = 3.0) -> DataFrame:
    """Large first payments to a counterparty the customer never paid before.

    A debit is a first payment when it is the customer's earliest debit to
    that counterparty (by time, then transaction id). It is reported when its
    amount is at least ``factor`` times the customer's average debit in the
    same currency. Both the first payment per pair and the averages are
    grouped aggregations, so a customer with very many payees is aggregated
    on every executor before the shuffle.
    """
    debits = txns.filter(_is("DR") & F.col("COUNTERPARTY_ID").isNotNull())
    first = debits.groupBy("ID", "COUNTERPARTY_ID").agg(F.min(F.struct("TXN_TS", "TXN_ID")).alias("f")).select(
        F.col("f.TXN_ID").alias("TXN_ID")
    )
    usual = txns.filter(_is("DR")).groupBy("ID", "CURRENCY").agg(F.avg("AMOUNT_MINOR").alias("avg_debit_minor"))
    usual = stored(usual, "usual-debits")  # a stored side lets Spark split a customer with very many payments
    firsts = debits.join(first, "TXN_ID", "left_semi")
    return (
        firsts.join(usual, ["ID", "CURRENCY"])
        .select(
            "TXN_ID", "ID", "COUNTERPARTY_ID", "TXN_TS", "CURRENCY", "AMOUNT_MINOR", "avg_debit_minor",
            F.try_divide(F.col("AMOUNT_MINOR"), F.col("avg_debit_minor")).alias("ratio"),
        )
        .filter(F.col("AMOUNT_MINOR") >= F.lit(factor) * F.col("avg_debit_minor"))
    )


def dormant_reactivations(txns: DataFrame, quiet_days: int = 90, min_volume_minor: int = 1_000_000) -> DataFrame:
    """Days on which a customer silent for at least ``quiet_days`` moves a large volume.

    Transactions are first reduced to one row per customer and active day
    (partially aggregated), so the window that finds the previous active day
    sees at most one row per customer and day.
    """
    days = txns.groupBy("ID", F.to_date("TXN_TS").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("AMOUNT_MINOR").cast("bigint").alias("volume_minor")
    )
    previous = F.lag("txn_date").over(Window.partitionBy("ID").orderBy("txn_date"))
    scored = days.select("*", previous.alias("previous_txn_date")).withColumn(
        "gap_days", F.datediff("txn_date", "previous_txn_date")
    )
    return scored.filter((F.col("gap_days") >= quiet_days) & (F.col("volume_minor") >= min_volume_minor)).select(
        "ID", "txn_date", "previous_txn_date", F.col("gap_days").cast("int"), "txns", "volume_minor"
    )
