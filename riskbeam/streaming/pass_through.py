"""Alerts on large credits that are paid out again within hours, from a stream of transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.text import clean_text
from riskbeam.functions.times import ntz_literal
from riskbeam.operators.transactions import sums_until
from riskbeam.sources.storage import join_path, new_work_dir
from riskbeam.streaming import sinks
from riskbeam.streaming.sinks import BATCH_COLUMN
from riskbeam.streaming.sources import stored_table_stream

CREDIT = ["TXN_ID", "ID", "CURRENCY", "TXN_TS", "AMOUNT_MINOR"]
ALERT = (
    "TXN_ID bigint, ID bigint, CURRENCY string, TXN_TS timestamp_ntz, AMOUNT_MINOR bigint, payouts bigint, paid_out_minor bigint"
)

# Reference SQL (DuckDB): credits nearly all paid out within 24 hours, default parameters.
PASS_THROUGH_SQL = """
WITH t AS (SELECT DISTINCT TXN_ID, ID, CURRENCY, TXN_TS, AMOUNT_MINOR, upper(trim(DIRECTION, ' ')) AS way FROM account_txns)
SELECT c.TXN_ID, c.ID, c.CURRENCY, c.TXN_TS, c.AMOUNT_MINOR, count(*) AS payouts,
  CAST(sum(d.AMOUNT_MINOR) AS BIGINT) AS paid_out_minor
FROM t c JOIN t d ON c.ID = d.ID AND c.CURRENCY = d.CURRENCY AND d.TXN_TS > c.TXN_TS AND d.TXN_TS <= c.TXN_TS + INTERVAL 24 HOUR
WHERE c.way = 'CR' AND d.way = 'DR' AND c.AMOUNT_MINOR >= 500000
GROUP BY ALL HAVING sum(d.AMOUNT_MINOR) * 100 >= 90 * c.AMOUNT_MINOR
"""


def relevant(txns: DataFrame, min_credit_minor: int) -> DataFrame:
    """The debits and the large credits among ``txns``."""
    debit = clean_text("DIRECTION") == "DR"
    large = (clean_text("DIRECTION") == "CR") & (F.col("AMOUNT_MINOR") >= min_credit_minor)
    known = F.col("ID").isNotNull() & F.col("CURRENCY").isNotNull() & F.col("TXN_TS").isNotNull()
    return txns.filter(known & (debit | large)).select(*CREDIT, debit.alias("debit"))


def payouts(rows: DataFrame, hours: int) -> DataFrame:
    """Number and sum of the debits at most ``hours`` after each credit, same customer and currency.

    They are what the customer's debits sum up to by the end of that time, less
    what they did at the credit. So a busy customer's credits never meet all of
    its debits. Credits without payouts are left out.
    """
    rows, debit = rows.select(*CREDIT, "debit").distinct(), F.col("debit")
    until = F.col("TXN_TS") + F.make_dt_interval(F.lit(0), F.lit(hours))
    times = F.when(debit, F.array("TXN_TS")).otherwise(F.array("TXN_TS", until))
    events = rows.select("*", F.posexplode(times).alias("end", "at")).select(
        "*", F.date_trunc("hour", "at").alias("bucket"),
        F.when(debit, F.coalesce("AMOUNT_MINOR", F.lit(0))).otherwise(0).alias("w_amt"), debit.cast("bigint").alias("w_cnt"),
    )
    sign = 2 * F.col("end") - 1
    found = sums_until(events, ~debit).groupBy(*CREDIT).agg(
        F.sum(sign * F.col("s_cnt")).alias("payouts"), F.sum(sign * F.col("s_amt")).alias("paid_out_minor")
    )
    return found.filter(F.col("payouts") > 0)


def changed_credits(rows: DataFrame, batch_id: int, hours: int) -> DataFrame:
    """Payouts so far of every credit that the transactions of a batch may have changed.

    ``rows`` are the transactions of all batches. Those that count are of the
    batch's customers and at most ``hours`` before or after its times.
    """
    new, old = rows.filter(F.col(BATCH_COLUMN) == batch_id), rows.filter(F.col(BATCH_COLUMN) < batch_id)
    first, last = new.agg(F.min("TXN_TS"), F.max("TXN_TS")).first()
    if first is None:
        return payouts(new, hours)
    begin, end = ntz_literal(first - timedelta(hours=hours)), ntz_literal(last + timedelta(hours=hours))
    near = old.filter(F.col("TXN_TS").between(begin, end))
    near = near.join(new.select("ID", "CURRENCY").distinct(), ["ID", "CURRENCY"], "left_semi")
    return payouts(new.unionByName(near), hours).filter(F.col("TXN_TS") <= ntz_literal(last))


def run_pass_through(
    spark: SparkSession, source: DataFrame, work_dir: str | None = None,
    min_credit_minor: int = 500_000, percent: int = 90, hours: int = 24,
) -> DataFrame:
    """Process all that ``source`` has and return the alerts so far.

    Each micro-batch adds its transactions to a table, the state, and writes
    the payouts of the credits it changed. Both are kept by batch id, so a
    restart with the same ``work_dir`` neither loses nor repeats any. Replayed
    transactions count once. A later payout, however late, raises its credit's
    sum, or brings it over the limit.
    """
    work_dir = work_dir or new_work_dir(spark, "pass-through")
    seen, credits = join_path(work_dir, "transactions"), join_path(work_dir, "credits")

    def take(batch: DataFrame, batch_id: int) -> None:
        sinks.batch_writer(seen)(batch, batch_id)
        rows = sinks.read_rows(batch.sparkSession, seen)
        sinks.batch_writer(credits)(changed_credits(rows, batch_id, hours), batch_id)

    stream = relevant(source, min_credit_minor).writeStream.foreachBatch(take).queryName("pass_through")
    stream.option("checkpointLocation", join_path(work_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    found = sinks.read_keyed(spark, credits, CREDIT)
    if found is None:
        return spark.createDataFrame([], ALERT)
    return found.filter(F.col("paid_out_minor") * 100 >= F.col("AMOUNT_MINOR") * percent)


def streaming_pass_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large credits almost entirely paid out again within a day, found while transactions stream in."""
    return run_pass_through(spark, stored_table_stream(spark, tables_dir, "account_txns"))
