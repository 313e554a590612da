"""Structured Streaming jobs over transactions, repayments and customer changes.

Each job reads its table as a stream, keeps its progress and state in a
checkpoint folder and writes the keys each micro-batch changed to a keyed
result table (see ``riskbeam.streaming.sinks``). Stopping and restarting with
the same checkpoint resumes where the job stopped, without losing or
counting rows twice. The ``run_*`` functions process everything available
(``availableNow``) and return the result table.

Replays are removed with streaming deduplication on TXN_ID. Because rows
however late must still count, that state has no watermark and grows with
the number of distinct transactions; on a cluster it belongs in the
RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskbeam.operators import changes as ch
from riskbeam.operators import repayments as rp
from riskbeam.operators import transactions as tx
from riskbeam.sources.storage import join_path, new_work_dir
from riskbeam.sources.tables import read_table
from riskbeam.streaming import sinks
from riskbeam.streaming.sources import stored_table_stream

HOURLY_KEYS = ["ID", "window_start", "CURRENCY"]
STRUCTURING_KEYS = ["ID", "CURRENCY", "txn_date"]


def _start(result: DataFrame, table: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        result.writeStream.outputMode("update")
        .foreachBatch(sinks.batch_writer(table))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def _folders(spark: SparkSession, work_dir: str | None, name: str) -> tuple[str, str]:
    work_dir = work_dir or new_work_dir(spark, name)
    return join_path(work_dir, "table"), join_path(work_dir, "checkpoint")


def hourly_counts(txns: DataFrame) -> DataFrame:
    """Per customer, hour of transaction time and currency; replays ignored, late rows kept."""
    return tx.hourly_totals(txns.dropDuplicates(["TXN_ID"]))


def repayment_state(deliveries: DataFrame) -> DataFrame:
    """Latest delivery per instalment; an earlier arrival never replaces a later one."""
    return rp.current_state(deliveries)


def last_changes(changes: DataFrame) -> DataFrame:
    """Last valid change per customer, by (CHANGE_TS, CHANGE_ID), as state rows."""
    state = ch.change_state(changes)
    others = [c for c in ch.STATE_COLUMNS if c != "ID"]
    order = ["_change_ts", "_change_id"] + [c for c in others if c not in ("_change_ts", "_change_id")]
    return state.groupBy("ID").agg(F.max(F.struct(*order)).alias("s")).select(
        "ID", *[F.col(f"s.{c}") for c in others]
    )


def structuring_alerts(txns: DataFrame) -> DataFrame:
    """Near-threshold cash-deposit days with default parameters; replays ignored."""
    return tx.structuring(tx.near_threshold_deposits(txns).dropDuplicates(["TXN_ID"]))


def run_txn_hourly_counts(
    spark: SparkSession, source: DataFrame, work_dir: str | None = None
) -> DataFrame:
    table, checkpoint = _folders(spark, work_dir, "txn-hourly")
    _start(hourly_counts(source), table, checkpoint, "txn_hourly_counts").awaitTermination()
    return sinks.read_keyed(spark, table, HOURLY_KEYS)


def run_repayment_state(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, work_dir, "repayment-stream")
    _start(repayment_state(source), table, checkpoint, "repayment_state").awaitTermination()
    return sinks.read_keyed(spark, table, ["REPAYMENT_ID"]).select(*rp.REPAYMENT_COLUMNS)


def run_customer_upserts(
    spark: SparkSession, customers: DataFrame, source: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Apply streamed changes on top of the base customer rows; the current customer table."""
    table, checkpoint = _folders(spark, work_dir, "customer-stream")
    _start(last_changes(source), table, checkpoint, "customer_upserts").awaitTermination()
    changed = sinks.read_keyed(spark, table, ["ID"])
    state = ch.base_state(customers)
    if changed is not None:
        state = state.unionByName(changed.select(*ch.STATE_COLUMNS))
    return ch.visible_customers(ch.reduce_state(state))


def run_structuring_alerts(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, work_dir, "structuring-stream")
    _start(structuring_alerts(source), table, checkpoint, "structuring_alerts").awaitTermination()
    out = sinks.read_keyed(spark, table, STRUCTURING_KEYS)
    return out.select("ID", "CURRENCY", "txn_date", "deposits", "total_minor")


def windowed_counts(txns: DataFrame, watermark: str = "1 day", window: str = "1 hour") -> DataFrame:
    """Hourly windows closed by an event-time watermark; rows later than it are dropped.

    A window is emitted once the watermark (latest event time seen minus
    ``watermark``) passes its end. Spark applies the watermark to arriving
    rows one micro-batch after it advances, so a row is dropped once that
    lagging watermark has passed it.

    Streaming watermarks need a ``timestamp`` column, so the transaction time
    is read in the session time zone (pin it to UTC) for the event clock and
    turned back into wall-clock times in the output.
    """
    events = txns.withColumn("event_ts", F.col("TXN_TS").cast("timestamp")).withWatermark("event_ts", watermark)
    deduped = events.dropDuplicatesWithinWatermark(["TXN_ID"])
    direction = F.upper(F.trim(F.col("DIRECTION")))
    return deduped.groupBy(F.window("event_ts", window).alias("w"), "ID", "CURRENCY").agg(
        F.count(F.lit(1)).alias("txns"),
        F.coalesce(F.sum(F.when(direction == "CR", F.col("AMOUNT_MINOR"))), F.lit(0)).cast("bigint").alias("credit_minor"),
        F.coalesce(F.sum(F.when(direction == "DR", F.col("AMOUNT_MINOR"))), F.lit(0)).cast("bigint").alias("debit_minor"),
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "ID",
        "CURRENCY",
        "txns",
        "credit_minor",
        "debit_minor",
    )


def run_windowed_counts(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Append closed windows to a Parquet folder (exactly once through the sink's log)."""
    table, checkpoint = _folders(spark, work_dir, "txn-windows")
    (
        windowed_counts(source)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .queryName("txn_windows")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.parquet(table)


def streaming_txn_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly transaction counts per customer, maintained by a stream over the table."""
    return run_txn_hourly_counts(spark, stored_table_stream(spark, tables_dir, "account_txns"))


def streaming_txn_windows_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly windows with a one-day watermark, emitted once closed."""
    return run_windowed_counts(spark, stored_table_stream(spark, tables_dir, "account_txns"))


def streaming_repayment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current instalment state, maintained by a stream over the repayment deliveries."""
    return run_repayment_state(spark, stored_table_stream(spark, tables_dir, "loan_repayments"))


def streaming_customer_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table with the change feed applied as it streams in."""
    customers = read_table(spark, tables_dir, "customer_details")
    return run_customer_upserts(spark, customers, stored_table_stream(spark, tables_dir, "customer_updates"))


def streaming_structuring_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-threshold cash-deposit alerts from the transaction stream, late deposits included."""
    return run_structuring_alerts(spark, stored_table_stream(spark, tables_dir, "account_txns"))
