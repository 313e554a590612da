"""Watchlist screening jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import screening
from riskbeam.sources.tables import read_table


def counterparty_name_screening(spark: SparkSession, tables_dir: str, chars_per_edit: int = 8) -> DataFrame:
    """Counterparties whose names resemble a watchlist entry, with the transactions concerned."""
    tables = (read_table(spark, tables_dir, name) for name in ("account_txns", "counterparty_names", "watchlist"))
    return screening.screen_counterparties(*tables, chars_per_edit).select(
        "COUNTERPARTY_ID", "ENTRY_ID", "edits", "txns", "customers"
    )


def watchlist_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed people and companies named in the free text of transactions and payment orders."""
    txns = read_table(spark, tables_dir, "account_txns")
    orders = read_table(spark, tables_dir, "payment_orders")
    texts = txns.select(F.lit("txn").alias("source"), F.col("TXN_ID").alias("record_id"), F.col("REMARKS").alias("text"))
    texts = texts.unionByName(
        orders.select(F.lit("order").alias("source"), F.col("ORDER_ID").alias("record_id"), F.col("DETAILS").alias("text"))
    )
    return screening.mentions(texts, read_table(spark, tables_dir, "watchlist"))
