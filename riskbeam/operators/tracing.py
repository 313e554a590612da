"""Tracing money, first in, first out: which debits of a customer spent a credit."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.text import clean_text

LINE = ["ID", "CURRENCY"]
# Rows of one customer and currency that a cell of its money line is meant to hold.
ROWS_PER_CELL = 2_000


def _known(*columns: str) -> Column:
    """Whether no column is null. Joins drop such rows anyway, but by a filter before, both their sides can share a shuffle."""
    return reduce(and_, (F.col(c).isNotNull() for c in columns))


def money_line(txns: DataFrame, traced: Column | None = None) -> DataFrame:
    """Where each transaction lies on the line of all money that its customer received in its currency.

    A credit covers the part from ``begin`` to ``end`` that it adds. A debit
    covers what it spends, the earliest money first, and gives no row if there is
    none. The money at hand is the running sum of credits less debits, less the
    lowest value below zero that this sum has had, since what a debit takes beyond
    the money at hand is ignored. Sums and lowest values run inside each hour and
    then over the hours, so no task holds a customer's whole history. ``cell`` cuts
    long lines into parts of equal money.

    ``traced`` tells which credits are of interest, by default all. Others still
    count as money at hand but give no row, nor does a line that has only others.
    """
    credit, amount = clean_text("DIRECTION") == "CR", F.col("AMOUNT_MINOR")
    traced = F.lit(True) if traced is None else traced
    inside = Window.partitionBy(*LINE, "hour").orderBy("TXN_TS", "TXN_ID")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        txns.filter((amount > 0) & (credit | (clean_text("DIRECTION") == "DR")))
        .select("*", credit.alias("credit"), F.date_trunc("hour", "TXN_TS").alias("hour"))
        .filter(_known(*LINE, "hour"))
        .withColumn("net", F.sum(F.when(F.col("credit"), amount).otherwise(-amount)).over(so_far))
        .withColumn("received", F.sum(F.when(F.col("credit"), amount).otherwise(0)).over(so_far))
        .withColumn("lowest", F.min("net").over(so_far))
        .withColumn("lowest_earlier", F.lag("lowest").over(inside))
    )
    hours = rows.groupBy(*LINE, "hour").agg(
        F.max_by("net", F.struct("TXN_TS", "TXN_ID")).alias("hour_net"), F.max("received").alias("hour_received"),
        F.min("net").alias("hour_lowest"), F.count(F.lit(1)).alias("hour_rows"),
        F.bool_or(F.col("credit") & traced).alias("hour_traced"),
    )
    whole = Window.partitionBy(*LINE)
    earlier = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    cells = F.ceil(F.sum("hour_rows").over(whole) / ROWS_PER_CELL)
    hours = (
        hours.withColumn("net_before", F.coalesce(F.sum("hour_net").over(earlier), F.lit(0)))
        .withColumn("received_before", F.coalesce(F.sum("hour_received").over(earlier), F.lit(0)))
        .withColumn("cell_size", F.greatest(F.lit(1), F.sum("hour_received").over(whole)) / cells)
        .withColumn("lowest_before", F.least(F.lit(0), F.min(F.col("net_before") + F.col("hour_lowest")).over(earlier)))
        .withColumn("line_traced", F.bool_or("hour_traced").over(whole))
        .filter("line_traced")
        .select(*LINE, "hour", "net_before", "received_before", "cell_size", "lowest_before")
    )
    lowest = F.least("lowest_before", F.col("net_before") + F.col("lowest"))
    lowest_earlier = F.least("lowest_before", F.col("net_before") + F.col("lowest_earlier"))
    at_hand = F.col("net_before") + F.col("net") - lowest
    received = F.col("received_before") + F.col("received")
    placed = (
        rows.join(hours, [*LINE, "hour"])
        .withColumn("end", F.when(F.col("credit"), received).otherwise(received - at_hand))
        # A debit that makes a new lowest value spent less than its amount, by as much as the value fell.
        .withColumn("begin", F.col("end") - F.when(F.col("credit"), amount).otherwise(amount - (lowest_earlier - lowest)))
    )
    cell = F.ceil(F.col("end") / F.col("cell_size")).alias("cell")
    placed = placed.filter((F.col("begin") < F.col("end")) & (~F.col("credit") | traced))
    return placed.select(*txns.columns, "credit", "begin", "end", cell)


def spent_credits(placed: DataFrame, *kept: str) -> DataFrame:
    """Each credit with each debit that spent part of it, and how much: ``credit``, ``debit``, ``spent_minor``.

    ``credit`` and ``debit`` are structs of TXN_ID and the columns ``kept``. On
    the money line credits don't overlap each other, nor do debits. Where a credit
    and a debit overlap, one of them ends, and the other is the next of its kind
    to end. So one pass from the highest end to the lowest finds every pair: it runs
    inside each cell, and each cell gets what ends first in the cells above it.
    """
    one, kinds = F.struct("begin", "end", F.struct("TXN_ID", *kept).alias("txn")), ["credit", "debit"]
    rows = placed.select(
        *LINE, "cell", F.when(F.col("credit"), one).alias("credit"), F.when(~F.col("credit"), one).alias("debit")
    ).filter(_known(*LINE, "cell")).repartition(*LINE, "cell")
    above = Window.partitionBy(*LINE).orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*LINE, "cell").agg(*(F.min_by(k, F.col(f"{k}.end")).alias(k) for k in kinds))
    cells = cells.select(*LINE, "cell", *(F.last(k, True).over(above).alias(f"{k}_above") for k in kinds))
    # A credit and a debit may end at one place: a range takes in both.
    downwards = Window.partitionBy(*LINE, "cell").orderBy(F.coalesce("credit.end", "debit.end").desc())
    downwards = downwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(*LINE, "cell", *(F.last(k, True).over(downwards).alias(k) for k in kinds))
    pairs = rows.join(cells, [*LINE, "cell"]).select(*LINE, *(F.coalesce(k, f"{k}_above").alias(k) for k in kinds))
    pairs = pairs.dropna(subset=kinds)  # money not spent yet
    spent = F.least("credit.end", "debit.end") - F.greatest("credit.begin", "debit.begin")
    pairs = pairs.select(*LINE, F.col("credit.txn").alias("credit"), F.col("debit.txn").alias("debit"), spent.alias("spent_minor"))
    return pairs.filter(F.col("spent_minor") > 0).distinct()
