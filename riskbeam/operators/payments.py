"""Payment orders: money that returns to its sender, and payments that recur."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.sources.storage import stored

SERIES = ["PAYER_ID", "PAYEE_ID", "CURRENCY"]
# Periods of recurring payments: name, least and most days between neighbouring dates.
PERIODS = [("weekly", 6, 8), ("fortnightly", 13, 15), ("monthly", 27, 33)]


def round_trips(orders: DataFrame, days: int = 7, max_loss_percent: int = 10) -> DataFrame:
    """Chains of three to five payments that bring money back to its first payer within ``days``.

    Each payment is later than the one before, in the same currency, and passes
    on its amount less at most ``max_loss_percent``. All payers differ. A round
    trip is an open chain of two or three payments and a chain that leads from its
    end to its start, so open chains of four never arise. Chains meet by party,
    currency, span of time and band of amounts, which spreads the payments of a
    very busy party over many tasks.
    """
    kept = 100 - Decimal(str(max_loss_percent))
    # A little wider than the largest loss, so that rounding never lets an amount skip a band.
    width = 1e-9 - math.log(kept / 100) * (1 + 1e-9) if kept > 0 else math.inf

    def span(at: str) -> Column:
        return F.floor(F.unix_date(F.to_date(at)) / days)

    def band(amount: str) -> Column:
        return F.floor(F.log(F.col(amount)) / width)

    def joined(chain: DataFrame, following: DataFrame, closing: bool) -> DataFrame:
        """``chain`` continued by what may follow it; ``closing`` asks for a return to its start."""
        spans = F.array(span("last_ts"), span("last_ts") + 1)
        bands = F.array(band("returned_minor"), band("returned_minor") - 1)
        left = chain.select("*", F.explode(spans).alias("span")).select("*", F.explode(bands).alias("band"))
        right = following.select(
            F.col("ID").alias("end"), "CURRENCY", span("first_ts").alias("span"), band("sent_minor").alias("band"),
            *(F.col(c).alias(f"next_{c}") for c in following.columns if c != "CURRENCY"),
        )
        amount, before = F.col("next_sent_minor").cast("decimal(20,0)"), F.col("returned_minor").cast("decimal(20,0)")
        follows = (
            (F.col("next_first_ts") > F.col("last_ts"))
            & (F.col("next_last_ts") <= F.col("first_ts") + F.make_dt_interval(F.lit(days)))
            & (amount <= before)
            & (amount * 100 >= before * F.lit(kept))
            & ~F.arrays_overlap("payers", "next_payers")
        )
        back = F.col("next_end") == F.col("ID")
        ends = back if closing else ~F.array_contains("payers", F.col("next_end"))
        return left.join(right, ["end", "CURRENCY", "span", "band"]).filter(follows & ends).select(
            F.concat("orders", "next_orders").alias("orders"), F.concat("payers", "next_payers").alias("payers"), "ID",
            F.col("next_end").alias("end"), "CURRENCY", "sent_minor", F.col("next_returned_minor").alias("returned_minor"),
            "first_ts", F.col("next_last_ts").alias("last_ts"),
        )

    one = orders.filter((F.col("AMOUNT_MINOR") > 0) & (F.col("PAYER_ID") != F.col("PAYEE_ID"))).select(
        F.array("ORDER_ID").alias("orders"), F.array("PAYER_ID").alias("payers"), F.col("PAYER_ID").alias("ID"),
        F.col("PAYEE_ID").alias("end"), "CURRENCY", F.col("AMOUNT_MINOR").alias("sent_minor"),
        F.col("AMOUNT_MINOR").alias("returned_minor"), F.col("PAID_TS").alias("first_ts"), F.col("PAID_TS").alias("last_ts"),
    )
    one = stored(one.distinct(), "payments")
    two = stored(joined(one, one, closing=False), "payment-chains")
    three = joined(two, one, closing=False)
    trips = joined(two, one, closing=True).unionByName(joined(two, two, closing=True))
    return trips.unionByName(joined(three, two, closing=True)).select(
        F.array_join(F.transform("orders", lambda o: o.cast("string")), ">").alias("orders"), "ID",
        F.size("orders").alias("parties"), "CURRENCY", "sent_minor", "returned_minor", "first_ts", "last_ts",
    )


def recurring(orders: DataFrame, as_of: date) -> DataFrame:
    """Series of payments with one payer, payee and currency whose dates recur, and whether they have stopped.

    A series recurs if it has four dates or more and three quarters of the gaps
    between neighbouring dates fit one of ``PERIODS``. It has stopped if more days
    than the period's longest gap have passed since its last date. Payments
    become one row for each date first, so a series has as many dates as there are
    days, however many its payments. The usual amount is the most frequent one,
    of equally frequent ones the largest.
    """
    paid = orders.filter(F.to_date("PAID_TS") < F.lit(as_of))
    paid = paid.select("ORDER_ID", *SERIES, F.to_date("PAID_TS").alias("day"), "AMOUNT_MINOR").distinct()
    paid = paid.groupBy(*SERIES, "day", "AMOUNT_MINOR").agg(F.count(F.lit(1)).alias("n"))
    dates = paid.groupBy(*SERIES, "day").agg(F.sum("n").alias("n")).groupBy(*SERIES)
    dates = dates.agg(F.sum("n").alias("payments"), F.array_sort(F.collect_list("day")).alias("days"))
    dates = dates.filter(F.size("days") >= 4)
    gaps = F.zip_with(F.slice("days", 2, F.size("days") - 1), F.slice("days", 1, F.size("days") - 1), F.datediff)

    def fits(least: int, most: int) -> Column:
        return F.size(F.filter("gaps", lambda gap: gap.between(least, most))) * 4 >= F.size("gaps") * 3

    period = F.coalesce(*(F.when(fits(a, b), F.struct(F.lit(name).alias("name"), F.lit(b).alias("most"))) for name, a, b in PERIODS))
    found = dates.withColumn("gaps", gaps).withColumn("period", period).filter(F.col("period").isNotNull())
    amounts = paid.groupBy(*SERIES, "AMOUNT_MINOR").agg(F.sum("n").alias("n")).groupBy(*SERIES)
    amounts = amounts.agg(F.max(F.struct("n", "AMOUNT_MINOR")).alias("usual"))
    last = F.element_at("days", -1)
    return found.join(amounts, SERIES).select(
        *SERIES, F.col("period.name").alias("period"), "payments", F.element_at("days", 1).alias("first_date"),
        last.alias("last_date"), F.col("usual.AMOUNT_MINOR").alias("usual_minor"),
        (F.datediff(F.lit(as_of), last) > F.col("period.most")).alias("stopped"),
    )
