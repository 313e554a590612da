"""Approximate answers for large transaction volumes: distinct counts, quantiles, heavy hitters.

Sketches are mergeable aggregation states, so they aggregate partially on
every executor and a customer or channel with a very large share of rows
costs one small sketch per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.sources.storage import cut_lineage

# Accuracy of the quantile sketch: rank error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_counterparties(txns: DataFrame) -> DataFrame:
    """Distinct counterparties per customer.

    Counted exactly over distinct pairs: a sketch rests on hashed values, which
    collide now and then even among a hundred. Repeats, replayed rows among
    them, collapse on each executor first, so a busy customer costs little.
    """
    return (
        txns.filter(F.col("COUNTERPARTY_ID").isNotNull())
        .select("ID", "COUNTERPARTY_ID")
        .distinct()
        .groupBy("ID")
        .agg(F.count(F.lit(1)).alias("counterparties"))
    )


def amount_quantiles(deduped: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per channel and currency."""
    q = F.percentile_approx("AMOUNT_MINOR", [0.5, 0.9, 0.99], accuracy)
    return (
        deduped.groupBy("CHANNEL", "CURRENCY")
        .agg(F.count(F.lit(1)).alias("txns"), q.alias("q"))
        .select(
            "CHANNEL",
            "CURRENCY",
            "txns",
            F.col("q")[0].cast("bigint").alias("p50_minor"),
            F.col("q")[1].cast("bigint").alias("p90_minor"),
            F.col("q")[2].cast("bigint").alias("p99_minor"),
        )
    )


def heavy_hitters(deduped: DataFrame, share: float = 0.01) -> DataFrame:
    """Counterparties in at least ``share`` of all rows with a counterparty.

    Counts are exact: a grouped count aggregates partially on every executor
    (so the one dominant counterparty is summed locally before the shuffle),
    and only the grand total is brought to the driver, as one number.
    """
    rows = deduped.filter(F.col("COUNTERPARTY_ID").isNotNull())
    # Materialised once: the grand total and the filter both read the counts.
    counts = cut_lineage(rows.groupBy("COUNTERPARTY_ID").agg(F.count(F.lit(1)).alias("est_rows")))
    total = counts.agg(F.sum("est_rows")).collect()[0][0] or 0
    return counts.filter(F.col("est_rows") >= F.lit(share * total)).select(
        "COUNTERPARTY_ID", F.col("est_rows").cast("bigint")
    )
