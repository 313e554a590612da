"""Coarsening records until each shares its traits with many others (k-anonymity)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.sources.storage import stored

HIDDEN = "*"
# Records that one task writes for one combination of values.
PER_ROW = 100_000


def count_combinations(records: DataFrame) -> DataFrame:
    """Distinct rows of ``records`` and how many there are of each, in ``n``."""
    return records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("n"))


def coarsen(combinations: DataFrame, traits: Sequence[str], k: int = 10) -> DataFrame:
    """``combinations`` (text ``traits``, other columns and ``n``) of which each set of traits stands for ``k`` records.

    Records whose traits fewer than ``k`` share get ``*`` for the last trait and are
    counted again among themselves; then for the last two, and so on. What is
    rare even with all traits hidden is left out. Null is a value like others.
    """
    others = [c for c in combinations.columns if c not in {*traits, "n"}]
    alike, kept = Window.partitionBy(*traits), []
    for hidden in range(len(traits) + 1):
        if hidden:
            combinations = combinations.withColumn(traits[-hidden], F.lit(HIDDEN))
            combinations = combinations.groupBy(*traits, *others).agg(F.sum("n").alias("n"))
        sized = stored(combinations.withColumn("alike", F.sum("n").over(alike)), "trait-combinations")
        kept.append(sized.filter(F.col("alike") >= k).drop("alike"))
        combinations = sized.filter(F.col("alike") < k).drop("alike")
    return reduce(DataFrame.unionByName, kept)


def records_of(combinations: DataFrame) -> DataFrame:
    """One row per record: each combination ``n`` times, a frequent one from many tasks."""
    columns = [c for c in combinations.columns if c != "n"]
    first = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(PER_ROW))).alias("first")
    parts = combinations.select("*", first).withColumn("size", F.least(F.lit(PER_ROW), F.col("n") - F.col("first")))
    spread = parts.repartition(*columns, "first")
    return spread.select(*columns, F.explode(F.sequence(F.lit(1), F.col("size"))).alias("copy")).drop("copy")
