"""Rows numbered without gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash cells into which a group is dealt for numbering. A group of 10 billion
# rows then gives tasks of some 10 million small rows, and the table of cells
# has at most this many rows for each group and band.
CELLS = 1024


def numbered(df: DataFrame, group: str, order: list[str], name: str, band: Column | None = None) -> DataFrame:
    """Add ``name``, a gapless number from 0 for each row within its ``group``.

    Numbers follow ``band`` where one is given, and are otherwise arbitrary but
    the same in every run. No task holds a whole group: rows are dealt into
    hash cells, numbered there, and shifted by the rows in earlier cells.
    ``group`` must not be null; rows equal in all of ``order`` are
    interchangeable.
    """
    d = df.withColumn("_band", F.lit(0) if band is None else band)
    d = d.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(CELLS)))
    earlier = Window.partitionBy(group).orderBy("_band", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        d.groupBy(group, "_band", "_cell")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_band", "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(group, "_band", "_cell").orderBy(*order)
    return (
        d.withColumn("_inside", F.row_number().over(inside))
        .join(cells, [group, "_band", "_cell"])
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_band", "_cell", "_before", "_inside")
    )
