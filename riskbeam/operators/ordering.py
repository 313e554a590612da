"""Per-key ordered calculations that never put one key's whole history in one task.

A window partitioned by customer sends all of one customer's rows to a
single task. These helpers cut each key's timeline into time buckets: a
window inside each (key, bucket) does the local work, and a window over the
per-bucket summaries (one row per key and bucket) carries the state across
buckets. A task then holds at most one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def next_and_running(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie: str,
    weight: str | None = None,
    next_name: str = "next_ts",
    running_name: str = "running",
    unit: str = "day",
) -> DataFrame:
    """Add the key's next ``ts`` in (ts, tie) order and, optionally, a running sum of ``weight``.

    ``next_name`` is the time of the key's next row (null for its last row);
    ``running_name`` is the sum of ``weight`` over the key's rows up to and
    including this one. Rows whose key or ``ts`` is null are not supported.
    """
    d = df.withColumn(_BUCKET, F.date_trunc(unit, F.col(ts)))
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(ts, tie)
    d = d.withColumn("__next_in", F.lead(ts).over(inside))
    aggs = [F.min(ts).alias("__first")]
    if weight is not None:
        d = d.withColumn(
            "__run_in", F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        aggs.append(F.sum(weight).alias("__bucket_weight"))
    buckets = d.groupBy(*keys, _BUCKET).agg(*aggs)
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    cols = [*keys, _BUCKET, F.lead("__first").over(across).alias("__next_first")]
    if weight is not None:
        before = F.sum("__bucket_weight").over(across.rowsBetween(Window.unboundedPreceding, -1))
        cols.append(F.coalesce(before, F.lit(0)).alias("__before"))
    buckets = buckets.select(*cols)
    out = d.join(buckets, [*keys, _BUCKET]).withColumn(next_name, F.coalesce("__next_in", "__next_first"))
    drop = ["__next_in", "__next_first", _BUCKET]
    if weight is not None:
        out = out.withColumn(running_name, F.col("__before") + F.col("__run_in"))
        drop += ["__before", "__run_in"]
    return out.drop(*drop)
