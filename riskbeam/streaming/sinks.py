"""A keyed result table fed by streaming micro-batches.

Every micro-batch writes only the keys it changed, into its own folder named
by the batch id; a retried batch writes a newer version of that folder and
readers take the newest complete one, so replays never double-count. The
current table is, per key, the row from the latest batch. Writes stay
proportional to the batch, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.sources import versioned
from riskbeam.sources.filesystem import FileSystem
from riskbeam.sources.storage import join_path

BATCH_COLUMN = "_batch"


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records one micro-batch's changed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")),
                                join_path(table, f"batch={batch_id:012d}"))

    return write


def _batch_paths(spark: SparkSession, table: str, after: int = -1) -> list[str]:
    """Newest complete version of every batch folder with an id above ``after``."""
    paths = []
    for d in FileSystem(spark).list_dirs(table):
        if d.startswith("batch=") and int(d[len("batch="):]) > after:
            v = versioned.current_version(spark, join_path(table, d))
            if v is not None:
                paths.append(join_path(table, d, f"v={v:08d}"))
    return paths


def _latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max(F.struct(BATCH_COLUMN, *others)).alias("s")
    return rows.groupBy(*keys).agg(latest).select(*keys, F.col(f"s.{BATCH_COLUMN}"), *[F.col(f"s.{c}") for c in others])


def read_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """The compacted snapshot (if any) plus every batch written after it."""
    snapshot = versioned.read_current(spark, join_path(table, "compacted"))
    covered = -1
    frames = []
    if snapshot is not None:
        covered = snapshot.agg(F.max(BATCH_COLUMN)).collect()[0][0]
        covered = -1 if covered is None else covered
        frames.append(snapshot)
    paths = _batch_paths(spark, table, covered)
    if paths:
        frames.append(spark.read.parquet(*paths))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_keyed(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame | None:
    """The current table: per key, the row written by the latest micro-batch."""
    rows = read_rows(spark, table)
    if rows is None:
        return None
    return _latest_per_key(rows, keys).drop(BATCH_COLUMN)


def compact(spark: SparkSession, table: str, keys: Sequence[str]) -> None:
    """Fold the batch folders into one snapshot so later reads skip them.

    The snapshot is a new version of ``compacted`` holding the latest row per
    key and the batch it came from; reads take it plus only the batches
    written after it. Nothing is deleted, and compacting while the stream
    runs is safe: a batch written meanwhile has a higher id and is still read.
    """
    rows = read_rows(spark, table)
    if rows is not None:
        versioned.write_version(_latest_per_key(rows, keys), join_path(table, "compacted"))
