"""Keyed tables kept as numbered, immutable versions.

A table folder holds ``v=<n>`` sub-folders; the current version is the
highest one whose write completed (Spark's ``_SUCCESS`` marker), so a job
that dies mid-write leaves the previous version current. Merging a batch
writes the next version from the current one plus the batch, reduced by key;
because the reduction is a pure function of the set of rows, merging the same
batch again, or batches in another order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskbeam.sources.filesystem import FileSystem
from riskbeam.sources.storage import join_path

_PREFIX = "v="


def _versions(fs: FileSystem, table: str, complete_only: bool = True) -> list[int]:
    found = []
    for name in fs.list_dirs(table):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if not complete_only or fs.is_complete(join_path(table, name)):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> int | None:
    versions = _versions(FileSystem(spark), table)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The table's current version, or ``None`` when nothing was written yet."""
    v = current_version(spark, table)
    if v is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return spark.read.parquet(join_path(table, f"{_PREFIX}{v:08d}"))


def next_version_path(spark: SparkSession, table: str) -> str:
    """Folder for the table's next version; numbers of unfinished writes are skipped too."""
    existing = _versions(FileSystem(spark), table, complete_only=False)
    nxt = (existing[-1] + 1) if existing else 1
    return join_path(table, f"{_PREFIX}{nxt:08d}")


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the table's next version and return that version, read back."""
    spark = df.sparkSession
    path = next_version_path(spark, table)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``batch`` into the table: next version = ``reduce(current ∪ batch)``."""
    current = read_current(spark, table)
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return write_version(reduce(rows), table)
