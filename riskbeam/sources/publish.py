"""Publishing a report folder while keeping the previous one as a backup.

Layout for a live folder ``P``:

* ``P`` - the live report, with a ``_RUN`` marker naming the run that made it;
* ``P_bkp`` - the report of the run before;
* ``P_ina`` - staging for a run in progress;
* ``P_archive/<name>`` - superseded backups and abandoned staging folders.
  Nothing is ever deleted; retention of the archive is left to the operator.

A publish writes staging, moves the live folder to the backup (after moving
the old backup to the archive) and moves staging live. Each step checks its
outcome, and a rerun repairs whatever an interrupted run left behind: a
missing live folder is restored from the backup, leftover staging is set
aside and rebuilt, and rerunning a run that already completed changes
nothing. Object stores rename by copying, so the moves are not atomic there;
one writer per report folder is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskbeam.sources.filesystem import FileSystem

RUN_MARKER = "_RUN"


def _paths(path: str) -> dict[str, str]:
    base = path.rstrip("/")
    return {"live": base, "backup": base + "_bkp", "staging": base + "_ina", "archive": base + "_archive"}


def write_table(df: DataFrame, path: str, fmt: str = "csv", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new folder in any Spark format; CSV gets a header.

    Values are written exactly: the CSV writer's default trimming of outer
    whitespace is switched off so tabs and padding survive.
    """
    writer = df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("quote", '"')
            .option("escape", '"')
        )
    writer.save(path)


def replace_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    aside: str | None = None,
    run_id: str | None = None,
) -> None:
    """Write ``df`` so that ``path`` holds its rows and nothing else.

    The new files are written beside the target and moved in once complete. What
    was there before is moved to ``aside`` (default: ``<path>_archive``), so
    nothing is deleted and a failed write leaves the target as it was. A
    ``run_id`` is kept with the files, as ``publish_snapshot`` does.
    """
    fs, path = FileSystem(df.sparkSession), path.rstrip("/")
    aside, run = aside or f"{path}_archive", uuid.uuid4().hex[:12]
    finish_replacing(df.sparkSession, path, aside)
    write_table(df, f"{aside}/new-{run}", fmt, partition_by)
    if run_id is not None:
        fs.write_text(f"{aside}/new-{run}/{RUN_MARKER}", run_id)
    fs.mkdirs(path.rpartition("/")[0])
    if fs.exists(path):
        fs.rename(path, f"{aside}/old-{run}")
    fs.rename(f"{aside}/new-{run}", path)


def finish_replacing(spark: SparkSession, path: str, aside: str | None = None) -> None:
    """Move the new files in if a run stopped after it had moved the old ones out."""
    fs, path = FileSystem(spark), path.rstrip("/")
    aside = aside or f"{path}_archive"
    if fs.exists(path):
        return
    there = fs.list_dirs(aside)
    for run in (name.removeprefix("new-") for name in there if name.startswith("new-")):
        if f"old-{run}" in there:
            fs.rename(f"{aside}/new-{run}", path)
            return


def merge_into(
    spark: SparkSession, path: str, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge ``batch`` into the Parquet table at ``path`` and return the table.

    ``reduce`` turns all rows of a key into those to keep. As long as that
    depends on the set of rows alone, batches may come twice or in any order. One
    Spark job reads the table and the batch and writes the new table, which then
    takes the old one's place; one writer at a time is assumed.
    """
    finish_replacing(spark, path)
    if FileSystem(spark).exists(path):
        present = spark.read.parquet(path)
        batch = present.unionByName(batch.select(*present.columns))
    replace_table(reduce(batch), path)
    return spark.read.parquet(path)


def _archive(fs: FileSystem, src: str, archive: str, label: str) -> None:
    fs.mkdirs(archive)
    fs.rename(src, f"{archive}/{label}-{uuid.uuid4().hex[:12]}")


def recover(spark, path: str) -> None:
    """Repair what an interrupted publish left behind.

    If the live folder is missing but a backup exists, the run stopped between
    its two moves: the backup is the last complete report and goes back live.
    """
    fs = FileSystem(spark)
    p = _paths(path)
    if not fs.exists(p["live"]) and fs.exists(p["backup"]):
        fs.rename(p["backup"], p["live"])


def replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders with what was once at ``path``: the backup and the archive, without writes that never went live."""
    fs, p = FileSystem(spark), _paths(path)
    archived = [f"{p['archive']}/{name}" for name in fs.list_dirs(p["archive"]) if name.startswith(("old-", "backup-"))]
    return [p["backup"], *archived] if fs.exists(p["backup"]) else archived


def published_run(spark, path: str) -> str | None:
    """The run id recorded in the live folder, if any."""
    return FileSystem(spark).read_text(_paths(path)["live"] + "/" + RUN_MARKER)


def stage(df: DataFrame, path: str, run_id: str, fmt: str = "csv") -> str:
    """Write the new report to staging, setting aside any leftover staging first."""
    fs = FileSystem(df.sparkSession)
    p = _paths(path)
    if fs.exists(p["staging"]):
        _archive(fs, p["staging"], p["archive"], "staging")
    write_table(df, p["staging"], fmt)
    fs.write_text(p["staging"] + "/" + RUN_MARKER, run_id)
    return p["staging"]


def rotate_live_to_backup(spark, path: str) -> None:
    """Move the live report to the backup; an older backup goes to the archive."""
    fs = FileSystem(spark)
    p = _paths(path)
    if not fs.exists(p["live"]):
        return
    if fs.exists(p["backup"]):
        _archive(fs, p["backup"], p["archive"], "backup")
    fs.rename(p["live"], p["backup"])


def promote_staging(spark, path: str) -> None:
    """Move the staged report live."""
    fs = FileSystem(spark)
    p = _paths(path)
    fs.rename(p["staging"], p["live"])


def publish_snapshot(df: DataFrame, path: str, run_id: str, fmt: str = "csv") -> None:
    """Publish ``df`` at ``path``, keeping the previous report as ``path_bkp``.

    On a first run there is no backup. If writing the report fails, the live
    and backup folders are untouched. Rerunning a run (same ``run_id``) that
    already completed leaves both folders as they are.
    """
    spark = df.sparkSession
    recover(spark, path)
    if published_run(spark, path) == run_id:
        return
    stage(df, path, run_id, fmt)
    rotate_live_to_backup(spark, path)
    promote_staging(spark, path)
