"""Where jobs keep the tables and checkpoints they write between steps.

Jobs write to the shared folder that the cluster names in
``spark.checkpoint.dir``, so any executor can read what another wrote and a
lost executor never takes intermediate results with it. Only when a session
has no such folder (a laptop or a test) is one created locally, once per
session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    getter = getattr(sc, "getCheckpointDir", None)
    current = getter() if getter is not None else None
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local-mode session without one (a laptop or a test) gets a fresh local
    folder. On a cluster a folder on one machine would be invisible to the
    executors, so the setting is required there.
    """
    current = _configured_dir(spark)
    if current is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskbeam-checkpoints-"))
        current = _configured_dir(spark)
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return join_path(shared_dir(spark), "riskbeam", f"{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
    return os.path.join(base, *parts)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps start from the files, so a lost executor costs no
    recalculation, and values such as generated ids stay what they were. Unlike
    a sum, the table has no partitioning of its own: a join with it shuffles
    both sides, and adaptive execution can then split a very frequent key.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so each round starts from stored data instead of
    replaying every earlier round, and so a lost executor only costs the
    current round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
