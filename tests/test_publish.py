"""Publishing with a backup, recovery after stops, and the file-to-file run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from riskbeam.plans import ratings
from riskbeam.sources import publish
from riskbeam.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of_spark


def _report(spark, n):
    return spark.createDataFrame([(str(n), f"run{n}")], "ID string, ratings string")


def _read(spark, path):
    return [tuple(r) for r in spark.read.option("header", True).csv(path).collect()]


def test_first_second_third_publish(spark, scratch):
    out = os.path.join(scratch, "report")
    publish.publish_snapshot(_report(spark, 1), out, "r1")
    assert _read(spark, out) == [("1", "run1")] and not os.path.exists(out + "_bkp")
    publish.publish_snapshot(_report(spark, 2), out, "r2")
    assert _read(spark, out) == [("2", "run2")] and _read(spark, out + "_bkp") == [("1", "run1")]
    publish.publish_snapshot(_report(spark, 3), out, "r3")
    assert _read(spark, out) == [("3", "run3")] and _read(spark, out + "_bkp") == [("2", "run2")]
    # Rerunning a completed run changes nothing.
    publish.publish_snapshot(_report(spark, 3), out, "r3")
    assert _read(spark, out) == [("3", "run3")] and _read(spark, out + "_bkp") == [("2", "run2")]


def test_failed_write_leaves_snapshots_unchanged(spark, scratch):
    out = os.path.join(scratch, "report")
    publish.publish_snapshot(_report(spark, 1), out, "r1")
    publish.publish_snapshot(_report(spark, 2), out, "r2")
    failing = _report(spark, 3).select(F.col("ID"), F.raise_error(F.lit("write fails")).cast("string").alias("ratings"))
    with pytest.raises(Exception):
        publish.publish_snapshot(failing, out, "r3")
    assert _read(spark, out) == [("2", "run2")] and _read(spark, out + "_bkp") == [("1", "run1")]
    publish.publish_snapshot(_report(spark, 3), out, "r3")
    assert _read(spark, out) == [("3", "run3")] and _read(spark, out + "_bkp") == [("2", "run2")]


def test_sql_over_feeds_sees_cleaned_views(spark, small_dir):
    from riskbeam.plans import sql

    out = sql.sql_over_feeds(spark, small_dir, "SELECT count(*) AS n FROM customer_details WHERE ID LIKE ' %'")
    assert out.collect()[0]["n"] == 0
    n = sql.sql_over_feeds(spark, small_dir, "SELECT count(*) AS n FROM customer_details").collect()[0]["n"]
    assert n == read_table(spark, small_dir, "customer_details").count()
    assert sql.sql_over_feeds(spark, small_dir).count() > 0


@pytest.mark.parametrize("failing_call", [1, 2])
def test_failed_rename_recovers_on_rerun(spark, scratch, monkeypatch, failing_call):
    from riskbeam.sources.filesystem import FileSystem

    out = os.path.join(scratch, "report")
    publish.publish_snapshot(_report(spark, 1), out, "r1")
    publish.publish_snapshot(_report(spark, 2), out, "r2")
    real = FileSystem.rename
    calls = {"n": 0}

    def flaky(self, src, dst):
        if src.endswith("_bkp") or dst.endswith("_archive") or "_archive/" in dst:
            return real(self, src, dst)
        calls["n"] += 1
        if calls["n"] == failing_call:
            raise OSError("rename failed")
        return real(self, src, dst)

    monkeypatch.setattr(FileSystem, "rename", flaky)
    with pytest.raises(OSError):
        publish.publish_snapshot(_report(spark, 3), out, "r3")
    monkeypatch.setattr(FileSystem, "rename", real)
    publish.publish_snapshot(_report(spark, 3), out, "r3")
    assert _read(spark, out) == [("3", "run3")] and _read(spark, out + "_bkp") == [("2", "run2")]


def test_sink_overwrite_replaces_what_readers_see(spark, small_dir, scratch):
    from riskbeam.plans import steps

    target = os.path.join(scratch, "sink")
    stamp = "2024-01-01 00:00:00"
    expected = rows_of_spark(ratings.customer_risk_ratings(spark, small_dir, run_ts=stamp))
    steps.sink_overwrite(spark, small_dir, target=target, run_ts="2023-01-01 00:00:00")
    second = steps.sink_overwrite(spark, small_dir, target=target, run_ts=stamp)
    assert_same_rows(rows_of_spark(second), expected)
