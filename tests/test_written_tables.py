"""Written tables: replaced targets and merged batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskbeam.plans import changes
from riskbeam.sources.filesystem import FileSystem
from riskbeam.sources.publish import merge_into


def _largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_merged_batches_change_only_their_keys(spark, scratch):
    table = f"{scratch}/t"
    merge_into(spark, table, spark.range(200).select(F.col("id").alias("k"), F.lit(1).alias("v")), _largest)
    batch = spark.createDataFrame([(3, 7), (1000, 2), (3, 0)], "k bigint, v int")
    for _ in range(2):  # a second delivery changes no row
        out = {r.k: r.v for r in merge_into(spark, table, batch, _largest).collect()}
        assert len(out) == 201 and out[3] == 7 and out[1000] == 2 and out[4] == 1
    assert spark.read.parquet(table).count() == 201


def test_an_interrupted_merge_is_finished(spark, scratch, monkeypatch):
    table = f"{scratch}/t"
    rows = spark.range(50).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    merge_into(spark, table, rows, _largest)
    rename = FileSystem.rename
    for stop in (0, 1):  # before the old files are moved out, and after
        moves = []

        def stops(self, src, dst, moves=moves, stop=stop):
            if len(moves) == stop:
                raise OSError("stopped for the test")
            moves.append(src)
            rename(self, src, dst)

        monkeypatch.setattr(FileSystem, "rename", stops)
        with pytest.raises(OSError):
            merge_into(spark, table, rows.withColumn("v", F.lit(2 + stop)), _largest)
        monkeypatch.setattr(FileSystem, "rename", rename)
        out = merge_into(spark, table, rows.limit(1), _largest)
        assert out.count() == 50 and {r.v for r in out.collect()} == {1 + 2 * stop}


def test_a_repeated_run_stays_once_in_the_history(spark, small_dir, scratch):
    table = f"{scratch}/history"
    out = changes.ratings_history_append(spark, small_dir, second_run="2024-08-01 00:00:00", history_table=table)
    assert spark.read.parquet(table).count() == out.count() > 0
