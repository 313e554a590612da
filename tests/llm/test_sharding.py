"""Jump consistent hashing: fair shards, gapless slots, and moves only into a new shard."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from riskbeam.llm.sharding import assign_shards, jump_shard, write_shards


def test_shards_are_fair_and_slots_gapless(spark):
    rows = assign_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), 40).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 400 < min(map(len, slots.values())) and max(map(len, slots.values())) < 600
    assert 350 < sum(r.grown_shard == 40 for r in rows) < 630


def test_every_further_shard_takes_rows_only_into_itself(spark):
    counts = [1, 2, 3, 31, 32, 33, 34, 100, 101]
    df = spark.range(3000).select(*(jump_shard(F.col("id"), n).alias(str(n)) for n in counts))
    for r in df.collect():
        for n in counts:
            assert 0 <= r[str(n)] < n
        for n in (1, 2, 31, 32, 33, 100):
            assert r[str(n + 1)] in (r[str(n)], n)


def test_odd_rows(spark):
    rows = [(None, "a", 1), (None, "b", 2), (5, None, 3), (5, None, 3), (7, "", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, Slot int")
    out = assign_shards(df, 3).collect()
    assert len(out) == 5 and assign_shards(df.limit(0), 3).count() == 0
    assert len({r.shard for r in out if r.doc_id is None}) == 1 == len({r.shard for r in out if r.doc_id == 5})
    assert Counter((r.shard, r.slot) for r in out).most_common(1)[0][1] == 1


def test_written_shards_hold_every_row_once(spark, scratch):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    write_shards(df, f"{scratch}/out", shards=4, files=2)
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted(r.doc_id for r in back.collect()) == list(range(500))
    assert back.select("shard").distinct().count() == 4
