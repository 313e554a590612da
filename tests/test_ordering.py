"""Bucketed per-key ordering against a brute-force walk of each key's rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from riskbeam.operators.ordering import next_and_running


def test_next_and_running_brute_force(spark):
    # Made-up timelines: one key with many rows over many days (the hot key),
    # rows sharing a time (broken by the tie column) and a key with one row.
    rnd = random.Random(5)
    rows = []
    start = datetime(2024, 1, 1)
    for i in range(600):
        key = 1 if i % 3 else rnd.choice([2, 3])
        rows.append((key, start + timedelta(hours=rnd.randrange(0, 24 * 40)), i, rnd.choice([0, 1])))
    rows.append((9, start, 999, 1))
    rows.append((1, rows[0][1], 1000, 1))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, tie bigint, w int")
    out = {r["tie"]: (r["next_ts"], r["running"]) for r in next_and_running(df, ["k"], "ts", "tie", weight="w").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        total = 0
        for i, r in enumerate(mine):
            total += r[3]
            expected[r[2]] = (mine[i + 1][1] if i + 1 < len(mine) else None, total)
    assert out == expected
