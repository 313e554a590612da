"""The inventory of replaced versions."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from riskbeam.plans.archives import archive_inventory
from riskbeam.sources.publish import publish_snapshot, replace_table, stage


def _files(folder: str) -> dict[str, int]:
    return {os.path.join(at, name): os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}


def test_versions_are_listed_and_kept(spark, scratch):
    report, table, once = (os.path.join(scratch, name) for name in ("report", "table", "once"))
    text = spark.createDataFrame([("two\nlines, \"quoted\"", None), ("", "x")], "a string, b string")
    for day, rows in enumerate([text, text.limit(0), text.limit(1), text], 1):
        publish_snapshot(rows, report, f"2025-01-0{day} 00:00:00")
    stage(text, report, "2025-01-05 00:00:00")
    publish_snapshot(text, report, "2025-01-06 12:00:00")  # sets the unfinished write of the 5th aside
    replace_table(spark.range(5), table, run_id="2025-01-02 00:00:00")
    replace_table(spark.range(6), table)
    replace_table(spark.range(7), table)
    replace_table(spark.range(3), once)
    before = _files(scratch)
    outputs = {"report": (report, "csv"), "table": (table, "parquet"), "once": (once, "parquet")}
    got = archive_inventory(spark, outputs, datetime(2025, 1, 10, 6)).orderBy("output", "version").collect()
    reports = [(r.version, r.written_at.day, r.age_days, r.rows) for r in got if r.output == "report"]
    assert reports == [(1, 4, 6, 2), (2, 3, 7, 1), (3, 2, 8, 0), (4, 1, 9, 2)]
    tables = [r for r in got if r.output == "table"]
    assert [r.rows for r in tables] == [6, 5] and tables[1].written_at == datetime(2025, 1, 2)
    assert abs(tables[0].written_at - datetime.now(timezone.utc).replace(tzinfo=None)).days == 0  # no run time kept: when its files were complete
    assert len(got) == 6 and _files(scratch) == before
    for r in got:
        stored = {p: n for p, n in before.items() if p.startswith(r.path + "/") and not p.endswith(".crc")}
        assert r.bytes == sum(stored.values())
    assert archive_inventory(spark, {"once": (once, "parquet")}, datetime(2025, 1, 10)).isEmpty()
