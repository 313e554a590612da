"""Comparison helpers for tests: Spark results against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter


def _norm(v, ndigits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, ndigits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, ndigits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns=None):
    """Rows as tuples in ``columns`` order, picked by exact (case-sensitive) name."""
    names = df.columns
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_norm(r[i]) for i in idx) for r in df.collect()]


def rows_of_duck(con, sql, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def assert_same_rows(actual, expected):
    a, b = Counter(actual), Counter(expected)
    extra = list((a - b).elements())[:5]
    missing = list((b - a).elements())[:5]
    assert not extra and not missing, f"extra={extra}\nmissing={missing}"


def shuffles_of(spark, job, *args) -> list[str]:
    """Keys of each shuffle by key that a job's plan writes; one that is read again counts once."""
    spark.conf.set("spark.sql.adaptive.enabled", False)  # an adaptive plan shows what it reads again only while it runs
    try:
        plan = job(*args)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"[-:] Exchange hashpartitioning\((.*), \d+\)", plan)]


def blocks_with_one_code() -> list[bytes]:
    """Two different blocks of 64 bytes with the same ``xxhash64``: the second stripe makes up for the first."""
    size, p1, p2 = 1 << 64, 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F

    def after(word: int) -> int:
        x = (42 + p1 + p2 + word * p2) % size
        return (x << 31 | x >> 33) * p1 % size

    words = [(1, 5), (2, (5 + (after(1) - after(2)) * pow(p2, -1, size)) % size)]
    return [b"".join(w.to_bytes(8, "little") + bytes(24) for w in pair) for pair in words]
