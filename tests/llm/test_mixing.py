"""Mixing to target weights: targets by plain re-sharing, copies near them, reruns alike."""

from __future__ import annotations

from collections import defaultdict

import pytest

from riskbeam.llm.mixing import mix_sources, source_targets


def shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight; whatever exceeds a limit goes round again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    names += [None] if None in sizes else []
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        got = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if got[s] > most * sizes[s]]
        if not over:
            return fixed | got
        fixed |= {s: float(most * sizes[s]) for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 100},
    {"a": 10, "b": 1000, "c": 5, "d": 77, "é": 3000, "Z": 0},
    {"only": 9},
])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_copies_come_near_targets_and_reruns_agree(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 5}", 1 + i * i % 997) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    out = mix_sources(df).collect()
    taken, target = defaultdict(int), {}
    for r in out:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert len(out) == 6000
    for s in target:
        assert taken[s] == pytest.approx(target[s], rel=0.02)
    again = {(r.doc_id, r.copies) for r in mix_sources(df.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in out}


def test_odd_rows(spark):
    rows = [(None, None, 3, 1), (1, None, 0, 1), (1, "", 4, 1), (1, "", 4, 1), (2, "=x", 0, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, copies int")
    out = mix_sources(df).collect()
    assert len(out) == 5 and all(0 <= r.copies <= 2 for r in out)
    assert mix_sources(df.limit(0)).count() == 0
