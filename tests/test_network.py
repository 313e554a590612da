"""Transfer networks and sketches against brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

from riskbeam.operators import graph


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_small_graph(spark):
    # A chain, a star and a separate pair, with repeated and reversed edges.
    pairs = [(1, 2), (2, 3), (3, 4), (4, 5), (10, 11), (10, 12), (10, 13), (21, 20), (20, 21), (5, 4)]
    edges = spark.createDataFrame([(max(a, b), min(a, b)) for a, b in pairs], "hi bigint, lo bigint")
    got = {r["ID"]: (r["group_id"], r["group_size"]) for r in graph.connected_components(edges).collect()}
    assert got == _union_find(pairs)


def _pagerank_brute_force(pairs_w, seeds, d=0.85, iters=2000):
    nbrs = defaultdict(dict)
    for (a, b), w in pairs_w.items():
        nbrs[a][b] = nbrs[a].get(b, 0) + w
        nbrs[b][a] = nbrs[b].get(a, 0) + w
    nodes = sorted(nbrs)
    seeds = [s for s in seeds if s in nbrs]
    t = {n: (1 / len(seeds) if n in seeds else 0.0) for n in nodes}
    s = dict(t)
    for _ in range(iters):
        new = {n: (1 - d) * t[n] for n in nodes}
        dm = 0.0
        for n in nodes:
            tot = sum(nbrs[n].values())
            if tot <= 0:
                dm += s[n]
                continue
            for m, w in nbrs[n].items():
                new[m] += d * s[n] * w / tot
        for n in nodes:
            new[n] += d * dm * t[n]
        s = new
    return s


def test_pagerank_small_graph(spark):
    # Made-up weighted transfers, including a zero-weight edge.
    w = {(2, 1): 100, (3, 2): 50, (4, 3): 0, (6, 5): 10}
    edges = spark.createDataFrame([(a, b, x) for (a, b), x in w.items()], "hi bigint, lo bigint, weight bigint")
    seeds = spark.createDataFrame([(1,), (4,)], "ID bigint")
    got = {r["ID"]: r["score"] for r in graph.personalized_pagerank(edges, seeds).collect()}
    want = _pagerank_brute_force(w, [1, 4])
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-8 for k in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_needs_few_rounds(spark, monkeypatch):
    """A long chain with a zero-weight end: repeating the formula alone takes over 100 rounds."""
    monkeypatch.setattr(graph, "MAX_ROUNDS", 50)
    w = {(i + 1, i): 10 + i % 7 for i in range(1, 60)} | {(101, 100): 0}
    edges = spark.createDataFrame([(a, b, x) for (a, b), x in w.items()], "hi bigint, lo bigint, weight bigint")
    seeds = spark.createDataFrame([(1,), (30,), (100,)], "ID bigint")
    got = {r["ID"]: r["score"] for r in graph.personalized_pagerank(edges, seeds).collect()}
    want = _pagerank_brute_force(w, [1, 30, 100])
    assert set(got) == set(want) and min(got.values()) >= 0
    assert sum(abs(got[k] - want[k]) for k in want) < 1e-9
