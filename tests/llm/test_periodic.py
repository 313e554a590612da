"""Periodic runs against a search over every period."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskbeam.llm.periodic import find_runs, periodic_runs, run_figures


def by_every_period(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > begin and end + period - begin >= max(6, 4 * period):
                found.setdefault((begin, end + period), period)
            begin = end + 1
    return sorted(((b, e - b, p) for (b, e), p in found.items()), key=lambda run: (run[0], run[2]))


@st.composite
def repetitive(draw):
    words = []
    for _ in range(draw(st.integers(0, 5))):
        root = draw(st.lists(st.integers(0, draw(st.sampled_from([1, 3, 40]))), min_size=1, max_size=40))
        size = draw(st.integers(1, 7 * len(root)))
        words += (root * 7)[:size]
    return words


@settings(max_examples=500, deadline=None)
@given(st.lists(repetitive(), max_size=4))
def test_runs(texts):
    assert find_runs([np.array(t, np.int64) for t in texts]) == [by_every_period(t) for t in texts]


def test_texts_with_and_without_runs(spark):
    texts = [None, "", " \n", "one", "a b " * 4, "x " * 100_000 + "y", "to be or not to be", "ab ab ab ab ab"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)] + [(6, texts[6], "mine")],
                                 "doc_id bigint, text string, runs string")
    found = periodic_runs(docs)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one"), 4: ([(0, 8, 2)], "a b"), 5: ([(0, 100_000, 1)], "x y"),
                   6: ([], texts[6]), 7: ([], texts[7])}
    figures = {r.doc_id: r for r in run_figures(found).collect()}
    assert figures[4].exponent_milli == 4000 and figures[1].n_runs == 0 and figures[1].start is None
    assert periodic_runs(docs.limit(0)).count() == 0
