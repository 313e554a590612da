"""Repeated passages against a dictionary of every string of the wanted length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from riskbeam.llm.repeats import _by_count, remove_repeats
from tests.helpers import blocks_with_one_code


def expected(texts, length):
    """For each text the maximal runs of bytes in strings that start anywhere else, and what is left."""
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if often[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        runs, at = [], 0
        while at < len(d):
            end = at
            while end < len(d) and covered[end] == covered[at]:
                end += 1
            if covered[at]:
                runs.append((at, end))
            at = end
        out.append((runs, bytes(x for x, c in zip(d, covered, strict=True) if not c)))
    return out


@pytest.mark.parametrize("length,held,most", [(200, 1 << 22, 10**6), (60, 1 << 22, 10**6), (60, 500, 10**6), (60, 500, 4), (200, 500, 1)])
def test_equals_brute_force(spark, monkeypatch, length, held, most):
    monkeypatch.setattr("riskbeam.llm.repeats.HELD", held)
    random.seed(length + held)

    def prose(n):
        return "".join(random.choice("abcdeé ö\n") for _ in range(n))

    passages = [prose(n) for n in (55, 62, 190, 205, 230, 700)]
    texts = [prose(random.randint(0, 900)) for _ in range(40)]
    for i in range(60):
        texts.append("".join(random.choice([prose(random.randint(0, 150)), random.choice(passages)]) for _ in range(i % 6)))
    texts += [texts[3], texts[50] + "x", None, "", "a" * 199, "a" * 450, "ab" * 300, "Über " * 90, passages[-1] * 3]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int")
    got = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in remove_repeats(docs, length, most).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, length)


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    rows = [(None, text), (None, text), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, len(r.kept), len(r.spans)) for r in remove_repeats(docs).collect()) == [
        (0, 0, 1), (0, 0, 1), (5, 0, 0), (5, 0, 0), (6, 0, 0)
    ]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_counted_strings_with_one_short_code_are_no_repeats(spark):
    rows = [(i, i, 0, x) for i, x in enumerate(blocks_with_one_code())]
    strings = spark.createDataFrame(rows, "doc bigint, text bigint, begin int, bytes binary")
    assert _by_count(strings, 64).count() == 0 and _by_count(strings.unionByName(strings.limit(1)), 64).count() == 1
