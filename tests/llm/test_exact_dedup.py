"""Block naming against a dictionary of whole texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from riskbeam.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, fingerprint, text_identities
from tests.helpers import blocks_with_one_code

UPPER = {c: c + 32 for c in range(65, 91)}


def texts():
    long = "Über Straße " * 40
    return [
        "", None, "a", "A", "b", "É", "é", "É", long, long.upper(), long.translate(UPPER), long + "x", "x" + long,
        long * 9, long * 9, long * 9 + "Y", long * 9 + "y", "ab" * 8, "ab" * 16, "ab" * 24, "AB" * 24, " a", "a ", "\x00",
    ]


def test_groups_equal_those_of_whole_texts(spark):
    rows = list(enumerate(texts() * 2))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(UPPER)].append(i)
    want = {
        i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(df).collect()}
    assert got == want
    assert drop_exact_duplicates(df).count() == len(groups)


def test_small_blocks_and_clashing_codes_give_the_same_identities(spark):
    """With 16-byte blocks and a first hash of only three values, names must still tell texts apart."""
    df = spark.createDataFrame(list(enumerate(texts())), "doc_id bigint, text string")

    def weak(block, seed):
        return F.pmod(F.xxhash64(block), F.lit(3)) if seed == 0 else F.xxhash64(block, F.lit(seed))

    ids = text_identities(df, block_bytes=16, hashed=weak).collect()
    assert len(ids) == len(texts())
    by_name, by_text = defaultdict(set), defaultdict(set)
    for r in ids:
        by_name[(r.blocks, r.name)].add(r.text_sha256)
        by_text[r.text_sha256].add((r.blocks, r.name))
    assert all(len(x) == 1 for x in [*by_name.values(), *by_text.values()])


def test_another_seed_tells_clashing_blocks_apart(spark):
    df = spark.createDataFrame([(x,) for x in blocks_with_one_code()], "block binary")
    assert df.select(F.xxhash64("block")).distinct().count() == 1
    assert any(df.select(fingerprint(F.col("block"), seed)).distinct().count() == 2 for seed in (0, 1))


def test_odd_rows(spark):
    rows = [(None, "a", 1), (None, "a", 1), (3, "A", None), (3, "A", None), (4, None, 2)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, kept int")
    out = exact_duplicates(df).collect()
    assert sorted(r.group_size for r in out) == [1, 4, 4, 4, 4] and sum(r.kept for r in out) == 2
    left = drop_exact_duplicates(df)
    assert left.columns == df.columns and sorted(r.doc_id for r in left.collect()) == [3, 4]
    assert exact_duplicates(df.limit(0)).count() == 0
