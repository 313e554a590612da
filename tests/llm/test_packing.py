"""Encoding against the library, and packing: nothing lost, nothing overfull, few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskbeam.llm.encoding import Encoder, encode_texts
from riskbeam.llm.packing import best_fit, cut_pieces, pack

PATHS = {n: os.path.join(os.environ["TOKENIZER_DIR"], f"{n}.json") for n in ("byte_bpe_50k", "word_bpe_49k")}
ENCODERS = {n: Encoder(p) for n, p in PATHS.items()}
LIBRARY = {n: Tokenizer.from_file(p) for n, p in PATHS.items()}
TEXT = st.text(alphabet="abTHe's  \n\t \x1c\u0085́é1½日🎉!?", max_size=80) | st.text(max_size=40)


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(sorted(PATHS)), st.lists(TEXT, max_size=5))
def test_ids_equal_the_library(name, texts):
    texts = [*texts, "a  <|endoftext|> b", "It's  the\n\n end. "]
    want = [LIBRARY[name].encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ENCODERS[name].encode(texts)] == want


@pytest.mark.parametrize("space", [" ", "\n"])
def test_two_million_spaces(space):
    text = f"It's{2_000_000 * space}a word"
    for name in PATHS:
        want = LIBRARY[name].encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ENCODERS[name].encode([text])[0], "<u4").tolist() == want


def test_best_fit_takes_the_fullest_bin():
    lengths = np.array([6, 5, 4, 3, 2])
    bins = best_fit(lengths, 10)
    assert bins[0] == bins[2] and bins[1] == bins[3] == bins[4]


@pytest.mark.parametrize("per_task", [10_000, 250])
def test_sequences_are_gapless_and_few(spark, per_task):
    items = spark.range(3000).select(
        F.col("id"), (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).alias("length"), F.lit("x").alias("offset_note")
    ).cache()
    out = pack(items, capacity=100, per_task=per_task).collect()
    assert sorted(r.id for r in out) == list(range(3000))
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    least = -(-sum(r.length for r in out) // 100)
    assert len(sequences) <= least * 1.03


def test_pieces_of_documents(spark):
    texts = {1: "word " * 5000, 2: None, 3: "", 4: "short", 5: "a b c d e f g"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = cut_pieces(encode_texts(docs, PATHS["byte_bpe_50k"], end=0), capacity=8).orderBy("doc_id", "piece").collect()
    for doc, text in texts.items():
        ids = [*LIBRARY["byte_bpe_50k"].encode(text or "", add_special_tokens=False).ids, 0]
        mine = [r for r in rows if r.doc_id == doc]
        assert [r.piece for r in mine] == list(range(-(-len(ids) // 8)))
        assert all(r.length == 8 for r in mine[1:])
        assert b"".join(r.ids for r in mine) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in mine] == [sum(x.length for x in mine[:i]) for i in range(len(mine))]
    assert zlib.crc32(rows[-1].ids) >= 0


def test_no_items_give_no_sequences(spark):
    assert pack(spark.createDataFrame([], "doc_id bigint, length bigint")).count() == 0
