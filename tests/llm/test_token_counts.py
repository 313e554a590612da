"""Compiled token counts against the tokenizer library's own encoding."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from riskbeam.llm.token_counts import count_tokens
from riskbeam.llm.transducer import PieceTokenCounter

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
COUNTER = PieceTokenCounter(MODEL)

ODD = ["", " ", "  a ", "a" * 5000, " " * 99, "<s> </s><0x0A>", "\x00\t\r\n", "ﬁ①🎉🎉", "日本語 한국어 текст", "▁▁a▁b", "der "]


def expected(texts):
    return [len(ids) for ids in LIBRARY.encode(texts, num_threads=1)]


def test_odd_texts_in_one_batch():
    assert COUNTER.count(ODD).tolist() == expected(ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="abtheonr é▁<s>\n日🎉", max_size=200) | st.text(max_size=60), max_size=8))
def test_counts_equal_the_library(texts):
    assert COUNTER.count(texts).tolist() == expected(texts)


def test_table_that_starts_afresh_counts_the_same():
    small = PieceTokenCounter(MODEL)
    small.max_entries = 1
    words = ["tokenizers compile " * 40, "states and transitions " * 40, "naïve café " * 40]
    assert [small.count([w])[0] for w in words * 2] == expected(words * 2)


def test_text_longer_than_what_is_held_at_once(monkeypatch):
    monkeypatch.setattr("riskbeam.llm.transducer.HELD", 100)
    texts = ["some words in a row " * 60, "x" * 1000 + " y"]
    assert COUNTER.count(texts).tolist() == expected(texts)


def test_rows_and_other_columns_stay(spark):
    rows = [(1, "two words", "kept", 7), (1, "two words", "kept", 7), (None, None, None, None), (2, "", "x", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, N_Tokens int")
    out = count_tokens(df, MODEL)
    assert out.columns == ["doc_id", "text", "source", "n_tokens"]
    n = expected(["two words"])[0]
    assert sorted(r.n_tokens for r in out.collect()) == [0, 0, n, n]
    assert count_tokens(df.limit(0), MODEL).count() == 0


def test_model_that_normalises_is_refused(monkeypatch):
    class Folding:
        def __init__(self, model_file):
            pass

        def normalize(self, text):
            return text.strip()

    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Folding)
    with pytest.raises(ValueError, match="normalises"):
        PieceTokenCounter(MODEL)
