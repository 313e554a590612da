"""Chat formatting: texts come back as they were, and the mask covers the assistant's alone. All turns are made up."""

from __future__ import annotations

import os
import re
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskbeam.llm import chat
from riskbeam.llm.chat import MARKS, TURNS, chat_encoder_of, conversation_digests, escaped, format_conversations, unescaped


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


texts = st.lists(st.sampled_from([*MARKS, "<", "\\", "|", "im_end", " ", "\n", "é", "Hello", "<|", "|>"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a\nb<|im_sep|>"]), texts), min_size=1, max_size=5))
def test_turns_come_back_and_only_the_assistant_is_learnt(turns):
    encoder = chat_encoder_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    made = encoder.format(turns)
    read, said = encoder.read(made.ids, made.learnt)
    assert read == turns
    assert said == [text for role, text in turns if role == "assistant" and text]
    assert all(unescaped(escaped(t)) == t and not any(m in escaped(t) for m in MARKS) for _, t in turns)


def test_much_white_space(vocabulary):
    encoder = chat_encoder_of(vocabulary)
    short, long = (" " * n + "a" + "\n" * n for n in (2000, 1_200_000))
    turns = [("user", long), ("assistant", long)]
    made = encoder.format(turns)
    assert encoder.read(made.ids, made.learnt) == (turns, [long])
    with patch.object(chat, "LONG_SPACE", re.compile(r"\s{1000,}")):
        assert encoder._encode(short * 60).tolist() == encoder.encoding.encode(short * 60, allowed_special="all")


def test_conversations_of_any_length(spark, vocabulary):
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i}", "x") for i in range(2 * TURNS + 5)]
    rows += [(2, None, None, None, "x"), (2, 1, "assistant", "yes", "x"), (2, 1, "assistant", "yes", "x"), (None, 0, "user", "", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, ids string").repartition(5)
    formatted = format_conversations(df, vocabulary)
    assert sorted((r.conv_id or 0, r.part, r.whole) for r in formatted.collect()) == [
        (0, 0, True), (1, 0, False), (1, 1, False), (1, 2, False), (2, 0, True)]
    got = {r.conv_id: r for r in conversation_digests(formatted, vocabulary).collect()}
    learnt = "".join(r[3] for r in rows if r[0] == 1 and r[2] == "assistant")
    assert got[1].n_turns == 2 * TURNS + 5 and got[1].loss_sha256 == sha256(learnt.encode()).hexdigest()
    assert got[1].turns_sha256 == sha256("".join(f"{r[2]}\n{r[3]}\n" for r in rows if r[0] == 1).encode()).hexdigest()
    assert (got[2].n_turns, got[2].loss_chars, got[2].loss_sha256) == (3, 6, sha256(b"yesyes").hexdigest())
    assert got[None].n_turns == 1 and got[None].loss_chars == 0 and len(got) == 3
    assert format_conversations(df.limit(0), vocabulary).count() == 0


def test_the_mask_follows_the_offsets(vocabulary):
    encoder = chat_encoder_of(vocabulary)
    made = encoder.format([("user", "Say hello"), ("assistant", "Hello there")])
    assert b"".join(encoder.encoding.decode_tokens_bytes(made.ids[made.learnt == 1].tolist())) == b"Hello there"
    assert np.isin(list(encoder.marks.values()), made.ids[made.learnt == 0]).all()
