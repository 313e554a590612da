"""Wavelet matrices against plain arrays, and token files as an exact round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskbeam.llm.wavelet import WaveletMatrix, matrix_of, read_token_files, with_starts, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (7, 2), (8, 9), (513, 50_000), (5000, 3), (4096, 700)])
def test_access_rank_and_select(size, top):
    tokens = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    matrix = WaveletMatrix.build(tokens)
    assert (matrix.tokens() == tokens).all()
    for at in range(0, size, max(1, size // 50)):
        assert matrix.access(at) == tokens[at]
    for token in {0, 1, top, *tokens[:20].tolist()}:
        places = np.flatnonzero(tokens == token)
        assert matrix.rank(token) == len(places)
        assert matrix.rank(token, size // 2) == (places < size // 2).sum()
        for number in range(0, len(places), max(1, len(places) // 9)):
            assert matrix.select(token, number) == places[number]
        with pytest.raises(IndexError):
            matrix.select(token, len(places))


def test_files_give_back_every_document_in_order(spark, scratch):
    texts = ["Some Words", None, "", "a  b\n", "naïve <|endoftext|> 日本", "long " * 3000, "Some Words", "word" * 900]
    rows = [(7 * i % 8, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    write_token_files(docs, f"{scratch}/files", TOKENIZER, end=1, block=50)
    library, want, before = Tokenizer.from_file(TOKENIZER), [], 0
    for doc, text, _ in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc, before, ids))
        before += len(ids)
    got = with_starts(read_token_files(spark, f"{scratch}/files"), f"{scratch}/files").orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    block = spark.read.parquet(f"{scratch}/files").orderBy("shard", "block").first()
    assert matrix_of(block).access(0) == want[0][2][0]
    write_token_files(docs.limit(0), f"{scratch}/none", TOKENIZER, end=1)
    assert with_starts(read_token_files(spark, f"{scratch}/none"), f"{scratch}/none").count() == 0
