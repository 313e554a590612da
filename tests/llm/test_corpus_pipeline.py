"""The pipeline's stages on the small documents table: what goes, what stays, and nothing lost on the way."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from riskbeam.llm.encoding import encode_texts
from riskbeam.llm.packing import cut_pieces, sequence_ids


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, before, small_dir).cache()
        assert set(docs.columns) == set(columns), name
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        if name != "source mixing":
            assert 0.75 * count < docs.count() <= count
            assert docs.count() == docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).cache()
    assert packed.filter("piece = 0").count() == docs.count()
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = sequence_ids(packed, cut_pieces(encode_texts(docs.select("doc_id", "text"), tokenizer, 0))).collect()
    assert all(0 < len(np.frombuffer(r.ids, "<u4")) <= 2048 for r in ids)
    assert sum(len(r.ids) for r in ids) == 4 * packed.agg(F.sum("length")).first()[0]


def test_odd_rows(spark, small_dir):
    docs = spark.read.parquet(f"{os.path.dirname(small_dir)}/odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() > 0
        assert stage(spark, docs.limit(0), small_dir).count() == 0
