"""The byte network: gradients by finite differences, accuracy on held-out rows, odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from riskbeam.llm.language_id import LanguageNetwork, _windows, drop_unrecognised, identify_languages, train_language_network


def test_gradients_equal_finite_differences():
    net = LanguageNetwork(["a", "b", "c"], hidden=3)
    for part in (net.forward, net.backward):
        for name, value in vars(part).items():
            setattr(part, name, value.astype(np.float64))
    net.out, net.out_bias = net.out.astype(np.float64), net.out_bias.astype(np.float64)
    data, there = _windows([b"abcab", b"bca", b"c"])
    labels = np.array([0, 2, 1])
    _, grads = net.gradients(data, there, labels)
    random = np.random.default_rng(0)
    for weights, grad in zip(net._weights(), grads, strict=True):
        for _ in range(6):
            at = tuple(random.integers(n) for n in weights.shape)
            if weights.shape[1] == 256:
                at = (at[0], b"abc"[random.integers(3)])
            old, found = weights[at], []
            for step in (1e-3, -1e-3):
                weights[at] = old + step
                found.append(net.gradients(data, there, labels)[0])
            weights[at] = old
            assert abs((found[0] - found[1]) / 2e-3 - grad[at]) < 2e-3


def test_held_out_accuracy_and_odd_texts(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path).select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 4 == 0
    net = train_language_network(docs, ~held_out)
    found = identify_languages(docs.filter(held_out & (F.length("text") > 60)), net)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    # The same text twice, long texts and clashing columns.
    prose = docs.filter("lang = 'en' and length(text) > 300").orderBy("doc_id").first().text
    rows = [(1, None, 5), (2, "", 5), (3, "123 !? 45", 5), (4, prose, 5), (4, prose, 5), (None, prose * 300, None)]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string, SCORE int")
    out = identify_languages(odd, net)
    assert out.columns == ["doc_id", "text", "lang_pred", "score"]
    got = [(r.lang_pred, r.score > 0.9) for r in out.collect()]
    assert got == [("und", False)] * 3 + [("en", True)] * 3
    left = drop_unrecognised(odd, net)
    assert left.columns == odd.columns and left.count() == 3
    assert identify_languages(odd.limit(0), net).count() == 0


def test_without_labels_nothing_is_recognised(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    net = train_language_network(docs)
    assert net is None
    assert identify_languages(docs, net).first().lang_pred == "und"
