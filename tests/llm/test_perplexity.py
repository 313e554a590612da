"""Quality figures by definition, the model's probabilities, and verdicts on planted gibberish."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskbeam.llm import perplexity
from riskbeam.llm.perplexity import ORDER, SYMBOLS, count_grams, fit_models, grams, judge_quality, text_figures


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) for k in range(3) if windows.count(w) > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    again = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="ab#>é \n\t\x1c\u0085", max_size=80))
def test_figures(text):
    assert text_figures(text) == by_definition(text)


def test_grams_do_not_cross_texts():
    together, lengths = grams(["abc", "", "x", "de f"])
    apart = np.concatenate([grams([t])[0] for t in ["abc", "", "x", "de f"]])
    assert lengths.tolist() == [3, 0, 1, 4] and together.tolist() == apart.tolist()


def test_grams_are_of_the_real_characters(spark):
    texts = ["Ab1 ab2", "\u4e00\u4e1f \U0001f600\U0001f601", "ab1 #$", "a\tb\nc d"]
    want = Counter(
        padded[i : i + 2 * ORDER]
        for padded in (("   " + t).encode("utf-16-be") for t in texts * 3)
        for i in range(0, len(padded) - 2 * ORDER + 1, 2)
    )
    docs = spark.createDataFrame([(t, 1) for t in texts * 3], "text string, model int").repartition(3)
    got = {r.gram.to_bytes(8, "big", signed=True): r["count"] for r in count_grams(docs).collect()}
    assert got == want


def test_probabilities_add_up_to_one(spark):
    keys = np.random.default_rng(1).zipf(1.3, (4000, ORDER)) % 300 @ SYMBOLS ** np.arange(ORDER)
    seen, counts = np.unique(keys, return_counts=True)
    rows = [(m, k, m * c) for m in (1, 2) for k, c in zip(seen.tolist(), counts.tolist(), strict=True)]
    models = fit_models(spark.createDataFrame(rows, "model int, gram bigint, count bigint"))
    assert len(models) == ORDER and models[-1].count() == len(rows)
    for length, model in enumerate(models):
        after = {}
        for r in model.collect():
            after.setdefault((r.model, r.gram >> 16), []).append(r)
            assert r.chance > r.weight * r.below > 0  # more than if it had not been seen there
        for found in after.values():  # those not seen share what the order below leaves them
            unseen = 1 - sum(r.below for r in found)
            assert abs(sum(r.chance for r in found) + found[0].weight * unseen - 1) < 1e-9, length


def test_rare_grams_count_like_frequent_ones(spark, monkeypatch):
    random.seed(6)
    rows = [(i, "".join(random.choices("abcdé \u4e00", [9, 5, 3, 2, 1, 3, 1], k=400)), "xy"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    want = {r.doc_id: r.perplexity for r in judge_quality(docs).collect()}
    for common in (0, 300):
        monkeypatch.setattr(perplexity, "COMMON", common)
        got = {r.doc_id: r.perplexity for r in judge_quality(docs).collect()}
        assert got.keys() == want.keys() and all(abs(got[i] / want[i] - 1) < 1e-5 for i in want)


def test_gibberish_goes_and_prose_stays(spark):
    random.seed(2)
    sound = ["ta", "ro", "mi", "len", "sa", "ku"]
    rows = [
        (i, " ".join("".join(random.choices(sound, k=random.randint(1, 3))) for _ in range(random.randint(60, 300))), "xx")
        for i in range(400)
    ]
    noise = "".join(random.choice("bcdfghjkqvwxyz0123456789 .!#") for _ in range(1500))
    rows += [(1000, noise, "xx"), (1001, "ta " * 200, "xx"), (1002, "too short", "xx"), (1003, None, None), (1004, "", None)]
    rows += [(None, rows[0][1], None), (None, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    out = judge_quality(docs).collect()
    assert len(out) == len(rows)
    kept = {r.doc_id: r.kept for r in out if r.doc_id is not None}
    assert all(kept[i] for i in range(400)) and not any(kept[i] for i in range(1000, 1005))
    assert all(r.kept is not None for r in out)
    assert judge_quality(docs.limit(0)).count() == 0


def test_many_copies_of_one_text_do_not_reject_the_others(spark):
    random.seed(3)
    sound = ["ta", "ro", "mi", "len", "sa", "ku"]
    texts = [" ".join("".join(random.choices(sound, k=random.randint(1, 3))) for _ in range(150)) for _ in range(60)]
    rows = [(i, text, "xx") for i, text in enumerate(texts + texts[:1] * 300)]
    assert all(r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect())


def test_bad_labelled_documents_go_and_good_ones_stay(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = judge_quality(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang"))
    found = judged.filter("not base_failed").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    gone = {r.quality: r.gone for r in found.groupBy("quality").agg(F.avg((~F.col("kept")).cast("int")).alias("gone")).collect()}
    assert gone[0] > 0.6 and gone[1] < 0.01, gone


def test_rare_languages_share_a_model(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "LANGUAGES", 2)
    text = "the same words in every language " * 10
    docs = spark.createDataFrame([(i, f"{text}{i}", f"l{i % 7}") for i in range(70)], "doc_id bigint, text string, lang string")
    judged = judge_quality(docs).collect()
    assert {(r.doc_id, r.lang) for r in judged} == {(i, f"l{i % 7}") for i in range(70)}
