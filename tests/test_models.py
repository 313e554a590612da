"""Model jobs: holdout accuracy of the default model and sanity of the others."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskbeam.operators import models
from riskbeam.plans import models as M
from riskbeam.sources.tables import read_table
from tests.conftest import data_dir


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_default_model_holdout_auc(spark, scratch):
    tables = data_dir("sf0.01")
    scores = M.default_risk_model(spark, tables, model_dir=scratch)
    assert os.path.isdir(os.path.join(scratch, "model"))
    labels = models.default_labels(read_table(spark, tables, "loan_details"))
    rows = scores.join(labels, "ID").filter(F.col("ID") % 5 == 0).collect()
    assert all(0.0 <= r["p_default"] <= 1.0 for r in rows)
    pairs = [(r["p_default"], int(r["label"])) for r in rows]
    n_pos = sum(y for _, y in pairs)
    if n_pos >= 100 and len(pairs) - n_pos >= 100:
        assert _auc(pairs) >= 0.58
    ids = read_table(spark, tables, "customer_details").filter("ID IS NOT NULL").join(
        read_table(spark, tables, "loan_details").select("ID"), "ID", "left_semi").select("ID").distinct().count()
    assert scores.count() == ids


def test_segments_and_anomalies(spark, small_dir):
    seg = M.customer_segments(spark, small_dir)
    assert seg.count() == seg.select("ID").distinct().count()
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= set(range(5))
    scores = M.txn_anomaly_scores(spark, small_dir)
    n = read_table(spark, small_dir, "account_txns").select("TXN_ID").distinct().count()
    assert scores.count() == n
    assert scores.filter("anomaly_score < 0").count() == 0


def test_extended_rating_keeps_standard_labels(spark, small_dir):
    from riskbeam.plans import extended, ratings
    from tests.helpers import assert_same_rows, rows_of_spark

    out = extended.extended_risk_rating(spark, small_dir, run_ts="2024-01-01 00:00:00")
    std = ratings.customer_risk_ratings(spark, small_dir, run_ts="2024-01-01 00:00:00")
    cols = std.columns
    assert_same_rows(rows_of_spark(out, cols), rows_of_spark(std))
    order = {"Low": 0, "Medium": 1, "High": 2}
    for r in out.select("ratings", "extended_ratings", "extra_factors").collect():
        assert order[r["extended_ratings"]] >= order[r["ratings"]]
        if not r["extra_factors"]:
            assert r["extended_ratings"] == r["ratings"]


def test_anomaly_scores_brute_force(spark, small_dir):
    import math
    import statistics

    txns = read_table(spark, small_dir, "account_txns").dropDuplicates(["TXN_ID"]).collect()
    groups = {}
    for r in txns:
        key = (r["ID"], r["CURRENCY"], r["DIRECTION"].strip(" ").upper())
        groups.setdefault(key, []).append(math.log1p(max(r["AMOUNT_MINOR"], 0)))
    expected = {}
    for r in txns:
        key = (r["ID"], r["CURRENCY"], r["DIRECTION"].strip(" ").upper())
        xs = groups[key]
        x = math.log1p(max(r["AMOUNT_MINOR"], 0))
        sd = statistics.stdev(xs) if len(xs) >= 2 else 0.0
        expected[r["TXN_ID"]] = abs((x - statistics.fmean(xs)) / sd) if sd > 0 else 0.0
    got = {r["TXN_ID"]: r["anomaly_score"] for r in M.txn_anomaly_scores(spark, small_dir).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)
