"""Values at the edge of what counts as a number, a time, an hour or a due day. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskbeam.functions.text import as_number, is_finite_number
from riskbeam.functions.times import compact_time
from riskbeam.operators import kyc, sketches, transactions
from riskbeam.plans.transactions import structuring_alerts


def test_numbers(spark):
    values = {"45": 45.0, " -60.1 ": -60.1, "1e2": 100.0, ".5": 0.5, "45\n": None, "70d": None, "0x1p6": None, "": None, "1 2": None}
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select("x", as_number("x").alias("n"), is_finite_number("x").alias("finite")).collect()
    assert {r.x: r.n for r in rows} == values
    assert all(r.finite == (values[r.x] is not None) for r in rows)
    special = spark.createDataFrame([("NaN",), ("-inf",)], "x string")
    assert [str(r.n) for r in special.select(as_number("x").alias("n")).collect()] == ["nan", "-inf"]
    assert not any(r.f for r in special.select(is_finite_number("x").alias("f")).collect())


def test_review_times(spark):
    df = spark.createDataFrame([("20240305",), ("20240305\n",), ("45\n",), ("2024030510",)], "x string")
    got = [r.t for r in df.select(compact_time("x").alias("t")).collect()]
    assert got == [dt.datetime(2024, 3, 5), None, None, dt.datetime(2024, 3, 5, 10)]


def test_hours_do_not_depend_on_the_session(spark):
    row = [(1, 1, dt.datetime(2024, 3, 31, 1, 30), "EUR", "CR", 5)]
    df = spark.createDataFrame(row, "TXN_ID bigint, ID bigint, TXN_TS timestamp_ntz, CURRENCY string, DIRECTION string, AMOUNT_MINOR bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        assert transactions.hourly_totals(df).first().window_start == dt.datetime(2024, 3, 31, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_review_redone_earlier_on_its_due_day_is_on_time(spark):
    df = spark.createDataFrame([(1, 1, "202303051000"), (2, 1, "202403050900")], "REVIEW_ID bigint, ID bigint, REVIEW_TS string")
    first = kyc.review_backlog(df).orderBy("due_month").first()
    assert (first.on_time, first.late, first.not_done) == (1, 0, 0)


def test_a_hundred_counterparties_are_a_hundred(spark):
    df = spark.range(30_000).crossJoin(spark.range(100).toDF("c")).select(
        F.col("id").alias("ID"), F.xxhash64("id", "c").alias("COUNTERPARTY_ID")
    )
    assert [r[0] for r in sketches.distinct_counterparties(df).select("counterparties").distinct().collect()] == [100]


def test_rare_deposits_are_filtered_before_they_are_shuffled(spark, small_dir):
    plan = structuring_alerts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert "EqualTo(CHANNEL,CASH_DEPOSIT)" in plan.partition("PushedFilters")[2]
