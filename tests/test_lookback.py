"""Look-back jobs against hand-made rows and reference SQL. All customers and loans here are made up."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from riskbeam.operators import lookback
from riskbeam.plans import lookback as L
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark


def test_drift_by_segment(spark):
    rows = [
        ("1", "r1", "Low", "PERU", "FARM"), ("1", "r2", "High", "PERU", "FARM"),
        ("2", "r1", "High", "PERU", "FARM"), ("2", "r1", "Low", "PERU", None), ("2", "r1", "Low", "PERU", None),
        ("2", "r2", "Medium", "CHAD", "FARM"),
        ("3", "r1", "Low", None, None), ("4", "r2", "Low", "PERU", "FARM"), ("5", "r1", "Low", None, None), ("5", "r2", "Low", "X", "Y"),
    ]
    history = spark.createDataFrame(rows, ["ID", "upd_ts", "ratings", "CUSTOMER_COUNTRY_OF_BUSINESS", "CUSTOMER_LOB"])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in lookback.rating_drift(history, "r1", "r2").collect()}
    assert got == {("PERU", "FARM"): (2, 1, 1, 0.5, 0.5), ("PERU", None): (1, 0, 1, 0.0, 1.0), (None, None): (1, 0, 0, 0.0, 0.0)}
    assert all(r.rose == r.fell == 0 for r in lookback.rating_drift(history, "r1", "r1").collect())


def test_label_when_the_money_moved(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    versions = [(1, None, day[3], False, 1), (1, day[3], None, True, 3), (1, day[3], None, True, 2), (2, None, day[2], False, 2)]
    versions = spark.createDataFrame(versions, "ID bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, level int")
    txns = [(10, 1, day[0]), (10, 1, day[0]), (11, 1, day[3]), (12, 2, day[1]), (13, 2, day[2]), (14, 9, day[0])]
    txns = spark.createDataFrame(txns, "TXN_ID bigint, ID bigint, TXN_TS timestamp_ntz")
    got = {r.TXN_ID: (r.rating_then, r.rating_now) for r in lookback.txn_ratings(txns, versions).collect()}
    assert got == {10: ("Low", "High"), 11: ("High", "High"), 12: ("Medium", None), 13: (None, None), 14: (None, None)}


def test_backtest(spark):
    def paid(month, day):
        return dt.datetime(2024, month, day)

    due = dt.date(2024, 2, 1)
    rows = [
        (1, 1, 1, due, paid(2, 5)), (2, 2, 2, due, None), (3, 3, 3, due, paid(5, 2)), (4, 4, 4, due, paid(5, 1)),
        (5, 5, 5, dt.date(2023, 9, 1), None), (6, 5, 5, due, None), (7, 6, 6, dt.date(2024, 10, 1), None),
    ]
    current = spark.createDataFrame(
        [(*r, 10) for r in rows], "REPAYMENT_ID bigint, LOAN_ID bigint, ID bigint, DUE_DATE date, PAID_TS timestamp_ntz, AMOUNT_DUE bigint"
    )
    report = spark.createDataFrame([("1", "Low"), ("2", "Low"), ("2", "High"), ("3", "Low")], "ID string, ratings string")
    got = {r.ratings: (r.customers, r.defaulted, r.default_rate) for r in lookback.rating_backtest(
        report, current, dt.date(2024, 1, 1), dt.date(2024, 10, 1)).collect()}
    assert got == {"Low": (2, 1, 0.5), "High": (1, 1, 1.0), None: (1, 0, 0.0)}


def test_roll_rates_match_reference_sql(spark, small_dir):
    df = L.delinquency_roll_rates(spark, small_dir)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW loan_repayments AS SELECT * FROM '{small_dir}/loan_repayments.parquet'")
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, L.ROLL_RATES_SQL, df.columns))


@pytest.mark.parametrize("job", [L.rating_drift_by_segment, L.txn_rating_at_time, L.rating_backtest])
def test_jobs_run(spark, small_dir, job):
    assert job(spark, small_dir).count() > 0
