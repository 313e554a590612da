"""Transaction jobs against reference SQL, plus skew-splitting checks."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from riskbeam.operators import transactions as tx
from riskbeam.operators.sessions import activity_bursts
from riskbeam.plans import transactions as T
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark, shuffles_of

CASES = [
    (T.daily_txn_totals, T.DAILY_TXN_TOTALS_SQL),
    (T.rolling_30d_txn_totals, T.ROLLING_30D_TXN_TOTALS_SQL),
    (T.aml_monthly_summary, T.AML_MONTHLY_SUMMARY_SQL),
    (T.structuring_alerts, T.STRUCTURING_ALERTS_SQL),
    (T.rapid_pass_through, T.RAPID_PASS_THROUGH_SQL),
    (T.risk_country_counterparty_txns, T.RISK_COUNTRY_COUNTERPARTY_TXNS_SQL),
    (T.counterparty_country_exposure, T.COUNTERPARTY_COUNTRY_EXPOSURE_SQL),
    (T.top_customers_by_volume, T.TOP_CUSTOMERS_BY_VOLUME_SQL),
    (T.dormant_accounts, T.DORMANT_ACCOUNTS_SQL),
    (T.late_arrival_report, T.LATE_ARRIVAL_REPORT_SQL),
    (T.activity_sessions, T.ACTIVITY_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, duck, job, sql):
    df = job(spark, small_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql, df.columns))


def test_dedup_table_is_idempotent(spark, small_dir, duck, scratch):
    expected = rows_of_duck(duck, T.TXN_DEDUP_SQL, tx.TXN_COLUMNS)
    for _ in range(2):
        table = T.txn_dedup(spark, small_dir, table=scratch + "/t")
        assert_same_rows(rows_of_spark(table, tx.TXN_COLUMNS), expected)


def test_rolling_window_edges_and_hot_customer(spark):
    # Made-up transactions: ties at one instant, a row exactly 30 days back
    # (outside the window), credits that never count, and a second currency.
    rows = [
        (1, 7, "EUR", datetime(2024, 1, 31, 12), "DR", 100),
        (2, 7, "EUR", datetime(2024, 1, 1, 12), "DR", 5),
        (3, 7, "EUR", datetime(2024, 1, 1, 12, 0, 1), "DR", 7),
        (4, 7, "EUR", datetime(2024, 1, 31, 12), " dr", 1),
        (5, 7, "EUR", datetime(2024, 1, 20), "CR", 1000),
        (6, 7, "USD", datetime(2024, 1, 31, 12), "DR", 50),
    ]
    df = spark.createDataFrame(rows, "TXN_ID bigint, ID bigint, CURRENCY string, TXN_TS timestamp_ntz, "
                                     "DIRECTION string, AMOUNT_MINOR bigint")
    got = {r["TXN_ID"]: (r["rolling_debit_minor"], r["rolling_debits"]) for r in tx.rolling_debits(df).collect()}
    assert got[1] == (108, 3)
    assert got[4] == (108, 3)
    assert got[2] == (5, 1)
    assert got[3] == (12, 2)
    assert got[5] == (12, 2)
    assert got[6] == (50, 1)


def test_rolling_totals_of_copies_and_nulls(spark):
    # Made-up transactions: a copy, a debit without an amount, an unknown direction, and keys or a time that are null.
    day = [datetime(2024, 1, d, 9) for d in range(1, 5)]
    rows = [
        (1, 7, "EUR", day[0], "DR", 100), (1, 7, "EUR", day[0], "DR", 100), (2, 7, "EUR", day[1], "DR", None),
        (3, 7, "EUR", day[2], None, 5), (4, 7, "EUR", day[3], "CR", 5),
        (5, None, "EUR", day[3], "DR", 5), (6, 7, None, day[3], "DR", 5), (7, 7, "EUR", None, "DR", 5),
    ]
    df = spark.createDataFrame(rows, "TXN_ID bigint, ID bigint, CURRENCY string, TXN_TS timestamp_ntz, "
                                     "DIRECTION string, AMOUNT_MINOR bigint")
    got = {r["TXN_ID"]: (r["TXN_TS"], r["rolling_debit_minor"], r["rolling_debits"]) for r in tx.rolling_debits(df).collect()}
    assert got == {1: (day[0], 100, 1), 2: (day[1], 100, 2), 3: (day[2], 100, 2), 4: (day[3], 100, 2)}


def test_rolling_totals_shuffle_transactions_once(spark, small_dir):
    keys = shuffles_of(spark, T.rolling_30d_txn_totals, spark, small_dir)
    assert keys.count("ID, CURRENCY, bucket") == 1 and not [k for k in keys if "TXN_ID" in k]


def test_top_k_keeps_ties_across_salt_buckets(spark):
    rows = [("EUR", i, 10 if i < 5 else 1) for i in range(200)]
    df = spark.createDataFrame(rows, "CURRENCY string, ID bigint, AMOUNT_MINOR bigint")
    out = tx.top_customers(df, k=3, salt_buckets=8).collect()
    assert len(out) == 5 and {r["rank"] for r in out} == {1}
    out = tx.top_customers(df, k=6, salt_buckets=8).collect()
    assert len(out) == 200 and {r["rank"] for r in out} == {1, 6}


def test_hourly_totals_match_reference_sql(spark, small_dir, duck):
    from riskbeam.sources.tables import read_table

    df = tx.hourly_totals(tx.dedup(read_table(spark, small_dir, "account_txns")))
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, T.HOURLY_TXN_COUNTS_SQL, df.columns))


def test_activity_sessions_gap_is_inclusive_and_crosses_midnight(spark):
    start = datetime(2024, 3, 1, 22)
    times = [0, 3, 9, 9, 15.001, 40]  # hours; 9 to 15.001 is just over the gap
    rows = [(n, 1, start + timedelta(hours=h), "AB"[n % 2], n % 3 or None) for n, h in enumerate(times)]
    txns = spark.createDataFrame(rows, "TXN_ID bigint, ID bigint, TXN_TS timestamp_ntz, CHANNEL string, COUNTERPARTY_ID bigint")
    got = sorted(tuple(r) for r in activity_bursts(txns).collect())
    ends = [(0, 9, 4, ["A", "B"], 2), (15.001, 15.001, 1, ["A"], 1), (40, 40, 1, ["B"], 1)]
    assert got == [(1, start + timedelta(hours=a), start + timedelta(hours=b), *rest) for a, b, *rest in ends]


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(minutes=7), timedelta(minutes=90)])
def test_activity_sessions_of_a_busy_customer(spark, gap):
    # Made-up transactions, many at one time; those without a customer or time belong to no burst.
    start = datetime(2024, 3, 1, 22)
    rows = [(n, n % 2 + 1, start + timedelta(minutes=n * n * 7 % 20_000), "ABC"[n % 3], n % 5 or None) for n in range(300)]
    odd = [(300, None, start, "A", 1), (301, 1, None, "A", 1)]
    txns = spark.createDataFrame(
        rows + odd, "TXN_ID bigint, ID bigint, TXN_TS timestamp_ntz, CHANNEL string, COUNTERPARTY_ID bigint"
    )
    bursts = []
    for row in sorted(rows, key=lambda r: (r[1], r[2])):
        if not bursts or bursts[-1][-1][1] != row[1] or row[2] - bursts[-1][-1][2] > gap:
            bursts.append([])
        bursts[-1].append(row)
    expected = [
        (b[0][1], b[0][2], b[-1][2], len(b), tuple(sorted({r[3] for r in b})), len({r[4] for r in b} - {None})) for b in bursts
    ]
    assert len(expected) > 2
    assert_same_rows(rows_of_spark(activity_bursts(txns, gap)), expected)


def test_activity_sessions_remove_copies_once(spark, small_dir):
    assert sum("TXN_ID" in keys for keys in shuffles_of(spark, T.activity_sessions, spark, small_dir)) == 1
