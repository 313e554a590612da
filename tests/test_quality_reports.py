"""Quality checks, report summaries and balance measures against reference SQL."""

from __future__ import annotations

import pytest

from riskbeam.plans import balances as B
from riskbeam.plans import quality as Q
from riskbeam.plans import reports as P
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark

STAMP = "2024-06-30 12:00:00"

CASES = [
    (Q.feed_quality_profile, Q.FEED_QUALITY_PROFILE_SQL),
    (Q.duplicate_feed_keys, Q.DUPLICATE_FEED_KEYS_SQL),
    (Q.unrated_customers, Q.UNRATED_CUSTOMERS_SQL),
    (Q.orphan_account_rows, Q.ORPHAN_ACCOUNT_ROWS_SQL),
    (Q.unknown_business_codes, Q.UNKNOWN_BUSINESS_CODES_SQL),
    (Q.age_consistency_check, Q.AGE_CONSISTENCY_CHECK_SQL),
    (Q.balance_flag_mismatch, Q.BALANCE_FLAG_MISMATCH_SQL),
    (Q.distinct_customer_rows, Q.DISTINCT_CUSTOMER_ROWS_SQL),
    (P.rating_counts_by_label, P.RATING_COUNTS_BY_LABEL_SQL),
    (P.rating_counts_by_country, P.RATING_COUNTS_BY_COUNTRY_SQL),
    (P.rating_counts_by_industry, P.RATING_COUNTS_BY_INDUSTRY_SQL),
    (P.income_band_rating_mix, P.INCOME_BAND_RATING_MIX_SQL),
    (P.rating_rule_hit_counts, P.RATING_RULE_HIT_COUNTS_SQL),
    (P.reconcile_rating_counts, P.RECONCILE_RATING_COUNTS_SQL),
    (B.overdraft_utilisation, B.OVERDRAFT_UTILISATION_SQL),
    (B.net_asset_cover, B.NET_ASSET_COVER_SQL),
    (B.risky_industry_customers, B.RISKY_INDUSTRY_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, duck, job, sql):
    df = job(spark, small_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql, df.columns))


def test_low_balances_parameter(spark, small_dir, duck):
    df = B.low_balance_customers(spark, small_dir, min_average=500)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, B.LOW_BALANCE_CUSTOMERS_SQL.format(min_average=500), df.columns))


def test_risk_profile_long(spark, small_dir, duck):
    df = P.risk_profile_long(spark, small_dir, run_ts=STAMP)
    sql = P.RISK_PROFILE_LONG_SQL.replace("{upd_ts}", STAMP)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql, df.columns))


def test_quarantine_splits_every_row_once(spark, small_dir, duck, scratch):
    df = Q.quarantine_invalid_customers(spark, small_dir, out_dir=scratch)
    expected = rows_of_duck(duck, Q.QUARANTINE_INVALID_CUSTOMERS_SQL, df.columns)
    assert_same_rows(rows_of_spark(df), expected)
    total = sum(r["copies"] for r in df.select("copies").collect())
    assert total == duck.execute("SELECT count(*) FROM customer_details").fetchone()[0]


def test_reconcile_law(spark, small_dir):
    r = P.reconcile_rating_counts(spark, small_dir).collect()[0]
    assert r["high"] + r["medium"] + r["low"] == r["rated_rows"]


def test_income_band_shares_sum_to_one(spark, small_dir):
    rows = P.income_band_rating_mix(spark, small_dir, width=100000).collect()
    sums = {}
    for r in rows:
        sums[r["band_start"]] = sums.get(r["band_start"], 0) + r["share"]
    assert all(abs(v - 1) < 1e-9 for v in sums.values())


def test_profile_of_empty_table_has_every_column(spark):
    from riskbeam.operators.quality import column_profile

    empty = spark.createDataFrame([], "ID bigint, NAME string")
    rows = {r["column_name"]: tuple(r)[2:] for r in column_profile(empty, "t").collect()}
    assert rows == {"ID": (0, 0, 0, 0, 0), "NAME": (0, 0, 0, 0, 0)}
    odd = spark.createDataFrame([(1, " a"), (1, "a"), (None, " "), (2, None)], "ID bigint, NAME string")
    rows = {r["column_name"]: tuple(r)[2:] for r in column_profile(odd, "t").collect()}
    assert rows == {"ID": (4, 1, 0, 0, 2), "NAME": (4, 1, 2, 1, 3)}
