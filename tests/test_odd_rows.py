"""Every job with reference SQL, over the small tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from riskbeam.plans import balances as B
from riskbeam.plans import changes as C
from riskbeam.plans import kyc as K
from riskbeam.plans import quality as Q
from riskbeam.plans import ratings as R
from riskbeam.plans import repayments as RP
from riskbeam.plans import reports as P
from riskbeam.plans import steps as S
from riskbeam.plans import transactions as T
from tests.conftest import ALL_TABLES, data_dir
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark

STAMP = "2024-06-30 12:00:00"

CASES = [
    (R.customer_feed, R.CUSTOMER_FEED_SQL),
    (R.business_feed, R.BUSINESS_FEED_SQL),
    (R.account_feed, R.ACCOUNT_FEED_SQL),
    (R.join_balances_flags, R.JOIN_BALANCES_FLAGS_SQL),
    (R.trim_review_columns, R.TRIM_REVIEW_COLUMNS_SQL),
    (R.rule_asset_cover, R.RULE_ASSET_COVER_SQL),
    (R.rating_rule_flags, R.RATING_RULE_FLAGS_SQL),
    (S.join_customer_business, S.JOIN_CUSTOMER_BUSINESS_SQL),
    (S.profile_columns, R.PROFILE_COLUMNS_SQL),
    (S.classify_risk, R.CLASSIFY_RISK_SQL),
    (S.rule_loan_default, S.RULE_LOAN_DEFAULT_SQL),
    (S.rule_risk_country, S.RULE_RISK_COUNTRY_SQL),
    (S.rule_age, S.RULE_AGE_SQL),
    (S.customer_business_columns, S.CUSTOMER_BUSINESS_COLUMNS_SQL),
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
    (K.normalize_review_times, K.NORMALIZE_REVIEW_TIMES_SQL),
    (K.kyc_latest_review, K.KYC_LATEST_REVIEW_SQL),
    (K.kyc_overdue_reviews, K.KYC_OVERDUE_REVIEWS_SQL),
    (K.kyc_watchlist, K.KYC_WATCHLIST_SQL),
    (K.kyc_rating_disagreement, K.KYC_RATING_DISAGREEMENT_SQL),
    (RP.late_repayment_summary, RP.LATE_REPAYMENT_SUMMARY_SQL),
    (RP.missed_instalments, RP.MISSED_INSTALMENTS_SQL),
    (RP.delinquency_buckets, RP.DELINQUENCY_BUCKETS_SQL),
    (RP.loans_per_customer, RP.LOANS_PER_CUSTOMER_SQL),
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
    (C.customer_history_scd2, C.CUSTOMER_HISTORY_SCD2_SQL),
    (C.customer_360, C.CUSTOMER_360_SQL),
    (K.kyc_review_backlog, K.KYC_REVIEW_BACKLOG_SQL),
    (T.risk_country_share, T.RISK_COUNTRY_SHARE_SQL),
    (T.txn_velocity_alerts, T.TXN_VELOCITY_ALERTS_SQL),
    (T.first_seen_payees, T.FIRST_SEEN_PAYEES_SQL),
    (T.dormant_reactivation, T.DORMANT_REACTIVATION_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    return data_dir("odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, odd_duck, job, sql):
    df = job(spark, odd_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(odd_duck, sql, df.columns))


def test_odd_report_and_stamp(spark, odd_dir, odd_duck):
    df = R.customer_risk_ratings(spark, odd_dir, run_ts=STAMP)
    assert_same_rows(rows_of_spark(df), rows_of_duck(odd_duck, R.CUSTOMER_RISK_RATINGS_SQL.replace("{upd_ts}", STAMP),
                                                     df.columns))
    df = R.stamp_loan_details(spark, odd_dir, run_ts=STAMP)
    assert_same_rows(rows_of_spark(df), rows_of_duck(odd_duck, R.STAMP_RUN_SQL.replace("{upd_ts}", STAMP), df.columns))
    df = P.risk_profile_long(spark, odd_dir, run_ts=STAMP)
    assert_same_rows(rows_of_spark(df), rows_of_duck(odd_duck, P.RISK_PROFILE_LONG_SQL.replace("{upd_ts}", STAMP),
                                                     df.columns))
