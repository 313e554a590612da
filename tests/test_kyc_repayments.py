"""KYC reviews and loan repayments against reference SQL, plus merge laws."""

from __future__ import annotations

from datetime import datetime

import pytest

from riskbeam.functions.times import compact_time
from riskbeam.operators import repayments as rp
from riskbeam.plans import kyc as K
from riskbeam.plans import repayments as RP
from riskbeam.sources.publish import merge_into
from riskbeam.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (K.normalize_review_times, K.NORMALIZE_REVIEW_TIMES_SQL),
    (K.kyc_latest_review, K.KYC_LATEST_REVIEW_SQL),
    (K.kyc_overdue_reviews, K.KYC_OVERDUE_REVIEWS_SQL),
    (K.kyc_watchlist, K.KYC_WATCHLIST_SQL),
    (K.kyc_rating_disagreement, K.KYC_RATING_DISAGREEMENT_SQL),
    (RP.late_repayment_summary, RP.LATE_REPAYMENT_SUMMARY_SQL),
    (RP.missed_instalments, RP.MISSED_INSTALMENTS_SQL),
    (RP.delinquency_buckets, RP.DELINQUENCY_BUCKETS_SQL),
    (RP.loans_per_customer, RP.LOANS_PER_CUSTOMER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, duck, job, sql):
    df = job(spark, small_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, sql, df.columns))


def test_normalized_times_can_be_written(spark, scratch):
    rows = [(1, 7, "20240305"), (2, 7, "x"), (3, 8, None)]
    spark.createDataFrame(rows, "REVIEW_ID bigint, ID bigint, REVIEW_TS string").write.parquet(f"{scratch}/kyc_reviews.parquet")
    times = K.normalize_review_times(spark, scratch)
    times.write.parquet(f"{scratch}/times")
    back = times.sparkSession.read.parquet(f"{scratch}/times")
    assert back.columns == ["REVIEW_ID", "ID", "REVIEW_TS", "review_ts", "review_text", "valid"]
    assert_same_rows(rows_of_spark(back), [
        (1, 7, "20240305", datetime(2024, 3, 5), "2024-03-05 00:00:00.000", True),
        (2, 7, "x", None, None, False), (3, 8, None, None, None, False),
    ])
    assert times.filter("review_ts IS NULL").count() == 2
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_compact_times(spark):
    values = ["202403051430", "20240305", "202403051", "202403", "20240230", "20240305143059",
              " 20240305", "202403052400", "20240300", "", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(compact_time("t")).collect()]
    assert got[:3] == [datetime(2024, 3, 5, 14, 30), datetime(2024, 3, 5), datetime(2024, 3, 5, 10)]
    assert got[3:] == [None] * 8


def test_current_state_is_order_and_batch_insensitive(spark, small_dir, duck, scratch):
    deliveries = read_table(spark, small_dir, "loan_repayments")
    expected = rows_of_duck(duck, RP.REPAYMENT_CURRENT_STATE_SQL, rp.REPAYMENT_COLUMNS)
    a, b = deliveries.randomSplit([0.5, 0.5], seed=7)
    table = scratch + "/state"
    merge_into(spark, table, b, rp.current_state)
    merged = merge_into(spark, table, a, rp.current_state)
    assert_same_rows(rows_of_spark(merged, rp.REPAYMENT_COLUMNS), expected)
    again = merge_into(spark, table, deliveries, rp.current_state)
    assert_same_rows(rows_of_spark(again, rp.REPAYMENT_COLUMNS), expected)
    once = RP.repayment_current_state(spark, small_dir, state_table=scratch + "/other")
    assert_same_rows(rows_of_spark(once, rp.REPAYMENT_COLUMNS), expected)
