"""The streamed pass-through alerts against reference SQL, however the stream is cut."""

from __future__ import annotations

from datetime import datetime, timedelta

from riskbeam.sources.tables import read_table
from riskbeam.streaming import pass_through
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark


def test_whole_table(spark, small_dir, duck):
    got = pass_through.streaming_pass_through(spark, small_dir)
    expected = rows_of_duck(duck, pass_through.PASS_THROUGH_SQL, got.columns)
    assert expected
    assert_same_rows(rows_of_spark(got), expected)


def test_restarts_and_late_payouts(spark, small_dir, duck, scratch):
    txns = read_table(spark, small_dir, "account_txns")
    arrived, work = f"{scratch}/arrived", f"{scratch}/work"
    sizes = []
    for part in range(3):  # debits and credits of one customer come in different runs, in no order
        txns.filter(txns["TXN_ID"] % 3 == part).repartition(2).write.mode("append").parquet(arrived)
        source = spark.readStream.schema(txns.schema).option("maxFilesPerTrigger", 1).parquet(arrived)
        got = pass_through.run_pass_through(spark, source, work)
        sizes.append(got.count())
    expected = rows_of_duck(duck, pass_through.PASS_THROUGH_SQL, got.columns)
    assert sizes[0] < sizes[-1] == len(expected)
    assert_same_rows(rows_of_spark(got), expected)


def test_busy_customer_is_not_paired_with_itself(spark, scratch):
    """30,000 credits and 30,000 debits within a day: pairs would be 450 million."""
    start, n = datetime(2024, 5, 1), 30_000
    txns = spark.range(2 * n).selectExpr(
        "id AS TXN_ID", "7L AS ID", "'INR' AS CURRENCY", f"TIMESTAMP_NTZ '{start}' + make_dt_interval(0, 0, 0, id) AS TXN_TS",
        "500000L AS AMOUNT_MINOR", "if(id % 2 = 0, 'CR', ' dr') AS DIRECTION",
    )
    txns.write.parquet(f"{scratch}/txns")
    source = spark.readStream.schema(txns.schema).parquet(f"{scratch}/txns")
    alerts = pass_through.run_pass_through(spark, source, f"{scratch}/work")
    assert alerts.count() == n
    first = alerts.filter("TXN_ID = 0").first()
    assert first.TXN_TS == start and first.payouts == n and first.paid_out_minor == 500_000 * n
    last = alerts.filter(f"TXN_ID = {2 * n - 2}").first()
    assert last.TXN_TS == start + timedelta(seconds=2 * n - 2) and last.payouts == 1
