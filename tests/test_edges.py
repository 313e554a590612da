"""Hand-built edge cases (made up for the test) at the boundaries of the date and amount rules."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from riskbeam.operators import kyc
from riskbeam.operators import repayments as rp
from riskbeam.operators import transactions as tx

REPAYMENT_SCHEMA = (
    "REPAYMENT_ID bigint, LOAN_ID bigint, ID bigint, LOAN_TYPE string, INSTALMENT_NO int, DUE_DATE date, "
    "AMOUNT_DUE bigint, PAID_TS timestamp_ntz, AMOUNT_PAID bigint, LOAD_TS timestamp_ntz"
)
AS_OF = date(2024, 7, 1)
LOADED = datetime(2024, 1, 1)


def _instalment(rid, due, paid=None, amount_paid=None, loaded=LOADED, loan=1, cid=7, amount_due=100):
    return (rid, loan, cid, " personal", rid, due, amount_due, paid, amount_paid, loaded)


def test_repayment_boundaries(spark):
    rows = [
        _instalment(1, date(2024, 6, 1), datetime(2024, 6, 1, 23, 59), 100),   # on the due date: on time
        _instalment(2, date(2024, 6, 1), datetime(2024, 6, 2, 0, 0), 100),     # a day late
        _instalment(3, date(2024, 6, 1), datetime(2024, 7, 1, 0, 0), 100),     # paid on as_of: unpaid then
        _instalment(4, date(2024, 6, 10), datetime(2024, 6, 5), 40),            # early but partial
        _instalment(5, date(2024, 7, 1), None, None),                           # due on as_of: not yet due
        _instalment(6, date(2024, 3, 1), None, None),                           # long unpaid
        _instalment(6, date(2024, 3, 1), datetime(2024, 3, 3), 100, loaded=datetime(2024, 3, 4)),  # later delivery wins
        _instalment(7, date(2024, 4, 1), datetime(2024, 4, 1), 100, loaded=datetime(2024, 4, 2)),
        _instalment(7, date(2024, 4, 1), None, None, loaded=datetime(2024, 5, 1)),  # correction: now unpaid
    ]
    current = rp.current_state(spark.createDataFrame(rows, REPAYMENT_SCHEMA))
    assert current.count() == 7
    summary = rp.late_summary(current, AS_OF).collect()[0]
    counts = (summary["due"], summary["on_time"], summary["late"], summary["unpaid"], summary["partial"])
    assert counts == (6, 2, 2, 2, 1) and summary["max_days_late"] == 2
    missed = {r["REPAYMENT_ID"]: r["days_past_due"] for r in rp.missed(current, AS_OF).collect()}
    assert missed == {3: 30, 7: 91}
    loans = rp.loans_per_customer(current).collect()[0]
    assert loans["loan_types"] == ["PERSONAL"] and loans["total_paid"] == 100 + 100 + 100 + 40 + 100


def test_delinquency_bucket_edges(spark):
    ages = [0, 1, 30, 31, 60, 61, 90, 91]
    rows = [_instalment(i + 1, AS_OF - timedelta(days=a), None, None, loan=i + 1) for i, a in enumerate(ages) if a > 0]
    rows.append(_instalment(100, AS_OF - timedelta(days=5), datetime(2024, 6, 20), 100, loan=100))
    current = rp.current_state(spark.createDataFrame(rows, REPAYMENT_SCHEMA))
    got = {r["LOAN_ID"]: (r["dpd"], r["bucket"], r["unpaid_amount"]) for r in rp.delinquency(current, AS_OF).collect()}
    assert got[2] == (1, "1-30", 100) and got[3] == (30, "1-30", 100) and got[4] == (31, "31-60", 100)
    assert got[5] == (60, "31-60", 100) and got[6] == (61, "61-90", 100) and got[7] == (90, "61-90", 100)
    assert got[8] == (91, "90+", 100) and got[100] == (0, "current", 0)


def test_month_arithmetic_clamps_to_month_end():
    assert kyc.months_before(datetime(2024, 3, 31, 8), 1) == datetime(2024, 2, 29, 8)
    assert kyc.months_before(datetime(2024, 1, 15), 13) == datetime(2022, 12, 15)
    assert kyc.months_before(datetime(2023, 5, 31), 3) == datetime(2023, 2, 28)


TXN_SCHEMA = (
    "TXN_ID bigint, ID bigint, TXN_TS timestamp_ntz, LOAD_TS timestamp_ntz, DIRECTION string, "
    "AMOUNT_MINOR bigint, CURRENCY string, CHANNEL string"
)


def test_structuring_threshold_edges(spark):
    day = datetime(2024, 5, 5, 9)
    amounts = [900_000, 999_999, 950_000, 1_000_000, 899_999]
    rows = [(i, 7, day, day, " cr", a, "EUR", "CASH_DEPOSIT") for i, a in enumerate(amounts)]
    rows.append((99, 7, day, day, "DR", 950_000, "EUR", "CASH_DEPOSIT"))
    rows.append((98, 8, day, day, "CR", 950_000, "EUR", "CASH_DEPOSIT"))
    got = tx.structuring(spark.createDataFrame(rows, TXN_SCHEMA)).collect()
    assert [(r["ID"], r["deposits"], r["total_minor"]) for r in got] == [(7, 3, 900_000 + 999_999 + 950_000)]


def test_late_arrival_edges(spark):
    t = datetime(2024, 5, 5, 12)
    rows = [
        (1, 7, t, t + timedelta(days=1), "CR", 1, "EUR", "ATM"),
        (2, 7, t, t + timedelta(days=1, microseconds=1), "CR", 1, "EUR", "ATM"),
        (3, 7, t, t + timedelta(seconds=5, microseconds=999_999), "CR", 1, "EUR", "ATM"),
    ]
    r = tx.late_arrivals(spark.createDataFrame(rows, TXN_SCHEMA)).collect()[0]
    assert (r["rows"], r["late_rows"], r["max_delay_seconds"]) == (3, 1, 86400)
