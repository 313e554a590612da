"""Loan defaults against plain versions of the same rules."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from itertools import combinations

import duckdb
import pytest

from riskbeam.operators import defaults
from riskbeam.plans import defaults as jobs
from riskbeam.plans.ratings import customer_risk_ratings
from riskbeam.plans.repayments import REPAYMENT_CURRENT_STATE_SQL
from tests.conftest import data_dir

AS_OF = date(2025, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _loans(folder) -> dict:
    """Each loan's customer, start, end, whether it defaulted, and its events."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW loan_repayments AS SELECT * FROM '{folder}/loan_repayments.parquet'")
    instalments = defaultdict(list)
    for r, loan, customer, _, _, due, owed, paid, amount, _ in con.execute(REPAYMENT_CURRENT_STATE_SQL).fetchall():
        instalments[loan].append((r, customer, due, owed, paid, amount))
    loans = {}
    for loan, rows in instalments.items():
        limits = [(due + timedelta(days=91), paid) for _, _, due, _, paid, _ in rows]
        missed = [d for d, paid in limits if d <= AS_OF and (paid is None or paid >= datetime.combine(d, time()))]
        end = min(missed) if missed else min(AS_OF, max(d for d, _ in limits))
        events = []
        for r, _, due, owed, paid, amount in sorted(rows, key=lambda x: (x[4] or datetime.max, x[0])):
            if paid is not None and paid < datetime.combine(end, time()):
                late = (paid.date() - due).days
                if late > 0:
                    events.append("1-30" if late <= 30 else "31-60" if late <= 60 else "61-90")
                elif amount is not None and amount < owed:
                    events.append("partial")
        begin = min(x[2] for x in rows)
        if begin < AS_OF:
            loans[loan] = (min(x[1] for x in rows), begin, end, bool(missed), events)
    return loans


def test_survival_curves(spark, folder):
    levels = ["Low", "Medium", "High"]
    labels = {}
    for r in customer_risk_ratings(spark, folder).select("ID", "ratings").collect():
        if r["ID"] is not None and r["ID"].isdigit():
            labels[int(r["ID"])] = max(labels.get(int(r["ID"]), r["ratings"]), r["ratings"], key=levels.index)
    ages = defaultdict(list)
    for customer, begin, end, defaulted, _ in _loans(folder).values():
        ages[labels.get(customer)].append(((end - begin).days // 30, defaulted))
    expected = {}
    for label, loans in ages.items():
        lasted = 1.0
        for age in range(max(loans)[0] + 1):
            at_risk = sum(a >= age for a, _ in loans)
            lost = sum(a == age and d for a, d in loans)
            lasted *= 1 - lost / at_risk
            expected[label, age] = (at_risk, lost, pytest.approx(lasted))
    got = jobs.default_survival_curves(spark, folder).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in got} == expected


def _shown(events: list[str]) -> set[tuple[str, ...]]:
    return {p for n in range(1, len(events) + 1) for p in combinations(events, n)}


def test_paths_to_default(spark, folder):
    loans = [(defaulted, events) for _, _, _, defaulted, events in _loans(folder).values()]
    all_loans, bad = Counter(), Counter()
    for defaulted, events in loans:
        for path in _shown(events[:16]):
            all_loans[path] += 1
            bad[path] += defaulted
    assert max(len(events) for _, events in loans) <= 16
    least = max(1, 0.02 * sum(d for d, _ in loans))
    expected = {">".join(p): (n, all_loans[p], n / all_loans[p]) for p, n in bad.items() if n >= least}
    got = jobs.paths_to_default(spark, folder).collect()
    assert expected and len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_no_events_give_no_paths(spark):
    events = spark.createDataFrame([], "LOAN_ID bigint, defaulted boolean, events array<string>")
    assert defaults.frequent_paths(events, 0, 2).collect() == []
