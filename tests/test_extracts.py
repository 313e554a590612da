"""The anonymised extract against a plain version that goes through the records one by one."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from riskbeam.operators import anonymity
from riskbeam.plans import extracts
from riskbeam.plans.ratings import customer_risk_ratings
from tests.conftest import data_dir


def _coarsened(records: list[tuple], k: int) -> Counter:
    """Records (four traits and a label) with the last traits hidden until ``k`` are alike."""
    kept = Counter()
    for hidden in range(5):
        records = [(*r[: 4 - hidden], *"*" * hidden, r[4]) for r in records]
        alike = Counter(r[:4] for r in records)
        kept.update(r for r in records if alike[r[:4]] >= k)
        records = [r for r in records if alike[r[:4]] < k]
    return kept


def _band(age: str | None) -> str | None:
    try:
        years = abs(float(age))
    except (TypeError, ValueError):
        return None
    return str(math.floor(years / 10) * 10) if years < 150 else None


@pytest.mark.parametrize(("scale", "k"), [("sf0.001", 10), ("odd", 10), ("odd", 70)])
def test_extract(spark, scale, k, scratch):
    folder, customers = data_dir(scale), defaultdict(list)
    for r in customer_risk_ratings(spark, folder).collect():
        customers[r.ID].append((r.CODE_GENDER, _band(r.AGE_IN_YEARS), r.CUSTOMER_COUNTRY_OF_BUSINESS, r.CUSTOMER_LOB, r.ratings))
    records = []
    for rows in customers.values():
        *traits, labels = zip(*rows, strict=True)
        highest = min(labels, key=["High", "Medium", "Low"].index)
        records.append((*(t[0] if len(set(t)) == 1 else None for t in traits), highest))
    target = os.path.join(scratch, "extract")
    got = Counter(map(tuple, extracts.anonymised_ratings_extract(spark, folder, k, target).collect()))
    assert got and got == _coarsened(records, k)
    counts = spark.read.parquet(f"{target}/withheld").first()
    assert counts.published == got.total() and counts.withheld == len(records) - got.total()


def test_frequent_rare_and_missing_combinations(spark, monkeypatch):
    monkeypatch.setattr(anonymity, "PER_ROW", 7)
    rows = [("a", "x", 1)] * 50 + [("a", "y", 1)] * 2 + [("a", "z", 2)] + [(None, None, 1)] * 3 + [("b", None, 1)] * 2
    frame = spark.createDataFrame(rows, "one string, two string, label int")
    kept = anonymity.coarsen(anonymity.count_combinations(frame), ["one", "two"], 3)
    got = Counter(map(tuple, anonymity.records_of(kept).collect()))
    assert got == {("a", "x", 1): 50, ("a", "*", 1): 2, ("a", "*", 2): 1, (None, None, 1): 3}
    none = anonymity.coarsen(anonymity.count_combinations(frame.limit(0)), ["one", "two"], 3)
    assert anonymity.records_of(none).isEmpty()
