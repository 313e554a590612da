"""Property test: the rating job against a plain-Python rating of random small feeds.

The feeds are made up for the test. IDs and codes come from tiny ranges so
that repeated keys, unmatched keys and null keys are common; text values mix
padding, case changes, tabs and unreadable ages.
"""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskbeam.operators import rating as rating_ops
from riskbeam.schemas import BALANCES_SCHEMA, BUSINESS_SCHEMA, CUSTOMER_SCHEMA, FLAGS_SCHEMA, REPORT_COLUMNS

STAMP = "2024-06-30 12:00:00"
IDS = st.one_of(st.none(), st.integers(1, 6))
CODES = st.one_of(st.none(), st.integers(100, 104))
FLAG_TEXT = st.sampled_from(["Y", "N", " Y ", "y", "N ", None, ""])
COUNTRY_TEXT = st.sampled_from(["LIBYA", " CHAD ", "Chad", "haiti", "HAITI", "PERU", None])
AGE_TEXT = st.sampled_from(["-69", " -60.1 ", "-60.0", "61", "NaN", "abc", "", None, "-30", "\t-70", "-60.5"])
AMOUNT = st.one_of(st.none(), st.integers(-5000, 9000))


def _customer(cid, code, age, income):
    row = {f.name: None for f in CUSTOMER_SCHEMA.fields}
    row.update(ID=cid, COUNTRY_CODE=code, AGE_IN_YEARS=age, AMT_INCOME_TOTAL=income, CODE_GENDER=" F",
               OCCUPATION_TYPE="\tclerk ", CNT_CHILDREN=2)
    return tuple(row[f.name] for f in CUSTOMER_SCHEMA.fields)


customers_st = st.lists(
    st.builds(_customer, IDS, CODES, AGE_TEXT, st.one_of(st.none(), st.integers(0, 900).map(lambda k: k * 500.0))),
    max_size=8,
)
business_st = st.lists(st.tuples(CODES, COUNTRY_TEXT, st.just(" WOOD"), st.just("X"), st.just("T ")), max_size=5)
flags_st = st.lists(st.tuples(IDS, *[FLAG_TEXT] * 6), max_size=8)
balances_st = st.lists(st.tuples(IDS, *[AMOUNT] * 7), max_size=8)


def _text(v):
    if v is None:
        return None
    if isinstance(v, float):
        return repr(v)
    return str(v).strip(" ")


def _age(text):
    if text is None:
        return None
    try:
        return float(text.strip(" "))
    except ValueError:
        return None


def _expected(customers, business, flags, balances):
    accounts = []
    for b in balances:
        matches = [f for f in flags if b[0] is not None and f[0] == b[0]]
        for f in matches or [(None,) * 7]:
            accounts.append((f[0], *f[1:], *b[1:]))
    rows = []
    for c in customers:
        lookups = [bz for bz in business if c[19] is not None and bz[0] == c[19]] or [(None,) * 5]
        for bz in lookups:
            for a in accounts:
                if c[0] is None or a[0] is None or c[0] != a[0]:
                    continue
                values = [_text(v) for v in c[:19]] + [_text(v) for v in bz] + [_text(v) for v in a[1:]]
                flag, country, age = values[29], values[20], _age(c[11])
                if flag == "Y" or country in ("LIBYA", "HAITI", "CHAD"):
                    label = "High"
                elif age is not None and (math.isnan(age) or abs(age) > 60) and flag is not None:
                    label = "Medium"
                else:
                    label = "Low"
                rows.append(tuple(values) + (label, STAMP))
    return Counter(rows)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(customers_st, business_st, flags_st, balances_st)
def test_rating_matches_plain_python(spark, customers, business, flags, balances):
    report = rating_ops.rate_customers(
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame(business, BUSINESS_SCHEMA),
        spark.createDataFrame(flags, FLAGS_SCHEMA),
        spark.createDataFrame(balances, BALANCES_SCHEMA),
        run_ts=STAMP,
    )
    assert report.columns == REPORT_COLUMNS
    got = Counter(tuple(r) for r in report.collect())
    assert got == _expected(customers, business, flags, balances)
