"""Alert cases against reference SQL, and their transactions."""

from __future__ import annotations

import os
from datetime import date

import duckdb
import pytest

from riskbeam.operators.cases import bundle_alerts
from riskbeam.plans import cases
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cases_and_their_transactions(spark, scale, scratch):
    folder, target = data_dir(scale), os.path.join(scratch, "cases")
    con = duckdb.connect()
    for name in (n.removesuffix(".parquet") for n in os.listdir(folder) if n.endswith(".parquet")):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    got = cases.aml_case_files(spark, folder, target=target)
    expected = rows_of_duck(con, cases.AML_CASES_SQL, got.columns)
    assert expected
    assert_same_rows(rows_of_spark(got), expected)
    again = cases.aml_case_files(spark, folder, target=target)  # a rerun leaves every row once
    assert_same_rows(rows_of_spark(again), expected)
    evidence = spark.read.parquet(f"{target}/transactions")
    assert evidence.count() == evidence.select("TXN_ID").distinct().count() == sum(r.txns for r in again.collect())


def test_a_case_ends_after_quiet_days(spark):
    alerts = [(1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (1, 11, "a"), (1, 22, "b"), (2, 5, "b"), (None, 5, "b"), (3, None, "a")]
    rows = [(i, d and date(2024, 1, d), k) for i, d, k in alerts]
    frame = spark.createDataFrame(rows, "ID bigint, day date, kind string")
    got = {tuple(r) for r in bundle_alerts(frame, ["a", "b"], quiet_days=10).collect()}
    first, second, last = date(2024, 1, 1), date(2024, 1, 11), date(2024, 1, 22)
    assert got == {(1, first, second, 2, 1), (1, last, last, 0, 1), (2, date(2024, 1, 5), date(2024, 1, 5), 0, 1)}
    assert bundle_alerts(frame.limit(0), ["a", "b"]).isEmpty()
