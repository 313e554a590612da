"""Erasure of deleted customers against reference SQL, and run again on its own result."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from riskbeam.plans import erasure
from riskbeam.plans.ratings import customer_risk_ratings
from riskbeam.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erasure(spark, scale, scratch):
    folder, target = data_dir(scale), os.path.join(scratch, "cleaned")
    con = duckdb.connect()
    for name in erasure.CUSTOMER_OF:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    got = erasure.customer_erasure(spark, folder, {"ratings": customer_risk_ratings(spark, folder)}, target)
    expected = rows_of_duck(con, erasure.ERASURE_SQL, got.columns)
    assert sum(r[2] for r in expected) and sum(r[3] for r in expected)
    assert_same_rows(rows_of_spark(got), expected)

    gone = {r[0] for r in con.execute(f"SELECT ID FROM {erasure._ERASED} e").fetchall()}
    for name, column in erasure.CUSTOMER_OF.items():
        given = read_table(spark, folder, name)
        rows = [r.asDict() for r in given.collect() if r[column] not in gone]
        for r in rows:
            if name == "account_txns" and r["COUNTERPARTY_ID"] in gone:
                r["COUNTERPARTY_ID"] = None
        cleaned = read_table(spark, target, name)
        assert cleaned.columns == given.columns
        assert Counter(map(repr, (r.asDict() for r in cleaned.collect()))) == Counter(map(repr, rows))
    report = spark.read.parquet(f"{target}/reports/ratings").collect()
    assert report and not {int(r.ID) for r in report} & gone

    # The cleaned change feed names no deleted customer, so there is nothing left to remove.
    again = erasure.customer_erasure(spark, target, target=os.path.join(scratch, "again")).collect()
    assert all(r.rows_erased == r.ids_blanked == 0 for r in again) and len(again) == len(erasure.CUSTOMER_OF)
