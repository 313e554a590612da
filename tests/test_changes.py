"""Change-feed jobs: reference SQL, order-insensitive merging and re-rating."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskbeam.operators import changes as ch
from riskbeam.plans import changes as C
from riskbeam.plans import ratings
from riskbeam.schemas import CUSTOMER_COLUMNS
from riskbeam.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark


def test_change_apply_matches_reference_sql(spark, small_dir, duck, scratch):
    df = C.customer_change_apply(spark, small_dir, table=scratch + "/customers")
    expected = rows_of_duck(duck, C.CUSTOMER_CHANGE_APPLY_SQL, CUSTOMER_COLUMNS)
    assert_same_rows(rows_of_spark(df, CUSTOMER_COLUMNS), expected)
    again = C.customer_change_apply(spark, small_dir, table=scratch + "/customers")
    assert_same_rows(rows_of_spark(again, CUSTOMER_COLUMNS), expected)


def test_change_batches_in_any_order(spark, small_dir, duck, scratch):
    customers = read_table(spark, small_dir, "customer_details")
    changes = read_table(spark, small_dir, "customer_updates")
    table = scratch + "/t"
    C.merge_changes(spark, table, ch.base_state(customers))
    late, early = changes.randomSplit([0.5, 0.5], seed=3)
    C.merge_changes(spark, table, ch.change_state(late))
    out = C.merge_changes(spark, table, ch.change_state(early))
    expected = rows_of_duck(duck, C.CUSTOMER_CHANGE_APPLY_SQL, CUSTOMER_COLUMNS)
    assert_same_rows(rows_of_spark(out, CUSTOMER_COLUMNS), expected)


def test_delete_is_not_revived_by_older_update(spark):
    # Made-up rows: customer 1 updated, then deleted; the older update arrives last.
    cols = ", ".join(f"{c} {'bigint' if c in ('ID',) else 'string'}" for c in ["ID", "AGE_IN_YEARS"])
    base = spark.createDataFrame([(1, "-70")], cols)
    for c in CUSTOMER_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    base = base.select(*CUSTOMER_COLUMNS)
    upd = base.select(
        F.lit(5).cast("bigint").alias("CHANGE_ID"), F.lit("U").alias("OP"),
        F.lit("2024-07-01 00:00:00").cast("timestamp_ntz").alias("CHANGE_TS"), *CUSTOMER_COLUMNS)
    dele = upd.withColumn("CHANGE_ID", F.lit(6).cast("bigint")).withColumn("OP", F.lit("D")).withColumn(
        "CHANGE_TS", F.lit("2024-08-01 00:00:00").cast("timestamp_ntz"))
    state = ch.reduce_state(ch.base_state(base).unionByName(ch.change_state(dele)))
    state = ch.reduce_state(state.unionByName(ch.change_state(upd)))
    assert ch.visible_customers(state).count() == 0


def test_history_matches_reference_sql(spark, small_dir, duck):
    df = C.customer_history_scd2(spark, small_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, C.CUSTOMER_HISTORY_SCD2_SQL, df.columns))


def test_incremental_refresh_equals_full_rerate(spark, small_dir, scratch):
    run = "2024-08-01 00:00:00"
    out = C.incremental_rating_refresh(spark, small_dir, run_ts=run, table=scratch + "/r")
    customers = read_table(spark, small_dir, "customer_details")
    changes = read_table(spark, small_dir, "customer_updates")
    touched = {r["ID"] for r in ch.changed_ids(changes).collect()}
    _, business, flags, balances = (read_table(spark, small_dir, n) for n in
                                    ["customer_details", "customer_lob", "loan_details", "loan_balances"])
    from riskbeam.operators import rating as rating_ops

    full = rating_ops.rate_customers(ch.apply_changes(customers, changes), business, flags, balances, run_ts=run)
    expected = []
    for row in rows_of_spark(full):
        stamp = run if int(row[0]) in touched else C.DEFAULT_PREVIOUS_RUN
        expected.append(row[:-1] + (stamp,))
    assert_same_rows(rows_of_spark(out), expected)
    again = C.incremental_rating_refresh(spark, small_dir, run_ts=run, table=scratch + "/r")
    assert_same_rows(rows_of_spark(again), expected)


def test_rating_changes_brute_force(spark, small_dir):
    out = {r["ID"]: (r["old_ratings"], r["new_ratings"]) for r in C.rating_changes(spark, small_dir).collect()}
    before = ratings.customer_risk_ratings(spark, small_dir, run_ts="x").collect()
    customers = read_table(spark, small_dir, "customer_details")
    changes = read_table(spark, small_dir, "customer_updates")
    _, business, flags, balances = (read_table(spark, small_dir, n) for n in
                                    ["customer_details", "customer_lob", "loan_details", "loan_balances"])
    from riskbeam.operators import rating as rating_ops

    after = rating_ops.rate_customers(ch.apply_changes(customers, changes), business, flags, balances, run_ts="x").collect()
    sets = {}
    for side, rows in (("b", before), ("a", after)):
        for r in rows:
            sets.setdefault(r["ID"], {"b": set(), "a": set()})[side].add(r["ratings"])
    expected = {k: (sorted(v["b"]), sorted(v["a"])) for k, v in sets.items() if v["b"] != v["a"]}
    assert out == expected


def test_history_append_once_per_run(spark, small_dir, scratch):
    out = C.ratings_history_append(spark, small_dir, second_run="2024-08-01 00:00:00", history_table=scratch + "/h")
    counts = {r["upd_ts"]: r["count"] for r in out.groupBy("upd_ts").count().collect()}
    first = ratings.customer_risk_ratings(spark, small_dir, run_ts=C.DEFAULT_PREVIOUS_RUN).count()
    assert counts[C.DEFAULT_PREVIOUS_RUN] == first and len(counts) == 2


def test_customer_360_one_row_per_customer(spark, small_dir):
    out = C.customer_360(spark, small_dir)
    ids = read_table(spark, small_dir, "customer_details").filter("ID IS NOT NULL").select("ID").distinct().count()
    assert out.count() == ids == out.select("ID").distinct().count()
    assert out.filter("txns < 0 OR loans < 0").count() == 0


def test_label_history_brute_force(spark):
    # Made-up history: customer 1 moves from Low to High, customer 2 keeps two
    # labels in both runs, customer 3 only appears in the second run.
    rows = [("1", "Low", "r1"), ("1", "High", "r2"), ("2", "Low", "r1"), ("2", "High", "r1"),
            ("2", "High", "r2"), ("2", "Low", "r2"), ("3", "Medium", "r2")]
    history = spark.createDataFrame(rows, "ID string, ratings string, upd_ts string")
    got = {(r["ID"], r["upd_ts"]): (r["labels"], r["previous_labels"], r["changed"])
           for r in ch.label_history(history).collect()}
    assert got == {
        ("1", "r1"): (["Low"], None, False),
        ("1", "r2"): (["High"], ["Low"], True),
        ("2", "r1"): (["High", "Low"], None, False),
        ("2", "r2"): (["High", "Low"], ["High", "Low"], False),
        ("3", "r2"): (["Medium"], None, False),
    }
