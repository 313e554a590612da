"""The rating job: reference SQL, rule edge cases and plan shape."""

from __future__ import annotations

from pyspark.sql import types as T

from riskbeam.functions.rules import standard_rules
from riskbeam.functions.text import trim_columns
from riskbeam.operators import rating as rating_ops
from riskbeam.plans import ratings as R
from riskbeam.schemas import REPORT_COLUMNS
from riskbeam.sources.tables import rating_feeds
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark

STAMP = "2024-06-30 12:00:00"


def test_report_matches_reference_sql(spark, small_dir, duck):
    df = R.customer_risk_ratings(spark, small_dir, run_ts=STAMP)
    assert df.columns == REPORT_COLUMNS
    assert all(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    expected = rows_of_duck(duck, R.CUSTOMER_RISK_RATINGS_SQL.replace("{upd_ts}", STAMP), REPORT_COLUMNS)
    assert_same_rows(rows_of_spark(df), expected)


def test_rule_flags_match_reference_sql(spark, small_dir, duck):
    df = R.rating_rule_flags(spark, small_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, R.RATING_RULE_FLAGS_SQL, df.columns))


def test_asset_cover_and_join_match_reference_sql(spark, small_dir, duck):
    df = R.rule_asset_cover(spark, small_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, R.RULE_ASSET_COVER_SQL, df.columns))
    df = R.join_balances_flags(spark, small_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, R.JOIN_BALANCES_FLAGS_SQL, df.columns))


def test_configurable_defaults_equal_standard(spark, small_dir):
    a = R.customer_risk_ratings(spark, small_dir, run_ts=STAMP)
    b = R.configurable_risk_rating(spark, small_dir, run_ts=STAMP)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    none = R.configurable_risk_rating(spark, small_dir, risk_countries=[], age_limit=1000, run_ts=STAMP)
    labels = {r["ratings"] for r in none.select("ratings").distinct().collect()}
    assert "Medium" not in labels


# Edge cases, made up for the test: flag, country, age and amounts as delivered (before cleaning),
# with the expected asset-cover value and label.
RULE_CASES = [
    ("Y", "PERU", "-70", "100", "0", True, "High"),
    (" Y ", "PERU", "-30", "100", "0", True, "High"),
    ("N", "HAITI", "-70", "100", "0", True, "High"),
    (None, " CHAD ", "-30", "100", "0", True, "High"),
    ("N", "PERU", "-60.1", "100", "0", True, "Medium"),
    ("N", "PERU", "61", "0", "100", False, "Medium"),
    ("y", "PERU", "-70", "100", "0", True, "Medium"),
    ("N", None, "-70", "100", "0", True, "Medium"),
    ("N", "PERU", "NaN", "100", "0", True, "Medium"),
    ("N", "PERU", "-60.0", "100", "0", True, "Low"),
    (None, "PERU", "-70", "100", "0", True, "Low"),
    ("N", "Chad", "-30", "100", "0", True, "Low"),
    ("N", "PERU", "abc", "100", "0", True, "Low"),
    ("N", "PERU", "-30", "0", "100", False, "Low"),
    (None, None, None, None, None, None, "Low"),
]


def _profile_rows(spark):
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in ["FLAG_LOAN_DEFAULT", "CUSTOMER_COUNTRY_OF_BUSINESS", "AGE_IN_YEARS", "FD_AMT", "PERSONAL_LOAN_BALANCE"]]
    )
    df = spark.createDataFrame([c[:5] for c in RULE_CASES], schema)
    return df.selectExpr("*", "'0' AS SB_CURRENT_BALANCE", "'0' AS RD_BALANCE", "'0' AS OD_CURRENT_OUTSTANDING")


def test_rule_edge_cases(spark):
    profiles = _profile_rows(spark)
    rules = standard_rules()
    out = profiles.select(
        "FLAG_LOAN_DEFAULT",
        "CUSTOMER_COUNTRY_OF_BUSINESS",
        "AGE_IN_YEARS",
        rules[3].predicate.alias("covered"),
    )
    rated = rating_ops.classify(trim_columns(profiles))
    got = [(r["covered"]) for r in out.collect()]
    labels = [r["ratings"] for r in rated.collect()]
    assert got == [c[5] for c in RULE_CASES]
    assert labels == [c[6] for c in RULE_CASES]


def test_joins_keep_semantics(spark):
    # Made-up feeds: one customer with two balance rows and two flag rows, a
    # balance without flags, flags without balances, an unknown business code.
    customers = spark.createDataFrame(
        [(1, "-70", 10), (2, "-70", 99), (None, "-70", 10), (3, "-70", 10)],
        "ID bigint, AGE_IN_YEARS string, COUNTRY_CODE bigint",
    )
    for name in ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
                 "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE"]:
        customers = customers.selectExpr("*", f"CAST(NULL AS STRING) AS {name}")
    for name in ["CNT_CHILDREN", "AGE_IN_DAYS", "DAYS_EMPLOYED", "FLAG_MOBIL", "FLAG_WORK_PHONE", "FLAG_PHONE",
                 "FLAG_EMAIL", "CNT_FAM_MEMBERS"]:
        customers = customers.selectExpr("*", f"CAST(NULL AS BIGINT) AS {name}")
    customers = customers.selectExpr("*", "CAST(NULL AS DOUBLE) AS AMT_INCOME_TOTAL")
    business = spark.createDataFrame([(10, "PERU", "WOOD", "X", "T ")],
                                     "COUNTRY_CODE bigint, CUSTOMER_COUNTRY_OF_BUSINESS string, CUSTOMER_LOB string, "
                                     "CUSTOMER_BUSINESS_ADDRESS string, BUSINESS_TYPE string")
    flag_cols = "ID bigint, IS_SB_ACCOUNT string, IS_OD_ACCOUNT string, IS_RD_ACCOUNT string, " \
                "FLAG_NEGATIVE_BALANCE string, FLAG_PERSONAL_LOAN string, FLAG_LOAN_DEFAULT string"
    flags = spark.createDataFrame(
        [(1, "Y", "Y", "Y", "N", "N", "N"), (1, "Y", "Y", "Y", "N", "N", "Y"), (2, "Y", "Y", "Y", "N", "N", "N"),
         (4, "Y", "Y", "Y", "N", "N", "N")], flag_cols)
    bal_cols = "ID bigint, FD_AMT bigint, RD_BALANCE bigint, SB_CURRENT_BALANCE bigint, SB_QUARTELY_BALANCE bigint, " \
               "OD_CURRENT_OUTSTANDING bigint, OD_LIMIT bigint, PERSONAL_LOAN_BALANCE bigint"
    balances = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1, 1, 1), (1, 2, 2, 2, 2, 2, 2, 2), (2, 1, 1, 1, 1, 1, 1, 1), (3, 1, 1, 1, 1, 1, 1, 1),
         (None, 1, 1, 1, 1, 1, 1, 1)], bal_cols)
    report = rating_ops.rate_customers(customers, business, flags, balances, run_ts=STAMP).collect()
    by_id = {}
    for r in report:
        by_id.setdefault(r["ID"], []).append(r)
    assert len(by_id["1"]) == 4
    assert sorted(r["ratings"] for r in by_id["1"]) == ["High", "High", "Medium", "Medium"]
    assert len(by_id["2"]) == 1 and by_id["2"][0]["COUNTRY_CODE"] is None and by_id["2"][0]["CUSTOMER_LOB"] is None
    assert "3" not in by_id and "4" not in by_id
    assert {r["BUSINESS_TYPE"] for r in by_id["1"]} == {"T"}


def test_plan_has_no_python_or_cartesian(spark, small_dir):
    df = R.customer_risk_ratings(spark, small_dir, run_ts=STAMP)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "SinglePartition"]:
        assert bad not in plan


def test_repartitioned_inputs_give_same_report(spark, small_dir):
    from riskbeam.sources.tables import rating_feeds

    c, b, f, l = rating_feeds(spark, small_dir)
    base = rating_ops.rate_customers(c, b, f, l, run_ts=STAMP)
    moved = rating_ops.rate_customers(c.repartition(3), b, f.repartition(5), l.repartition(2), run_ts=STAMP)
    assert_same_rows(rows_of_spark(base), rows_of_spark(moved))
    labels = {r["ratings"] for r in base.select("ratings").distinct().collect()}
    assert labels <= {"High", "Medium", "Low"}


def test_trim_is_idempotent_and_only_spaces(spark, small_dir):
    df = R.trim_review_columns(spark, small_dir)
    assert_same_rows(rows_of_spark(df), rows_of_spark(trim_columns(df)))
    odd = spark.createDataFrame([(" a ",), ("\tb\u00a0 ",), ("",), (None,)], "x string")
    assert [r["x"] for r in trim_columns(odd).collect()] == ["a", "\tb\u00a0", "", None]


def test_lookup_is_broadcast_without_a_job_of_its_own(spark, small_dir):
    feeds = rating_feeds(spark, small_dir)
    spark.sparkContext.setJobGroup("planning", "planning only")
    report = rating_ops.rate_customers(*feeds, run_ts="2024-06-30 00:00:00")
    plan = report._jdf.queryExecution().executedPlan().toString()
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not list(started) and "BroadcastHashJoin" in plan


def test_same_results_with_ansi_on_and_off(spark):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append((
                rows_of_spark(R.customer_risk_ratings(spark, tables, run_ts=STAMP)),
                rows_of_spark(R.rating_rule_flags(spark, tables)),
            ))
        assert_same_rows(results[0][0], results[1][0])
        assert_same_rows(results[0][1], results[1][1])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_each_large_feed_is_shuffled_once(spark, small_dir):
    # With size-based broadcasting off, the plan a large deployment gets: the
    # three large feeds are hash-partitioned on ID once each and both joins
    # reuse that partitioning.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = R.customer_risk_ratings(spark, small_dir, run_ts=STAMP)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(ID") == 3


def test_custom_rule_slots_into_the_chain(spark, small_dir):
    from pyspark.sql import functions as F

    from riskbeam.functions.rules import HIGH, Rule
    from riskbeam.sources.tables import rating_feeds

    rules = standard_rules(risk_countries=["LIBYA", "HAITI", "CHAD", "YEMEN"], age_limit=65)
    rules.insert(2, Rule("BIG_OVERDRAFT", F.col("OD_CURRENT_OUTSTANDING").try_cast("double") > 5000, HIGH))
    custom = rating_ops.rate_customers(*rating_feeds(spark, small_dir), run_ts=STAMP, rules=rules).collect()
    for r in custom:
        od = float(r["OD_CURRENT_OUTSTANDING"]) if r["OD_CURRENT_OUTSTANDING"] is not None else None
        if od is not None and od > 5000:
            assert r["ratings"] == "High"
