"""Summaries of the rated report: label counts, rule hits, bands and reconciliation.

Every summary is a grouped aggregation over the report with partial
(map-side) aggregation; fixed label and rule lists are small literal tables
joined by key, so a label that is absent still gets its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.functions.rules import FALLBACK, LABELS, Rule, standard_rules
from riskbeam.functions.text import as_number


def _labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(label,) for label in LABELS], "ratings string")


def counts_by_label(report: DataFrame) -> DataFrame:
    """Rated rows and distinct customers per label; every label present."""
    counts = report.groupBy("ratings").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ID").alias("customers")
    )
    return _labels(report.sparkSession).join(counts, "ratings", "left").select(
        "ratings",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def counts_by(report: DataFrame, column: str, with_customers: bool = False) -> DataFrame:
    """Rated rows (and optionally distinct customers) per value of ``column`` and label."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("rows")]
    if with_customers:
        aggs.append(F.count_distinct("ID").cast("bigint").alias("customers"))
    return report.groupBy(column, "ratings").agg(*aggs)


def income_band_mix(report: DataFrame, width: float = 50000) -> DataFrame:
    """Label mix per income band of ``width``; shares of a band sum to 1."""
    income = as_number("AMT_INCOME_TOTAL")
    finite = income.isNotNull() & ~F.isnan(income) & (F.abs(income) != F.lit(float("inf")))
    step = int(width) if float(width).is_integer() else float(width)
    band = F.when(finite, F.try_multiply(F.floor(income / F.lit(float(width))), F.lit(step)).cast("bigint"))
    counts = report.select(band.alias("band_start"), "ratings").groupBy("band_start", "ratings").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    # The window runs over the aggregated (band, label) rows only: a handful per band.
    band_rows = F.sum("rows").over(Window.partitionBy("band_start"))
    return counts.select("band_start", "ratings", "rows", (F.col("rows") / band_rows).alias("share"))


def rule_hit_counts(flags: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """How often each rule holds and how often it decides; one pass, then unpivoted."""
    rules = standard_rules() if rules is None else rules
    names = [r.name for r in rules]
    any_true = F.lit(False)
    for n in names:
        any_true = any_true | F.coalesce(F.col(n.lower()), F.lit(False))
    aggs = []
    for n in names:
        aggs.append(F.count_if(F.col(n.lower())).alias(f"t_{n}"))
        aggs.append(F.count_if(F.col("deciding_rule") == n).alias(f"d_{n}"))
    aggs.append(F.count_if(~any_true).alias(f"t_{FALLBACK}"))
    aggs.append(F.count_if(F.col("deciding_rule") == FALLBACK).alias(f"d_{FALLBACK}"))
    stats = flags.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("rule"),
                    F.col(f"t_{n}").cast("bigint").alias("true_rows"),
                    F.col(f"d_{n}").cast("bigint").alias("deciding_rows"),
                )
                for n in names + [FALLBACK]
            ]
        )
    ).alias("s")
    return stats.select(rows).select("s.rule", "s.true_rows", "s.deciding_rows")


# Risk types reported in the long risk profile, by rule.
RISK_TYPES = {"R1": "LOAN_DEFAULT", "R2": "RISK_COUNTRY", "R3": "AGE", "R4": "ASSET_COVER"}


def risk_profile_long(profiles: DataFrame, upd_ts: str, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per rated row and true rule: the risk type and its deciding input.

    The rules are evaluated once per row and the true ones are exploded, so
    the table is built in a single pass; identical rows collapse.
    """
    rules = standard_rules() if rules is None else rules
    amount = {n: F.col(n).try_cast("bigint") for n in
              ["FD_AMT", "SB_CURRENT_BALANCE", "RD_BALANCE", "PERSONAL_LOAN_BALANCE", "OD_CURRENT_OUTSTANDING"]}
    margin = (
        (amount["FD_AMT"] + amount["SB_CURRENT_BALANCE"] + amount["RD_BALANCE"])
        - (amount["PERSONAL_LOAN_BALANCE"] + amount["OD_CURRENT_OUTSTANDING"])
        - amount["PERSONAL_LOAN_BALANCE"]
    ).cast("string")
    detail = {
        "R1": F.col("FLAG_LOAN_DEFAULT"),
        "R2": F.col("CUSTOMER_COUNTRY_OF_BUSINESS"),
        "R3": F.col("AGE_IN_YEARS"),
        "R4": margin,
    }
    found = F.array_compact(
        F.array(
            *[
                F.when(r.predicate, F.struct(F.lit(RISK_TYPES[r.name]).alias("risk_type"), detail[r.name].alias("detail")))
                for r in rules
                if r.name in RISK_TYPES
            ]
        )
    )
    return (
        profiles.select("ID", F.explode(found).alias("f"))
        .select("ID", "f.risk_type", "f.detail", F.lit(upd_ts).alias("upd_ts"))
        .distinct()
    )


def reconcile_counts(
    customers: DataFrame,
    business: DataFrame,
    flags: DataFrame,
    balances: DataFrame,
    accounts: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """Row counts from the feeds through to the labels, as one row.

    Each input is reduced to a one-row aggregate whose values are unpivoted
    into (name, value) rows; the union of these few rows is folded back into
    a single row, so no join between the aggregates is needed.
    """
    parts = [
        customers.agg(F.count(F.lit(1)).alias("customer_rows"), F.count_distinct("ID").alias("customer_ids")),
        flags.agg(F.count(F.lit(1)).alias("flag_rows")),
        balances.agg(F.count(F.lit(1)).alias("balance_rows")),
        business.agg(F.count(F.lit(1)).alias("business_rows")),
        accounts.agg(F.count(F.lit(1)).alias("account_rows")),
        report.agg(
            F.count(F.lit(1)).alias("rated_rows"),
            F.count_distinct("ID").alias("rated_ids"),
            F.count_if(F.col("ratings") == "High").alias("high"),
            F.count_if(F.col("ratings") == "Medium").alias("medium"),
            F.count_if(F.col("ratings") == "Low").alias("low"),
        ),
    ]
    long = None
    for p in parts:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value"))
                                    for c in p.columns])).alias("m")
        rows = p.select(pairs).select("m.name", "m.value")
        long = rows if long is None else long.unionByName(rows)
    cols = ["customer_rows", "flag_rows", "balance_rows", "business_rows", "customer_ids", "account_rows",
            "rated_rows", "rated_ids", "high", "medium", "low"]
    return long.agg(*[F.max(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in cols])
