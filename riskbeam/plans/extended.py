"""Extended risk rating: the standard rules plus overdraft, balance, KYC, loan and industry factors.

The standard ``ratings`` column is left exactly as the standard job computes
it; the extra factors feed a second, opt-in label ``extended_ratings`` and a
list of the factors found. Every factor is aggregated to one row per
customer first and joined to the report on ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.rules import HIGH, LOW, MEDIUM, Rule, rating_column, standard_rules
from riskbeam.functions.text import clean_text, strip_spaces
from riskbeam.functions.times import run_stamp
from riskbeam.operators import kyc
from riskbeam.operators import rating as rating_ops
from riskbeam.operators import repayments as rp
from riskbeam.operators.balances import DEFAULT_RISKY_INDUSTRIES
from riskbeam.plans.balances import DEFAULT_MIN_AVERAGE
from riskbeam.plans.repayments import DEFAULT_AS_OF
from riskbeam.schemas import REPORT_COLUMNS
from riskbeam.sources.tables import rating_feeds, read_table

# A customer with at least this many loans counts as having many loans.
DEFAULT_MANY_LOANS = 3
# A customer with at least this many late or unpaid instalments counts as a late payer.
DEFAULT_LATE_INSTALMENTS = 2


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def extended_rules(risky_industries: Sequence[str] = DEFAULT_RISKY_INDUSTRIES) -> list[Rule]:
    """Standard rules with the extra factors slotted in by severity."""
    r1, r2, r3, r4 = standard_rules()
    risky = clean_text(strip_spaces("CUSTOMER_LOB")).isin(*[s.strip(" ").upper() for s in risky_industries])
    return [
        r1,
        r2,
        Rule("KYC_HIGH", _flag("kyc_high"), HIGH),
        r3,
        Rule("OVERDRAFT_OVER_LIMIT", _flag("od_over_limit"), MEDIUM),
        Rule("LATE_LOANS", _flag("late_loans"), MEDIUM),
        Rule("MANY_LOANS", _flag("many_loans"), MEDIUM),
        Rule("LOW_BALANCE", _flag("low_balance"), MEDIUM),
        Rule("RISKY_INDUSTRY", F.coalesce(risky, F.lit(False)), MEDIUM),
        r4,
    ]


def customer_factors(
    balances: DataFrame,
    reviews: DataFrame,
    repayments: DataFrame,
    as_of: date,
    min_average: int,
    many_loans: int,
    late_instalments: int,
) -> DataFrame:
    """One row per customer ID with the extra boolean factors."""
    money = balances.filter(F.col("ID").isNotNull()).groupBy("ID").agg(
        F.max((F.col("OD_LIMIT") > 0) & (F.col("OD_CURRENT_OUTSTANDING") > F.col("OD_LIMIT"))).alias("od_over_limit"),
        F.max((F.col("SB_CURRENT_BALANCE") < 0) | (F.col("SB_QUARTELY_BALANCE") < F.lit(min_average))).alias(
            "low_balance"
        ),
    )
    latest = kyc.latest_reviews(reviews).select("ID", (F.col("kyc_rating") == "HIGH").alias("kyc_high"))
    current = rp.current_state(repayments)
    loans = rp.loans_per_customer(current).select("ID", (F.col("loans") >= many_loans).alias("many_loans"))
    late = rp.late_summary(current, as_of).select(
        "ID", ((F.col("late") + F.col("unpaid")) >= late_instalments).alias("late_loans")
    )
    out = money
    for part in [latest, loans, late]:
        out = out.join(part, "ID", "full_outer")
    return out


def extended_risk_rating(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str | None = None,
    as_of: date = DEFAULT_AS_OF,
    min_average: int = DEFAULT_MIN_AVERAGE,
    many_loans: int = DEFAULT_MANY_LOANS,
    late_instalments: int = DEFAULT_LATE_INSTALMENTS,
    risky_industries: Sequence[str] = DEFAULT_RISKY_INDUSTRIES,
) -> DataFrame:
    """The standard report plus ``extended_ratings`` and the factors found."""
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    report = rating_ops.classify(rating_ops.customer_profiles(customers, business, flags, balances))
    factors = customer_factors(
        balances,
        read_table(spark, tables_dir, "kyc_reviews"),
        read_table(spark, tables_dir, "loan_repayments"),
        as_of,
        min_average,
        many_loans,
        late_instalments,
    ).withColumnRenamed("ID", "__id")
    joined = report.join(factors, report["ID"].try_cast("bigint") == factors["__id"], "left")
    rules = extended_rules(risky_industries)
    extra = [r for r in rules if r.name not in ("R1", "R2", "R3", "R4")]
    found = F.array_compact(F.array(*[F.when(r.predicate, F.lit(r.name)) for r in extra]))
    return joined.select(
        *REPORT_COLUMNS[:-1],
        rating_column(rules, LOW).alias("extended_ratings"),
        found.alias("extra_factors"),
        F.lit(run_stamp(run_ts)).alias("upd_ts"),
    )
