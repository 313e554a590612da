"""The customer risk-rating job as one lazy DataFrame plan.

Plan shape (all joins equi-joins on one key):

* balances LEFT JOIN flags on ID, keeping ID from the flags side;
* customers LEFT JOIN the business lookup on COUNTRY_CODE (Spark
  broadcasts the lookup by its size, so the code shared by a third of all
  customers never becomes a hot shuffle partition);
* the two results INNER JOIN on ID. The inner join discards null IDs, so
  Catalyst turns the first left join into an inner join and both joins share
  one hash partitioning on ID: each large feed is shuffled exactly once.

Every value then becomes cleaned text in one projection, the rules add the
label and the run stamp is a literal.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.rules import Rule, deciding_rule_column, rating_column, standard_rules
from riskbeam.functions.text import trim_columns
from riskbeam.functions.times import run_stamp
from riskbeam.operators.feeds import raw_accounts, require_columns
from riskbeam.operators.joins import key_pair
from riskbeam.schemas import (
    BALANCE_COLUMNS,
    BUSINESS_COLUMNS,
    CUSTOMER_COLUMNS,
    FLAG_COLUMNS,
    REPORT_COLUMNS,
)

PROFILE_COLUMNS = REPORT_COLUMNS[:-2]


def enrich_customers(customers: DataFrame, business: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Customers with their business profile; unknown codes give null business columns.

    COUNTRY_CODE is taken from the lookup side, so an unmatched code shows as
    null in the report while the customer is still rated. Further customer
    columns named in ``keep`` follow at the end.
    """
    require_columns(customers, "customer_details", CUSTOMER_COLUMNS)
    require_columns(business, "customer_lob", BUSINESS_COLUMNS)
    c = customers.alias("c")
    lookup = business.select(*BUSINESS_COLUMNS).alias("l")
    ck, lk = key_pair(c, "COUNTRY_CODE", lookup, "COUNTRY_CODE")
    return c.join(lookup, ck == lk, "left").select(
        *[F.col(f"c.{n}") for n in CUSTOMER_COLUMNS if n != "COUNTRY_CODE"],
        *[F.col(f"l.{n}") for n in BUSINESS_COLUMNS],
        *[F.col(f"c.{n}") for n in keep],
    )


def customer_profiles(
    customers: DataFrame,
    business: DataFrame,
    flags: DataFrame,
    balances: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 37 profile columns (and the customer columns in ``keep``) as cleaned text, one row per matching triple."""
    e = enrich_customers(customers, business, keep).alias("e")
    # A balances row with a null ID gets no flags and so no account ID: it can
    # never be rated, and dropping it at the scan keeps it out of the shuffle.
    a = raw_accounts(balances.filter(F.col("ID").isNotNull()), flags).alias("a")
    ek, ak = key_pair(e, "ID", a, "ID")
    joined = e.join(a, ek == ak, "inner").select(
        *[F.col(f"e.{n}") for n in PROFILE_COLUMNS[:24]],
        *[F.col(f"a.{n}") for n in FLAG_COLUMNS + BALANCE_COLUMNS],
        *[F.col(f"e.{n}") for n in keep],
    )
    return trim_columns(joined)


def classify(profiles: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``ratings``: the label of the first rule that holds, else Low."""
    rules = standard_rules() if rules is None else rules
    return profiles.withColumn("ratings", rating_column(rules))


def stamp_run(df: DataFrame, run_ts: datetime | str | None = None) -> DataFrame:
    """Add ``upd_ts``, the run's time as ``yyyy-MM-dd HH:mm:ss`` text, to every row."""
    return df.withColumn("upd_ts", F.lit(run_stamp(run_ts)))


def rate_customers(
    customers: DataFrame,
    business: DataFrame,
    flags: DataFrame,
    balances: DataFrame,
    run_ts: datetime | str | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """The 39-column text report: profiles, ``ratings`` and ``upd_ts``."""
    profiles = customer_profiles(customers, business, flags, balances)
    return stamp_run(classify(profiles, rules), run_ts).select(*REPORT_COLUMNS)


def rule_flags(
    customers: DataFrame,
    business: DataFrame,
    flags: DataFrame,
    balances: DataFrame,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Per rated row: each rule's truth value, the deciding rule and the label."""
    rules = standard_rules() if rules is None else rules
    profiles = customer_profiles(customers, business, flags, balances)
    return profiles.select(
        "ID",
        *[r.predicate.alias(r.name.lower()) for r in rules],
        deciding_rule_column(rules).alias("deciding_rule"),
        rating_column(rules).alias("ratings"),
    )
