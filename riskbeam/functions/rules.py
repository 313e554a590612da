"""Risk-rating rules as ordered, configurable Spark predicates.

A rule is a name, a boolean ``Column`` over a cleaned (all-text) profile and
the label it assigns. Rules are folded into one ``CASE WHEN`` chain: the first
rule whose predicate is true decides, a null predicate falls through to the
next rule, and rows no rule catches get the fallback label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbeam.functions.text import as_number, strip_spaces

# Business countries whose customers are rated High by default.
DEFAULT_RISK_COUNTRIES = ("LIBYA", "HAITI", "CHAD")
# Customers older than this many years are rated Medium by default.
DEFAULT_AGE_LIMIT = 60
HIGH, MEDIUM, LOW = "High", "Medium", "Low"
LABELS = (HIGH, MEDIUM, LOW)
FALLBACK = "fallback"


def severity(label: str = "ratings") -> Column:
    """1 for Low, 2 for Medium and 3 for High; null for anything else."""
    return F.when(F.col(label) == HIGH, 3).when(F.col(label) == MEDIUM, 2).when(F.col(label) == LOW, 1)


def label_of(level: Column) -> Column:
    """The label of a severity; null stays null."""
    return F.when(level == 3, HIGH).when(level == 2, MEDIUM).when(level == 1, LOW)


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    label: str


def loan_default() -> Column:
    """The customer has defaulted on a loan (flag exactly ``Y``)."""
    return strip_spaces("FLAG_LOAN_DEFAULT") == F.lit("Y")


def risk_country(countries: Sequence[str] = DEFAULT_RISK_COUNTRIES) -> Column:
    """The business country is on the risk list (exact, case-sensitive)."""
    country = strip_spaces("CUSTOMER_COUNTRY_OF_BUSINESS")
    if not countries:
        return F.when(country.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return country.isin(*countries)


def senior_age(age_limit: float = DEFAULT_AGE_LIMIT) -> Column:
    """Older than the limit and not in default.

    The age is delivered as negative text; its absolute value is compared.
    Unreadable text is null (unknown) and NaN compares above any number.
    A null default flag makes the rule unknown, so it falls through.
    """
    age = as_number("AGE_IN_YEARS")
    return (F.abs(age) > F.lit(float(age_limit))) & (strip_spaces("FLAG_LOAN_DEFAULT") != F.lit("Y"))


def asset_cover() -> Column:
    """Assets minus debts exceed the personal loan balance.

    The personal loan counts twice, once among the debts and once as the
    bar to clear. The rule assigns the same label as the fallback, so it
    never changes a rating on its own; it is kept for audit and so that its
    label can be configured.
    """
    assets = as_number("FD_AMT") + as_number("SB_CURRENT_BALANCE") + as_number("RD_BALANCE")
    debts = as_number("PERSONAL_LOAN_BALANCE") + as_number("OD_CURRENT_OUTSTANDING")
    return (assets - debts) > as_number("PERSONAL_LOAN_BALANCE")


def standard_rules(
    risk_countries: Sequence[str] = DEFAULT_RISK_COUNTRIES,
    age_limit: float = DEFAULT_AGE_LIMIT,
) -> list[Rule]:
    """The standard rule order: default, risk country, age, asset cover."""
    return [
        Rule("R1", loan_default(), HIGH),
        Rule("R2", risk_country(risk_countries), HIGH),
        Rule("R3", senior_age(age_limit), MEDIUM),
        Rule("R4", asset_cover(), LOW),
    ]


def rating_column(rules: Sequence[Rule], fallback: str = LOW) -> Column:
    """Fold the rules into one ``CASE WHEN`` producing the label."""
    expr = None
    for rule in rules:
        expr = F.when(rule.predicate, F.lit(rule.label)) if expr is None else expr.when(rule.predicate, F.lit(rule.label))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))


def deciding_rule_column(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that holds, else ``fallback``."""
    expr = None
    for rule in rules:
        expr = F.when(rule.predicate, F.lit(rule.name)) if expr is None else expr.when(rule.predicate, F.lit(rule.name))
    return F.lit(FALLBACK) if expr is None else expr.otherwise(F.lit(FALLBACK))
