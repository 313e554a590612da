"""Feed preparation: clean each delivered feed and assemble the accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.text import trim_columns
from riskbeam.operators.joins import key_pair
from riskbeam.schemas import BALANCE_COLUMNS, BUSINESS_COLUMNS, CUSTOMER_COLUMNS, FLAG_COLUMNS


def require_names(present: list[str], feed: str, columns: list[str]) -> None:
    """Fail at once, naming the feed and the columns, when any are missing."""
    have = {c.upper() for c in present}
    missing = [c for c in columns if c.upper() not in have]
    if missing:
        raise ValueError(f"feed {feed!r} is missing required column(s): {', '.join(missing)}")


def require_columns(df: DataFrame, feed: str, columns: list[str]) -> None:
    """Fail at once, naming the feed and the columns, when ``df`` lacks any of them."""
    require_names(df.columns, feed, columns)


def customer_feed(customers: DataFrame) -> DataFrame:
    """Customers with every value as cleaned text; rows, names and order kept."""
    require_columns(customers, "customer_details", CUSTOMER_COLUMNS)
    return trim_columns(customers.select(*CUSTOMER_COLUMNS))


def business_feed(business: DataFrame) -> DataFrame:
    """The business lookup as cleaned text; conflicting repeats kept."""
    require_columns(business, "customer_lob", BUSINESS_COLUMNS)
    return trim_columns(business.select(*BUSINESS_COLUMNS))


def join_balances_flags(balances: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join of balances to flags on the customer ID, values as given.

    Both keys stay visible (``bal_id``, ``flag_id``) so balances without flags
    show up with a null ``flag_id``. Null keys never match.
    """
    require_columns(balances, "loan_balances", ["ID"] + BALANCE_COLUMNS)
    require_columns(flags, "loan_details", ["ID"] + FLAG_COLUMNS)
    b, f = balances.alias("b"), flags.alias("f")
    bk, fk = key_pair(b, "ID", f, "ID")
    return b.join(f, bk == fk, "left").select(
        F.col("b.ID").alias("bal_id"),
        F.col("f.ID").alias("flag_id"),
        *[F.col(f"f.{c}") for c in FLAG_COLUMNS],
        *[F.col(f"b.{c}") for c in BALANCE_COLUMNS],
    )


def raw_accounts(balances: DataFrame, flags: DataFrame) -> DataFrame:
    """Accounts before cleaning: ID from the flags side, six flags, seven amounts.

    Taking ID from the nullable flags side means a balances row without flags
    gets a null ID and can never be rated.
    """
    j = join_balances_flags(balances, flags)
    return j.select(F.col("flag_id").alias("ID"), *FLAG_COLUMNS, *BALANCE_COLUMNS)


def account_feed(balances: DataFrame, flags: DataFrame) -> DataFrame:
    """Balances joined to flags per customer, cleaned into one accounts table."""
    return trim_columns(raw_accounts(balances, flags))
