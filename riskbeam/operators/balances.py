"""Balance-sheet measures per balances row and risky-industry screening.

Row-wise measures are single projections and filters, so they stream through
whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.text import clean_text

# Lines of business treated as risky by default.
DEFAULT_RISKY_INDUSTRIES = ("WOOD",)


def overdraft_utilisation(balances: DataFrame) -> DataFrame:
    """Share of each positive overdraft limit that is drawn, and whether it is exceeded."""
    util = F.col("OD_CURRENT_OUTSTANDING") / F.col("OD_LIMIT")
    return balances.filter((F.col("OD_LIMIT") > 0) & F.col("OD_CURRENT_OUTSTANDING").isNotNull()).select(
        "ID", "OD_CURRENT_OUTSTANDING", "OD_LIMIT", util.alias("utilisation"), (util > 1).alias("over_limit")
    )


def low_balances(balances: DataFrame, min_average: int) -> DataFrame:
    """Rows with a negative current balance or a quarterly average below ``min_average``."""
    negative = F.col("SB_CURRENT_BALANCE") < 0
    low = F.col("SB_QUARTELY_BALANCE") < F.lit(min_average)
    return balances.filter(negative | low).select(
        "ID",
        "SB_CURRENT_BALANCE",
        "SB_QUARTELY_BALANCE",
        negative.alias("negative_current"),
        low.alias("low_average"),
    )


def net_asset_cover(balances: DataFrame) -> DataFrame:
    """Assets, debts, net position and asset-cover margin in exact integer arithmetic."""
    assets = F.col("FD_AMT") + F.col("SB_CURRENT_BALANCE") + F.col("RD_BALANCE")
    debts = F.col("PERSONAL_LOAN_BALANCE") + F.col("OD_CURRENT_OUTSTANDING")
    return balances.select(
        "ID",
        assets.cast("bigint").alias("assets"),
        debts.cast("bigint").alias("debts"),
        (assets - debts).cast("bigint").alias("net"),
        (assets - debts - F.col("PERSONAL_LOAN_BALANCE")).cast("bigint").alias("cover_margin"),
    )


def risky_industry_customers(
    customers: DataFrame, business: DataFrame, risky_industries: Sequence[str] = DEFAULT_RISKY_INDUSTRIES
) -> DataFrame:
    """Customer and lookup pairs whose cleaned line of business is on the risky list.

    The lookup is filtered to risky rows first, so the broadcast side is tiny
    and the large customer table is never shuffled.
    """
    wanted = [s.strip(" ").upper() for s in risky_industries]
    risky = business.filter(clean_text("CUSTOMER_LOB").isin(*wanted) & F.col("COUNTRY_CODE").isNotNull()).select(
        F.col("COUNTRY_CODE").alias("__code"), "CUSTOMER_LOB"
    )
    c = customers.select("ID", "COUNTRY_CODE")
    return c.join(risky, c["COUNTRY_CODE"] == risky["__code"], "inner").select("ID", "COUNTRY_CODE", "CUSTOMER_LOB")
