"""Balance and industry screening jobs over the stored feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskbeam.operators import balances as bal
from riskbeam.sources.tables import read_table

# Quarterly average below which a savings balance counts as low, in whole units.
DEFAULT_MIN_AVERAGE = 1000

# Reference SQL (DuckDB): overdraft use per balances row.
OVERDRAFT_UTILISATION_SQL = """
SELECT ID, OD_CURRENT_OUTSTANDING, OD_LIMIT, OD_CURRENT_OUTSTANDING / OD_LIMIT AS utilisation,
  OD_CURRENT_OUTSTANDING / OD_LIMIT > 1 AS over_limit
FROM loan_balances WHERE OD_LIMIT > 0 AND OD_CURRENT_OUTSTANDING IS NOT NULL
"""

# Reference SQL (DuckDB): low balances, with the minimum average as a parameter.
LOW_BALANCE_CUSTOMERS_SQL = """
SELECT ID, SB_CURRENT_BALANCE, SB_QUARTELY_BALANCE, SB_CURRENT_BALANCE < 0 AS negative_current,
  SB_QUARTELY_BALANCE < {min_average} AS low_average
FROM loan_balances WHERE SB_CURRENT_BALANCE < 0 OR SB_QUARTELY_BALANCE < {min_average}
"""

# Reference SQL (DuckDB): assets, debts, net and cover margin per balances row.
NET_ASSET_COVER_SQL = """
SELECT ID, FD_AMT + SB_CURRENT_BALANCE + RD_BALANCE AS assets,
  PERSONAL_LOAN_BALANCE + OD_CURRENT_OUTSTANDING AS debts,
  (FD_AMT + SB_CURRENT_BALANCE + RD_BALANCE) - (PERSONAL_LOAN_BALANCE + OD_CURRENT_OUTSTANDING) AS net,
  (FD_AMT + SB_CURRENT_BALANCE + RD_BALANCE) - (PERSONAL_LOAN_BALANCE + OD_CURRENT_OUTSTANDING)
    - PERSONAL_LOAN_BALANCE AS cover_margin
FROM loan_balances
"""

# Reference SQL (DuckDB): customers in the default risky industry (WOOD).
RISKY_INDUSTRY_CUSTOMERS_SQL = """
SELECT c.ID, c.COUNTRY_CODE, l.CUSTOMER_LOB FROM customer_details c JOIN customer_lob l
  ON c.COUNTRY_CODE = l.COUNTRY_CODE WHERE upper(trim(l.CUSTOMER_LOB, ' ')) IN ('WOOD')
"""


def overdraft_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each overdraft limit is drawn; overdrafts above their limit flagged."""
    return bal.overdraft_utilisation(read_table(spark, tables_dir, "loan_balances"))


def low_balance_customers(spark: SparkSession, tables_dir: str, min_average: int = DEFAULT_MIN_AVERAGE) -> DataFrame:
    """Balances rows with a negative current balance or a low quarterly average."""
    return bal.low_balances(read_table(spark, tables_dir, "loan_balances"), min_average)


def net_asset_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets, debts, net position and cover margin per balances row."""
    return bal.net_asset_cover(read_table(spark, tables_dir, "loan_balances"))


def risky_industry_customers(
    spark: SparkSession, tables_dir: str, risky_industries: Sequence[str] = bal.DEFAULT_RISKY_INDUSTRIES
) -> DataFrame:
    """Customers whose business line is on the risky-industry list."""
    return bal.risky_industry_customers(
        read_table(spark, tables_dir, "customer_details"), read_table(spark, tables_dir, "customer_lob"), risky_industries
    )
