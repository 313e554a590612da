"""Payment jobs over the stored tables: traced money, round trips, dense groups and recurring payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import cores, payments, tracing
from riskbeam.operators import transactions as tx
from riskbeam.sources.tables import read_table

DEFAULT_AS_OF = date(2025, 1, 1)

# Reference SQL (DuckDB): round trips with the default parameters.
ROUND_TRIPS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT ORDER_ID, PAYER_ID, PAYEE_ID, CURRENCY, AMOUNT_MINOR, PAID_TS FROM payment_orders
  WHERE AMOUNT_MINOR > 0 AND PAYER_ID <> PAYEE_ID
), c AS (
  SELECT CAST(ORDER_ID AS VARCHAR) AS orders, [PAYER_ID] AS payers, PAYER_ID AS ID, PAYEE_ID AS last, CURRENCY,
    AMOUNT_MINOR AS sent_minor, AMOUNT_MINOR AS returned_minor, PAID_TS AS first_ts, PAID_TS AS last_ts FROM p
  UNION ALL
  SELECT c.orders || '>' || p.ORDER_ID, list_append(c.payers, p.PAYER_ID), c.ID, p.PAYEE_ID, c.CURRENCY,
    c.sent_minor, p.AMOUNT_MINOR, c.first_ts, p.PAID_TS
  FROM c JOIN p ON c.last = p.PAYER_ID AND c.CURRENCY = p.CURRENCY AND p.PAID_TS > c.last_ts
    AND p.PAID_TS <= c.first_ts + INTERVAL 7 DAY AND p.AMOUNT_MINOR <= c.returned_minor
    AND p.AMOUNT_MINOR * 10 >= c.returned_minor * 9
  WHERE len(c.payers) < 5 AND NOT list_contains(c.payers, p.PAYER_ID)
)
SELECT orders, ID, CAST(len(payers) AS INTEGER) AS parties, CURRENCY, sent_minor, returned_minor, first_ts, last_ts
FROM c WHERE last = ID AND len(payers) >= 3
"""

# Reference SQL (DuckDB): recurring payments at the default date.
RECURRING_PAYMENTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT ORDER_ID, PAYER_ID, PAYEE_ID, CURRENCY, AMOUNT_MINOR, CAST(PAID_TS AS DATE) AS d
  FROM payment_orders WHERE PAID_TS < DATE '{DEFAULT_AS_OF}'
), g AS (
  SELECT *, d - lag(d) OVER (PARTITION BY PAYER_ID, PAYEE_ID, CURRENCY ORDER BY d) AS gap
  FROM (SELECT DISTINCT PAYER_ID, PAYEE_ID, CURRENCY, d FROM p)
), k(period, least, most) AS (VALUES ('weekly', 6, 8), ('fortnightly', 13, 15), ('monthly', 27, 33)),
s AS (
  SELECT PAYER_ID, PAYEE_ID, CURRENCY, period, most, min(d) AS first_date, max(d) AS last_date
  FROM g CROSS JOIN k GROUP BY ALL
  HAVING count(*) >= 4 AND count(*) FILTER (WHERE gap BETWEEN least AND most) >= 0.75 * count(gap)
), n AS (SELECT PAYER_ID, PAYEE_ID, CURRENCY, AMOUNT_MINOR, count(*) AS n FROM p GROUP BY ALL),
u AS (
  SELECT PAYER_ID, PAYEE_ID, CURRENCY, CAST(sum(n) AS BIGINT) AS payments,
    first(AMOUNT_MINOR ORDER BY n DESC, AMOUNT_MINOR DESC) AS usual_minor FROM n GROUP BY ALL
)
SELECT PAYER_ID, PAYEE_ID, CURRENCY, period, payments, first_date, last_date, usual_minor,
  DATE '{DEFAULT_AS_OF}' - last_date > most AS stopped
FROM s JOIN u USING (PAYER_ID, PAYEE_ID, CURRENCY)
"""


def funds_tracing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which later payments of a customer spent money received from high-risk countries, first in, first out."""
    columns = [*tracing.LINE, "TXN_TS", "DIRECTION", "AMOUNT_MINOR", "COUNTERPARTY_ID", "COUNTERPARTY_COUNTRY_CODE"]
    txns = tx.dedup(read_table(spark, tables_dir, "account_txns"), *columns)
    codes = tx.risky_codes(read_table(spark, tables_dir, "customer_lob"))
    risky = codes.select(F.col("__code").alias("COUNTERPARTY_COUNTRY_CODE"), F.lit(True).alias("risky"))
    marked = txns.join(risky, "COUNTERPARTY_COUNTRY_CODE", "left").drop("COUNTERPARTY_COUNTRY_CODE")
    spent = tracing.spent_credits(tracing.money_line(marked, F.col("risky")), "COUNTERPARTY_ID")
    return spent.select(
        F.col("credit.TXN_ID").alias("credit_id"), F.col("debit.TXN_ID").alias("debit_id"), *tracing.LINE,
        "spent_minor", F.col("debit.COUNTERPARTY_ID").alias("COUNTERPARTY_ID"),
    )


def round_trip_transfers(
    spark: SparkSession, tables_dir: str, days: int = 7, max_loss_percent: int = 10
) -> DataFrame:
    """Payments that return to their sender through two to four other parties within days."""
    return payments.round_trips(read_table(spark, tables_dir, "payment_orders"), days, max_loss_percent)


def transfer_cores(spark: SparkSession, tables_dir: str, min_core: int = 5) -> DataFrame:
    """How densely each party is linked by payments, and the groups of parties who nearly all pay each other."""
    orders = read_table(spark, tables_dir, "payment_orders").filter(F.col("PAYER_ID") != F.col("PAYEE_ID"))
    links = orders.select(F.col("PAYER_ID").alias("node"), F.col("PAYEE_ID").alias("partner")).distinct()
    links = links.unionByName(links.select(F.col("node").alias("partner"), F.col("partner").alias("node"))).distinct()
    return cores.core_groups(links, min_core).select(F.col("node").alias("PARTY_ID"), "partners", "core", "group_id")


def recurring_payments(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Salaries, rents and standing orders among the payments, and those that have stopped."""
    return payments.recurring(read_table(spark, tables_dir, "payment_orders"), as_of)
