"""Money-laundering alerts of all screens as cases for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.rules import label_of, severity
from riskbeam.operators import cases
from riskbeam.operators import rating as rating_ops
from riskbeam.operators import transactions as tx
from riskbeam.plans import payments, transactions
from riskbeam.plans.kyc import KYC_WATCHLIST_SQL, kyc_watchlist
from riskbeam.plans.payments import ROUND_TRIPS_SQL
from riskbeam.plans.ratings import RATED_ROWS_SQL
from riskbeam.sources.publish import replace_table
from riskbeam.sources.storage import join_path, new_work_dir, stored
from riskbeam.sources.tables import rating_feeds, read_table

KINDS = ["structuring", "pass_through", "risk_country", "round_trip"]

# Reference SQL (DuckDB): cases with the default parameters.
AML_CASES_SQL = f"""
WITH a AS (
  SELECT ID, txn_date AS day, 'structuring' AS kind FROM ({transactions.STRUCTURING_ALERTS_SQL}) s
  UNION SELECT ID, txn_date, 'pass_through' FROM ({transactions.RAPID_PASS_THROUGH_SQL}) p
  UNION SELECT ID, CAST(TXN_TS AS DATE), 'risk_country' FROM ({transactions.RISK_COUNTRY_COUNTERPARTY_TXNS_SQL}) c
  UNION SELECT o.PAYER_ID, CAST(last_ts AS DATE), 'round_trip' FROM ({ROUND_TRIPS_SQL}) r
    JOIN payment_orders o ON list_contains(string_split(r.orders, '>'), CAST(o.ORDER_ID AS VARCHAR))
), d AS (SELECT DISTINCT ID, day FROM a),
g AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY ID ORDER BY day) > 30, true) AS begins FROM d),
n AS (SELECT *, count_if(begins) OVER (PARTITION BY ID ORDER BY day) AS n FROM g),
c AS (
  SELECT ID, min(day) AS opened, max(day) AS last_alert, count_if(kind = 'structuring') AS structuring,
    count_if(kind = 'pass_through') AS pass_through, count_if(kind = 'risk_country') AS risk_country,
    count_if(kind = 'round_trip') AS round_trip
  FROM n JOIN a USING (ID, day) GROUP BY ID, n
), t AS (
  SELECT c.ID, c.opened, count(*) AS txns FROM c JOIN ({transactions.TXN_DEDUP_SQL}) x
    ON x.ID = c.ID AND CAST(x.TXN_TS AS DATE) BETWEEN c.opened AND c.last_alert GROUP BY ALL
), r AS (
  SELECT TRY_CAST(ID AS BIGINT) AS ID, max(CASE ratings WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 ELSE 1 END) AS level
  FROM ({RATED_ROWS_SQL}) q GROUP BY 1
)
SELECT c.*, coalesce(t.txns, 0) AS txns,
  CASE r.level WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' END AS worst_rating,
  c.ID IN (SELECT ID FROM ({KYC_WATCHLIST_SQL}) w) AS watchlisted
FROM c LEFT JOIN t ON t.ID = c.ID AND t.opened = c.opened LEFT JOIN r ON r.ID = c.ID
"""


def alert_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ID``, ``day`` and ``kind`` of every alert; a round trip alerts on each of its payers."""
    trips = payments.round_trip_transfers(spark, tables_dir).select(
        F.explode(F.split("orders", ">")).alias("order"), F.to_date("last_ts").alias("day")
    )
    orders = read_table(spark, tables_dir, "payment_orders")
    payers = orders.select(F.col("ORDER_ID").cast("string").alias("order"), F.col("PAYER_ID").alias("ID")).distinct()
    found = {
        "structuring": transactions.structuring_alerts(spark, tables_dir).withColumnRenamed("txn_date", "day"),
        "pass_through": transactions.rapid_pass_through(spark, tables_dir).withColumnRenamed("txn_date", "day"),
        "risk_country": transactions.risk_country_counterparty_txns(spark, tables_dir).withColumn("day", F.to_date("TXN_TS")),
        "round_trip": trips.join(payers, "order"),
    }
    first, *others = (found[kind].select("ID", "day", F.lit(kind).alias("kind")) for kind in KINDS)
    for other in others:
        first = first.unionByName(other)
    return first


def aml_case_files(spark: SparkSession, tables_dir: str, quiet_days: int = 30, target: str | None = None) -> DataFrame:
    """Write each customer's alerts as cases, with the transactions of every case, and return the cases.

    ``target`` (by default a fresh folder in the shared checkpoint folder) gets two
    tables, ``cases`` and ``transactions``; the latter has the case's ``ID`` and
    ``opened``. Writing them again replaces both.
    """
    target = target or new_work_dir(spark, "aml-cases")
    found = stored(cases.bundle_alerts(alert_days(spark, tables_dir), KINDS, quiet_days), "alert-cases")
    txns = tx.dedup(read_table(spark, tables_dir, "account_txns"))
    replace_table(cases.case_transactions(found, txns), join_path(target, "transactions"))
    evidence = spark.read.parquet(join_path(target, "transactions")).groupBy("ID", "opened").agg(F.count("*").alias("txns"))
    rated = rating_ops.classify(rating_ops.customer_profiles(*rating_feeds(spark, tables_dir)))
    worst = rated.groupBy(F.col("ID").try_cast("bigint").alias("ID")).agg(label_of(F.max(severity())).alias("worst_rating"))
    watched = kyc_watchlist(spark, tables_dir).select("ID", F.lit(True).alias("watched"))
    files = found.join(evidence, ["ID", "opened"], "left").join(worst, "ID", "left").join(watched, "ID", "left")
    files = files.select(
        "ID", "opened", "last_alert", *KINDS, F.coalesce("txns", F.lit(0).cast("bigint")).alias("txns"), "worst_rating",
        F.coalesce("watched", F.lit(False)).alias("watchlisted"),
    )
    replace_table(files, join_path(target, "cases"))
    return spark.read.parquet(join_path(target, "cases"))
