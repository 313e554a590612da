"""Caller-supplied Spark SQL over the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbeam.functions.text import trim_columns
from riskbeam.operators import feeds as feed_ops
from riskbeam.sources.tables import rating_feeds

# Statement run when the caller supplies none: rated-customer candidates per
# business country, from the cleaned views.
DEFAULT_STATEMENT = """
SELECT b.CUSTOMER_COUNTRY_OF_BUSINESS, count(*) AS customers, count(a.ID) AS with_accounts
FROM customer_details c
LEFT JOIN customer_lob b ON c.COUNTRY_CODE = b.COUNTRY_CODE
LEFT JOIN accounts a ON c.ID = a.ID
GROUP BY b.CUSTOMER_COUNTRY_OF_BUSINESS
"""


def register_feed_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the cleaned feeds as temporary views named after the feeds.

    Views: ``customer_details``, ``customer_lob``, ``loan_details``,
    ``loan_balances`` (every value cleaned text) and ``accounts`` (balances
    joined to flags). They are lazy plans, so a statement over them is
    optimised as one query.
    """
    customers, business, flags, balances = rating_feeds(spark, tables_dir)
    views = {
        "customer_details": feed_ops.customer_feed(customers),
        "customer_lob": feed_ops.business_feed(business),
        "loan_details": trim_columns(flags),
        "loan_balances": trim_columns(balances),
        "accounts": feed_ops.account_feed(balances, flags),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_over_feeds(spark: SparkSession, tables_dir: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Run one SQL statement over the cleaned feed views and return its rows."""
    register_feed_views(spark, tables_dir)
    return spark.sql(statement)
