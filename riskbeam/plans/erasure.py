"""Erasure requests: stored tables and reports without the customers who were deleted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import erasure
from riskbeam.sources.publish import replace_table
from riskbeam.sources.storage import join_path, new_work_dir, stored
from riskbeam.sources.tables import read_table, table_path

# The column that names the customer in each stored table.
CUSTOMER_OF = {
    "customer_details": "ID",
    "loan_details": "ID",
    "loan_balances": "ID",
    "kyc_reviews": "ID",
    "loan_repayments": "ID",
    "account_txns": "ID",
    "customer_updates": "ID",
    "counterparty_names": "COUNTERPARTY_ID",
}
# Columns of other customers' rows that may name an erased one.
MENTIONED_IN = {"account_txns": "COUNTERPARTY_ID"}

_ERASED = """(SELECT ID FROM customer_updates WHERE OP IN ('I', 'U', 'D') AND ID IS NOT NULL
  GROUP BY ID HAVING arg_max(OP, (CHANGE_TS, CHANGE_ID)) = 'D')"""

# Reference SQL (DuckDB): rows and mentions removed from each table.
ERASURE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count_if(coalesce({column} IN {_ERASED}, false)) AS rows_erased,
  {f"count_if(NOT coalesce({column} IN {_ERASED}, false) AND coalesce({MENTIONED_IN[table]} IN {_ERASED}, false))"
   if table in MENTIONED_IN else "0"} AS ids_blanked FROM {table}"""
    for table, column in CUSTOMER_OF.items()
)


class ErasureIncomplete(RuntimeError):
    """A cleaned table still names an erased customer."""


def customer_erasure(
    spark: SparkSession, tables_dir: str, reports: Mapping[str, DataFrame] | None = None, target: str | None = None
) -> DataFrame:
    """Write all stored tables, and ``reports`` (name to rows), without customers whose last change is a deletion.

    The cleaned tables go to ``target`` (by default a fresh folder in the shared
    checkpoint folder) under the names of the given ones, which are not touched:
    switching readers over and deleting the old files, archives included, is the
    operator's step. Returns what was removed from each stored table. Fails if a
    cleaned table still names an erased customer.
    """
    target = target or new_work_dir(spark, "erasure")
    erased = stored(erasure.erased_customers(read_table(spark, tables_dir, "customer_updates")), "erased-customers")
    none, accounts = F.lit(0).cast("bigint"), []

    def clean(rows: DataFrame, path: str, column: str, mentioned: str | None = None) -> DataFrame:
        kept = erasure.without_customers(rows, erased, column)
        replace_table(erasure.blanked(kept, erased, mentioned) if mentioned else kept, path)
        written = spark.read.schema(rows.schema).parquet(path)
        for name in filter(None, [column, mentioned]):
            if not erasure.mentions(written.select(name), erased, name).isEmpty():
                raise ErasureIncomplete(f"{path} still names erased customers in {name}")
        return written

    for table, column in CUSTOMER_OF.items():
        rows, mentioned = read_table(spark, tables_dir, table), MENTIONED_IN.get(table)
        written = clean(rows, table_path(target, table), column, mentioned)
        counts = [rows.select(F.lit(1).alias("before"), F.lit(0).alias("after"), F.lit(0).alias("blanked"))]
        counts.append(written.select(F.lit(0), F.lit(1), F.lit(0)))
        if mentioned:
            others = erasure.without_customers(rows.select(column, mentioned), erased, column)
            counts.append(erasure.mentions(others, erased, mentioned).select(F.lit(0), F.lit(0), F.lit(1)))
        every = counts[0]
        for more in counts[1:]:
            every = every.union(more)
        before, after, gone = (F.coalesce(F.sum(c), none) for c in ("before", "after", "blanked"))
        accounts.append(every.agg(
            F.lit(table).alias("table_name"), before.alias("rows_before"), (before - after).alias("rows_erased"), gone.alias("ids_blanked")
        ))
    for name, rows in (reports or {}).items():
        clean(rows, join_path(target, "reports", name), "ID")
    found = accounts[0]
    for more in accounts[1:]:
        found = found.unionByName(more)
    return found
