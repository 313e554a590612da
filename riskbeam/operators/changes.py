"""Applying the customer change feed: current rows, history, and what changed.

Changes are ordered per customer by (CHANGE_TS, CHANGE_ID). The current row
of a customer is decided by its last change alone, so the state can be kept
as "last change seen per customer" and merged with ``max`` over a struct led
by the change position: merging is associative, commutative and idempotent,
so batches may arrive in any order or be replayed, and deletes stay as
tombstones so an older update can never revive a deleted customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.operators.ordering import next_and_running
from riskbeam.schemas import CUSTOMER_COLUMNS

VALID_OPS = ("I", "U", "D")
STATE_COLUMNS = CUSTOMER_COLUMNS + ["_change_ts", "_change_id", "_op"]


def base_state(customers: DataFrame) -> DataFrame:
    """Distinct customer rows with an ID, as state rows that no change has touched."""
    return (
        customers.select(*CUSTOMER_COLUMNS)
        .filter(F.col("ID").isNotNull())
        .distinct()
        .select(
            *CUSTOMER_COLUMNS,
            F.lit(None).cast("timestamp_ntz").alias("_change_ts"),
            F.lit(None).cast("bigint").alias("_change_id"),
            F.lit(None).cast("string").alias("_op"),
        )
    )


def change_state(changes: DataFrame) -> DataFrame:
    """Valid change rows (I, U, D) as state rows carrying their position."""
    return changes.filter(F.col("OP").isin(*VALID_OPS) & F.col("ID").isNotNull()).select(
        *CUSTOMER_COLUMNS,
        F.col("CHANGE_TS").cast("timestamp_ntz").alias("_change_ts"),
        F.col("CHANGE_ID").cast("bigint").alias("_change_id"),
        F.col("OP").alias("_op"),
    )


def reduce_state(rows: DataFrame) -> DataFrame:
    """Per customer: its last change if it has any (a tombstone for D), else its base rows."""
    changed = rows.filter(F.col("_change_ts").isNotNull())
    others = [c for c in CUSTOMER_COLUMNS if c != "ID"]
    last = (
        changed.groupBy("ID")
        .agg(F.max(F.struct("_change_ts", "_change_id", "_op", *others)).alias("s"))
        .select("ID", *[F.col(f"s.{c}") for c in others], "s._change_ts", "s._change_id", "s._op")
        .select(*STATE_COLUMNS)
    )
    untouched = rows.filter(F.col("_change_ts").isNull()).distinct().join(last.select("ID"), "ID", "left_anti")
    return untouched.select(*STATE_COLUMNS).unionByName(last)


def visible_customers(state: DataFrame) -> DataFrame:
    """The customer table a reader sees: no tombstones, the 20 customer columns."""
    return state.filter(F.col("_op").isNull() | (F.col("_op") != "D")).select(*CUSTOMER_COLUMNS)


def apply_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Each customer's current row after applying the change feed to the base feed."""
    return visible_customers(reduce_state(base_state(customers).unionByName(change_state(changes))))


def changed_ids(changes: DataFrame) -> DataFrame:
    """Distinct customer IDs touched by a valid change."""
    return changes.filter(F.col("OP").isin(*VALID_OPS) & F.col("ID").isNotNull()).select("ID").distinct()


def history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every customer with its validity interval (type-2 history).

    Version 0 is each distinct base row; each I or U change is the next
    version from its CHANGE_TS; a version ends at the customer's next change
    of any kind. Next-change times and version numbers come from
    ``next_and_running``, so even a customer with an enormous change history
    is split across tasks by day.
    """
    c = change_state(changes).withColumn("__is_version", F.when(F.col("_op") != "D", 1).otherwise(0))
    c = next_and_running(
        c, ["ID"], "_change_ts", "_change_id", weight="__is_version", next_name="valid_to", running_name="version"
    )
    per_id = c.groupBy("ID").agg(
        F.min(F.struct("_change_ts", "_change_id")).alias("first"),
        F.max(F.struct("_change_ts", "_change_id", "_op")).alias("last"),
    )
    versions = c.filter(F.col("_op") != "D").join(per_id.select("ID", F.col("last._op").alias("last_op")), "ID")
    versions = versions.select(
        *CUSTOMER_COLUMNS,
        F.col("version").cast("int").alias("version"),
        F.col("_change_ts").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & (F.col("last_op") != "D")).alias("is_current"),
    )
    base = customers.select(*CUSTOMER_COLUMNS).filter(F.col("ID").isNotNull()).distinct()
    first = per_id.select("ID", F.col("first._change_ts").alias("valid_to"))
    zero = base.join(first, "ID", "left").select(
        *CUSTOMER_COLUMNS,
        F.lit(0).alias("version"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return zero.unionByName(versions)


def label_sets(report: DataFrame) -> DataFrame:
    """Per customer ID (text): the sorted set of distinct labels it was rated."""
    return report.groupBy("ID").agg(F.array_sort(F.collect_set("ratings")).alias("labels"))


def rating_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose set of labels differs before and after the changes."""
    b = label_sets(before).withColumnRenamed("labels", "old_ratings")
    a = label_sets(after).withColumnRenamed("labels", "new_ratings")
    empty = F.array().cast("array<string>")
    j = b.join(a, "ID", "full_outer").select(
        "ID", F.coalesce("old_ratings", empty).alias("old_ratings"), F.coalesce("new_ratings", empty).alias("new_ratings")
    )
    return j.filter(F.col("old_ratings") != F.col("new_ratings"))


def label_history(history: DataFrame) -> DataFrame:
    """Per customer and run: the sorted labels of that run, the previous run's, and whether they changed.

    The history is first reduced to one row per (customer, run); the window
    then runs over a customer's runs only, which are as few as the runs kept.
    """
    per_run = history.groupBy("ID", "upd_ts").agg(F.array_sort(F.collect_set("ratings")).alias("labels"))
    order = Window.partitionBy("ID").orderBy("upd_ts")
    previous = F.lag("labels").over(order)
    return per_run.select(
        "ID",
        "upd_ts",
        "labels",
        previous.alias("previous_labels"),
        (previous.isNotNull() & (previous != F.col("labels"))).alias("changed"),
    )
