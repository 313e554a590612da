"""Data-quality checks over the rating feeds.

All checks are aggregations or anti/semi joins with map-side partial
aggregation, so a key held by a large share of rows is pre-aggregated on each
executor before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.functions.text import clean_text, is_finite_number, strip_spaces
from riskbeam.schemas import CUSTOMER_COLUMNS


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def column_profile(df: DataFrame, feed: str) -> DataFrame:
    """One row per column: rows, nulls, padded, blank and distinct values.

    Every row is unpivoted into (column, value) pairs and counted per distinct
    pair, with partial aggregation on each executor; a second, small
    aggregation folds the pairs into one row per column. Values are compared
    as given: text as is, numbers through their exact text form (with -0.0
    read as 0.0, as numeric equality has it).
    """
    items = []
    for field in df.schema.fields:
        c = _quoted(field.name)
        if isinstance(field.dataType, T.StringType):
            value = c
            padded = F.coalesce(c.startswith(" ") | c.endswith(" "), F.lit(False))
            blank = F.coalesce(F.trim(c) == "", F.lit(False))
        else:
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = F.when(c == 0, F.lit(0.0)).otherwise(c)
            value = c.cast("string")
            padded = blank = F.lit(False)
        items.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                value.alias("value"),
                padded.alias("padded"),
                blank.alias("blank"),
            )
        )
    pairs = df.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    per_value = pairs.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("padded").alias("p"), F.count_if("blank").alias("b")
    )
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).alias("nulls"),
        F.sum("p").alias("padded"),
        F.sum("b").alias("blank"),
        F.count("value").alias("distinct_values"),
    )
    # Every column gets its row, with zeros, even when the table is empty.
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    counts = ["rows", "nulls", "padded", "blank", "distinct_values"]
    return F.broadcast(names).join(stats, "column_name", "left").select(
        F.lit(feed).alias("feed"),
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def duplicate_keys(df: DataFrame, feed: str, key: str) -> DataFrame:
    """Non-null keys delivered more than once, and whether the copies differ.

    First collapses identical rows (grouping treats nulls as equal), then
    counts rows and distinct rows per key.
    """
    per_row = df.filter(_quoted(key).isNotNull()).groupBy(*[_quoted(c) for c in df.columns]).count()
    return (
        per_row.groupBy(_quoted(key).cast("bigint").alias("key_value"))
        .agg(F.sum("count").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
        .select(
            F.lit(feed).alias("feed"),
            "key_value",
            "rows",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal, case and padding matter), with ``copies``."""
    return df.groupBy(*[_quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def known_codes(business: DataFrame) -> DataFrame:
    """Distinct non-null business codes."""
    return business.select(F.col("COUNTRY_CODE").alias("__code")).filter(F.col("__code").isNotNull()).distinct()


def annotate_customers(customers: DataFrame, business: DataFrame) -> DataFrame:
    """Distinct customer rows with the validation reasons that apply.

    Reasons: ``null_id``; ``conflicting_id`` (another, different row has the
    same ID); ``bad_age`` (age text not a finite number); and
    ``unknown_country_code`` (null or absent from the business lookup).
    """
    rows = distinct_rows(customers.select(*CUSTOMER_COLUMNS))
    versions = rows.filter(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("__versions"))
    codes = known_codes(business)
    with_versions = rows.join(versions, "ID", "left")
    annotated = with_versions.join(codes, with_versions["COUNTRY_CODE"] == codes["__code"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("__versions") > 1, F.lit("conflicting_id")),
            F.when(~F.coalesce(is_finite_number("AGE_IN_YEARS"), F.lit(False)), F.lit("bad_age")),
            F.when(F.col("ID").isNull(), F.lit("null_id")),
            F.when(F.col("__code").isNull(), F.lit("unknown_country_code")),
        )
    )
    return annotated.withColumn("reasons", F.array_sort(reasons)).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("valid"))
    ).drop("__versions", "__code")


def unrated_customers(customers: DataFrame, flags: DataFrame, balances: DataFrame) -> DataFrame:
    """Distinct customer IDs missing from either account feed, with the reason.

    All three inputs are reduced to distinct IDs and joined on ID, so the
    joins share one hash partitioning.
    """
    ids = customers.select("ID").filter(F.col("ID").isNotNull()).distinct()
    in_flags = flags.select("ID").filter(F.col("ID").isNotNull()).distinct().withColumn("__f", F.lit(True))
    in_bal = balances.select("ID").filter(F.col("ID").isNotNull()).distinct().withColumn("__b", F.lit(True))
    j = ids.join(in_flags, "ID", "left").join(in_bal, "ID", "left")
    f, b = F.col("__f").isNotNull(), F.col("__b").isNotNull()
    reason = (
        F.when(~f & ~b, F.lit("no_flags_no_balances"))
        .when(~f, F.lit("no_flags"))
        .when(~b, F.lit("no_balances"))
    )
    return j.filter(~(f & b)).select(F.col("ID").cast("bigint").alias("ID"), reason.alias("reason"))


def orphan_rows(customers: DataFrame, feed_df: DataFrame, feed: str) -> DataFrame:
    """Rows of an account feed whose ID is null or unknown to the customers."""
    ids = customers.select("ID").filter(F.col("ID").isNotNull()).distinct()
    orphans = feed_df.select("ID").join(ids, "ID", "left_anti")
    return orphans.groupBy("ID").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"), F.col("ID").cast("bigint").alias("ID"), F.col("rows").cast("bigint")
    )


def unknown_business_codes(customers: DataFrame, business: DataFrame) -> DataFrame:
    """Customer business codes the lookup does not know (null is its own value)."""
    codes = known_codes(business)
    c = customers.select("ID", "COUNTRY_CODE")
    unknown = c.join(codes, c["COUNTRY_CODE"] == codes["__code"], "left_anti")
    return unknown.groupBy("COUNTRY_CODE").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct("ID").cast("bigint").alias("customers")
    )


def age_inconsistencies(customers: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Rows whose age in years differs from age in days / 365.25 by more than ``tolerance``."""
    years = strip_spaces("AGE_IN_YEARS").try_cast("double")
    from_days = F.col("AGE_IN_DAYS") / F.lit(365.25)
    return customers.filter(
        F.col("AGE_IN_DAYS").isNotNull()
        & is_finite_number("AGE_IN_YEARS")
        & (F.abs(years - from_days) > F.lit(tolerance))
    ).select("ID", "AGE_IN_YEARS", "AGE_IN_DAYS", from_days.alias("years_from_days"))


def balance_flag_mismatches(flags: DataFrame, balances: DataFrame) -> DataFrame:
    """Pairs whose negative-balance flag contradicts the current savings balance."""
    f = flags.select("ID", "FLAG_NEGATIVE_BALANCE").filter(F.col("ID").isNotNull())
    b = balances.select("ID", "SB_CURRENT_BALANCE").filter(F.col("ID").isNotNull())
    j = f.join(b, "ID", "inner")
    flag = clean_text("FLAG_NEGATIVE_BALANCE")
    bal = F.col("SB_CURRENT_BALANCE")
    kind = F.when((flag == "Y") & (bal >= 0), F.lit("flag_without_debit")).when(
        (flag == "N") & (bal < 0), F.lit("debit_without_flag")
    )
    return j.select("ID", "FLAG_NEGATIVE_BALANCE", "SB_CURRENT_BALANCE", kind.alias("kind")).filter(
        F.col("kind").isNotNull()
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
