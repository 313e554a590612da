"""Extracts of the bank's data for readers outside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.rules import label_of, severity
from riskbeam.functions.text import as_number
from riskbeam.operators import anonymity
from riskbeam.operators import rating as rating_ops
from riskbeam.sources.publish import replace_table
from riskbeam.sources.storage import join_path, new_work_dir, stored
from riskbeam.sources.tables import rating_feeds

# What the extract tells about a customer, the first to be hidden last.
TRAITS = ["CODE_GENDER", "age_band", "CUSTOMER_COUNTRY_OF_BUSINESS", "CUSTOMER_LOB"]
MAX_AGE = 150


def age_band(age: str) -> Column:
    """The decade of an age in years, whatever its sign; null if it is no number below 150."""
    years = F.abs(as_number(age))
    return F.when(years < MAX_AGE, (F.floor(years / 10) * 10).cast("string"))


def rated_traits(report: DataFrame) -> DataFrame:
    """Per customer of a rated report: the highest label, and each trait on which all the customer's rows agree."""

    def agreed(trait: str) -> Column:
        same = (F.min(trait) == F.max(trait)) & (F.count(trait) == F.count(F.lit(1)))
        return F.when(same, F.min(trait)).alias(trait)

    rows = report.withColumn("age_band", age_band("AGE_IN_YEARS"))
    customers = rows.groupBy("ID").agg(*map(agreed, TRAITS), label_of(F.max(severity())).alias("ratings"))
    return customers.select(*TRAITS, "ratings")


def anonymised_ratings_extract(spark: SparkSession, tables_dir: str, k: int = 10, target: str | None = None) -> DataFrame:
    """Publish a row per rated customer, without its ID, so coarse that at least ``k`` customers look alike.

    ``target`` (by default a fresh folder in the shared checkpoint folder) gets the
    ``records`` and a one-row table ``withheld`` with the number of ``published`` and
    ``withheld`` customers. Records are written from counts, so their order
    tells nothing about who is behind them.
    """
    target = target or new_work_dir(spark, "ratings-extract")
    report = rating_ops.classify(rating_ops.customer_profiles(*rating_feeds(spark, tables_dir)))
    combinations = stored(anonymity.count_combinations(rated_traits(report)), "rated-traits")
    kept = anonymity.coarsen(combinations, TRAITS, k)
    replace_table(anonymity.records_of(kept), join_path(target, "records"))

    none = F.lit(0).cast("bigint")
    counts = combinations.select("n", none.alias("published")).unionByName(kept.select(none.alias("n"), F.col("n").alias("published")))
    sums = counts.agg(*(F.coalesce(F.sum(c), none).alias(c) for c in counts.columns))
    replace_table(sums.select("published", (F.col("n") - F.col("published")).alias("withheld")), join_path(target, "withheld"))
    return spark.read.parquet(join_path(target, "records"))
