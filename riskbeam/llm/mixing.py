"""Sources mixed to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.llm.columns import documents, word_count
from riskbeam.llm.tables import numbered
from riskbeam.sources.storage import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source of ``sizes`` (``source``, ``size``).

    The mix has ``share`` times the size of all sources. Sources, in code-point
    order with null last, take the weights in turn. None gets more than
    ``most`` times its own size; what it would get beyond goes to the others
    by weight. With sources in order of their limit for each unit of weight,
    those at their limit come first, so one running sum finds them. The
    windows see one row for each source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    mix = (
        sizes.groupBy("source")
        .agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left", F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("shared_by", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("left") * F.col("weight") >= F.col("limit") * F.col("shared_by"))
    )
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    part = (F.col("wanted") - spent) * F.col("weight") / free
    return mix.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(part).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    key: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    ``docs`` has ``source`` (null is a source of its own) and ``size`` (not
    null). Every document of a source expects the same number of copies,
    target over size. These are summed up in order of size, starting from a
    random offset, and a document is taken once for each whole number that its
    own share crosses. So equal sizes get equal treatment, the taken total
    stays within about a document of the target, and no document is taken more
    than ``most`` times. The same ``seed`` gives the same mix. A source without
    any words has no copies.
    """
    docs = docs.drop("source_size", "target", "copies")
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # a name for null, too
    targets = stored(source_targets(docs.select("source", "size"), weights, share, most), "source-targets")
    targets = targets.withColumn("_source", named).drop("source")
    placed = numbered(
        docs.withColumn("_source", named), "_source", ["size", key], "_place", F.floor(4 * F.log2(F.col("size") + 1))
    )
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))
    offset = F.shiftrightunsigned(F.xxhash64("_source", F.lit(seed)), 44) / F.lit(float(1 << 20))
    crossed = F.floor((F.col("_place") + 1) * expected + offset) - F.floor(F.col("_place") * expected + offset)
    return placed.join(targets, "_source").withColumn("copies", crossed).drop("_source", "_place")


def take_mix(docs: DataFrame, **mix) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``), each row as often as :func:`mix_sources` says, columns unchanged.

    A document's size is its number of words.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count().alias("size"))
    taken = mix_sources(rows, **mix).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sizes = documents(spark, tables_dir, "doc_id", "source", "text")
    sizes = stored(sizes.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return mix_sources(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
