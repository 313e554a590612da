"""Documents dealt into shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.columns import documents
from riskbeam.llm.tables import numbered

SHARDS = 40
# A row jumps about ln(shards) + 1 times; rows that need more jumps than this go on separately.
USUAL_JUMPS = 32
# Bytes that a stored row takes besides its text.
ROW_BYTES = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, from 0 (Lamping and Veach, 2014).

    A key's random numbers, drawn from its hash, say at which shard counts it
    moves to the newest shard; its shard is the last of these jumps below
    ``shards``. Hence a further shard takes rows only into itself, about one
    in ``shards + 1``, and no table of shards is needed. A null key is a key
    like any other.
    """

    def jumps(start: Column, first: int, last: int) -> Column:
        def jump(at: Column, i: Column) -> Column:
            random = (F.shiftrightunsigned(F.xxhash64(i, key), 11) + F.lit(1)) / F.lit(float(1 << 53))
            moved = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / random).alias("next"))
            return F.when(at["next"] < shards, moved).otherwise(at)

        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), start, jump)

    zero = F.lit(0).cast("bigint")
    usual = jumps(F.struct(zero.alias("shard"), zero.alias("next")), 1, min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return usual["shard"].cast("int")
    rest = jumps(usual, USUAL_JUMPS + 1, shards)
    return F.when(usual["next"] >= shards, usual["shard"]).otherwise(rest["shard"]).cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` (place in the shard, gapless from 0) and ``grown_shard`` (with one shard more).

    Rows with equal keys, null included, share a shard. Existing columns of
    these names are replaced; an empty table stays empty.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    placed = docs.select(*kept, jump_shard(F.col(key), shards).alias("shard"))
    return numbered(placed, "shard", [key], "slot").withColumn("grown_shard", jump_shard(F.col(key), shards + 1))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id", files: int = 1) -> None:
    """Write ``docs`` as Parquet with one folder for each shard, of up to ``files`` files each."""
    placed = assign_shards(docs, shards, key)
    dealt = placed.repartition(shards * files, "shard", F.pmod("slot", F.lit(files)))
    dealt.drop("grown_shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, place and size of every document among 40 shards, and its shard if there were 41."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
