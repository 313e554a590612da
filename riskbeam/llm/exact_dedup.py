"""Exact deduplication by naming blocks of text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.columns import documents
from riskbeam.sources.storage import stored

BLOCK_BYTES = 16_384
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with only A to Z in lower case (``lower`` does just that where all is ASCII)."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def fingerprint(block: Column, seed: int) -> Column:
    """A code of ``block``. The seed comes first, or blocks with one code would share it under every seed."""
    return F.xxhash64(F.lit(seed), block)


def _blocks(docs: DataFrame, columns: list[str], size: int) -> DataFrame:
    """One row for each block of ``body``, numbered ``at`` from 0; an empty text has one empty block."""
    count = F.greatest(F.ceil(F.octet_length("body") / F.lit(size)), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(F.col("body"), i * size + 1, F.lit(size)))
    return docs.select(*columns, count.alias("blocks"), F.posexplode(cut).alias("at", "block"))


def _block_names(
    docs: DataFrame, size: int, hashed: Callable[[Column, int], Column], seed: int = 0
) -> tuple[DataFrame, int]:
    """``code`` and ``name`` of every distinct block, and the seed that keeps all codes apart.

    Blocks are compared byte by byte and sorted, and their places are their
    names. Where two different blocks share a code, all get codes by the next
    seed, so a code stands for just one block and can find its name.
    """
    while True:
        blocks = _blocks(docs, [], size).select("block").distinct().sortWithinPartitions("block")
        names = stored(
            blocks.select(hashed(F.col("block"), seed).alias("code"), F.monotonically_increasing_id().alias("name")),
            "block-names",
        )
        if names.groupBy("code").count().filter("count > 1").isEmpty():
            return names, seed
        seed += 1


def text_identities(
    docs: DataFrame, text: str = "text", key: str = "doc_id", block_bytes: int = BLOCK_BYTES,
    hashed: Callable[[Column, int], Column] = fingerprint,
) -> DataFrame:
    """``row``, ``key``, ``text_sha256`` and an identity (``blocks``, ``name``) for every row of ``docs``.

    Two rows have the same identity exactly if their texts are equal but for
    the case of A to Z (null is empty). Each text is cut into blocks, which
    get the integers of :func:`_block_names`. Neighbouring names are then paired,
    and the distinct pairs named in turn, until one name is left of each text;
    a text twice as long takes one more round. ``row`` is a number of the
    row's own, so repeated rows stay apart.
    """
    body = lower_ascii(F.coalesce(text, F.lit(""))).cast("binary").alias("body")
    names, seed = _block_names(docs.select(body), block_bytes, hashed)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias(key), body)
    rows = _blocks(rows.withColumn("text_sha256", F.sha2("body", 256)), ["row", key, "text_sha256"], block_bytes)
    coded = stored(rows.withColumn("code", hashed(F.col("block"), seed)).drop("block"), "coded-blocks")
    current = coded.join(names, "code").drop("code")
    whole = [current.filter("blocks = 1").drop("at")]
    longest = coded.agg(F.max("blocks")).first()[0] or 1
    current = stored(current.filter("blocks > 1"), "block-rows") if longest > 1 else current
    length = 1
    while length < longest:
        length *= 2
        pairs = stored(
            current.groupBy("row", key, "text_sha256", "blocks", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"),
            ),
            "block-pairs",
        )
        distinct = pairs.select("a", "b").distinct().sortWithinPartitions("a", "b")
        names = stored(distinct.withColumn("name", F.monotonically_increasing_id()), "pair-names")
        current = pairs.join(names, ["a", "b"]).drop("a", "b")
        whole.append(current.filter(F.col("blocks") <= length).drop("at"))
        current = current.filter(F.col("blocks") > length)
    out = whole[0]
    for part in whole[1:]:
        out = out.unionByName(part)
    return out


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row's ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts (see :func:`text_identities`) the one with the
    largest ``key`` stays, a null key being the smallest; of repeated rows
    just one. Other columns are neither needed nor returned.
    """
    rows = stored(text_identities(docs, text, key), "text-identities")
    groups = rows.groupBy("blocks", "name").agg(
        F.max(F.struct(key, "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    # Written first: a join with the table, unlike one with its sum, can split a very large group.
    return rows.join(stored(groups, "text-groups"), ["blocks", "name"]).select(
        key,
        F.col("keep")[key].alias("keep_id"),
        "group_size",
        (F.col("keep")["row"] == F.col("row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` drops, columns unchanged.

    Rows are found again by key and text, so rows repeated in both count as one.
    """
    same = F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256)
    kept = exact_duplicates(docs, text, key).filter("kept")
    kept = kept.select(F.col(key).alias("_key"), F.col("text_sha256").alias("_text"))
    found = docs.withColumn("_hash", same).join(
        kept, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("_text")), "left_semi"
    )
    return found.dropDuplicates([key, "_hash"]).drop("_hash")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    return exact_duplicates(documents(spark, tables_dir, "doc_id", "text"))
