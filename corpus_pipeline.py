"""From raw documents to packed training sequences, in five stages.

Run it on a folder that holds ``documents.parquet``:

    spark-submit corpus_pipeline.py /data/corpus /data/out/sequences

Every stage is a function of the session, the documents that the stage before
it kept, and the folder of tables. Its result is written to the session's shared
folder (``spark.checkpoint.dir``) and read back by the next one, so a failure
costs one stage at most.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from riskbeam.llm import exact_dedup, language_id, mixing, near_dedup, packing
from riskbeam.sources.storage import stored


def recognised_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; text without letters or of no such language goes."""
    return language_id.drop_unrecognised(docs, language_id.train_language_network(docs))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    return mixing.take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of the documents' tokens goes in sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end=0)


STAGES = [
    ("language identification", recognised_languages),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "pipeline-stage")
    return STAGES[-1][1](spark, docs, tables_dir)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
