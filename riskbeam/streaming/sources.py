"""Streaming sources over stored tables."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from riskbeam.sources.filesystem import FileSystem
from riskbeam.sources.tables import table_path


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, files taken in arrival order.

    The schema is read once from the files already there; a stream needs a
    fixed schema. ``max_files_per_trigger`` bounds how much one micro-batch
    takes, so a backlog is worked off in several batches.
    """
    schema = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stored_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table read as a stream, whether it is a folder of parts or one file.

    A stream source watches a folder; a table kept as a single file is
    watched through a pattern that matches exactly that file.
    """
    path = table_path(tables_dir, name)
    if not FileSystem(spark).is_dir(path):
        folder, file_name = os.path.split(path)
        path = os.path.join(folder, re.sub(r"(.)$", r"[\1]", file_name))
    return parquet_stream(spark, path, max_files_per_trigger)
