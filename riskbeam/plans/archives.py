"""What output folders still keep of their earlier versions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.times import RUN_STAMP_FORMAT
from riskbeam.sources.filesystem import FileSystem
from riskbeam.sources.publish import RUN_MARKER, replaced_versions

VERSIONS = "output string, version int, written_at timestamp_ntz, age_days int, bytes bigint, path string"


def written_at(fs: FileSystem, folder: str) -> datetime:
    """The run time kept with a version; the time at which its files were complete if it has none."""
    run = fs.read_text(f"{folder}/{RUN_MARKER}")
    try:
        return datetime.strptime(run or "", RUN_STAMP_FORMAT)
    except ValueError:
        done = f"{folder}/_SUCCESS"
        return fs.modified(done if fs.exists(done) else folder)


def row_count(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    """The number of rows that a version's files hold, read as they were written."""
    reader = spark.read.schema("x string").format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    return reader.load(folder).agg(F.count(F.lit(1)).alias("rows")).withColumn("path", F.lit(folder))


def archive_inventory(spark: SparkSession, outputs: Mapping[str, tuple[str, str]], as_of: datetime) -> DataFrame:
    """Each replaced version that ``outputs`` (name to folder and format) keep, with its age and size.

    Version 1 is the latest one replaced. The live version and writes that never
    went live are left out. Files are only read; deleting old ones is the
    operator's decision.
    """
    fs, known, counts = FileSystem(spark), [], []
    for output, (path, fmt) in outputs.items():
        versions = sorted(((written_at(fs, v), v) for v in replaced_versions(spark, path)), reverse=True)
        for number, (at, folder) in enumerate(versions, 1):
            known.append((output, number, at, (as_of - at).days, fs.size(folder), folder))
            counts.append(row_count(spark, folder, fmt))
    versions = spark.createDataFrame(known, VERSIONS)
    sized = versions.join(reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "rows bigint, path string")), "path")
    return sized.select("output", "version", "written_at", "age_days", "rows", "bytes", "path")
