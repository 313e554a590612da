"""Densely linked groups in a network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.operators.graph import connected_components
from riskbeam.sources.storage import cut_lineage

# Rounds planned together between two checks for the end.
ROUNDS_PER_CHECK = 3


def core_numbers(links: DataFrame) -> DataFrame:
    """Each node's number of partners and its core: ``node``, ``partners``, ``core``.

    A node's core is the largest k for which some set of nodes holds it and each
    member has k partners within the set. ``links`` has each link in both
    directions, ``node`` and ``partner``, once. Estimates begin with the number of
    partners. In every round a node's estimate becomes the largest k such that k
    partners have an estimate of k or more; when no estimate changes, they are
    the cores (Lu et al., 2016, "The H-index of a network node and its relation
    to degree and coreness"). Partners are counted by estimate, so the partners
    of a hub are added up before they meet in one task.
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = cut_lineage(links.select("node", "partner").repartition(parts, "partner"))
    degrees = cut_lineage(links.groupBy("node").agg(F.count(F.lit(1)).alias("partners")))
    downwards = Window.partitionBy("node").orderBy(F.desc("core"))

    def one_round(cores: DataFrame) -> DataFrame:
        met = links.join(cores.withColumnRenamed("node", "partner"), "partner")
        counts = met.groupBy("node", "core").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.select("node", F.least("core", F.sum("n").over(downwards)).alias("core"))
        return reached.groupBy("node").agg(F.max("core").alias("core"))

    cores, total, before = degrees.select("node", F.col("partners").alias("core")), -1, None
    while total != before:  # estimates never rise, so an equal sum means equal estimates
        for _ in range(ROUNDS_PER_CHECK):
            cores = one_round(cores)
        cores = cut_lineage(cores)
        total, before = cores.agg(F.sum("core")).first()[0], total
    return degrees.join(cores, "node").select("node", "partners", F.col("core").cast("int"))


def core_groups(links: DataFrame, min_core: int) -> DataFrame:
    """``core_numbers`` with a ``group_id`` for nodes whose core is at least ``min_core``.

    A group holds all such nodes that reach each other over such nodes; its id is the smallest of them.
    """
    cores = core_numbers(links)
    dense = cut_lineage(cores.filter(F.col("core") >= min_core).select("node"))
    within = links.filter(F.col("node") > F.col("partner")).join(dense, "node", "left_semi")
    within = within.join(dense.withColumnRenamed("node", "partner"), "partner", "left_semi")
    groups = connected_components(within.select(F.col("node").alias("hi"), F.col("partner").alias("lo")))
    return cores.join(groups.select(F.col("ID").alias("node"), "group_id"), "node", "left")
