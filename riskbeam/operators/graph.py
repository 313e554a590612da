"""The transfer network between customers: linked groups and risk propagation.

Both algorithms are iterative DataFrame jobs. Each round is written to the
shared checkpoint folder, so lineage stays one round deep and a lost executor
only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.sources.storage import cut_lineage, stored

# Rounds after which an algorithm that has not converged raises instead of
# returning an unfinished answer.
MAX_ROUNDS = 500


def transfer_edges(customers: DataFrame, txns: DataFrame, min_amount_minor: int = 0) -> DataFrame:
    """Undirected customer-to-customer edges ``(hi, lo)``, ``hi > lo``, with total amount.

    An edge needs both ends to be known customers, two different IDs and an
    amount of at least ``min_amount_minor``. Amounts are pre-aggregated per
    pair before the joins, so a customer with very many transfers becomes a
    handful of rows per counterparty.
    """
    pairs = (
        txns.filter(
            F.col("COUNTERPARTY_ID").isNotNull()
            & (F.col("ID") != F.col("COUNTERPARTY_ID"))
            & (F.col("AMOUNT_MINOR") >= F.lit(min_amount_minor))
        )
        .select(
            F.greatest("ID", "COUNTERPARTY_ID").alias("hi"),
            F.least("ID", "COUNTERPARTY_ID").alias("lo"),
            "AMOUNT_MINOR",
        )
        .groupBy("hi", "lo")
        .agg(F.sum("AMOUNT_MINOR").cast("bigint").alias("weight"))
    )
    nodes = customers.select(F.col("ID").alias("node")).filter(F.col("node").isNotNull()).distinct()
    pairs = pairs.join(nodes, pairs["hi"] == nodes["node"], "left_semi")
    return pairs.join(nodes, pairs["lo"] == nodes["node"], "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest ID of its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014,
    "Connected Components in MapReduce and Beyond") turn each component into
    a star around its smallest node in O(log^2 n) rounds. Each half round is one
    aggregation (the smallest lower neighbour per node, partially aggregated,
    so hubs cost little) and one join with its stored result, which Spark can
    split where one node has a large part of all edges. It stops when a round
    changes nothing: every edge then points from a node to its component's root.
    """
    e, seen = stored(edges.select("hi", "lo").distinct(), "graph-edges"), None

    def lowest(e: DataFrame) -> DataFrame:
        return stored(e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m")), "lowest-neighbours")

    for _ in range(MAX_ROUNDS):
        # Large star: each larger neighbour of u moves to the smallest node next to u.
        low = lowest(e)
        moved = e.join(low, e["lo"] == low["node"], "left").select("hi", F.coalesce("m", "lo").alias("lo"))
        e = stored(moved.distinct(), "graph-edges")
        # Small star: u and its smaller neighbours attach to the smallest of them.
        low = lowest(e)
        first = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
        moved = e.join(low, e["hi"] == low["node"]).select(first.alias("hi"), F.col("m").alias("lo"))
        e = stored(moved.distinct(), "graph-edges")
        state = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError("connected components did not converge")
    leaves = e.select(F.col("hi").alias("ID"), F.col("lo").alias("group_id"))
    roots = e.select(F.col("lo").alias("ID"), F.col("lo").alias("group_id")).distinct()
    labels = leaves.unionByName(roots)
    sizes = stored(labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group-sizes")
    return labels.join(sizes, "group_id").select("ID", "group_id", F.col("group_size").cast("bigint"))


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Personalised PageRank from ``seeds`` over the weighted undirected ``edges``.

    ``s = (1 - d) t + d (M s)``: ``t`` is uniform on the seeds and ``M``
    moves each node's score to its neighbours in proportion to the edge
    weights; a node whose weights are all zero sends its score to ``t``.
    Iterates until the scores are within ``tolerance`` in total; they sum to 1.

    Money links both ways, so the eigenvalues of ``d M`` are real and within
    ``d`` of 0. Chebyshev's rounds for that range need less than half as many
    messages between nodes as repeating the formula would.
    """
    spark = edges.sparkSession
    directed = edges.select(F.col("hi").alias("src"), F.col("lo").alias("dst"), "weight").unionByName(
        edges.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), "weight")
    )
    out_weight = directed.groupBy("src").agg(F.sum("weight").alias("total"))
    nodes = out_weight.select(F.col("src").alias("node"), (F.col("total") <= 0).alias("dangling"))
    seed_ids = cut_lineage(
        seeds.select(F.col("ID").alias("node")).distinct().join(nodes.select("node"), "node", "left_semi")
    )
    n_seeds = seed_ids.count()
    if n_seeds == 0:
        return spark.createDataFrame([], "ID bigint, score double")
    # Node tables and edges are hash-partitioned alike on the node id (and
    # checkpoints keep that partitioning), so a round shuffles only the
    # per-destination sums.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    teleport = nodes.join(seed_ids.withColumn("t", F.lit(1.0 / n_seeds)), "node", "left").select(
        "node", "dangling", F.coalesce("t", F.lit(0.0)).alias("t")
    )
    teleport = cut_lineage(teleport.repartition(parts, "node"))
    moves = cut_lineage(
        directed.join(out_weight, "src")
        .filter(F.col("total") > 0)
        .select("src", "dst", (F.col("weight") / F.col("total")).alias("p"))
        .repartition(parts, "src")
    )
    # Nodes with zero weights receive nothing from others. So what they send to
    # the seeds is known beforehand, and only makes every seed's part larger.
    lost = teleport.filter("dangling").agg(F.sum("t")).first()[0] or 0.0
    own = (1 - damping) / (1 - damping * lost)

    def one_round(scores: DataFrame, before: DataFrame, step: float) -> DataFrame:
        inflow = moves.join(scores, moves["src"] == scores["node"]).groupBy("dst").agg(
            F.sum(F.col("p") * F.col("s")).alias("inflow")
        )
        plain = F.lit(own) * F.col("t") + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        known = teleport.join(before.withColumnRenamed("s", "old"), "node")
        return known.join(inflow, known["node"] == inflow["dst"], "left").select(
            "node", (F.lit(step) * plain + F.lit(1 - step) * F.col("old")).alias("s")
        )

    before = scores = teleport.select("node", F.col("t").alias("s"))
    step = 1.0
    for done in range(MAX_ROUNDS):
        if done:
            step = 1 / (1 - damping**2 * step / (2 if done == 1 else 4))
        before, scores = scores, cut_lineage(one_round(scores, before, step))
        change = F.sum(F.abs(F.col("s") - F.col("old")))
        # What is left to change is at most 1.3 times the last change at the usual damping.
        if scores.join(before.withColumnRenamed("s", "old"), "node").agg(change).first()[0] < tolerance / 2:
            break
    else:
        raise RuntimeError("personalised PageRank did not converge")
    return scores.select(F.col("node").alias("ID"), F.greatest("s", F.lit(0.0)).alias("score"))
