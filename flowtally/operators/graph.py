"""Graph reports over the who-talks-to-whom graph of flow addresses.

Each algorithm is an iterative DataFrame job: one join of edges with the
current node values and one grouped aggregation per round, with the node
table checkpointed each round (reliable checkpoint in the session's work
folder) so lineage stays short and a lost executor recomputes one round at
most. Only convergence numbers (rows changed, total change) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.components import component_roots
from flowtally.session import ensure_checkpoint_dir


def _nodes(flows: DataFrame) -> DataFrame:
    return (
        flows.select(F.col("src_int").alias("node"))
        .union(flows.select(F.col("dst_int").alias("node")))
        .distinct()
    )


def connected_components(flows: DataFrame) -> DataFrame:
    """Smallest address of each node's connected component, and its size."""
    labels = component_roots(flows.select(F.col("src_int").alias("a"), F.col("dst_int").alias("b"))).checkpoint()
    sizes = labels.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "root").select(
        F.col("node").alias("address_int"), F.col("root").alias("component"), "size"
    )


def pagerank(flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_rounds: int = 200) -> DataFrame:
    """Volume-weighted PageRank of every flow address; ranks sum to 1.

    Edge weight is the summed total volume from u to v; non-positive weights
    and self-loops are dropped. Rank held by nodes without out-edges is
    spread evenly over all nodes each round.
    """
    spark = flows.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = _nodes(flows).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "address_int bigint, rank double")
    weights = flows.where(F.col("src_int") != F.col("dst_int")).groupBy(
        F.col("src_int").alias("u"), F.col("dst_int").alias("v")
    ).agg(F.sum("total_volume").alias("w")).where(F.col("w") > 0)
    out = weights.groupBy("u").agg(F.sum("w").alias("out"))
    edges = weights.join(out, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    has_out = out.select(F.col("u").alias("node"), F.lit(True).alias("has_out")).checkpoint()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).join(has_out, "node", "left").checkpoint()
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        dangling = ranks.where(F.col("has_out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
        spread = base + damping * dangling / n
        incoming = edges.join(ranks.select(F.col("node").alias("u"), "rank"), "u").groupBy(
            F.col("v").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("flow_in"))
        updated = ranks.join(incoming, "node", "left").select(
            "node",
            "has_out",
            (F.lit(spread) + F.lit(damping) * F.coalesce(F.col("flow_in"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        ).checkpoint()
        change = updated.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = updated.drop("_old")
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_rounds} rounds")
    return ranks.select(F.col("node").alias("address_int"), "rank")


def reachable_within(flows: DataFrame, start: list[int], max_hops: int = 3) -> DataFrame:
    """Addresses reachable from ``start`` by directed flow edges within ``max_hops``.

    Breadth-first: each round joins the frontier with the edges and removes
    what was already reached, so every address appears once with its
    shortest hop count.
    """
    spark = flows.sparkSession
    ensure_checkpoint_dir(spark)
    edges = flows.select(F.col("src_int").alias("node"), F.col("dst_int").alias("next")).distinct()
    reached = spark.createDataFrame([(int(s), 0) for s in start], "address_int bigint, hops int")
    frontier = reached.select(F.col("address_int").alias("node"))
    for hop in range(1, max_hops + 1):
        step = frontier.join(edges, "node").select(F.col("next").alias("address_int")).distinct()
        new = step.join(reached.select("address_int"), "address_int", "left_anti").checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new.select("address_int", F.lit(hop).alias("hops"))).checkpoint()
        frontier = new.select(F.col("address_int").alias("node"))
    return reached
