"""Connected components of any edge table, in few rounds even on long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each node of ``edges`` (``a``, ``b``) can reach.

    Alternates two star steps until nothing changes: each node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours to it.
    The rounds grow with the logarithm of a chain's length. Nodes are whole
    numbers; edges with a null end are ignored, self-loops give a node of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.where("a is not null and b is not null")
    # Every edge points from the larger node to the smaller.
    stars = nodes.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        ends = _both_ways(stars)
        low = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = ends.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = wide.groupBy("a").agg(F.min("b").alias("low"))
        stars = (
            wide.join(near, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(near).distinct().checkpoint()
        )
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    alone = nodes.where("a = b").select(F.col("a").alias("node")).distinct()
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = found.union(found.select(F.col("root").alias("node"), "root").distinct())
    return roots.union(alone.join(roots, "node", "left_anti").select("node", F.col("node").alias("root")))
