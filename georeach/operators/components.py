"""Connected components of large, skewed graphs as DataFrame iterations.

The alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in Map Reduce and Beyond", SoCC 2014) needs
O(log^2 n) rounds, each a grouped minimum and an equi-join on the node id,
and ends with every component as a star around its smallest id. A node of
huge degree costs one partial-aggregated minimum and one skew-split join per
round; no step gathers a neighbourhood or emits all pairs of a group.

Edges are kept oriented as (src, dst) with dst < src. Ids compare as
strings in byte order. Each round is checkpointed to the reliable
checkpoint folder, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def group_star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges joining every node of a group to the group's smallest node.

    A group of k nodes gives k - 1 edges (not k * (k - 1) / 2 pairs), and the
    minimum is a partial aggregate, so a group holding a third of all rows
    is reduced map-side.
    """
    m = members.select(group, node).where(F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    lowest = m.groupBy(group).agg(F.min(node).alias("_low"))
    return m.join(lowest, group).select(F.col(node).alias("src"), F.col("_low").alias("dst"))


def oriented(edges: DataFrame) -> DataFrame:
    """Undirected (src, dst) edges as distinct (larger, smaller) pairs without self-loops."""
    e = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    return e.where(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    up = both.where(F.col("dst") > F.col("src")).join(low, "src")
    return up.select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("src").agg(F.min("dst").alias("m"))
    j = e.join(low, "src")
    leaves = j.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = low.select("src", F.col("m").alias("dst"))
    return leaves.unionByName(centre).distinct()


def _signature(e: DataFrame) -> tuple:
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Edges are compared in full only when their count and hash agree."""
    if _signature(a) != _signature(b):
        return False
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def star_edges(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge: root is its component's smallest id."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = oriented(edges).checkpoint()
    while True:
        nxt = _small_star(_large_star(e)).checkpoint()
        if _same(nxt, e):
            return nxt.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        e = nxt


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "user_id") -> DataFrame:
    """(node, cluster_id, cluster_size) for every node; cluster_id is the component's smallest id.

    `nodes` has column `node`; `edges` has columns src and dst. Nodes with no
    edge are their own cluster of size one.
    """
    ids = nodes.select(F.col(node).alias("node")).where(F.col("node").isNotNull()).distinct()
    stars = star_edges(edges)
    roots = stars.select(F.col("root").alias("node")).distinct().withColumn("root", F.col("node"))
    labelled = ids.join(stars.unionByName(roots).distinct(), "node", "left").select(
        "node", F.coalesce("root", "node").alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select(
        F.col("node").alias(node), "cluster_id", F.col("cluster_size").cast("long")
    )
