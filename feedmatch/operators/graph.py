"""Connected components of an id graph, by alternating star contractions.

Each round rewires every edge towards the least id known nearby: first each node
hands its larger neighbours to its least neighbour, then its smaller ones.  The
number of rounds grows with the logarithm of the graph's size, also on long
chains, and the graph ends as stars around the least id of each component.  A
round is two grouped minimums and two joins, with no node's neighbours gathered
in one place; each round's edges are stored, so a lost executor costs one round at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.sources.workdir import stored


def _hand_over(edges: DataFrame) -> DataFrame:
    """Edges (hi, lo) in which each node's larger neighbours point to its least one."""
    around = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (around.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _pull_in(edges: DataFrame) -> DataFrame:
    """Edges (hi, lo) in which each node and its smaller neighbours point to the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where(F.col("lo") > F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()


def stars(edges: DataFrame) -> DataFrame:
    """(id, root) for every node of ``edges`` (src, dst) but the least of its component, the root."""
    now = stored(edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
                 .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("hi") != F.col("lo"))).distinct(), "edges")
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")))
    before, after = None, now.select(state).first()
    while before != after:
        now = stored(_pull_in(_hand_over(now)), "edges")
        before, after = after, now.select(state).first()
    return now.select(F.col("hi").alias("id"), F.col("lo").alias("root"))


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, cluster_id): the least id in each node's component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (both ids).
    """
    return (nodes.select("id").distinct().join(stars(edges), "id", "left")
            .select("id", F.coalesce("root", "id").alias("cluster_id")))


def with_sizes(labelled: DataFrame) -> DataFrame:
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
