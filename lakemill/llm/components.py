"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.tables import saved


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links: their number and the sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links(a, b)``, as ``(node, component)``.

    ``component`` is the smallest node of the component.  Links may be repeated, turned
    round, or join a node to itself; nodes without a link have no row.  The links are
    turned into one star per component by alternately joining each node's larger and
    smaller neighbours to the smallest one, which takes about log(size) rounds.  A node
    with very many neighbours is only ever aggregated or split by a skewed join.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    nodes = edges.select("a").union(edges.select("b")).distinct()
    edges = saved(edges.where("a <> b"), "links")
    state = _state(edges)
    while state[0]:
        # Larger neighbours: both directions, each node's neighbours joined to the smallest.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = saved(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "lowest")
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = saved(large, "large")
        # Smaller neighbours: they and the node itself are joined to the smallest.
        lowest = saved(large.groupBy("a").agg(F.min("b").alias("m")), "lowest")
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = saved(small.union(lowest.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        before, state, edges = state, _state(new), new
        if state == before:
            break
    return (
        nodes.join(edges.withColumnRenamed("b", "component"), "a", "left")
        .select(F.col("a").alias("node"), F.coalesce("component", "a").alias("component"))
    )
