"""Connected components of an undirected graph given as links.

``link_components`` alternates two steps on the links until they stand
still: every node hands its larger neighbours to its least neighbour, then
every node hands its smaller neighbours to the least of them (the large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond").  Rounds grow with the logarithm of the graph's size, whatever
the order of ids along a chain, and there are never more links than at the
start.  Each round's links are checkpointed to cut the lineage.  The joins
have plain exchanges on both sides, so adaptive execution can split the
links of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame):
    """Order-free signature of the links."""
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _hand_over(links: DataFrame) -> DataFrame:
    """Point every ``b`` of a node ``a`` at the least of ``a`` and its ``b``s."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return links.join(least, links["a"] == least["node"])


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; rows with
    a NULL, self links and repeated links change nothing.  ``component`` is
    the least node id reachable.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_hand_over(both).where(F.col("b") > F.col("a"))
                 .select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")))
        large = large.where("a <> b").distinct()
        small = _hand_over(large)
        small = (small.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.a", "link.b").where("a <> b").distinct())
        links, before = small.checkpoint(), state
        state = _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(node, component): component is the least node id in the node's component.

    ``nodes`` has a column ``node``; ``memberships`` has ``node`` and ``key``.
    Nodes that share a key are linked through the least node with that key, so
    a large group costs one link for each member.  NULL keys link nothing, and
    nodes without links are their own component.
    """
    members = memberships.where(F.col("key").isNotNull()).select("node", "key").distinct()
    least = members.groupBy("key").agg(F.min("node").alias("b"))
    found = link_components(members.join(least, "key").select(F.col("node").alias("a"), "b"))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
