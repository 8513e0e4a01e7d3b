"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A node with more links than this, and than this share of all links, is joined without moving its links.
POPULAR_LINKS, POPULAR_SHARE = 500, 1e-4


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("links"))


def _with_lowest(edges: DataFrame, popular: float) -> DataFrame:
    """``edges`` with ``low``, the smallest neighbour ``b`` of each node ``a``.

    Links of nodes with more than ``popular`` links stay where they are, so that no such node fills a task.
    Only these few nodes are broadcast; a table that grows with the graph is never collected for that.
    """
    lowest = _lowest(edges)
    few = lowest.where(F.col("links") > popular).select("a", "low").checkpoint()
    if few.isEmpty():
        return edges.join(lowest.select("a", "low").hint("merge"), "a")
    others = edges.join(F.broadcast(few.select("a")), "a", "left_anti")
    others = others.join(lowest.where(F.col("links") <= popular).select("a", "low").hint("merge"), "a")
    return edges.join(F.broadcast(few), "a").unionByName(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` with the smallest node that it is connected to: ``node``, ``component``.

    ``edges`` has two columns of one sortable type; direction, repeats and loops don't matter, rows
    with a null are ignored. Nodes whose edges are all loops are left out.

    Two steps alternate until nothing changes: each node links its larger neighbours to its smallest
    neighbour, then its smaller ones. Long chains shrink fast, so the number of rounds follows the
    logarithm of the graph's size. Each round is checkpointed, so a lost executor costs one round.
    """
    a, b = (F.col(c) for c in edges.columns)
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    pairs = pairs.distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        seen = state
        # Links are counted from either end, so at most 1 / POPULAR_SHARE nodes have more than this.
        popular = max(POPULAR_LINKS, 2 * state[0] * POPULAR_SHARE)
        both = pairs.union(pairs.select("b", "a"))
        large = _with_lowest(both, popular).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = large.distinct()
        small = large.join(_lowest(large).select("a", "low").hint("merge"), "a")
        moved = small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = moved.union(small.select("a", "low")).distinct().checkpoint()
