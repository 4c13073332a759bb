"""Connected components of an edge list by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watershed.session import checkpointed


#: A node is hot if it has more than one in so many of all link ends. There are fewer hot nodes than this.
HOT_NODES = 1000


def _with_lowest(edges: DataFrame, lowest: DataFrame, ends: int) -> DataFrame:
    """Join edges to the row of their ``u`` in ``lowest``, whose counts ``n`` add up to ``ends``.

    The rows of hot nodes are few and go to the edges, wherever those are;
    only edges of other nodes meet in a task for each node.
    """
    hot = F.col("n") > ends / HOT_NODES
    few = F.broadcast(lowest.where(hot))
    others = edges.join(few, "u", "left_anti").join(lowest.where(~hot), "u")
    return edges.join(few, "u").unionByName(others)


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
    return _with_lowest(both.where("v > u"), lowest, 2 * size).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    moved = _with_lowest(edges, lowest, size).select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """Label every node with the smallest node id of its component.

    Alternating large and small stars shorten all paths at once, so even a
    long chain needs few rounds; the loop ends when a round changes no
    edge, never before. The edges are computed once. A node with very many
    neighbours does not gather them in one task. Edges with a null end are
    ignored; a node linked only to itself is its own component. Returns
    ``node`` and ``component``.
    """
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    links = checkpointed(given.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    current = links.where("u != v")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        current = checkpointed(_small_star(_large_star(current, state[0]), state[0]))
    return nodes.join(current, F.col("node") == F.col("u"), "left").select(
        "node", F.coalesce("v", "node").alias("component"))
