"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keyflow.session import stored


def _to_lowest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Move the edges (u, v) of each node u to the lowest node among u and its neighbours.

    The lowest node comes from an aggregate and a join, not from a gathered neighbour
    list, so a node with a third of all edges is split over tasks.
    """
    lowest = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    if larger_only:
        edges = edges.where("v > u")
    moved = edges.join(lowest, "u")
    pairs = moved.select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not larger_only:
        pairs = pairs.unionAll(lowest.select("u", F.col("low").alias("v")))
    return pairs.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has a link, where ``root`` is the lowest node
    of its component; ``links`` has two long columns ``a`` and ``b``.

    Alternates two rewrites of the edges that keep the components: each node hands its
    larger neighbours to its lowest one, then its smaller neighbours and itself. The
    graph becomes one star per component after a logarithmic number of steps. Each step
    is written to the shared folder.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges = stored(edges, "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = state
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = stored(_to_lowest(_to_lowest(both, larger_only=True), larger_only=False), "components")
