"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (two long columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The links
    shrink to one star per component in a few rounds, also for long chains.
    Minima are aggregated before the shuffle, and the joins have no bound on a
    node's number of links.  Loops and links with a null end are ignored.

    Returns ``node`` and ``component`` for every node with a link to another.
    """
    stars = saved(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
    )
    before = _signature(stars)
    while True:
        stars = saved(_to_smaller(_to_larger(stars)))
        now = _signature(stars)
        if now == before:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select("to", "to").distinct()
            )
        before = now


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("to", "node"))
    lowest = both.groupBy("node").agg(F.min("to").alias("low"))
    return (
        both.where("to > node")
        .join(lowest, "node")
        .select(F.col("to").alias("node"), F.least("low", "node").alias("to"))
        .distinct()
    )


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("to").alias("low"))
    rest = edges.join(lowest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return rest.union(lowest.select("node", F.col("low").alias("to"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free hash of the links, to see whether a round changed them."""
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    )
