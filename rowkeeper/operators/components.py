"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import cut


def _attach_to_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them all.

    Either only a node's smaller neighbours and itself, or only its larger ones.
    The odd or even column in the grouping lets the join split a hot node.
    """
    if smaller_only:
        least = links.groupBy("a", F.pmod("a", F.lit(2)).alias("_h")).agg(F.min("b").alias("least")).drop("_h")
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("a", "least")).filter("a > b").distinct()
    both = links.union(links.select("b", "a"))
    least = (both.groupBy("a", F.pmod("a", F.lit(2)).alias("_h"))
             .agg(F.least(F.min("b"), F.col("a")).alias("least")).drop("_h"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def least_neighbours(links: DataFrame) -> DataFrame:
    """``id, component``: for each linked node the least of itself and its neighbours.

    Nodes with the same value are connected; connected ones may differ.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    return both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component"))


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the least node that each linked node reaches.

    ``links`` has columns ``a`` and ``b``.  Alternately, every node passes its
    larger and its smaller neighbours on to the least one it knows, until each
    component is a star around its least node.  The number of rounds grows
    with the logarithm of the size of the components.
    """
    links = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        links = cut(_attach_to_least(_attach_to_least(links, False), True))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
