"""Connected components of links between rows, for groups of records that belong together.

Each round turns neighbourhoods into stars around their smallest member: first
larger neighbours move to it, then smaller ones. The number of rounds grows with
the logarithm of the longest chain. Only distinct links are kept, never the
pairs of a group, and minimums are combined before each shuffle, so a component
with a third of all rows stays a list of that many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node with a link to another.

    Links with a null end, links of a node to itself and repeated links add nothing.
    """
    checkpoint_root(links.sparkSession)
    whole = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = whole.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = edges.filter("high > low").distinct().checkpoint()
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
        state = found
        edges = _small_star(_large_star(edges)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    smallest = edges.union(edges.select("low", "high")).toDF("node", "near").groupBy("node").agg(F.min("near").alias("near"))
    smallest = smallest.select("node", F.least("node", "near").alias("to"))
    return edges.join(smallest, edges["low"] == smallest["node"]).select("high", F.col("to").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("to"))
    moved = edges.join(smallest, "high").filter("low > to").select(F.col("low").alias("high"), F.col("to").alias("low"))
    return moved.union(smallest.select("high", F.col("to").alias("low"))).distinct()
