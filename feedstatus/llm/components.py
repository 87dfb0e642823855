"""Connected components of a graph given as a table of links, by distributed union-find.

Each round lets every node point its neighbours at the smallest node it knows of, first from the larger side,
then from the smaller side.  Links shrink to stars around each component's smallest node in a number of rounds
that grows with the logarithm of the longest chain.  No neighbour list is ever gathered: a node with millions of
links is an aggregate and a join, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.tables import Stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``): its component's smallest node.

    Repeated links, links of a node with itself and links with a null end are allowed and add nothing.  A node
    that is linked to no other does not appear.
    """
    edges = Stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.df.unionByName(edges.df.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        found = Stored(large, "links")
        low = found.df.groupBy("u").agg(F.min("v").alias("low"))
        small = found.df.join(low, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        step = Stored(small.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        found.drop()
        done = signature(step.df) == signature(edges.df)
        edges.drop()
        edges = step
        if done:
            roots = edges.df.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
            return edges.df.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def signature(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum; equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("u", "v"), 20)), F.bit_xor(F.xxhash64("u", "v"))).first())
