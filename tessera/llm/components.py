"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``(node, component)``.

    ``links`` has two columns of one type, a link per row in either direction; links
    of a node with itself and rows with a null are ignored. Nodes without a link are absent.

    Two steps alternate until nothing changes. In the first, every node passes the
    smallest node it knows to its larger neighbours, in the second to its smaller ones.
    That halves long chains in each turn, and neighbours of a node are only ever
    reduced to a minimum, so no task holds a node's whole neighbourhood. Every turn is
    written to the shared checkpoint folder.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = checkpointed(edges.where("u > v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        edges = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        edges = edges.join(lowest, "u")
        edges = edges.select("u", F.col("low").alias("v")).union(edges.select("v", "low")).where("u > v").distinct()
        edges = checkpointed(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    pairs = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.unionByName(roots)
