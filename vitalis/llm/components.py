"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def _starred(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: every node's neighbours are linked to its smallest neighbour.

    ``edges`` has rows (``node``, ``low``) with ``low < node``.  The large star
    (``both_ways``) moves the larger neighbours, the small star the smaller ones.
    """
    pairs = edges
    if both_ways:
        pairs = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    centre = pairs.groupBy("node").agg(F.min("low").alias("centre"))
    if both_ways:
        centre = centre.withColumn("centre", F.least("node", "centre"))
    moved = pairs.join(centre.hint("merge"), "node")  # a graph grows with its table; it is never broadcast
    if both_ways:
        moved = moved.where("low > node").select(F.col("low").alias("node"), F.col("centre").alias("low"))
    else:
        moved = moved.where("low > centre").select(F.col("low").alias("node"), F.col("centre").alias("low"))
        moved = moved.union(centre.select("node", F.col("centre").alias("low")))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of integers, one row per undirected link.  Returns
    (``node``, ``component``), one row per node that has a link to another node.
    Large-star and small-star steps alternate until the links form stars, which
    takes a number of rounds in the order of the logarithm of the longest chain.
    Rows with a null end and links of a node to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = written(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(),
        "components",
    )
    state = None
    while True:
        signature = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if signature == state or signature[0] == 0:
            return edges.select("node", F.col("low").alias("component"))
        state = signature
        edges = written(_starred(_starred(edges, True), False), "components")
