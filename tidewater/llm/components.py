"""Connected components of an edge table, by alternating star contraction.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it sees. Edges never outnumber the input and minima are combined
before the shuffle. The edges of one hub meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (node, other) with the smallest of node and its others as ``root``."""
    lowest = edges.groupBy("node").agg(F.min("other").alias("root"))
    return edges.join(lowest.select("node", F.least("node", "root").alias("root")), "node")


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges with node > other."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = (_to_smallest(both).filter("other > node and other != root")
             .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
    small = _to_smallest(large)
    return (small.select("node", F.col("root").alias("other"))
            .unionByName(small.select(F.col("other").alias("node"), F.col("root").alias("other")))
            .filter("node != other").distinct())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    Links have no direction; null ends and links to itself are ignored. Nodes
    without links are not returned.
    """
    links = stage(edges.filter(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    seen = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if not found[0] or found == seen:
            break
        seen, links = found, stage(_round(links), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
