"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.session import cut_lineage, stores_result


@stores_result
def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``x``, ``y``: long), named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then every node hands its smaller neighbours to the smallest of them. Both
    are grouped minima joined back to the edges, so a node with very many links is pre-aggregated
    and its join can be split. Each step's edges are stored in the shared checkpoint folder.
    Returns ``node`` and ``component``; self-links, repeated links and nulls are harmless.
    """
    edges = cut_lineage(
        links.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v"))
        .where("u != v").distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (
            both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.where("m < u").select("u", "m")).distinct()
        )
        large = cut_lineage(large)
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = cut_lineage(
            large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest).distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
