"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) between nodes, one row (``node``, ``root``) for
    every node that has a link; ``root`` is the smallest node it can reach.

    Each pass hangs every node's larger neighbours, then its smaller ones, below
    its smallest neighbour, which keeps the graph connected as it was and turns
    every component into a star. A pass writes its links to the shared folder.
    Minima are gathered before the shuffle, and a node with very many links is
    split by the join, so no task holds a whole component.
    """

    def hung(edges: DataFrame, upward: bool) -> DataFrame:
        # edges: (u, v). Upward looks from u at all neighbours, else only at smaller ones.
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if upward else edges
        least = near.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        least = least.select("w", F.least("m", "w").alias("m"))
        moved = near.join(least, F.col("u") == F.col("w"))
        if upward:
            moved = moved.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
                least.select(F.col("w").alias("u"), F.col("m").alias("v"))
            )
        return moved.filter("u <> v").distinct()

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    state = None
    while True:
        edges = saved(hung(hung(edges, True), False), "component_links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
