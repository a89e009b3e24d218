"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, component for every node of the links (columns a, b).

    The component is its smallest node. Alternates two star operations: each
    node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows, until no link changes; the number of passes grows
    with the logarithm of the longest path. A node with very many links is
    only ever reduced by partial aggregation and joined, never gathered.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = now
        links = materialize(_small_star(_large_star(links)), "links")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a <> b").distinct()
