"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.shared_tables import stored


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours (a >= b in every link) at the smallest node near it.

    larger_only: re-point the neighbours that are larger than the node (links are read
    both ways); otherwise the smaller ones and the node itself.
    """
    if larger_only:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in links (a, b); component is the smallest
    node that can be reached. Nodes without a link do not appear; null ends are ignored.

    Every round contracts large and small stars (Kiveris et al., 2014), so the number of
    rounds grows with the logarithm of the longest chain. A node with very many links is
    a key of map-side-combined minima and of joins that adaptive execution can split.
    """
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )

    def state(t: DataFrame) -> tuple:
        return tuple(t.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, after = None, state(now)
    while after != before:
        now = stored(_toward_minimum(_toward_minimum(now, True), False), "links")
        before, after = after, state(now)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
