"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.frames import stored


def _signature(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node among it and its neighbours."""
    if large:
        around = links.select(F.col("a").alias("n"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        around = links.select(F.greatest("a", "b").alias("n"), F.least("a", "b").alias("v"))
    least = around.groupBy("n").agg(F.min("v").alias("m")).select("n", F.least("n", "m").alias("m"))
    moved = around.where("v > n" if large else "v <= n").join(least, "n").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        moved = moved.union(least.select("n", "m"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of `links` (columns a and b) with the smallest node each can reach: node, component.

    Alternates two star contractions until nothing changes, which takes few
    passes even on long chains. Smallest neighbours are found by aggregation,
    so no task gathers the neighbours of a node with many links.
    """
    spark = links.sparkSession
    links = stored(spark, links.select("a", "b").where("a <> b").distinct(), "links")
    before = _signature(links)
    while True:
        links = stored(spark, _star(_star(links, large=True), large=False), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
