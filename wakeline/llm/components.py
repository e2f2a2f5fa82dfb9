"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.stage import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """Hangs every node's larger neighbours, then its smaller ones, onto the smallest node it sees."""
    near = _both_ways(links)
    hung = near.where("b > a").join(_lowest(near), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    hung = hung.where("a != b").distinct()
    low = hung.groupBy("a").agg(F.min("b").alias("low"))
    moved = hung.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b): root is the smallest node reachable; a root has no row.

    Each round alternates two star contractions, after which every component is
    a star around its smallest node once nothing changes. The rounds needed grow
    with the logarithm of the longest chain. Every round's links are written to
    the shared folder, so lost executors cost at most one round.
    """
    spark = links.sparkSession
    links = materialize(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
        links = materialize(spark, _round(links), "links")
