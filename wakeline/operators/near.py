"""Pairs of points close to each other, and groups of points linked by such pairs.

Points are dealt to the cells of a grid whose cells are at least three times as wide as
the distance sought. A point of one side looks into every cell that its surroundings
reach, at most two in each direction and mostly one, so each pair meets in exactly one
cell and few copies are shuffled. Spark splits the cells that hold very many points
when it joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M, haversine_m
from wakeline.sources.stage import materialize

#: Width of a cell in distances sought, and its duration in times the seconds allowed.
WIDE, LONG = 3, 6


def _columns(band: Column, degrees: float) -> Column:
    """Cells around the globe in a latitude band, each ``WIDE`` distances wide or a little more."""
    edge = F.greatest(F.abs(band * WIDE * degrees - 90), F.abs((band + 1) * WIDE * degrees - 90))
    width = 1.05 * WIDE * degrees / F.greatest(F.cos(F.radians(F.least(edge + degrees, F.lit(90.0)))), F.lit(1e-9))
    return F.greatest(F.floor(360 / width), F.lit(1)).cast("long")


def _degrees(metres: float) -> float:
    return metres / EARTH_RADIUS_M * 57.29577951308232 * 1.001


def reached_cells(points: DataFrame, metres: float, seconds: int | None = None) -> DataFrame:
    """``points`` as ``b``, once for each cell (``band``, ``cell``, ``moment``) that the surroundings of a point reach."""
    degrees = _degrees(metres)
    lat, time, span = F.col("LAT").cast("double") + 90, F.col("time"), LONG * (seconds or 1)
    moments = F.sequence(F.floor((time - seconds) / span), F.floor((time + seconds) / span)) if seconds else F.array(F.lit(0).cast("long"))
    bands = F.sequence(F.floor((lat - degrees) / (WIDE * degrees)), F.floor((lat + degrees) / (WIDE * degrees)))
    other = points.select(F.struct("*").alias("b"), (F.col("LON").cast("double") + 180).alias("lon"), F.explode(bands).alias("band"), moments.alias("moments"))
    count, place = _columns(F.col("band"), degrees), F.col("lon") / 360 * _columns(F.col("band"), degrees)
    cells = F.array_distinct(F.transform(F.array(F.lit(-1 / WIDE), F.lit(0.0), F.lit(1 / WIDE)), lambda step: F.pmod(F.floor(place + step), count)))
    return other.select("b", "band", F.explode(cells).alias("cell"), "moments").select("b", "band", "cell", F.explode("moments").alias("moment"))


def near_pairs(left: DataFrame, right: DataFrame, metres: float, seconds: int | None = None) -> DataFrame:
    """Pairs (``a``, ``b``) of rows at most ``metres`` apart, with ``distance_m``.

    Both sides need valid LON and LAT; with ``seconds`` also ``time`` in whole
    seconds, which may differ by so much at most. Distances are great circles.
    """
    degrees = _degrees(metres)
    lat, lon = F.col("LAT").cast("double") + 90, F.col("LON").cast("double") + 180
    at = lambda value, band: F.least(F.floor(value / 360 * _columns(band, degrees)), _columns(band, degrees) - 1)
    moment = F.floor(F.col("time") / (LONG * seconds)) if seconds else F.lit(0).cast("long")
    own = left.select(F.struct("*").alias("a"), F.floor(lat / (WIDE * degrees)).alias("band"), lon.alias("lon"), moment.alias("moment"))
    own = own.select("a", "band", at(F.col("lon"), F.col("band")).alias("cell"), "moment")
    found = own.join(reached_cells(right, metres, seconds), ["band", "cell", "moment"])
    if seconds:
        found = found.where(F.abs(F.col("a.time") - F.col("b.time")) <= seconds)
    distance = haversine_m(F.col("a.LON"), F.col("a.LAT"), F.col("b.LON"), F.col("b.LAT"))
    return found.select("a", "b", distance.alias("distance_m")).where(F.col("distance_m") <= metres)


def linked_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b), the smallest node it is connected to: (node, root).

    Each round hangs the neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones, until only stars are left. Every round is stored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = materialize(spark, edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        edges = materialize(spark, smaller.select("x.a", "x.b").where("a > b").distinct(), "links")
