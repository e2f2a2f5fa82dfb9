"""Clusters: runs of consecutive nearby reports of one vessel, and their centroids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import spheroid_exceeds
from wakeline.operators.sequence import CHUNK, WIDTH, Chunking, ordered_runs


def cluster_break(max_step_m: float):
    """Flag rule of a cluster break: previous position missing, or step > limit.

    A report without a position after a positioned one stays in the cluster
    (its step is NULL, which is not above the limit).
    """

    def rule(pl, pt, lo, la):
        prev_missing = pl.isNull() | pt.isNull()
        return F.when(prev_missing, F.lit(1)).when(spheroid_exceeds(pl, pt, lo, la, max_step_m), F.lit(1)).otherwise(F.lit(0))

    return rule


def assign_clusters(points: DataFrame, chunking: Chunking, max_step_m: float = 100.0,
                    id_col: str = "cluster_id", keep_prev: bool = False) -> DataFrame:
    """Add ``cluster_id``: a new cluster starts where the ellipsoidal step exceeds the limit.

    Ids start at 1 for each vessel (or each key group) and count breaks in
    time order; elapsed time never splits a cluster.
    """
    return ordered_runs(points, chunking, cluster_break(max_step_m), 1, id_col, keep_prev=keep_prev)


def cluster_centroids(clustered: DataFrame, keys: Sequence[str] = ("MMSI",), id_col: str = "cluster_id",
                      parts: int | None = None) -> DataFrame:
    """One row per cluster: earliest time, smallest name and mean position.

    The mean leaves out reports with a missing coordinate and is NULL when
    none has a position. When the cluster's longitudes span more than 180
    degrees it is taken on 0..360 and wrapped back. Partial sums are
    combined map-side before the shuffle on (key, id). Where vessels are split
    into time chunks, ``parts`` is the number of parts that this shuffle has.
    """
    keys = list(keys)
    # The chunk width is constant per key; keeping it lets a later chunked
    # step reuse it.
    carry = [WIDTH] if WIDTH in clustered.columns else []
    ok = F.col("LON").isNotNull() & F.col("LAT").isNotNull()
    lon = F.when(ok, F.col("LON"))
    lat = F.when(ok, F.col("LAT"))
    lon360 = F.when(lon < 0, lon + F.lit(360.0)).otherwise(lon)
    sums = {"_n": F.count(lat), "_lat": F.sum(lat), "_lon": F.sum(lon), "_lon360": F.sum(lon360)}
    least = {"BaseDateTime": F.min("BaseDateTime"), "VesselName": F.min("VesselName"), "_west": F.min(lon), "_minus_east": F.min(-lon)}
    columns = [c.alias(name) for name, c in (sums | least).items()]
    if parts is not None and CHUNK in clustered.columns:
        # The reports of a chunk are together already, so only one row per cluster and chunk is dealt out.
        pieces = clustered.groupBy(*keys, *carry, CHUNK, id_col).agg(*columns)
        clustered = pieces.repartition(parts, *keys, id_col)
        columns = [F.sum(name).alias(name) for name in sums] + [F.min(name).alias(name) for name in least]
    agg = clustered.groupBy(*keys, id_col, *carry).agg(*columns)
    mean = lambda total: F.col(total) / F.col("_n")
    wrapped = F.when(mean("_lon360") > 180.0, mean("_lon360") - F.lit(360.0)).otherwise(mean("_lon360"))
    lon_mean = F.when(-F.col("_minus_east") - F.col("_west") > 180.0, wrapped).otherwise(mean("_lon"))
    return agg.select(*keys, id_col, "BaseDateTime", "VesselName", mean("_lat").alias("LAT"), lon_mean.alias("LON"), *carry)


def cluster_sizes(clustered: DataFrame, keys: Sequence[str] = ("MMSI",), id_col: str = "cluster_id") -> DataFrame:
    """Reports, positioned reports and time span of each cluster."""
    keys = list(keys)
    ok = F.col("LON").isNotNull() & F.col("LAT").isNotNull()
    return clustered.groupBy(*keys, id_col).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count(F.when(ok, F.lit(1))).alias("n_positions"),
        F.min("BaseDateTime").alias("first_time"),
        F.max("BaseDateTime").alias("last_time"),
    )
