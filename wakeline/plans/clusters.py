"""Cluster jobs: thin reports to one centroid per run of nearby reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import sqltext as _q
from wakeline.operators import clusters as C
from wakeline.plans.pipeline import centroids, clusters, daily_positions, ranged_positions
from wakeline.sources.tables import read_table


CENTROID_COLUMNS = ["MMSI", "cluster_id", "BaseDateTime", "VesselName", "LAT", "LON"]


def ping_clusters(spark: SparkSession, tables_dir: str, start=None, end=None,
                  max_step_m: float = 100.0) -> DataFrame:
    """Every report in the range with its cluster id (new cluster after an ellipsoidal step > limit)."""
    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end)
    return clusters(spark, pts, max_step_m).select("MMSI", "BaseDateTime", "LON", "LAT", "VesselName", "cluster_id")


def clustered_points(spark: SparkSession, tables_dir: str, start=None, end=None,
                     max_step_m: float = 100.0) -> DataFrame:
    """One centroid per cluster: earliest time, smallest name, mean position."""
    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end)
    return centroids(spark, pts, max_step_m).select(*CENTROID_COLUMNS)


def cluster_sizes(spark: SparkSession, tables_dir: str, start=None, end=None,
                  max_step_m: float = 100.0) -> DataFrame:
    """Reports, positioned reports and time span per cluster, to check the thinning."""
    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end)
    return C.cluster_sizes(clusters(spark, pts, max_step_m))


def daily_clustered_points(spark: SparkSession, tables_dir: str, start=None, end=None,
                           max_step_m: float = 100.0) -> DataFrame:
    """Clustered points of each one-day range on its own; ids restart per day."""
    pts = daily_positions(read_table(spark, tables_dir, "pings"), start, end)
    out = centroids(spark, pts, max_step_m, keys=("day", "MMSI"))
    return out.select("day", "MMSI", "cluster_id", "BaseDateTime", "VesselName", "LAT", "LON")


def point_markers_of(points: DataFrame) -> DataFrame:
    """A labelled marker per clustered point: id, name (NULL as '') and time."""
    label = F.concat(
        F.lit("MMSI: "), F.coalesce(F.col("MMSI"), F.lit("")),
        F.lit(" Vessel: "), F.coalesce(F.col("VesselName"), F.lit("")),
        F.lit(" Time: "), F.coalesce(F.substring(F.col("BaseDateTime").cast("string"), 1, 19), F.lit("")),
    )
    return points.select("MMSI", "cluster_id", "LAT", "LON", label.alias("label"))


def point_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled map marker per clustered point."""
    return point_markers_of(clustered_points(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return; tests compare with it.

_CLUSTERED = _q.runs(_q.ranged(), "MMSI", _q.cluster_flag(100.0), "cluster_id")

PING_CLUSTERS_SQL = f"SELECT MMSI, BaseDateTime, LON, LAT, VesselName, cluster_id FROM ({_CLUSTERED})"

CLUSTERED_POINTS_SQL = _q.centroids(_CLUSTERED, "MMSI")

CLUSTER_SIZES_SQL = (
    f"SELECT MMSI, cluster_id, CAST(COUNT(*) AS BIGINT) AS n_pings, "
    f"CAST(COUNT(*) FILTER (WHERE LON IS NOT NULL AND LAT IS NOT NULL) AS BIGINT) AS n_positions, "
    f"MIN(BaseDateTime) AS first_time, MAX(BaseDateTime) AS last_time FROM ({_CLUSTERED}) GROUP BY MMSI, cluster_id"
)

POINT_MARKERS_SQL = (
    f"SELECT MMSI, cluster_id, LAT, LON, 'MMSI: ' || MMSI || ' Vessel: ' || COALESCE(VesselName, '') || "
    f"' Time: ' || strftime(BaseDateTime, '%Y-%m-%d %H:%M:%S') AS label FROM ({CLUSTERED_POINTS_SQL})"
)

DAILY_CLUSTERED_POINTS_SQL = _q.centroids(_q.runs(_q.daily(), "day, MMSI", _q.cluster_flag(100.0), "cluster_id"),
                                          "day, MMSI")
