"""Map jobs: GeoJSON layers, markers and centres, exported as JSON lines.

Each whole map job computes its layers as DataFrames, writes them under an
output folder (by default a stable folder inside the session's checkpoint
directory), and returns the main layer. Reported figures (counts, centre)
are written beside the layers in ``map.json``.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import layers as L
from wakeline.operators import ports as P
from wakeline.operators.tracks import track_summary as _summary
from wakeline.plans import clusters as PC
from wakeline.plans import ports as PP
from wakeline.plans import tracks as PT
from wakeline.settings import job_dir


def _write_layer(df: DataFrame, out: str, name: str) -> str:
    path = os.path.join(out, name)
    df.write.mode("overwrite").json(path)
    return path


def _write_report(spark: SparkSession, out: str, report: dict) -> None:
    """A one-line JSON summary of the job, written through Spark to the output folder."""
    spark.createDataFrame([(json.dumps(report, default=str),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(os.path.join(out, "map.json"))


def track_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track with its line as GeoJSON text."""
    return L.track_geojson(PT.vessel_tracks(spark, tables_dir))


def track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One GeoJSON Feature per track with at least two coordinates."""
    return L.track_features(PT.vessel_tracks(spark, tables_dir))


def map_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre and zoom of the track, point and port maps."""
    tracks = L.first_vertex_centre(PT.vessel_tracks(spark, tables_dir), 10).select(F.lit("tracks").alias("kind"), "*")
    pts = PC.clustered_points(spark, tables_dir)
    first_pt = pts.agg(F.min_by(F.struct("LAT", "LON"), F.struct("MMSI", "cluster_id")).alias("_p"),
                       F.count(F.lit(1)).alias("_n"))
    points = first_pt.where(F.col("_n") > 0).select(
        F.lit("points").alias("kind"), F.col("_p.LAT").cast("double").alias("LAT"),
        F.col("_p.LON").cast("double").alias("LON"), F.lit(10).alias("zoom"))
    big = PP.largest_port(spark, tables_dir).agg(F.first(F.struct("LAT", "LON")).alias("_p"))
    ports = big.select(
        F.lit("ports").alias("kind"),
        F.coalesce(F.col("_p.LAT").cast("double"), F.lit(40.7)).alias("LAT"),
        F.coalesce(F.col("_p.LON").cast("double"), F.lit(-74.0)).alias("LON"),
        F.lit(5).alias("zoom"))
    return tracks.unionByName(points).unionByName(ports)


def full_tracks_map(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole track-map job: every track as a feature, the summary counts, the centre.

    Tracks are built once and written to the output folder; counts, layer
    and centre are read from that table.
    """
    out = out or job_dir(spark, "full_tracks_map", tables_dir)
    tracks_path = os.path.join(out, "tracks")
    PT.vessel_tracks(spark, tables_dir).write.mode("overwrite").parquet(tracks_path)
    tracks = spark.read.parquet(tracks_path)
    summary = _summary(tracks).first()
    features = L.track_features(tracks)
    report = {"n_tracks": summary["n_tracks"], "n_vessels": summary["n_vessels"], "center": None}
    if summary["n_tracks"] > 0:
        _write_layer(features, out, "features")
        c = L.first_vertex_centre(tracks).first()
        report["center"] = {"LAT": c["LAT"], "LON": c["LON"], "zoom": c["zoom"]}
    _write_report(spark, out, report)
    return features


def full_points_map(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole point-map job: store the clustered points, count them, export each as a marker."""
    out = out or job_dir(spark, "full_points_map", tables_dir)
    pts_path = os.path.join(out, "clustered_points")
    PC.clustered_points(spark, tables_dir).write.mode("overwrite").parquet(pts_path)
    pts = spark.read.parquet(pts_path)
    markers = PC.point_markers_of(pts)
    placed = F.when(F.col("LAT").isNotNull() & F.col("LON").isNotNull(), F.struct("MMSI", "cluster_id"))
    found = pts.agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct("LAT", "LON"), placed).alias("first")).first()
    report = {"n_points": found["n"], "center": None}
    if found["first"] is not None:
        _write_layer(markers, out, "markers")
        report["center"] = {"LAT": found["first"]["LAT"], "LON": found["first"]["LON"], "zoom": 10}
    _write_report(spark, out, report)
    return markers


def port_tracks_map(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole flagship map job: matching tracks as features, every port as a marker, the centre."""
    out = out or job_dir(spark, "port_tracks_map", tables_dir)
    tracks_path = os.path.join(out, "port_tracks")
    PP.port_tracks(spark, tables_dir).write.mode("overwrite").parquet(tracks_path)
    tracks = spark.read.parquet(tracks_path)
    features = L.track_features(tracks)
    markers = P.port_markers(PP.load_ports(spark, tables_dir))
    centre = L.first_vertex_centre(tracks).first()
    report = {"center": None}
    if centre is not None:
        _write_layer(features, out, "features")
        _write_layer(markers, out, "port_markers")
        report["center"] = {"LAT": centre["LAT"], "LON": centre["LON"], "zoom": centre["zoom"]}
    _write_report(spark, out, report)
    return features


def port_overview_map(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole port-map job: the marker layer with the port count and centre, written as JSON lines."""
    out = out or job_dir(spark, "port_overview", tables_dir)
    layer = PP.port_overview(spark, tables_dir)
    _write_layer(layer, out, "port_markers")
    n = PP.load_ports(spark, tables_dir).count()
    big = PP.largest_port(spark, tables_dir).first()
    centre = {"LAT": 40.7, "LON": -74.0, "zoom": 5} if big is None else {"LAT": big["LAT"], "LON": big["LON"], "zoom": 5}
    _write_report(spark, out, {"n_ports": n, "center": centre})
    return layer


# Reference SQL (DuckDB) for the map centres; tests compare the job with it.
MAP_CENTERS_SQL = (
    f"SELECT * FROM (SELECT 'tracks' AS kind, CAST(track[1].lat AS DOUBLE) AS LAT, CAST(track[1].lon AS DOUBLE) AS LON, "
    f"10 AS zoom FROM ({PT.VESSEL_TRACKS_SQL}) ORDER BY MMSI, segment_id LIMIT 1) "
    f"UNION ALL SELECT * FROM (SELECT 'points' AS kind, LAT, LON, 10 AS zoom FROM ({PC.CLUSTERED_POINTS_SQL}) "
    f"ORDER BY MMSI, cluster_id LIMIT 1) "
    f"UNION ALL SELECT 'ports' AS kind, COALESCE((SELECT CAST(LAT AS DOUBLE) FROM ({PP.LARGEST_PORT_SQL})), 40.7) AS LAT, "
    f"COALESCE((SELECT CAST(LON AS DOUBLE) FROM ({PP.LARGEST_PORT_SQL})), -74.0) AS LON, 5 AS zoom"
)
