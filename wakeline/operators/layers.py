"""Map layers as data: GeoJSON lines and features, and map centres.

These are plain DataFrames of JSON text that ``write.text`` or ``write.json``
export for any map client; nothing is drawn here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JSON_OPTS = {"ignoreNullFields": "false"}


def linestring_json(track_col: str = "track") -> F.Column:
    """GeoJSON LineString text with [lon, lat] pairs in track order."""
    coords = F.transform(F.col(track_col), lambda p: F.array(p["lon"], p["lat"]))
    return F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")), _JSON_OPTS)


def track_geojson(tracks: DataFrame) -> DataFrame:
    return tracks.select("MMSI", "segment_id", "VesselName", linestring_json().alias("track_geo"))


def track_features(tracks: DataFrame) -> DataFrame:
    """One GeoJSON Feature per track with at least two coordinates.

    Properties carry the id and the name; a NULL name is written as JSON null.
    """
    coords = F.transform(F.col("track"), lambda p: F.array(p["lon"], p["lat"]))
    geometry = F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates"))
    props = F.struct(F.col("MMSI").alias("MMSI"), F.col("VesselName").alias("VesselName"))
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), props.alias("properties")),
                        _JSON_OPTS)
    return tracks.where(F.size("track") >= 2).select("MMSI", "segment_id", feature.alias("feature"))


def first_vertex_centre(tracks: DataFrame, zoom: int = 10) -> DataFrame:
    """Centre on the first vertex of the first track in (MMSI, segment_id) order.

    A global min_by: partial results per task, one row out; no rows in, no row out.
    """
    first = tracks.agg(F.min_by(F.col("track")[0], F.struct("MMSI", "segment_id")).alias("_v"),
                       F.count(F.lit(1)).alias("_n"))
    return first.where(F.col("_n") > 0).select(
        F.col("_v.lat").cast("double").alias("LAT"), F.col("_v.lon").cast("double").alias("LON"),
        F.lit(zoom).alias("zoom"))
