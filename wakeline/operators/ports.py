"""Port list parsing and the spatial tests between ports, reports and tracks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M, haversine_m
from wakeline.operators.edges import port_edge_pairs
from wakeline.sources.stage import materialize


def _whole_int(raw, what: str):
    """Parse a whole-number text to a 32-bit int; anything else fails the job."""
    txt = raw.cast("string")
    ok = txt.rlike(r"^\s*[+-]?[0-9]+\s*$")
    parsed = txt.try_cast("int")
    bad = F.raise_error(F.concat(F.lit(f"malformed {what}: "), txt)).cast("int")
    return F.when(raw.isNull(), F.lit(None).cast("int")).when(~ok | parsed.isNull(), bad).otherwise(parsed)


def load_ports(raw: DataFrame) -> DataFrame:
    """Ports with columns bound by position and tonnage parsed to an integer.

    Every comma is removed from TONNAGE before parsing ("12,345,678" is
    12345678). A non-NULL tonnage that is not a whole number fitting 32 bits
    fails the job; no row is dropped or nulled. NAME and STATE stay as they are.
    """
    c = raw.columns
    rank = _whole_int(F.col(c[0]), "RANK")
    tonnage = _whole_int(F.regexp_replace(F.col(c[3]).cast("string"), ",", ""), "TONNAGE")
    return raw.select(
        rank.alias("RANK"),
        F.col(c[1]).cast("string").alias("NAME"),
        F.col(c[2]).cast("string").alias("STATE"),
        tonnage.alias("TONNAGE"),
        F.col(c[4]).cast("float").alias("LAT"),
        F.col(c[5]).cast("float").alias("LON"),
    )


def largest_port(ports: DataFrame) -> DataFrame:
    """The port with the highest tonnage; the smallest rank wins a tie. A top-1."""
    return ports.orderBy(F.col("TONNAGE").desc_nulls_last(), F.col("RANK").asc()).limit(1)


def port_label() -> F.Column:
    def part(c):
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.concat(
        F.lit("<b>Port:</b> "), part(F.col("NAME")),
        F.lit("<br><b>State:</b> "), part(F.col("STATE")),
        F.lit("<br><b>Rank:</b> "), part(F.col("RANK")),
        F.lit("<br><b>Tonnage:</b> "), F.coalesce(F.format_number(F.col("TONNAGE"), 0), F.lit("")),
    )


def port_markers(ports: DataFrame) -> DataFrame:
    """One labelled marker per port; text is copied without escaping."""
    return ports.select("RANK", "LAT", "LON", port_label().alias("label"))


def port_overview(ports: DataFrame) -> DataFrame:
    """Every marker with the port count and the centre on the largest port (zoom 5)."""
    largest = F.max_by(F.struct("LAT", "LON"), F.struct(F.col("TONNAGE"), (-F.col("RANK")).alias("r")))
    whole = ports.agg(F.count(F.lit(1)).alias("n_ports"), largest.alias("centre")).withColumn("_all", F.lit(1))
    return ports.withColumn("_all", F.lit(1)).join(F.broadcast(whole), "_all").select(
        "RANK", "LAT", "LON", port_label().alias("label"), "n_ports",
        F.col("centre.LAT").alias("center_lat"), F.col("centre.LON").alias("center_lon"), F.lit(5).alias("zoom"),
    )


def near_point_pairs(pings: DataFrame, ports: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """(ping, port) pairs with the ping strictly within radius_m of the port.

    Pings are matched to ports with an equi-join on latitude bands as wide as
    the radius: a port is copied to its band and both neighbours, and a ping
    probes only its own band. The work is proportional to pings times ports
    per band, never pings times all ports, and Spark broadcasts the port side
    only when its measured size allows. NULL positions never match.
    """
    band_deg = radius_m / EARTH_RADIUS_M * 180.0 / math.pi * 1.001 + 1e-9
    p = ports.select(F.col("RANK"), F.col("LAT").cast("double").alias("p_lat"), F.col("LON").cast("double").alias("p_lon"))
    home = F.floor(F.col("p_lat") / F.lit(band_deg)).cast("long")
    p = p.withColumn("_band", F.explode(F.array(home - 1, home, home + 1)))
    lat = F.col("LAT").cast("double")
    q = pings.where(F.col("LAT").isNotNull() & F.col("LON").isNotNull()).withColumn(
        "_band", F.floor(lat / F.lit(band_deg)).cast("long"))
    near = q.join(p, "_band").withColumn(
        "_d", haversine_m(F.col("LON"), F.col("LAT"), F.col("p_lon"), F.col("p_lat"))
    ).where(F.col("_d") < F.lit(float(radius_m)))
    return near.drop("_band", "p_lat", "p_lon")


def near_point_counts(pings: DataFrame, ports: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Per port: pings strictly within radius_m and distinct vessels among them; zeros kept."""
    near = near_point_pairs(pings.select("MMSI", "LAT", "LON"), ports, radius_m)
    counts = near.groupBy("RANK").agg(F.count(F.lit(1)).alias("n_pings"), F.count_distinct("MMSI").alias("n_vessels"))
    return ports.select("RANK").join(counts, "RANK", "left").select(
        "RANK",
        F.coalesce("n_pings", F.lit(0).cast("long")).alias("n_pings"),
        F.coalesce("n_vessels", F.lit(0).cast("long")).alias("n_vessels"),
    )


def track_port_pairs(tracks: DataFrame, ports: DataFrame, distance_m: float = 100.0,
                     keys: Sequence[str] = ("MMSI", "segment_id")) -> DataFrame:
    """Every (track, port) pair with the port within distance_m of the line: ``keys``, RANK and distance_m."""
    return port_edge_pairs(tracks, ports, distance_m, keys)


def with_nearest_port(pings: DataFrame, ports: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Add ``port``, the RANK of the nearest port strictly within radius_m, else NULL.

    Equal distances go to the smaller rank. Each latitude band as wide as the
    radius has one row with the ports in it and beside it; a report meets
    that row in an equi-join, so it is never copied, however many ports there are.
    """
    band = radius_m / EARTH_RADIUS_M * 180.0 / math.pi * 1.001 + 1e-9
    spot = F.struct(F.col("RANK").alias("rank"), F.col("LON").cast("double").alias("lon"), F.col("LAT").cast("double").alias("lat"))
    home = F.floor(F.col("LAT").cast("double") / band).cast("long")
    near = ports.select(spot.alias("spot"), F.explode(F.array(home - 1, home, home + 1)).alias("_band")) \
        .groupBy("_band").agg(F.collect_list("spot").alias("_spots"))
    reach = F.transform("_spots", lambda p: F.struct(
        haversine_m(F.col("LON").cast("double"), F.col("LAT").cast("double"), p["lon"], p["lat"]).alias("d"), p["rank"].alias("rank")))
    nearest = F.array_min(F.filter(reach, lambda p: p["d"] < float(radius_m)))
    banded = pings.withColumn("_band", F.floor(F.col("LAT").cast("double") / band).cast("long"))
    return banded.join(near, "_band", "left").withColumn("port", nearest["rank"]).drop("_band", "_spots")


def tracks_near_ports(tracks: DataFrame, ports: DataFrame, distance_m: float = 100.0,
                      keys: Sequence[str] = ("MMSI", "segment_id")) -> DataFrame:
    """Tracks with at least one port within distance_m of the line, once each; ``keys`` identify a track.

    ``tracks`` is read twice, once for its edges and once for the lines found, so
    store it first where it is costly to build. The keys found are stored, so their
    size is known and Spark sends them to the lines instead of shuffling these.
    """
    found = track_port_pairs(tracks, ports, distance_m, keys).select(*keys)
    near = materialize(tracks.sparkSession, found, "tracks-near-ports").distinct()
    return tracks.join(near, list(keys), "left_semi").select(*tracks.columns)
