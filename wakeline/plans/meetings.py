"""Where vessels meet and where they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators import clusters as C
from wakeline.operators.near import linked_groups, near_pairs
from wakeline.operators.ports import load_ports
from wakeline.operators.sampling import uniform
from wakeline.operators.sequence import epoch_seconds
from wakeline.plans.clusters import CENTROID_COLUMNS, clustered_points
from wakeline.plans.pipeline import clusters, ranged_positions
from wakeline.sources.stage import materialize
from wakeline.sources.tables import read_table

POSITIONED = "LAT between -90 and 90 and LON between -180 and 180"


def vessel_encounters(spark: SparkSession, tables_dir: str, metres: float = 100.0, seconds: int = 60) -> DataFrame:
    """Per day and pair of vessels, when they were within ``metres`` and ``seconds`` of each other, and how close."""
    pings = read_table(spark, tables_dir, "pings").where(f"BaseDateTime is not null and {POSITIONED}")
    pings = pings.select("MMSI", "BaseDateTime", "LAT", "LON", epoch_seconds().alias("time")).distinct()
    pings = materialize(spark, pings, "positions")
    met = near_pairs(pings, pings.drop("BaseDateTime"), metres, seconds).where("a.MMSI < b.MMSI")
    day = F.to_date("a.BaseDateTime").alias("day")
    return met.groupBy(day, F.col("a.MMSI").alias("MMSI_a"), F.col("b.MMSI").alias("MMSI_b")).agg(
        F.min("a.BaseDateTime").alias("first_time"), F.max("a.BaseDateTime").alias("last_time"), F.min("distance_m").alias("min_distance_m"),
    )


def stop_areas_of(spark: SparkSession, stops: DataFrame, ports: DataFrame, metres: float = 100.0, port_m: float = 500.0) -> DataFrame:
    """Areas of ``stops`` (MMSI, cluster_id, LAT, LON) linked over at most ``metres``, with the nearest port.

    Stops in one small square are linked whatever their number, so only squares
    are paired, by those of their positions that differ.
    """
    side = metres / 111_195 * 0.7
    width = side / F.greatest(F.cos(F.radians(F.floor(F.abs("LAT") / side) * side)), F.lit(1e-6))
    square = F.xxhash64(F.floor(F.col("LAT") / side), F.floor((F.col("LON") + 180) / width))
    stops = materialize(spark, stops.withColumn("square", square), "stops")
    places = stops.select("square", "LAT", "LON").distinct()
    pairs = near_pairs(places, places, metres).where("a.square < b.square").select(F.col("a.square").alias("a"), F.col("b.square").alias("b")).distinct()
    grouped = stops.join(linked_groups(spark, pairs), stops.square == F.col("node"), "left").withColumn("area", F.coalesce("root", "square"))
    east = F.when(F.col("LON") < 0, F.col("LON") + 360).otherwise(F.col("LON"))
    areas = grouped.groupBy("area").agg(
        F.min(F.struct("MMSI", "cluster_id")).alias("first"), F.count("*").alias("n_stops"), F.count_distinct("MMSI").alias("n_vessels"),
        F.avg("LAT").alias("LAT"), F.avg("LON").alias("plain"), F.avg(east).alias("east"), (F.max("LON") - F.min("LON")).alias("span"),
    )
    wrapped = F.when(F.col("east") > 180, F.col("east") - 360).otherwise(F.col("east"))
    areas = materialize(spark, areas.select("first.*", "n_stops", "n_vessels", "LAT", F.when(F.col("span") > 180, wrapped).otherwise(F.col("plain")).alias("LON")), "areas")
    near = near_pairs(areas.select("MMSI", "cluster_id", "LAT", "LON"), ports.select("RANK", "LAT", "LON"), port_m).where(F.col("distance_m") < port_m)
    port = near.groupBy("a.MMSI", "a.cluster_id").agg(F.min(F.struct("distance_m", "b.RANK")).alias("port"))
    return areas.join(port, ["MMSI", "cluster_id"], "left").select(*areas.columns, F.col("port.RANK").cast("int").alias("port_rank"))


def stop_areas(spark: SparkSession, tables_dir: str, start=None, end=None, minutes: int = 30, max_step_m: float = 100.0) -> DataFrame:
    """Berths and anchorages: places where clusters of reports last ``minutes`` or longer."""
    clustered = clusters(spark, ranged_positions(read_table(spark, tables_dir, "pings"), start, end), max_step_m)
    clustered = materialize(spark, clustered, "clusters")
    long = C.cluster_sizes(clustered).where(F.col("last_time") - F.col("first_time") >= F.expr(f"interval {minutes} minutes"))
    stops = C.cluster_centroids(clustered).select(*CENTROID_COLUMNS).where(POSITIONED).join(long.select("MMSI", "cluster_id"), ["MMSI", "cluster_id"])
    return stop_areas_of(spark, stops.select("MMSI", "cluster_id", "LAT", "LON"), load_ports(read_table(spark, tables_dir, "ports")))


def vessel_point_sample(spark: SparkSession, tables_dir: str, start=None, end=None, size: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``size`` random clustered points of every vessel, each with the number of points it stands for.

    The points with the smallest seeded hashes are taken, first within each part of
    the data and then over all, so a vessel with very many points isn't gathered.
    """
    points = materialize(spark, clustered_points(spark, tables_dir, start, end).where(POSITIONED), "points")
    order = Window.partitionBy("MMSI").orderBy(uniform(seed, "MMSI", "cluster_id"), "cluster_id")
    drawn = points.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")
    counts = points.groupBy("MMSI").agg(F.count("*").alias("n_points"))
    return drawn.join(counts, "MMSI").withColumn("weight", F.col("n_points") / F.least("n_points", F.lit(size)))
