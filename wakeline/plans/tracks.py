"""Track jobs: segments of raw reports cut at jumps, their lines and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions import sqltext as _q
from wakeline.functions.geo import haversine_m, with_spheroid_m
from wakeline.operators import tracks as T
from wakeline.plans.pipeline import daily_positions, day_range, plan_chunks, ranged_positions, segments, tracks_from_points
from wakeline.operators.sequence import previous_positions
from wakeline.sources.tables import read_pings, read_table


def _steps(spark: SparkSession, tables_dir: str, distance) -> DataFrame:
    pings = read_pings(spark, tables_dir).where(F.col("BaseDateTime").isNotNull())
    pts = pings.select("MMSI", "BaseDateTime", F.col("LON").cast("double").alias("LON"),
                       F.col("LAT").cast("double").alias("LAT"))
    out = previous_positions(pts, plan_chunks(spark, pts))
    step = distance(F.col("prev_lon"), F.col("prev_lat"), F.col("LON"), F.col("LAT"))
    return out.select("MMSI", "BaseDateTime", "LON", "LAT", "prev_lon", "prev_lat", step.alias("step_m"))


def ping_sphere_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed report with the vessel's previous report and the great-circle step to it."""
    return _steps(spark, tables_dir, haversine_m)


def ping_spheroid_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed report with the vessel's previous report and the WGS84 step to it.

    The short-range part is computed once in its own column; the long-line
    formula runs only for steps beyond its reach.
    """
    pings = read_pings(spark, tables_dir).where(F.col("BaseDateTime").isNotNull())
    pts = pings.select("MMSI", "BaseDateTime", F.col("LON").cast("double").alias("LON"),
                       F.col("LAT").cast("double").alias("LAT"))
    out = previous_positions(pts, plan_chunks(spark, pts))
    out = with_spheroid_m(out, "prev_lon", "prev_lat", "LON", "LAT", "step_m")
    return out.select("MMSI", "BaseDateTime", "LON", "LAT", "prev_lon", "prev_lat", "step_m")


def approx_step_quantiles(spark: SparkSession, tables_dir: str, probs=(0.25, 0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of great-circle steps (rank error about 1/accuracy).

    One pass with Spark's mergeable quantile sketch; the count is exact.
    """
    steps = ping_sphere_steps(spark, tables_dir).where(F.col("step_m").isNotNull())
    agg = steps.agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.percentile_approx("step_m", list(probs), accuracy).alias("_q"),
    )
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("q"))
    return agg.select("n_steps", F.explode(rows).alias("_r")).select(
        F.col("_r.p").alias("p"), "n_steps", F.col("_r.q").cast("double").alias("step_m_approx")
    )


def ping_segments(spark: SparkSession, tables_dir: str, start=None, end=None,
                  max_gap_m: float = 500.0) -> DataFrame:
    """Every report in the range with its segment id (new segment after a jump > max_gap_m)."""
    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end)
    seg = segments(spark, pts, max_gap_m)
    return seg.select("MMSI", "BaseDateTime", "LON", "LAT", "VesselName", "segment_id")


def assemble_tracks(spark: SparkSession, tables_dir: str, start=None, end=None,
                    max_gap_m: float = 500.0) -> DataFrame:
    """Every segment as an ordered line of its positions, with smallest name and point count."""
    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end)
    return T.assemble_tracks(segments(spark, pts, max_gap_m))


def vessel_tracks(spark: SparkSession, tables_dir: str, start=None, end=None,
                  max_gap_m: float = 500.0, n_min: int = 3) -> DataFrame:
    """Per-vessel tracks from raw reports: segments cut at jumps, at least three positions."""
    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end)
    return tracks_from_points(spark, pts, max_gap_m, n_min)


def track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tracks and of distinct vessels that have one."""
    return T.track_summary(vessel_tracks(spark, tables_dir))


def approx_track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact track count with a sketched number of distinct vessels.

    The theta sketch keeps up to 65,536 hashes, so smaller counts come out
    exact and larger ones within 2%.
    """
    return vessel_tracks(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("MMSI", 16)), F.lit(0)).cast("long").alias("n_vessels_approx"),
    )


def daily_track_summary(spark: SparkSession, tables_dir: str, start=None, end=None,
                        max_gap_m: float = 500.0) -> DataFrame:
    """Track and vessel counts of each one-day range computed on its own; zero days included."""
    pings = read_table(spark, tables_dir, "pings")
    pts = daily_positions(pings, start, end)
    tracks = tracks_from_points(spark, pts, max_gap_m, 3, keys=("day", "MMSI"))
    counts = tracks.groupBy("day").agg(F.count(F.lit(1)).alias("n_tracks"), F.count_distinct("MMSI").alias("n_vessels"))
    days = spark.range(1).select(F.explode(F.sequence(*day_range(ranged_positions(pings, start, end), start, end))).alias("day"))
    return days.join(counts, "day", "left").select(
        "day",
        F.coalesce("n_tracks", F.lit(0).cast("long")).alias("n_tracks"),
        F.coalesce("n_vessels", F.lit(0).cast("long")).alias("n_vessels"),
    )


def segment_speeds(spark: SparkSession, tables_dir: str, max_gap_m: float = 500.0, n_min: int = 3) -> DataFrame:
    """Per track, its length over the time between its first and last report, to flag speeds left by jumps."""
    points = ranged_positions(read_table(spark, tables_dir, "pings"))
    placed = segments(spark, points, max_gap_m).where("LON IS NOT NULL AND LAT IS NOT NULL")
    before = Window.partitionBy("MMSI", "segment_id").orderBy("BaseDateTime", "LON", "LAT")
    step = haversine_m(F.lag("LON").over(before), F.lag("LAT").over(before), F.col("LON"), F.col("LAT"))
    tracks = placed.withColumn("step_m", step).groupBy("MMSI", "segment_id").agg(
        F.min("BaseDateTime").alias("first_time"), F.max("BaseDateTime").alias("last_time"),
        F.sum("step_m").alias("length_m"), F.count(F.lit(1)).alias("n_points"),
    ).where(F.col("n_points") >= n_min)
    elapsed = F.timestamp_diff("MICROSECOND", "first_time", "last_time") / 1e6
    return tracks.withColumn("elapsed_s", elapsed).select(
        "MMSI", "segment_id", "first_time", "last_time", "length_m", "elapsed_s",
        F.when(F.col("elapsed_s") > 0, F.col("length_m") / 1852 / (F.col("elapsed_s") / 3600)).alias("speed_knots"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare the jobs with it.

_TIMED = ("SELECT MMSI, BaseDateTime, CAST(LON AS DOUBLE) AS LON, CAST(LAT AS DOUBLE) AS LAT "
          "FROM pings WHERE BaseDateTime IS NOT NULL")
_STEPS = (f"SELECT MMSI, BaseDateTime, LON, LAT, LAG(LON) OVER _w AS prev_lon, LAG(LAT) OVER _w AS prev_lat "
          f"FROM ({_TIMED}) WINDOW _w AS (PARTITION BY MMSI ORDER BY {_q.ORDER})")

PING_SPHERE_STEPS_SQL = (f"SELECT MMSI, BaseDateTime, LON, LAT, prev_lon, prev_lat, "
                         f"{_q.hav('prev_lon', 'prev_lat', 'LON', 'LAT')} AS step_m FROM ({_STEPS})")

PING_SPHEROID_STEPS_SQL = (f"SELECT MMSI, BaseDateTime, LON, LAT, prev_lon, prev_lat, "
                           f"{_q.spheroid('prev_lon', 'prev_lat', 'LON', 'LAT')} AS step_m FROM ({_STEPS})")

_SEGMENTED = _q.runs(_q.ranged(), "MMSI", _q.segment_flag(500.0), "segment_id")

PING_SEGMENTS_SQL = f"SELECT MMSI, BaseDateTime, LON, LAT, VesselName, segment_id FROM ({_SEGMENTED})"

ASSEMBLE_TRACKS_SQL = _q.tracks(_SEGMENTED, "MMSI", None)

VESSEL_TRACKS_SQL = _q.vessel_tracks(_q.ranged())

TRACK_SUMMARY_SQL = (f"SELECT CAST(COUNT(*) AS BIGINT) AS n_tracks, CAST(COUNT(DISTINCT MMSI) AS BIGINT) AS n_vessels "
                     f"FROM ({VESSEL_TRACKS_SQL})")

DAILY_TRACK_SUMMARY_SQL = (
    f"SELECT d.day, CAST(COUNT(t.MMSI) AS BIGINT) AS n_tracks, CAST(COUNT(DISTINCT t.MMSI) AS BIGINT) AS n_vessels "
    f"FROM (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-28', INTERVAL 1 DAY)) AS DATE) AS day) d "
    f"LEFT JOIN ({_q.vessel_tracks(_q.daily(), keys='day, MMSI')}) t ON t.day = d.day GROUP BY d.day"
)


def vessel_daily_distance(spark: SparkSession, tables_dir: str, max_gap_m: float = 500.0) -> DataFrame:
    """Per vessel and calendar day: reports, metres sailed and jumps.

    Steps come from the great-circle steps between consecutive reports; a
    step belongs to the day of its later report. Steps up to ``max_gap_m``
    add to ``distance_m``; longer ones (jumps, which cut segments) are only
    counted. The per-vessel partitioning of the steps is kept, so the daily
    totals need no further shuffle.
    """
    steps = ping_sphere_steps(spark, tables_dir)
    within = F.col("step_m") <= F.lit(float(max_gap_m))
    return steps.groupBy("MMSI", F.to_date("BaseDateTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count("step_m").alias("n_steps"),
        F.coalesce(F.sum(F.when(within, F.col("step_m"))), F.lit(0.0)).alias("distance_m"),
        F.count(F.when(~within, F.lit(1))).alias("n_jumps"),
    )


VESSEL_DAILY_DISTANCE_SQL = (
    f"SELECT MMSI, CAST(BaseDateTime AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS n_pings, "
    f"CAST(COUNT(step_m) AS BIGINT) AS n_steps, COALESCE(SUM(step_m) FILTER (WHERE step_m <= 500.0), 0.0) AS distance_m, "
    f"CAST(COUNT(*) FILTER (WHERE step_m > 500.0) AS BIGINT) AS n_jumps "
    f"FROM ({PING_SPHERE_STEPS_SQL}) GROUP BY 1, 2"
)

_PLACED_STEPS = (
    f"SELECT MMSI, segment_id, BaseDateTime, {_q.hav('x0', 'y0', 'LON', 'LAT')} AS step_m FROM (SELECT *, LAG(LON) OVER w AS x0, "
    f"LAG(LAT) OVER w AS y0 FROM ({_SEGMENTED}) WHERE LON IS NOT NULL AND LAT IS NOT NULL "
    f"WINDOW w AS (PARTITION BY MMSI, segment_id ORDER BY BaseDateTime, LON, LAT))"
)
SEGMENT_SPEEDS_SQL = (
    f"SELECT *, CASE WHEN elapsed_s > 0 THEN length_m / 1852 / (elapsed_s / 3600) END AS speed_knots FROM ("
    f"SELECT MMSI, segment_id, MIN(BaseDateTime) AS first_time, MAX(BaseDateTime) AS last_time, SUM(step_m) AS length_m, "
    f"epoch_us(MAX(BaseDateTime)) / 1e6 - epoch_us(MIN(BaseDateTime)) / 1e6 AS elapsed_s "
    f"FROM ({_PLACED_STEPS}) GROUP BY MMSI, segment_id HAVING COUNT(*) >= 3)"
)
