"""Archive checks and samples: repeats, ties, bad positions, day counts, random vessels."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import sqltext as _q
from wakeline.functions.geo import haversine_m
from wakeline.operators import quality as Q
from wakeline.operators.filters import time_window
from wakeline.operators.sampling import weighted_pick
from wakeline.operators.sequence import ordered_runs
from wakeline.operators.spread import spread
from wakeline.plans.pipeline import plan_chunks
from wakeline.schema import PING_COLUMNS
from wakeline.settings import job_dir
from wakeline.sources.tables import read_pings, read_table


def _ranged(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """Reports in a time range; of a table stored by day, only the range's days are read."""
    return time_window(read_table(spark, tables_dir, "pings"), start, end).select(*PING_COLUMNS)


def repeated_ping_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that occur more than once as identical rows, with their number of copies."""
    return Q.repeated_rows(read_pings(spark, tables_dir))


def time_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of one vessel that share a second but disagree on the position."""
    return Q.time_ties(read_pings(spark, tables_dir))


def position_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel id: reports without a position, with an impossible one, or without a time."""
    return Q.position_quality(read_pings(spark, tables_dir))


def daily_ping_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, vessels and missing positions per calendar day."""
    return Q.daily_counts(read_pings(spark, tables_dir))


def time_window_pings(spark: SparkSession, tables_dir: str, start="2024-03-10 00:00:00",
                      end="2024-03-11 00:00:00") -> DataFrame:
    """All reports in a time range, both ends included."""
    return _ranged(spark, tables_dir, start, end)


def vessel_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel id with its usual name, numbers, type and size."""
    return Q.vessel_register(read_pings(spark, tables_dir))


def random_vessel(spark: SparkSession, tables_dir: str, seed: int = 42, start=None, end=None) -> DataFrame:
    """One vessel id drawn with probability proportional to its reports in the range."""
    return weighted_pick(_ranged(spark, tables_dir, start, end).select("MMSI"), "MMSI", seed)


def random_vessel_pings(spark: SparkSession, tables_dir: str, seed: int = 42, start=None,
                        end=None) -> DataFrame:
    """All reports in the range of one randomly drawn vessel.

    The draw is a single row, so it is broadcast into a semi join.
    """
    pings = _ranged(spark, tables_dir, start, end)
    pick = random_vessel(spark, tables_dir, seed, start, end)
    return pings.join(F.broadcast(pick), "MMSI", "left_semi")


def random_vessel_report(spark: SparkSession, tables_dir: str, seed: int = 42, start=None,
                         end=None) -> DataFrame:
    """The range's row count, one random vessel, and that vessel's own row count.

    The per-vessel counts that drive the draw also give both numbers, so the
    archive is scanned once.
    """
    from wakeline.operators.sampling import uniform

    pings = _ranged(spark, tables_dir, start, end)
    counts = pings.groupBy("MMSI").agg(F.count(F.lit(1)).alias("_w"))
    score = F.log(F.greatest(uniform(seed, "MMSI"), F.lit(1e-300))) / F.col("_w")
    return counts.agg(
        F.sum("_w").cast("long").alias("n_window"),
        F.max_by("MMSI", F.struct(score, F.col("MMSI"))).alias("MMSI"),
        F.max_by("_w", F.struct(score, F.col("MMSI"))).cast("long").alias("n_vessel"),
    ).where(F.col("MMSI").isNotNull())


def on_earth() -> Column:
    """Whether a report has a position that exists."""
    return F.coalesce(F.col("LAT").between(-90, 90) & F.col("LON").between(-180, 180), F.lit(False))


def traffic_density(spark: SparkSession, tables_dir: str, cells_per_degree: int = 128) -> DataFrame:
    """Reports and distinct vessels per small grid cell, for a traffic heat map.

    Reports are first counted per cell and vessel, so a busy harbour's cell
    reaches the second step as one row per vessel and task.
    """
    cell = lambda c: F.floor(F.col(c).cast("double") * cells_per_degree).cast("int")
    per_vessel = read_pings(spark, tables_dir).where(on_earth()) \
        .groupBy(cell("LAT").alias("cell_y"), cell("LON").alias("cell_x"), "MMSI").agg(F.count(F.lit(1)).alias("n"))
    return per_vessel.groupBy("cell_y", "cell_x").agg(F.sum("n").alias("n_pings"), F.count("MMSI").alias("n_vessels"))


def reporting_gaps(spark: SparkSession, tables_dir: str, hours: float = 12) -> DataFrame:
    """Silences of more than ``hours`` in a vessel's reports, with where it vanished and reappeared.

    A report without a usable position still ends a silence; its coordinates are NULL.
    """
    here = lambda c: F.when(on_earth(), F.col(c).cast("double")).alias(c)
    pings = read_pings(spark, tables_dir).where("BaseDateTime IS NOT NULL").select("MMSI", "BaseDateTime", here("LON"), here("LAT"))
    runs = ordered_runs(pings, plan_chunks(spark, pings), lambda *_: F.lit(0), 0, "_run", values=("BaseDateTime", "LON", "LAT"))
    silence = F.col("BaseDateTime") - F.col("prev_basedatetime")
    return runs.where(silence > F.make_dt_interval(hours=F.lit(hours))).select(
        "MMSI", F.col("prev_basedatetime").alias("start_time"), F.col("BaseDateTime").alias("end_time"),
        F.col("prev_lat").alias("start_lat"), F.col("prev_lon").alias("start_lon"),
        F.col("LAT").alias("end_lat"), F.col("LON").alias("end_lon"),
        haversine_m(F.col("prev_lon"), F.col("prev_lat"), F.col("LON"), F.col("LAT")).alias("distance_m"),
    )


def clean_pings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """A table without repeats, unusable positions or 'not available' codes.

    Rejected reports go to their own table beside it, with a reason.
    """
    out = out or job_dir(spark, "clean_pings", tables_dir)
    pings = read_pings(spark, tables_dir)
    reason = F.when(F.col("BaseDateTime").isNull(), "no time").when(F.col("LAT").isNull() | F.col("LON").isNull(), "no position") \
        .when(~on_earth(), "impossible position")
    judged = pings.withColumn("reason", reason)
    judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    known = lambda c, missing: F.when(~F.col(c).eqNullSafe(F.lit(missing).cast("float")), F.col(c))
    name = F.regexp_replace("VesselName", r"[ @]+\z", "")
    clean = judged.where("reason IS NULL").withColumns({
        "SOG": known("SOG", 102.3), "COG": known("COG", 360), "Heading": known("Heading", 511),
        "VesselName": F.when(name != "", name),
    })
    spread(clean.select(*PING_COLUMNS), PING_COLUMNS).distinct().write.mode("overwrite").parquet(os.path.join(out, "pings"))
    return spark.read.parquet(os.path.join(out, "pings"))


# Reference SQL (DuckDB) stating what the jobs above return; tests compare with it.
_ALL = ("MMSI, BaseDateTime, LAT, LON, SOG, COG, Heading, VesselName, IMO, CallSign, VesselType, Status, "
        "Length, Width, Draft, Cargo, TransceiverClass")

REPEATED_PING_ROWS_SQL = (f"SELECT {_ALL}, CAST(COUNT(*) AS BIGINT) AS n_copies FROM pings GROUP BY ALL "
                          f"HAVING COUNT(*) >= 2")

TIME_TIES_SQL = (
    "SELECT MMSI, BaseDateTime, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    "CAST(COUNT(DISTINCT CASE WHEN LAT IS NOT NULL AND LON IS NOT NULL THEN {'lat': LAT, 'lon': LON} END) AS BIGINT) "
    "AS n_positions FROM pings WHERE BaseDateTime IS NOT NULL GROUP BY MMSI, BaseDateTime "
    "HAVING COUNT(DISTINCT CASE WHEN LAT IS NOT NULL AND LON IS NOT NULL THEN {'lat': LAT, 'lon': LON} END) >= 2"
)

POSITION_QUALITY_SQL = (
    "SELECT MMSI, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    "CAST(COUNT(*) FILTER (WHERE LAT IS NULL OR LON IS NULL) AS BIGINT) AS n_null, "
    "CAST(COUNT(*) FILTER (WHERE LAT IS NOT NULL AND LON IS NOT NULL AND "
    "(LAT < -90 OR LAT > 90 OR LON < -180 OR LON > 180)) AS BIGINT) AS n_out_of_range, "
    "CAST(COUNT(*) FILTER (WHERE BaseDateTime IS NULL) AS BIGINT) AS n_null_time FROM pings GROUP BY MMSI"
)

DAILY_PING_COUNTS_SQL = (
    "SELECT CAST(BaseDateTime AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS n_pings, "
    "CAST(COUNT(DISTINCT MMSI) AS BIGINT) AS n_vessels, "
    "CAST(COUNT(*) FILTER (WHERE LAT IS NULL OR LON IS NULL) AS BIGINT) AS n_no_position FROM pings GROUP BY 1"
)

TIME_WINDOW_PINGS_SQL = ("SELECT * FROM pings WHERE BaseDateTime BETWEEN TIMESTAMP '2024-03-10 00:00:00' "
                         "AND TIMESTAMP '2024-03-11 00:00:00'")

TRAFFIC_DENSITY_SQL = (
    "SELECT CAST(floor(CAST(LAT AS DOUBLE) * 128) AS INT) AS cell_y, CAST(floor(CAST(LON AS DOUBLE) * 128) AS INT) AS cell_x, "
    "CAST(COUNT(*) AS BIGINT) AS n_pings, CAST(COUNT(DISTINCT MMSI) AS BIGINT) AS n_vessels FROM pings "
    "WHERE LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180 GROUP BY 1, 2"
)

_PLACED = "LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180"
REPORTING_GAPS_SQL = (
    f"SELECT MMSI, t0 AS start_time, t AS end_time, y0 AS start_lat, x0 AS start_lon, y AS end_lat, x AS end_lon, "
    f"{_q.hav('x0', 'y0', 'x', 'y')} AS distance_m FROM (SELECT *, LAG(t) OVER w AS t0, LAG(x) OVER w AS x0, LAG(y) OVER w AS y0 "
    f"FROM (SELECT MMSI, BaseDateTime AS t, CASE WHEN {_PLACED} THEN CAST(LON AS DOUBLE) END AS x, "
    f"CASE WHEN {_PLACED} THEN CAST(LAT AS DOUBLE) END AS y FROM pings WHERE BaseDateTime IS NOT NULL) "
    f"WINDOW w AS (PARTITION BY MMSI ORDER BY t, x NULLS FIRST, y NULLS FIRST)) WHERE t - t0 > INTERVAL 12 HOUR"
)

_KNOWN = "NULLIF({0}, CAST({1} AS FLOAT)) AS {0}"
CLEAN_PINGS_SQL = (
    f"SELECT DISTINCT * REPLACE ({_KNOWN.format('SOG', 102.3)}, {_KNOWN.format('COG', 360)}, {_KNOWN.format('Heading', 511)}, "
    f"NULLIF(rtrim(VesselName, ' @'), '') AS VesselName) FROM pings WHERE BaseDateTime IS NOT NULL AND {_PLACED}"
)

_VESSEL_NAMED = "SELECT * REPLACE (regexp_replace(VesselName, '[ @]+$', '') AS VesselName) FROM pings"


def _usual_sql(field: str) -> str:
    counts = f"SELECT MMSI, {field} AS v, COUNT(*) AS n FROM ({_VESSEL_NAMED}) WHERE CAST({field} AS VARCHAR) <> '' GROUP BY ALL"
    return f"LEFT JOIN (SELECT MMSI, FIRST(v ORDER BY n DESC, v) AS {field}, COUNT(*) AS n_{field} FROM ({counts}) GROUP BY MMSI) USING (MMSI)"


VESSEL_REGISTER_SQL = (
    f"SELECT MMSI, {', '.join(Q.VESSEL_FIELDS)}, COALESCE(n_VesselName, 0) AS n_names, n_reports, first_time, last_time FROM "
    f"(SELECT MMSI, COUNT(*) AS n_reports, MIN(BaseDateTime) AS first_time, MAX(BaseDateTime) AS last_time FROM pings GROUP BY MMSI) "
    + " ".join(map(_usual_sql, Q.VESSEL_FIELDS))
)
