"""Port jobs: the port list, counts near ports, and tracks that pass a port."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions import sqltext as _q
from wakeline.functions.geo import haversine_m
from wakeline.operators import ports as P
from wakeline.operators.filters import within_radius
from wakeline.plans.pipeline import centroid_tracks as _centroid_tracks
from wakeline.plans.pipeline import daily_positions, ranged_positions
from wakeline.sources.stage import materialize
from wakeline.sources.tables import read_pings, read_ports_raw, read_table


def load_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The port list with tonnage parsed to an integer; a malformed tonnage fails the job."""
    return P.load_ports(read_ports_raw(spark, tables_dir))


def largest_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The port with the highest tonnage, used to centre port maps."""
    return P.largest_port(load_ports(spark, tables_dir))


def port_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled map marker per port."""
    return P.port_markers(load_ports(spark, tables_dir))


def port_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every port marker with the port count and the map centre on the largest port."""
    return P.port_overview(load_ports(spark, tables_dir))


def _largest_point(spark: SparkSession, tables_dir: str) -> tuple[float, float] | None:
    """LAT, LON of the largest port: a single row, read once to drive a radius filter."""
    row = largest_port(spark, tables_dir).select("LAT", "LON").first()
    return None if row is None else (float(row["LAT"]), float(row["LON"]))


def radius_pings(spark: SparkSession, tables_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Every report strictly within radius_m of the largest port, with its distance."""
    pings = read_pings(spark, tables_dir)
    point = _largest_point(spark, tables_dir)
    if point is None:
        return pings.withColumn("distance_m", F.lit(None).cast("double")).where(F.lit(False))
    return within_radius(pings, point[0], point[1], radius_m, distance_col="distance_m")


def radius_count_report(spark: SparkSession, tables_dir: str, start="2024-03-01 00:00:00",
                        end="2024-03-06 00:00:00", radius_m: float = 500.0) -> DataFrame:
    """All reports, those in a window, and those in the window near the largest port: one pass."""
    from wakeline.functions.geo import haversine_m
    from wakeline.operators.filters import ts_lit

    pings = read_pings(spark, tables_dir)
    point = _largest_point(spark, tables_dir)
    in_window = F.col("BaseDateTime").between(ts_lit(start), ts_lit(end))
    if point is None:
        near = F.lit(False)
    else:
        near = haversine_m(F.col("LON"), F.col("LAT"), F.lit(point[1]), F.lit(point[0])) < F.lit(float(radius_m))
    return pings.agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count(F.when(in_window, F.lit(1))).alias("n_window"),
        F.count(F.when(in_window & near, F.lit(1))).alias("n_within"),
    )


def port_radius_counts(spark: SparkSession, tables_dir: str, radius_m: float = 500.0) -> DataFrame:
    """For every port, reports and distinct vessels within radius_m over the whole table."""
    return P.near_point_counts(read_pings(spark, tables_dir), load_ports(spark, tables_dir), radius_m)


def approx_port_vessels(spark: SparkSession, tables_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Approximate distinct vessels within radius_m of each port (HyperLogLog++, 1% target)."""
    pings = read_pings(spark, tables_dir)
    ports = load_ports(spark, tables_dir)
    near = P.near_point_pairs(pings, ports, radius_m)
    counts = near.groupBy("RANK").agg(F.approx_count_distinct("MMSI", 0.01).alias("n_vessels_approx"))
    return ports.select("RANK").join(counts, "RANK", "left").select(
        "RANK", F.coalesce("n_vessels_approx", F.lit(0).cast("long")).alias("n_vessels_approx"))


def centroid_tracks(spark: SparkSession, tables_dir: str, start=None, end=None,
                    max_step_m: float = 50.0, max_gap_m: float = 100.0, n_min: int = 3) -> DataFrame:
    """Tracks over 50 m cluster centroids cut at 100 m gaps: the candidates for the port test."""
    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end)
    return _centroid_tracks(spark, pts, max_step_m, max_gap_m, n_min)


def track_port_pairs(spark: SparkSession, tables_dir: str, distance_m: float = 100.0) -> DataFrame:
    """Each centroid track with every port within distance_m of its line, and the distance."""
    tracks = centroid_tracks(spark, tables_dir).select("MMSI", "segment_id", "track")
    pairs = P.track_port_pairs(tracks, load_ports(spark, tables_dir), distance_m)
    return pairs.select("MMSI", "segment_id", "RANK", "distance_m")


def port_tracks(spark: SparkSession, tables_dir: str, distance_m: float = 100.0) -> DataFrame:
    """Flagship: centroid tracks that pass within distance_m of any port, each once."""
    tracks = materialize(spark, centroid_tracks(spark, tables_dir), "centroid-tracks")
    return P.tracks_near_ports(tracks, load_ports(spark, tables_dir), distance_m)


def port_track_counts(spark: SparkSession, tables_dir: str, distance_m: float = 100.0) -> DataFrame:
    """For every port, how many centroid tracks and distinct vessels pass within distance_m."""
    pairs = track_port_pairs(spark, tables_dir, distance_m)
    counts = pairs.groupBy("RANK").agg(F.count(F.lit(1)).alias("n_tracks"), F.count_distinct("MMSI").alias("n_vessels"))
    return load_ports(spark, tables_dir).select("RANK").join(counts, "RANK", "left").select(
        "RANK",
        F.coalesce("n_tracks", F.lit(0).cast("long")).alias("n_tracks"),
        F.coalesce("n_vessels", F.lit(0).cast("long")).alias("n_vessels"),
    )


def port_tracks_summary(spark: SparkSession, tables_dir: str, distance_m: float = 100.0) -> DataFrame:
    """Candidate centroid tracks, those passing a port, and their vessels.

    The candidates are written once, so that counting and the port test read
    a table instead of building the tracks twice.
    """
    tracks = materialize(spark, centroid_tracks(spark, tables_dir), "centroid-tracks")
    passing = P.tracks_near_ports(tracks, load_ports(spark, tables_dir), distance_m)
    both = tracks.select("MMSI", F.lit(False).alias("passes")).unionAll(passing.select("MMSI", F.lit(True)))
    return both.agg(
        F.count_if(~F.col("passes")).alias("n_candidates"),
        F.count_if("passes").alias("n_matching"),
        F.count_distinct(F.when(F.col("passes"), F.col("MMSI"))).alias("n_vessels"),
    )


def daily_port_tracks(spark: SparkSession, tables_dir: str, start=None, end=None,
                      distance_m: float = 100.0) -> DataFrame:
    """The flagship run separately for each one-day range; ids restart every day."""
    pts = daily_positions(read_table(spark, tables_dir, "pings"), start, end)
    tracks = materialize(spark, _centroid_tracks(spark, pts, 50.0, 100.0, 3, keys=("day", "MMSI")), "daily-tracks")
    out = P.tracks_near_ports(tracks, load_ports(spark, tables_dir), distance_m, ("day", "MMSI", "segment_id"))
    return out.select("day", "MMSI", "segment_id", "VesselName", "n_points", "track")


def port_changed(prev, cur):
    return F.when(prev.eqNullSafe(cur), F.lit(0)).otherwise(F.lit(1))


def port_visits(spark: SparkSession, tables_dir: str, radius_m: float = 500.0, start=None,
                end=None) -> DataFrame:
    """Visits: runs of a vessel's consecutive reports that are near the same port.

    Each report is tagged with the nearest port within ``radius_m`` (or none);
    a new run starts wherever that tag changes from one report to the next,
    so a report away from every port (or without a position) ends a visit.
    One row per visit: vessel, port, run id, arrival, departure and reports.
    Runs use the same split-safe per-vessel scan as clusters and segments.
    """
    from wakeline.operators.sequence import ordered_runs
    from wakeline.plans.pipeline import plan_chunks

    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end).drop("VesselName")
    chunking = plan_chunks(spark, pts)
    pts = P.with_nearest_port(pts, load_ports(spark, tables_dir), radius_m)
    runs = ordered_runs(pts, chunking, port_changed, 1, "visit_id", keep_prev=False, values=("port",), by_time=False)
    return runs.where(F.col("port").isNotNull()).groupBy("MMSI", F.col("port").alias("RANK"), "visit_id").agg(
        F.min("BaseDateTime").alias("arrival"),
        F.max("BaseDateTime").alias("departure"),
        F.count(F.lit(1)).alias("n_pings"),
    )


def port_voyages(spark: SparkSession, tables_dir: str, start=None, end=None, radius_m: float = 500.0) -> DataFrame:
    """Voyages between ports: where each vessel was last in one port and next in another.

    Only reports within ``radius_m`` of a port count. Their runs in one port are found with
    the split-safe scan; just one row per run is then put in order per vessel. No
    voyage is dropped for its speed, so ids shared by vessels show up.
    """
    from wakeline.operators.sequence import epoch_seconds, ordered_runs
    from wakeline.plans.pipeline import plan_chunks

    ports = load_ports(spark, tables_dir)
    pts = ranged_positions(read_table(spark, tables_dir, "pings"), start, end).drop("VesselName")
    pts = materialize(spark, P.with_nearest_port(pts, ports, radius_m).where("port is not null"), "in_port")
    runs = ordered_runs(pts, plan_chunks(spark, pts), port_changed, 1, "run", keep_prev=False, values=("port",), by_time=False)
    stays = runs.groupBy("MMSI", "run", "port").agg(F.min("BaseDateTime").alias("arrival"), F.max("BaseDateTime").alias("left"))
    order = Window.partitionBy("MMSI").orderBy("run")
    trips = stays.select("MMSI", F.lag("port").over(order).alias("from_rank"), F.col("port").alias("to_rank"),
                         F.lag("left").over(order).alias("departure"), "arrival").where("from_rank is not null")
    place = lambda side: ports.select(F.col("RANK").alias(f"{side}_rank"), F.col("LON").alias(f"{side}_lon"), F.col("LAT").alias(f"{side}_lat"))
    hours = (epoch_seconds("arrival") - epoch_seconds("departure")) / 3600
    return trips.join(place("from"), "from_rank").join(place("to"), "to_rank") \
        .withColumn("distance_m", haversine_m("from_lon", "from_lat", "to_lon", "to_lat")) \
        .select("MMSI", "from_rank", "to_rank", "departure", "arrival", "distance_m",
                F.when(hours > 0, F.col("distance_m") / 1852 / hours).alias("speed_knots"))


# Reference SQL (DuckDB) stating what the jobs above return; tests compare with it.

LOAD_PORTS_SQL = _q.load_ports()

LARGEST_PORT_SQL = f"SELECT * FROM ({LOAD_PORTS_SQL}) ORDER BY TONNAGE DESC, RANK ASC LIMIT 1"

PORT_MARKERS_SQL = (
    f"SELECT RANK, LAT, LON, '<b>Port:</b> ' || COALESCE(NAME, '') || '<br><b>State:</b> ' || COALESCE(STATE, '') || "
    f"'<br><b>Rank:</b> ' || COALESCE(CAST(RANK AS VARCHAR), '') || '<br><b>Tonnage:</b> ' || "
    f"COALESCE(format('{{:,}}', TONNAGE), '') AS label FROM ({LOAD_PORTS_SQL})"
)

PORT_OVERVIEW_SQL = (
    f"SELECT m.RANK, m.LAT, m.LON, m.label, (SELECT CAST(COUNT(*) AS BIGINT) FROM ports) AS n_ports, "
    f"b.LAT AS center_lat, b.LON AS center_lon, 5 AS zoom FROM ({PORT_MARKERS_SQL}) m, ({LARGEST_PORT_SQL}) b"
)

_NEAR_BIG = _q.hav("CAST(p.LON AS DOUBLE)", "CAST(p.LAT AS DOUBLE)", "CAST(b.LON AS DOUBLE)", "CAST(b.LAT AS DOUBLE)")

RADIUS_PINGS_SQL = (f"SELECT p.*, {_NEAR_BIG} AS distance_m FROM pings p, ({LARGEST_PORT_SQL}) b "
                    f"WHERE {_NEAR_BIG} < 500.0")

RADIUS_COUNT_REPORT_SQL = (
    f"SELECT CAST(COUNT(*) AS BIGINT) AS n_pings, "
    f"CAST(COUNT(*) FILTER (WHERE BaseDateTime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-06 00:00:00') AS BIGINT) AS n_window, "
    f"CAST(COUNT(*) FILTER (WHERE BaseDateTime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-06 00:00:00' "
    f"AND {_NEAR_BIG} < 500.0) AS BIGINT) AS n_within FROM pings p, ({LARGEST_PORT_SQL}) b"
)

_NEAR_PORT = _q.hav("CAST(p.LON AS DOUBLE)", "CAST(p.LAT AS DOUBLE)", "CAST(o.LON AS DOUBLE)", "CAST(o.LAT AS DOUBLE)")

PORT_RADIUS_COUNTS_SQL = (
    f"SELECT o.RANK, CAST(COUNT(p.MMSI) AS BIGINT) AS n_pings, CAST(COUNT(DISTINCT p.MMSI) AS BIGINT) AS n_vessels "
    f"FROM ({LOAD_PORTS_SQL}) o LEFT JOIN pings p ON p.LAT IS NOT NULL AND p.LON IS NOT NULL AND {_NEAR_PORT} < 500.0 "
    f"GROUP BY o.RANK"
)

CENTROID_TRACKS_SQL = _q.centroid_tracks(_q.ranged())

TRACK_PORT_PAIRS_SQL = _q.track_port_pairs(CENTROID_TRACKS_SQL)

PORT_TRACKS_SQL = (f"SELECT * FROM ({CENTROID_TRACKS_SQL}) c WHERE EXISTS (SELECT 1 FROM ({TRACK_PORT_PAIRS_SQL}) x "
                   f"WHERE x.MMSI = c.MMSI AND x.segment_id = c.segment_id)")

PORT_TRACK_COUNTS_SQL = (
    f"SELECT o.RANK, CAST(COUNT(x.MMSI) AS BIGINT) AS n_tracks, CAST(COUNT(DISTINCT x.MMSI) AS BIGINT) AS n_vessels "
    f"FROM ({LOAD_PORTS_SQL}) o LEFT JOIN ({TRACK_PORT_PAIRS_SQL}) x ON x.RANK = o.RANK GROUP BY o.RANK"
)

PORT_TRACKS_SUMMARY_SQL = (
    f"SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM ({CENTROID_TRACKS_SQL})) AS n_candidates, "
    f"CAST(COUNT(*) AS BIGINT) AS n_matching, CAST(COUNT(DISTINCT MMSI) AS BIGINT) AS n_vessels FROM ({PORT_TRACKS_SQL})"
)

_DAILY_TRACKS = _q.centroid_tracks(_q.daily(), keys="day, MMSI")

DAILY_PORT_TRACKS_SQL = (
    f"SELECT * FROM ({_DAILY_TRACKS}) c WHERE EXISTS (SELECT 1 FROM "
    f"({_q.track_port_pairs(_DAILY_TRACKS, keys='day, MMSI, segment_id')}) x "
    f"WHERE x.day = c.day AND x.MMSI = c.MMSI AND x.segment_id = c.segment_id)"
)

_TAGGED = (
    f"WITH _p AS (SELECT *, row_number() OVER () AS _id FROM ({_q.ranged()})), "
    f"_o AS (SELECT RANK, CAST(LAT AS DOUBLE) AS p_lat, CAST(LON AS DOUBLE) AS p_lon FROM ({LOAD_PORTS_SQL})), "
    f"_d AS (SELECT _id, RANK, {_q.hav('LON', 'LAT', 'p_lon', 'p_lat')} AS d FROM _p, _o), "
    f"_n AS (SELECT _id, FIRST(RANK ORDER BY d, RANK) AS port FROM _d WHERE d < 500.0 GROUP BY _id) "
    f"SELECT _p.*, _n.port FROM _p LEFT JOIN _n USING (_id)"
)

PORT_VISITS_SQL = (
    f"SELECT MMSI, port AS RANK, visit_id, MIN(BaseDateTime) AS arrival, MAX(BaseDateTime) AS departure, "
    f"CAST(COUNT(*) AS BIGINT) AS n_pings FROM ("
    f"SELECT *, CAST(SUM(_f) OVER (PARTITION BY MMSI ORDER BY {_q.ORDER} ROWS BETWEEN UNBOUNDED PRECEDING "
    f"AND CURRENT ROW) AS BIGINT) AS visit_id FROM ("
    f"SELECT *, CASE WHEN _rn = 1 THEN 1 WHEN port IS NOT DISTINCT FROM _pp THEN 0 ELSE 1 END AS _f FROM ("
    f"SELECT *, LAG(port) OVER _w AS _pp, ROW_NUMBER() OVER _w AS _rn FROM ({_TAGGED}) "
    f"WINDOW _w AS (PARTITION BY MMSI ORDER BY {_q.ORDER})))) WHERE port IS NOT NULL GROUP BY MMSI, port, visit_id"
)

PORT_VOYAGES_SQL = (
    f"SELECT v.MMSI, from_rank, to_rank, departure, arrival, {_q.hav('a.LON', 'a.LAT', 'b.LON', 'b.LAT')} AS distance_m, "
    f"distance_m / 1852 / NULLIF(epoch(arrival) - epoch(departure), 0) * 3600 AS speed_knots FROM ("
    f"SELECT MMSI, LAG(port) OVER _w AS from_rank, port AS to_rank, LAG(BaseDateTime) OVER _w AS departure, BaseDateTime AS arrival "
    f"FROM ({_TAGGED}) WHERE port IS NOT NULL WINDOW _w AS (PARTITION BY MMSI ORDER BY {_q.ORDER})) v "
    f"JOIN (SELECT RANK, CAST(LON AS DOUBLE) AS LON, CAST(LAT AS DOUBLE) AS LAT FROM ({LOAD_PORTS_SQL})) a ON a.RANK = from_rank "
    f"JOIN (SELECT RANK, CAST(LON AS DOUBLE) AS LON, CAST(LAT AS DOUBLE) AS LAT FROM ({LOAD_PORTS_SQL})) b ON b.RANK = to_rank "
    f"WHERE from_rank <> to_rank"
)
