"""DuckDB SQL text for the reference queries that tests compare the jobs with.

These build plain SQL strings (no Spark involved) that spell out the same
definitions as the Column expressions: the great-circle and ellipsoid
distances, and the common table expressions for ranged positions, runs,
clusters, centroids and tracks. DuckDB has no distance functions of its own
here, so the trigonometry is written out.
"""

from __future__ import annotations

import math

R = 6371000.0
A = 6378137.0
F_ = 1.0 / 298.257223563
E2 = F_ * (2.0 - F_)

SPAN = ("2024-03-01 00:00:00", "2024-03-29 00:00:00")

ORDER = "BaseDateTime ASC NULLS FIRST, LON ASC NULLS FIRST, LAT ASC NULLS FIRST"


def hav(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
         f"pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"({2 * R!r} * asin(sqrt(CASE WHEN {h} > 1.0 THEN 1.0 ELSE {h} END)))"


def _ecef(lon: str, lat: str) -> tuple[str, str, str]:
    n = f"({A!r} / sqrt(1.0 - {E2!r} * pow(sin(radians({lat})), 2)))"
    return (f"({n} * cos(radians({lat})) * cos(radians({lon})))",
            f"({n} * cos(radians({lat})) * sin(radians({lon})))",
            f"({n} * {1.0 - E2!r} * sin(radians({lat})))")


def spheroid(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    x1, y1, z1 = _ecef(lon1, lat1)
    x2, y2, z2 = _ecef(lon2, lat2)
    c = f"sqrt(pow({x2} - {x1}, 2) + pow({y2} - {y1}, 2) + pow({z2} - {z1}, 2))"
    ratio = f"({c} / {2 * R!r})"
    chord = f"({2 * R!r} * asin(CASE WHEN {ratio} > 1.0 THEN 1.0 ELSE {ratio} END))"
    b1 = f"atan2({1 - F_!r} * sin(radians({lat1})), cos(radians({lat1})))"
    b2 = f"atan2({1 - F_!r} * sin(radians({lat2})), cos(radians({lat2})))"
    h = f"(pow(sin(({b2} - {b1}) / 2), 2) + cos({b1}) * cos({b2}) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    sigma = f"(2.0 * asin(sqrt(CASE WHEN {h} > 1.0 THEN 1.0 ELSE {h} END)))"
    p = f"(({b1} + {b2}) / 2)"
    q = f"(({b2} - {b1}) / 2)"
    x = f"(({sigma} - sin({sigma})) * pow(sin({p}), 2) * pow(cos({q}), 2) / pow(cos({sigma} / 2), 2))"
    y = f"(({sigma} + sin({sigma})) * pow(cos({p}), 2) * pow(sin({q}), 2) / pow(sin({sigma} / 2), 2))"
    lam = f"({A!r} * ({sigma} - {F_ / 2!r} * ({x} + {y})))"
    return f"(CASE WHEN {chord} < 1000000.0 THEN {chord} ELSE {lam} END)"


def ranged(start: str = SPAN[0], end: str = SPAN[1], table: str = "pings") -> str:
    return (f"SELECT MMSI, BaseDateTime, CAST(LON AS DOUBLE) AS LON, CAST(LAT AS DOUBLE) AS LAT, VesselName "
            f"FROM {table} WHERE BaseDateTime BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'")


def daily(start: str = SPAN[0], end: str = SPAN[1]) -> str:
    """Ranged positions tagged by each one-day range they fall in (midnight in two)."""
    base = ranged(start, end)
    return (f"SELECT * FROM (SELECT *, CAST(BaseDateTime AS DATE) AS day FROM ({base}) "
            f"UNION ALL SELECT *, CAST(CAST(BaseDateTime AS DATE) - 1 AS DATE) AS day FROM ({base}) "
            f"WHERE BaseDateTime = CAST(CAST(BaseDateTime AS DATE) AS TIMESTAMP)) "
            f"WHERE day BETWEEN CAST(TIMESTAMP '{start}' AS DATE) AND CAST(TIMESTAMP '{end}' AS DATE) - 1")


def runs(source: str, keys: str, flag: str, id_col: str) -> str:
    """Running ids: lag in (time, lon, lat) order, flag, RANGE sum over time."""
    return (
        f"SELECT *, CAST(SUM(_flag) OVER (PARTITION BY {keys} ORDER BY BaseDateTime "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS {id_col} FROM ("
        f"SELECT *, {flag} AS _flag FROM ("
        f"SELECT *, LAG(LON) OVER _w AS pl, LAG(LAT) OVER _w AS pt, ROW_NUMBER() OVER _w AS _rn FROM ({source}) "
        f"WINDOW _w AS (PARTITION BY {keys} ORDER BY {ORDER})))"
    )


def cluster_flag(limit: float) -> str:
    return (f"CASE WHEN _rn = 1 THEN 1 WHEN pl IS NULL OR pt IS NULL THEN 1 "
            f"WHEN {spheroid('pl', 'pt', 'LON', 'LAT')} > {float(limit)!r} THEN 1 ELSE 0 END")


def segment_flag(limit: float) -> str:
    return (f"CASE WHEN _rn = 1 THEN 0 WHEN pl IS NULL OR pt IS NULL THEN 0 "
            f"WHEN {hav('pl', 'pt', 'LON', 'LAT')} <= {float(limit)!r} THEN 0 ELSE 1 END")


_OK = "LON IS NOT NULL AND LAT IS NOT NULL"


def centroids(clustered: str, keys: str) -> str:
    lon360 = "CASE WHEN LON < 0 THEN LON + 360.0 ELSE LON END"
    wrapped = f"(CASE WHEN AVG({lon360}) FILTER (WHERE {_OK}) > 180.0 THEN AVG({lon360}) FILTER (WHERE {_OK}) - 360.0 " \
              f"ELSE AVG({lon360}) FILTER (WHERE {_OK}) END)"
    return (
        f"SELECT {keys}, cluster_id, MIN(BaseDateTime) AS BaseDateTime, MIN(VesselName) AS VesselName, "
        f"AVG(LAT) FILTER (WHERE {_OK}) AS LAT, "
        f"CASE WHEN MAX(LON) FILTER (WHERE {_OK}) - MIN(LON) FILTER (WHERE {_OK}) > 180.0 THEN {wrapped} "
        f"ELSE AVG(LON) FILTER (WHERE {_OK}) END AS LON "
        f"FROM ({clustered}) GROUP BY {keys}, cluster_id"
    )


def tracks(segmented: str, keys: str, n_min: int | None) -> str:
    having = f" HAVING COUNT(*) FILTER (WHERE {_OK}) >= {n_min}" if n_min else ""
    return (
        f"SELECT {keys}, segment_id, MIN(VesselName) AS VesselName, "
        f"CAST(COUNT(*) FILTER (WHERE {_OK}) AS BIGINT) AS n_points, "
        f"COALESCE(LIST({{'lon': LON, 'lat': LAT}} ORDER BY {ORDER}) FILTER (WHERE {_OK}), "
        f"CAST([] AS STRUCT(lon DOUBLE, lat DOUBLE)[])) AS track "
        f"FROM ({segmented}) GROUP BY {keys}, segment_id{having}"
    )


def vessel_tracks(source: str, keys: str = "MMSI", gap: float = 500.0, n_min: int = 3) -> str:
    return tracks(runs(source, keys, segment_flag(gap), "segment_id"), keys, n_min)


def centroid_tracks(source: str, keys: str = "MMSI", step: float = 50.0, gap: float = 100.0, n_min: int = 3) -> str:
    cent = centroids(runs(source, keys, cluster_flag(step), "cluster_id"), keys)
    return tracks(runs(cent, keys, segment_flag(gap), "segment_id"), keys, n_min)


def load_ports(table: str = "ports") -> str:
    return (f"SELECT CAST(RANK AS INTEGER) AS RANK, NAME, STATE, CAST(replace(TONNAGE, ',', '') AS INTEGER) AS TONNAGE, "
            f"LAT, LON FROM {table}")


def track_port_pairs(tracks_sql: str, distance: float = 100.0, keys: str = "MMSI, segment_id") -> str:
    """Least planar distance from each port to each track line, pairs within the distance."""
    k = [c.strip() for c in keys.split(",")]
    on = " AND ".join(f"a.{c} = b.{c}" for c in k)
    ka = ", ".join(f"a.{c}" for c in k)
    deg = math.pi / 180.0

    def planar(lon: str, lat: str) -> tuple[str, str]:
        wrap = f"(((({lon} - p_lon) + 180.0) % 360.0 + 360.0) % 360.0 - 180.0)"
        return (f"({wrap} * {R!r} * cos(radians(p_lat)) * {deg!r})", f"(({lat} - p_lat) * {R * deg!r})")

    ax, ay = planar("lon1", "lat1")
    bx, by = planar("lon2", "lat2")
    vx, vy = f"({bx} - {ax})", f"({by} - {ay})"
    vv = f"({vx} * {vx} + {vy} * {vy})"
    t = f"(CASE WHEN {vv} > 0 THEN least(greatest(-({ax} * {vx} + {ay} * {vy}) / {vv}, 0.0), 1.0) ELSE 0.0 END)"
    d = f"sqrt(pow({ax} + {t} * {vx}, 2) + pow({ay} + {t} * {vy}, 2))"
    return (
        f"WITH _t AS ({tracks_sql}), "
        f"_v AS (SELECT {keys}, UNNEST(track) AS p, generate_subscripts(track, 1) AS i FROM _t), "
        f"_e AS (SELECT {ka}, a.p.lon AS lon1, a.p.lat AS lat1, b.p.lon AS lon2, b.p.lat AS lat2 "
        f"FROM _v a JOIN _v b ON {on} AND b.i = a.i + 1), "
        f"_p AS (SELECT RANK, CAST(LAT AS DOUBLE) AS p_lat, CAST(LON AS DOUBLE) AS p_lon FROM ({load_ports()})) "
        f"SELECT {keys}, RANK, MIN({d}) AS distance_m FROM _e, _p GROUP BY {keys}, RANK "
        f"HAVING MIN({d}) <= {float(distance)!r}"
    )
