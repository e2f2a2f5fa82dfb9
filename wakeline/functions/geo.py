"""Distances as Spark Column expressions.

Everything here is built from Spark's own math functions, so it runs inside
whole-stage code generation on the executors; no Python runs per row.
Coordinates are degrees (longitude, latitude) and are widened to double
before any arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used by the great-circle distance, in metres.
EARTH_RADIUS_M = 6371000.0

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)

# Beyond this chord the ellipsoid distance switches from the chord formula to
# Lambert's long-line formula.
_CHORD_LIMIT_M = 1_000_000.0
# Beyond this central angle (radians) a line is measured in two halves.
_FAR_ANGLE = 3.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def _d(x) -> Column:
    return _c(x).cast("double")


def haversine_m(lon1, lat1, lon2, lat2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle metres between two points on a sphere.

    NULL when any coordinate is NULL. The haversine term is capped at 1 so
    rounding never yields NaN; the cap keeps NULL as NULL.
    """
    p1, p2 = F.radians(_d(lat1)), F.radians(_d(lat2))
    dp = p2 - p1
    dl = F.radians(_d(lon2) - _d(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(h))


def _ecef(lon, lat):
    phi, lam = F.radians(_d(lat)), F.radians(_d(lon))
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    return (
        n * F.cos(phi) * F.cos(lam),
        n * F.cos(phi) * F.sin(lam),
        n * F.lit(1.0 - WGS84_E2) * F.sin(phi),
    )


def _chord_m(lon1, lat1, lon2, lat2) -> Column:
    x1, y1, z1 = _ecef(lon1, lat1)
    x2, y2, z2 = _ecef(lon2, lat2)
    c = F.sqrt(F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2) + F.pow(z2 - z1, 2))
    ratio = c / F.lit(2.0 * EARTH_RADIUS_M)
    ratio = F.when(ratio > 1.0, F.lit(1.0)).otherwise(ratio)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(ratio)


def _lambert_m(lon1, lat1, lon2, lat2) -> Column:
    """Lambert's formula for long lines on the ellipsoid (error ~1e-5 relative)."""
    one_f = 1.0 - WGS84_F
    p1, p2 = F.radians(_d(lat1)), F.radians(_d(lat2))
    b1 = F.atan2(F.lit(one_f) * F.sin(p1), F.cos(p1))
    b2 = F.atan2(F.lit(one_f) * F.sin(p2), F.cos(p2))
    dl = F.radians(_d(lon2) - _d(lon1))
    h = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    sigma = F.lit(2.0) * F.asin(F.sqrt(h))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    return F.lit(WGS84_A) * (sigma - F.lit(WGS84_F / 2.0) * (x + y))


def _far_m(lon1, lat1, lon2, lat2, steps: int = 180) -> Column:
    """Metres between nearly opposite points on the ellipsoid.

    Every way between them crosses the circle a quarter of the globe away from the
    first point. The shortest one over ``steps`` places on that circle is less than
    0.001% too long, and each half is well within reach of the long-line formula.
    """
    def through(step: Column) -> Column:
        azimuth, lat = F.radians(step * (360.0 / steps)), F.radians(_d(lat1))
        up = F.cos(lat) * F.cos(azimuth)
        east = F.degrees(F.atan2(F.sin(azimuth) * F.cos(lat), -F.sin(lat) * up))
        place = F.struct((_d(lon1) + east).alias("lon"), F.degrees(F.asin(up)).alias("lat"))
        return let(place, lambda m: _lambert_m(lon1, lat1, m["lon"], m["lat"]) + _lambert_m(m["lon"], m["lat"], lon2, lat2))

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), through))


def spheroid_m(lon1, lat1, lon2, lat2) -> Column:
    """Metres between two points on the WGS84 ellipsoid.

    Short steps use the straight chord between the two points in
    earth-centred coordinates, bent onto an arc; this stays within a
    millimetre of the geodesic up to 10 km. Steps with a chord beyond
    1,000 km use Lambert's long-line formula, between nearly opposite points in
    two halves. NULL when any coordinate is NULL.
    """
    chord = _chord_m(lon1, lat1, lon2, lat2)
    far = haversine_m(lon1, lat1, lon2, lat2, 1.0) > _FAR_ANGLE
    return F.when(chord < F.lit(_CHORD_LIMIT_M), chord).when(far, _far_m(lon1, lat1, lon2, lat2)).otherwise(_lambert_m(lon1, lat1, lon2, lat2))


def with_spheroid_m(df, lon1: str, lat1: str, lon2: str, lat2: str, out: str):
    """Add column ``out`` = ``spheroid_m`` of the four coordinate columns, in stages.

    Each intermediate (the short-range distance, reduced latitudes, central
    angle) is its own column and is referenced by name afterwards, so the
    generated code stays small and every intermediate is computed once.
    """
    one_f = 1.0 - WGS84_F
    c = F.col
    staged = (
        df.withColumn("_sd_chord", _chord_m(c(lon1), c(lat1), c(lon2), c(lat2)))
        .withColumn("_sd_b1", F.atan2(F.lit(one_f) * F.sin(F.radians(_d(lat1))), F.cos(F.radians(_d(lat1)))))
        .withColumn("_sd_b2", F.atan2(F.lit(one_f) * F.sin(F.radians(_d(lat2))), F.cos(F.radians(_d(lat2)))))
    )
    h = F.pow(F.sin((c("_sd_b2") - c("_sd_b1")) / 2), 2) + F.cos(c("_sd_b1")) * F.cos(c("_sd_b2")) * F.pow(
        F.sin(F.radians(_d(lon2) - _d(lon1)) / 2), 2)
    staged = staged.withColumn("_sd_h", F.when(h > 1.0, F.lit(1.0)).otherwise(h)) \
        .withColumn("_sd_s", F.lit(2.0) * F.asin(F.sqrt(c("_sd_h"))))
    sigma, b1, b2 = c("_sd_s"), c("_sd_b1"), c("_sd_b2")
    p, q = (b1 + b2) / 2, (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    lam = F.lit(WGS84_A) * (sigma - F.lit(WGS84_F / 2.0) * (x + y))
    result = F.when(c("_sd_chord") < F.lit(_CHORD_LIMIT_M), c("_sd_chord")) \
        .when(sigma > _FAR_ANGLE, _far_m(lon1, lat1, lon2, lat2)).otherwise(lam)
    return staged.withColumn(out, result).drop("_sd_chord", "_sd_b1", "_sd_b2", "_sd_h", "_sd_s")


def spheroid_exceeds(lon1, lat1, lon2, lat2, limit_m: float) -> Column:
    """Whether the ellipsoid distance is above ``limit_m``; NULL if a coordinate is.

    For limits well below the 1,000 km switch the short-range formula alone
    decides it: beyond the switch both formulas give more than the limit.
    This keeps the generated code small in per-report flag rules.
    """
    if limit_m < 0.9 * _CHORD_LIMIT_M:
        return _chord_m(lon1, lat1, lon2, lat2) > F.lit(float(limit_m))
    return spheroid_m(lon1, lat1, lon2, lat2) > F.lit(float(limit_m))


def wrap_degrees(x: Column) -> Column:
    """Wrap a longitude difference into [-180, 180)."""
    return F.pmod(x + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Higher-order functions run interpreted, where every reference to a
    shared sub-expression would be computed again; binding it through a
    one-element array computes it a single time per row.
    """
    return F.transform(F.array(value), body)[0]


def point_segment_m(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance from the origin to the segment A-B in a plane.

    A segment whose ends coincide is a point.
    """
    vx, vy = bx - ax, by - ay
    vv = vx * vx + vy * vy
    t = F.when(vv > 0, -(ax * vx + ay * vy) / F.when(vv > 0, vv).otherwise(F.lit(1.0))).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    px, py = ax + t * vx, ay + t * vy
    return F.sqrt(px * px + py * py)


def track_point_m(track, lon, lat) -> Column:
    """Least metres from a point to a line given as array<struct<lon,lat>>.

    The line is projected onto a plane about the point: a vertex maps to
    x = R cos(point latitude) * dlon and y = R * dlat (radians, dlon wrapped
    to [-180, 180) degrees). The result is the least distance from the point
    to any vertex or edge. NULL for an empty line.
    """
    trk = _c(track)
    plon, plat = _d(lon), _d(lat)
    kx = F.lit(EARTH_RADIUS_M) * F.cos(F.radians(plat)) * F.lit(math.pi / 180.0)
    ky = F.lit(EARTH_RADIUS_M * math.pi / 180.0)

    def least(planar):
        n = F.size(planar)
        edges = F.zip_with(
            F.slice(planar, 1, F.greatest(n - 1, F.lit(1))),
            F.slice(planar, 2, F.greatest(n - 1, F.lit(1))),
            lambda a, b: point_segment_m(a["x"], a["y"], b["x"], b["y"]),
        )
        vertex = F.sqrt(F.pow(planar[0]["x"], 2) + F.pow(planar[0]["y"], 2))
        return F.when(n == 0, F.lit(None).cast("double")).when(n == 1, vertex).otherwise(F.array_min(edges))

    def project(k):
        return F.transform(
            trk,
            lambda v: F.struct(
                (wrap_degrees(v["lon"] - plon) * k["kx"]).alias("x"),
                ((v["lat"] - plat) * ky).alias("y"),
            ),
        )

    return let(F.struct(kx.alias("kx")), lambda k: let(project(k), least))
