"""Distances: the ellipsoid formula against an independent Vincenty solution."""

import math
import random

from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_m, spheroid_m, track_point_m, with_spheroid_m

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)


def vincenty(lon1, lat1, lon2, lat2):
    """Vincenty's inverse method (1975), iterated to 1e-13 rad."""
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
        if ss == 0:
            return 0.0
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * sU1 * sU2 / c2a if c2a else 0.0
        C = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * F_ * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = c2a * (A * A - B * B) / (B * B)
    AA = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    BB = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = BB * ss * (c2sm + BB / 4 * (cs * (-1 + 2 * c2sm * c2sm) - BB / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return B * AA * (sig - ds)


def test_spheroid_against_vincenty(spark):
    rnd = random.Random(7)
    pairs = []
    for scale in (0.0005, 0.005, 0.05, 0.5, 5.0, 30.0):
        for _ in range(60):
            lat = rnd.uniform(-70, 70)
            lon = rnd.uniform(-179, 179)
            pairs.append((lon, lat, lon + rnd.uniform(-scale, scale), lat + rnd.uniform(-scale, scale)))
    df = spark.createDataFrame(pairs, "lo1 double, la1 double, lo2 double, la2 double")
    got = df.select(spheroid_m("lo1", "la1", "lo2", "la2").alias("d")).collect()
    for (lo1, la1, lo2, la2), r in zip(pairs, got):
        ref = vincenty(lo1, la1, lo2, la2)
        if ref < 10_000:
            assert abs(r["d"] - ref) < 1e-3, (lo1, la1, lo2, la2, r["d"], ref)
        else:
            assert abs(r["d"] - ref) / ref < 1e-4, (lo1, la1, lo2, la2, r["d"], ref)


def test_spheroid_between_nearly_opposite_points(spark):
    # Published geodesic lengths; Vincenty's method doesn't converge for these.
    known = [(0.0, 0.0, 180.0, 0.0, 20003931.459), (0.0, 0.0, 179.5, 0.5, 19936288.579), (0.0, 0.0, 179.7, 0.5, 19944127.421),
             (0.0, 90.0, 50.0, -90.0, 20003931.459), (0.0, -30.0, 179.8, 29.9, 19989832.828)]
    df = spark.createDataFrame(known, "lo1 double, la1 double, lo2 double, la2 double, m double")
    staged = with_spheroid_m(df, "lo1", "la1", "lo2", "la2", "staged")
    for r in staged.withColumn("plain", spheroid_m("lo1", "la1", "lo2", "la2")).collect():
        assert abs(r.plain - r.m) / r.m < 5e-5, r
        assert math.isclose(r.staged, r.plain, rel_tol=1e-9), r


def test_haversine_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 180.0, 0.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 6371000.0 * math.pi / 180) < 1e-6
    assert got[1] == 0.0
    assert abs(got[2] - 6371000.0 * math.pi) < 1e-3


def test_null_coordinates_give_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    r = df.select(haversine_m("a", "b", "c", "d").alias("h"), spheroid_m("a", "b", "c", "d").alias("s")).first()
    assert r["h"] is None and r["s"] is None


def test_point_to_line(spark):
    R = 6371000.0
    # A line along the equator from lon -1 to +1 degree; a point 0.0005 deg north of its middle.
    df = spark.createDataFrame([([(-1.0, 0.0), (1.0, 0.0)], 0.0, 0.0005), ([(2.0, 0.0), (2.0, 0.0)], 0.0, 0.0),
                                ([(179.9999, 0.0), (179.9999, 0.0001)], -179.9999, 0.0)],
                               "track array<struct<lon:double,lat:double>>, lon double, lat double")
    got = [r[0] for r in df.select(track_point_m("track", "lon", "lat")).collect()]
    assert abs(got[0] - R * math.radians(0.0005)) < 1e-6
    assert abs(got[1] - R * math.radians(2.0)) < 1e-6
    assert got[2] < 30.0  # across the antimeridian the line is close
    assert F is not None
