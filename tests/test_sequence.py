"""Per-vessel runs: chunked scans equal plain ones and a brute-force definition."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from wakeline.operators.clusters import assign_clusters
from wakeline.operators.sequence import Chunking
from wakeline.operators.tracks import assign_segments
from wakeline.plans import clusters as PC
from wakeline.plans import ports as PP
from wakeline.plans import tracks as PT

SCHEMA = "MMSI string, BaseDateTime timestamp_ntz, LON double, LAT double, VesselName string"


def _hav(a, b):
    (lo1, la1), (lo2, la2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(h, 1.0)))


def _key(r):
    # Time, then lon, then lat, NULLs first.
    return (r[1], r[2] is not None, r[2] or 0.0, r[3] is not None, r[3] or 0.0)


def brute_segments(rows, gap):
    out = []
    for m in sorted({r[0] for r in rows}):
        rs = sorted([r for r in rows if r[0] == m], key=_key)
        flags = []
        for i, r in enumerate(rs):
            if i == 0:
                flags.append(0)
                continue
            p = rs[i - 1]
            if p[2] is None or p[3] is None:
                flags.append(0)
            elif r[2] is None or r[3] is None:
                flags.append(1)
            else:
                flags.append(0 if _hav((p[2], p[3]), (r[2], r[3])) <= gap else 1)
        for r in rs:
            out.append((r[0], r[1], r[2], r[3], sum(f for f, q in zip(flags, rs) if q[1] <= r[1])))
    return sorted(out, key=lambda x: (x[0], x[1], repr(x)))


def made_up_pings():
    """Small made-up tracks: ties in one second, NULL positions, repeats, late rows."""
    t0 = datetime(2024, 3, 2, 10, 0, 0)
    rows = []
    for k in range(40):
        t = t0 + timedelta(seconds=30 * k)
        step = 0.0002 if k % 9 else 0.02  # every ninth report jumps ~2 km
        rows.append(("000000001", t, -118.2 + step * k, 33.7, "A"))
    rows.append(("000000001", t0 + timedelta(seconds=30 * 5), None, 33.7, "A"))
    rows.append(("000000001", t0 + timedelta(seconds=30 * 6), -118.2, None, None))
    rows.append(("000000001", t0 + timedelta(seconds=30 * 7), -118.19, 33.71, "B"))  # tie at a different place
    rows += rows[:3]  # exact repeats
    for k in range(30):
        t = t0 + timedelta(seconds=60 * k)
        rows.append(("123456789", t, -70.0 + (k % 3) * 5.0, 40.0 + (k % 2) * 3.0, None))  # far-apart transponders
    rows.append(("123456789", t0, -70.0, 40.0, "X"))  # tie with the first
    return rows


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 3])
def test_segments_match_brute_force(spark, rows_per_chunk):
    rows = made_up_pings()
    df = spark.createDataFrame(rows, SCHEMA)
    chunking = Chunking.plan(df, ["MMSI"], rows_per_chunk=rows_per_chunk)
    got = assign_segments(df, chunking, 500.0).select("MMSI", "BaseDateTime", "LON", "LAT", "segment_id").collect()
    got = sorted((tuple(r) for r in got), key=lambda x: (x[0], x[1], repr(x)))
    assert got == brute_segments([r[:4] for r in rows], 500.0)


def test_cluster_ids_start_at_one_and_never_decrease(spark):
    df = spark.createDataFrame(made_up_pings(), SCHEMA)
    out = assign_clusters(df, Chunking.plan(df, ["MMSI"], rows_per_chunk=4), 100.0).collect()
    by = {}
    for r in out:
        by.setdefault(r["MMSI"], []).append((r["BaseDateTime"], r["cluster_id"]))
    for pairs in by.values():
        pairs.sort()
        assert pairs[0][1] == 1
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
        # Tied times share an id.
        ids = {}
        for t, c in pairs:
            assert ids.setdefault(t, c) == c


JOBS = [
    ("ping_sphere_steps", PT.ping_sphere_steps),
    ("vessel_tracks", PT.vessel_tracks),
    ("clustered_points", PC.clustered_points),
    ("centroid_tracks", PP.centroid_tracks),
    ("daily_clustered_points", PC.daily_clustered_points),
    ("port_visits", PP.port_visits),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_split_vessels_give_the_same_result(spark, name, job):
    d = tables("sf0.01")
    plain = job(spark, d)
    spark.conf.set("wakeline.rowsPerChunk", "40")
    try:
        split = job(spark, d)
        diff = plain.exceptAll(split).count() + split.exceptAll(plain).count()
    finally:
        spark.conf.unset("wakeline.rowsPerChunk")
    assert diff == 0


def test_result_ignores_partitioning(spark):
    d = tables("sf0.01")
    base = PT.vessel_tracks(spark, d)
    pings = spark.read.parquet(f"{d}/pings.parquet")
    from wakeline.plans.pipeline import ranged_positions, tracks_from_points

    shuffled = pings.repartition(7, F.rand(3))
    other = tracks_from_points(spark, ranged_positions(shuffled))
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_wider_gap_never_gives_more_segments(spark):
    df = spark.createDataFrame(made_up_pings(), SCHEMA)
    ch = Chunking.plan(df, ["MMSI"])
    narrow = assign_segments(df, ch, 200.0).groupBy("MMSI").agg(F.max("segment_id").alias("n"))
    wide = assign_segments(df, ch, 5000.0).groupBy("MMSI").agg(F.max("segment_id").alias("w"))
    assert narrow.join(wide, "MMSI").where("w > n").count() == 0


def test_epoch_seconds_ignore_session_time_zone(spark):
    from wakeline.operators.sequence import epoch_seconds

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        times = ["2024-03-10 01:59:59", "2024-03-10 02:30:00", "2024-03-10 03:10:00", "2024-11-03 01:30:00"]
        df = spark.createDataFrame([(t,) for t in times], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
        got = [r[0] for r in df.select(epoch_seconds("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = [int((datetime.fromisoformat(t) - datetime(1970, 1, 1)).total_seconds()) for t in times]
    assert got == expected


def test_bursty_vessel_gets_narrow_chunks(spark):
    from wakeline.operators.sequence import CHUNK, WIDTH

    # Made-up vessel: 100 reports spread over ten days, 900 within one hour.
    t0 = datetime(2024, 3, 3)
    rows = [("000000009", t0 + timedelta(hours=2.4 * k), -70.0 + 0.0001 * k, 40.0, None) for k in range(100)]
    rows += [("000000009", t0 + timedelta(days=5, seconds=4 * k), -71.0 + 0.0001 * k, 41.0, None) for k in range(900)]
    df = spark.createDataFrame(rows, SCHEMA)
    ch = Chunking.plan(df, ["MMSI"], rows_per_chunk=100)
    width = ch.hot.first()[WIDTH]
    assert width <= 3600 * 100 // 900
    biggest = ch.apply(df).groupBy(CHUNK).count().agg(F.max("count")).first()[0]
    assert biggest <= 250
    got = assign_segments(df, ch, 500.0).select("MMSI", "BaseDateTime", "LON", "LAT", "segment_id").collect()
    got = sorted((tuple(r) for r in got), key=lambda x: (x[0], x[1], repr(x)))
    assert got == brute_segments([r[:4] for r in rows], 500.0)
