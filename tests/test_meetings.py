"""Points near each other, their groups, and the jobs built on them, against brute force."""

import collections
import math
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from wakeline.operators.near import linked_groups, near_pairs, reached_cells
from wakeline.plans import meetings
from wakeline.plans.clusters import clustered_points
from wakeline.sources.tables import read_ping_archive, read_pings
from wakeline.streaming import jobs


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def around(rng, centre, n, spread):
    for _ in range(n):
        lat = max(-90.0, min(90.0, centre[0] + rng.uniform(-spread, spread)))
        lon = centre[1] + rng.uniform(-spread, spread) / max(math.cos(math.radians(lat)), 1e-3)
        yield lat, (lon + 180) % 360 - 180


def test_few_copies_of_a_point_are_paired(spark):
    rng = random.Random(5)
    points = [(rng.uniform(-80, 80), rng.uniform(-180, 180), rng.randrange(10**6)) for _ in range(4000)]
    table = spark.createDataFrame(points, "LAT double, LON double, time long")
    assert reached_cells(table, 100.0, 60).count() < 4 * len(points)


@pytest.mark.parametrize("limit", [100.0, 5000.0])
def test_near_pairs_everywhere(spark, limit):
    rng = random.Random(4)
    points = [p for centre in [(0, 0), (45, 180), (-60, -180), (89.9995, 10), (-90, 0), (29.7, -95)] for p in around(rng, centre, 40, limit / 40_000)]
    points += [(45.0, 180.0), (45.0, -180.0), (90.0, 0.0), (90.0, 120.0)]
    table = spark.createDataFrame([(i, *p, i % 7 * 30) for i, p in enumerate(points)], "id int, LAT double, LON double, time long")
    for seconds in (None, 60):
        found = collections.Counter((r.a.id, r.b.id) for r in near_pairs(table, table, limit, seconds).collect())
        expected = {(i, j) for i, p in enumerate(points) for j, q in enumerate(points) if metres(p, q) <= limit and (seconds is None or abs(i % 7 - j % 7) * 30 <= seconds)}
        assert set(found) == expected and set(found.values()) == {1}


def test_linked_groups(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(200, 260)] + [(rng.randrange(100), rng.randrange(100)) for _ in range(60)] + [(5, 5)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in linked_groups(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if n != r}


def test_encounters_over_midnight_and_antimeridian(spark, scratch):
    # Made-up reports: two vessels either side of the date line, just before and after midnight.
    night = datetime(2024, 3, 2)
    rows = [("b", night, 10.0, -179.9999), ("a", night - timedelta(seconds=60), 10.0, 179.9999), ("a", night - timedelta(seconds=61), 10.0, 179.9999), ("c", night, 11.0, 0.0), ("b", None, 10.0, 180.0)]
    pings = spark.createDataFrame(rows, "MMSI string, BaseDateTime timestamp_ntz, LAT float, LON float")
    pings.union(pings).write.parquet(f"{scratch}/pings.parquet")
    (met,) = meetings.vessel_encounters(spark, scratch).collect()
    assert (str(met.day), met.MMSI_a, met.MMSI_b, met.first_time, met.last_time) == ("2024-03-01", "a", "b", rows[1][1], rows[1][1])
    assert met.min_distance_m < 50


def test_every_stop_is_in_one_area(spark):
    rng = random.Random(6)
    stops = [(str(i % 9), i, *p) for i, p in enumerate(p for c in [(29.7, -95.0), (0.0, 180.0)] for p in around(rng, c, 150, 0.006))]
    ports = spark.createDataFrame([(1, 29.7, -95.0), (2, 29.7, -95.0), (3, 50.0, 0.0)], "RANK int, LAT double, LON double")
    found = meetings.stop_areas_of(spark, spark.createDataFrame(stops, "MMSI string, cluster_id long, LAT double, LON double"), ports).collect()
    area = list(range(len(stops)))
    for _ in range(40):
        for i, a in enumerate(stops):
            area[i] = min(area[j] for j, b in enumerate(stops) if abs(a[2] - b[2]) < 0.001 and metres(a[2:], b[2:]) <= 100)
    groups = collections.defaultdict(list)
    for i, stop in enumerate(stops):
        groups[area[i]].append(stop)
    assert sorted((r.MMSI, r.cluster_id, r.n_stops, r.n_vessels) for r in found) == sorted((*min(g)[:2], len(g), len({s[0] for s in g})) for g in groups.values())
    for r in found:
        assert r.port_rank == (1 if metres((r.LAT, r.LON), (29.7, -95.0)) < 500 else None)


def test_point_sample_is_fixed_by_its_seed(spark):
    points = clustered_points(spark, tables("odd")).where(meetings.POSITIONED)
    taken = meetings.vessel_point_sample(spark, tables("odd"), size=20)
    assert taken.select(*points.columns).exceptAll(points).count() == 0
    sizes = {r.MMSI: r["count"] for r in points.groupBy("MMSI").count().collect()}
    drawn = {r.MMSI: (r.n, r.w) for r in taken.groupBy("MMSI").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()}
    assert {m: n for m, (n, _) in drawn.items()} == {m: min(n, 20) for m, n in sizes.items()}
    assert all(abs(w - sizes[m]) < 1e-6 for m, (_, w) in drawn.items())
    assert taken.exceptAll(meetings.vessel_point_sample(spark, tables("odd"), size=20)).count() == 0
    assert taken.exceptAll(meetings.vessel_point_sample(spark, tables("odd"), size=20, seed=1)).count() > 0


def test_archive_is_read_at_any_depth_and_name(spark, scratch):
    pings = read_pings(spark, tables("sf0.001")).limit(60).collect()
    for i, name in enumerate(["one.parquet", "a/_two.parquet", "day=2024-03-01/.b.parquet/three.parquet"]):
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        spark.createDataFrame(pings[i * 20 : i * 20 + 20], read_pings(spark, tables("sf0.001")).schema).toPandas().to_parquet(path, coerce_timestamps="us")
    with open(os.path.join(scratch, "in", "a", "notes.csv"), "w") as file:
        file.write("not a report")
    assert collections.Counter(read_ping_archive(spark, f"{scratch}/in").select("MMSI", "LAT", "VesselName").collect()) == collections.Counter((r.MMSI, r.LAT, r.VesselName) for r in pings)


def test_latest_positions_in_any_order(spark, scratch):
    pings = read_pings(spark, tables("odd"))
    parts = pings.randomSplit([0.4, 0.3, 0.3], seed=1)
    found = []
    for name, order in (("a", [0, 1, 2]), ("b", [2, 1, 1, 0, 2])):
        latest = jobs.LatestPositions(f"{scratch}/{name}", buckets=4)
        for number, part in enumerate(order):
            latest.handle(parts[part], number)
        found.append(collections.Counter(map(str, latest.read(spark).collect())))
    assert found[0] == found[1] and len(found[0]) > 10
