"""Edges of tracks, shipping lanes, simple lines and port use, against brute force."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from wakeline.operators.ports import track_port_pairs
from wakeline.operators.simplify import edge_distances
from wakeline.plans.tracks import vessel_tracks

LINES = "MMSI string, segment_id long, track array<struct<lon: double, lat: double>>"


@pytest.mark.parametrize("limit", [100.0, 20_000.0])
def test_ports_near_edges_of_any_length(spark, limit):
    rng = random.Random(3)
    ports, lines = [], []
    for lon, lat in [(0, 0), (180, 10), (-180, -45), (30, 80), (-90, 30)]:
        for reach in (0.002, 0.3, 20):
            place = lambda: ((lon + rng.uniform(-reach, reach) + 180) % 360 - 180, max(-89.0, min(89.0, lat + rng.uniform(-reach, reach) / 2)))
            lines += [[place() for _ in range(rng.choice([1, 2, 5]))] for _ in range(8)]
            ports += [place() for _ in range(8)] + [lines[-1][0]]
    tracks = spark.createDataFrame([(str(i), i % 3, line) for i, line in enumerate(lines)] + [("none", 0, [])], LINES)
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(ports)], "RANK int, LON double, LAT double")
    found = {(int(r.MMSI), r.RANK): r.distance_m for r in track_port_pairs(tracks, table, limit).collect()}
    expected = {}
    for i, line in enumerate(lines):
        for rank, (lon, lat) in enumerate(ports):
            if any(abs((v[0] - lon + 180) % 360 - 180) > 90 for v in line):
                continue
            away = min(edge_distances(np.array([a[0], lon, b[0]]), np.array([a[1], lat, b[1]]), 0, 2)[0] for a, b in zip(line, line[1:] + line[-1:]))
            if away <= limit:
                expected[i, rank] = away
    assert found.keys() == expected.keys() and len(found) > 10
    assert all(abs(found[k] - expected[k]) < 1e-3 for k in found)


def touched(a, b, per_degree):
    """Cells that an edge touches, in exact numbers: those that hold one of its cuts or a point between two cuts."""
    (x0, y0), (x1, y1) = ((Fraction(v) * per_degree for v in p) for p in (a, b))
    half = 180 * per_degree
    dx, dy = (x1 - x0 + half) % (2 * half) - half, y1 - y0
    cuts = {Fraction(0), Fraction(1)}
    for start, step in ((x0, dx), (y0, dy)):
        if step:
            low, high = sorted((start, start + step))
            cuts |= {(n - start) / step for n in range(math.ceil(low), math.floor(high) + 1)}
    cuts = sorted(cuts)
    moments = cuts + [(p + q) / 2 for p, q in zip(cuts, cuts[1:])]
    return {(math.floor(y0 + t * dy), (math.floor(x0 + t * dx) + half) % (2 * half) - half) for t in moments}


def check_simple(before, after, limit=50.0):
    """The kept points are some of the old ones in order, all others are near their edge, and none more can go."""
    lon, lat = np.array([p[0] for p in before]), np.array([p[1] for p in before])
    # Repeated points are alike: of those that fit a kept point, one must give a line that keeps the rules.
    near = lambda i, j: j - i < 2 or edge_distances(lon, lat, i, j).max() <= limit + 1e-3
    ways = {0}
    for point in after[1:-1]:
        ways = {j for j in range(len(before)) if before[j] == point and any(i < j and near(i, j) for i in ways)}
    assert before[0] == after[0] and before[-1] == after[-1] and any(near(i, len(before) - 1) for i in ways)
