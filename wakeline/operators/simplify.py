"""Tracks with only the points that their shape needs."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DEGREE_M = EARTH_RADIUS_M * np.pi / 180
_LINE = pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())]))


def edge_distances(lon: np.ndarray, lat: np.ndarray, first: int, last: int) -> np.ndarray:
    """Metres from each point between two others to the edge from one to the other, in a plane about the point."""
    x, y = lon[first + 1 : last], lat[first + 1 : last]
    scale = _DEGREE_M * np.cos(np.radians(y))
    ends = [(((lon[i] - x + 180) % 360 - 180) * scale, (lat[i] - y) * _DEGREE_M) for i in (first, last)]
    (ax, ay), (bx, by) = ends
    vx, vy = bx - ax, by - ay
    length = vx * vx + vy * vy
    along = np.clip(-(ax * vx + ay * vy) / np.where(length > 0, length, 1), 0, 1)
    return np.hypot(ax + along * vx, ay + along * vy)


def needed_points(lon: np.ndarray, lat: np.ndarray, metres: float) -> np.ndarray:
    """Which points to keep so that every other one is at most ``metres`` from the edge over it.

    First each stretch is split at its farthest point until all are near enough. Then
    points that can go without breaking the rule go, one at a time, until none can.
    """
    kept = np.zeros(len(lon), bool)
    kept[[0, -1]] = True
    stretches = [(0, len(lon) - 1)]
    while stretches:
        first, last = stretches.pop()
        if last - first > 1:
            away = edge_distances(lon, lat, first, last)
            far = int(away.argmax())
            if away[far] > metres:
                far += first + 1
                kept[far] = True
                stretches += [(first, far), (far, last)]
    places, at = np.flatnonzero(kept).tolist(), 1
    while at < len(places) - 1:
        if edge_distances(lon, lat, places[at - 1], places[at + 1]).max() <= metres:
            del places[at]
            at = max(at - 1, 1)  # Only the neighbours of a removed point have new edges.
        else:
            at += 1
    kept[:] = False
    kept[places] = True
    return kept


def simplify_tracks(tracks: DataFrame, metres: float = 50.0) -> DataFrame:
    """Replaces ``track`` by its needed points and adds ``n_kept``, their number.

    The first and last point always stay. Tracks are worked on one at a time, as
    NumPy arrays over the points of a whole batch; empty and null ones stay as they are.
    """
    @F.arrow_udf("array<struct<lon: double, lat: double>>")
    def simplified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in batches:
            points = lines.flatten()
            lon, lat = (points.field(name).to_numpy(zero_copy_only=False) for name in ("lon", "lat"))
            ends = np.concatenate([[0], np.cumsum(lines.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(int)
            kept = [needed_points(lon[a:b], lat[a:b], metres) for a, b in zip(ends, ends[1:]) if b > a]
            kept = np.concatenate([np.zeros(0, bool), *kept])
            starts = np.concatenate([[0], np.cumsum(kept)])[ends]
            places = pa.array(starts, pa.int32(), mask=np.append(lines.is_null().to_numpy(zero_copy_only=False), False))
            yield pa.ListArray.from_arrays(places, points.filter(pa.array(kept))).cast(_LINE)

    return tracks.withColumn("track", simplified("track")).withColumn("n_kept", F.size("track").cast("long"))
