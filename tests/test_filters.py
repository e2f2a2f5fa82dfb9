"""Range and radius boundaries."""

import math
from datetime import datetime

from wakeline.functions.geo import EARTH_RADIUS_M
from wakeline.operators.filters import time_window, within_radius

SCHEMA = "MMSI string, BaseDateTime timestamp_ntz, LAT float, LON float"


def test_time_window_includes_both_ends_and_drops_null_times(spark):
    rows = [("1", datetime(2024, 3, 10, 0, 0, 0), 1.0, 1.0), ("2", datetime(2024, 3, 11, 0, 0, 0), 1.0, 1.0),
            ("3", datetime(2024, 3, 11, 0, 0, 1), 1.0, 1.0), ("4", None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.MMSI for r in time_window(df, "2024-03-10 00:00:00", "2024-03-11 00:00:00").collect()}
    assert got == {"1", "2"}


def test_within_radius_is_strict_and_skips_null_positions(spark):
    # Points due north of the centre at 499 m, 500.5 m and 520 m, plus a NULL position.
    deg = 180.0 / math.pi / EARTH_RADIUS_M
    rows = [("a", None, 33.0 + 499 * deg, -118.0), ("b", None, 33.0 + 500.5 * deg, -118.0),
            ("c", None, 33.0 + 520 * deg, -118.0), ("d", None, None, -118.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.MMSI: r.d for r in within_radius(df, 33.0, -118.0, 500.0, distance_col="d").collect()}
    assert set(got) == {"a"} and abs(got["a"] - 499) < 1.0
