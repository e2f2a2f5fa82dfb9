"""Row filters and projections over position reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M, haversine_m


def ts_lit(value: datetime | str) -> Column:
    """A zoneless timestamp literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def time_window(pings: DataFrame, start=None, end=None, column: str = "BaseDateTime") -> DataFrame:
    """Rows with start <= time <= end; both ends are included and may be left open, NULL times are out.

    If the table carries a ``day`` partition column, a matching day predicate is
    added so that Parquet partition pruning skips days outside the range.
    """
    out = pings.where(F.col(column).isNotNull())
    days = "day" in pings.columns
    if start is not None:
        out = out.where(F.col(column) >= ts_lit(start))
        out = out.where(F.col("day") >= ts_lit(start).cast("date")) if days else out
    if end is not None:
        out = out.where(F.col(column) <= ts_lit(end))
        out = out.where(F.col("day") <= ts_lit(end).cast("date")) if days else out
    return out


def positions(pings: DataFrame, with_name: bool = True) -> DataFrame:
    """Narrow to id, time, position (widened to double) and optionally the name."""
    cols = [
        F.col("MMSI"),
        F.col("BaseDateTime"),
        F.col("LON").cast("double").alias("LON"),
        F.col("LAT").cast("double").alias("LAT"),
    ]
    if with_name:
        cols.append(F.col("VesselName"))
    return pings.select(*cols)


def latitude_band(lat: float, radius_m: float) -> Column:
    """A cheap pre-filter: latitudes that can lie within radius_m of the point.

    It lets Parquet min/max statistics skip row groups before the exact
    trigonometric test runs.
    """
    margin = radius_m / EARTH_RADIUS_M * 180.0 / 3.141592653589793 * 1.001 + 1e-9
    return F.col("LAT").between(F.lit(lat - margin), F.lit(lat + margin))


def within_radius(pings: DataFrame, lat: float, lon: float, radius_m: float = 500.0,
                  distance_col: str | None = None) -> DataFrame:
    """Pings whose great-circle distance to (lat, lon) is strictly below radius_m."""
    d = haversine_m(F.col("LON"), F.col("LAT"), F.lit(float(lon)), F.lit(float(lat)))
    out = pings.where(latitude_band(lat, radius_m))
    if distance_col:
        return out.withColumn(distance_col, d).where(F.col(distance_col) < radius_m)
    return out.where(d < radius_m)
