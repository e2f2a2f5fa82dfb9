"""Segments and tracks: runs of a vessel's positions without a jump, as lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_m
from wakeline.operators.sequence import Chunking, ordered_runs


def segment_break(max_gap_m: float):
    """Flag rule of a segment break: the great-circle step exceeds the limit.

    A missing previous position never breaks; a missing current position
    after a positioned one does (its step is NULL, not within the limit).
    """

    def rule(pl, pt, lo, la):
        prev_missing = pl.isNull() | pt.isNull()
        within = haversine_m(pl, pt, lo, la) <= F.lit(float(max_gap_m))
        return F.when(prev_missing, F.lit(0)).when(within, F.lit(0)).otherwise(F.lit(1))

    return rule


def assign_segments(points: DataFrame, chunking: Chunking, max_gap_m: float = 500.0,
                    id_col: str = "segment_id", keep_prev: bool = False) -> DataFrame:
    """Add ``segment_id``: a new segment starts where the step exceeds the gap.

    Ids start at 0 for each vessel (or key group); elapsed time never cuts.
    """
    return ordered_runs(points, chunking, segment_break(max_gap_m), 0, id_col, keep_prev=keep_prev)


def assemble_tracks(segmented: DataFrame, keys: Sequence[str] = ("MMSI",), id_col: str = "segment_id") -> DataFrame:
    """One row per segment: smallest name, and its positions in order as a line.

    Points are ordered by (time, lon, lat); repeated points stay, and reports
    without a position are left out. ``n_points`` is the line's length,
    counted by itself, so that jobs that only count tracks never build lines.
    """
    keys = list(keys)
    ok = F.col("LON").isNotNull() & F.col("LAT").isNotNull()
    vertex = F.when(ok, F.struct(F.col("BaseDateTime").alias("t"), F.col("LON").alias("lon"), F.col("LAT").alias("lat")))
    # The line is finished inside the aggregate's own output, so later filters
    # on it (port tests) read a column instead of re-deriving it.
    ordered = F.sort_array(F.collect_list(vertex))
    track = F.transform(ordered, lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    agg = segmented.groupBy(*keys, id_col).agg(
        F.min("VesselName").alias("VesselName"),
        F.count(vertex).alias("n_points"),
        track.alias("track"),
    )
    return agg.select(*keys, id_col, "VesselName", "n_points", "track")


def min_points(tracks: DataFrame, n: int = 3) -> DataFrame:
    """Tracks with at least ``n`` points."""
    return tracks.where(F.col("n_points") >= F.lit(n))


def track_summary(tracks: DataFrame) -> DataFrame:
    """Track count and exact number of distinct vessels, in one pass."""
    return tracks.agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.count_distinct("MMSI").alias("n_vessels"),
    )
