"""Shared building blocks of the jobs: ranged positions, clusters, segments, tracks.

Each job runs over the whole table unless it is given a time range; the range
and distance limits are parameters of the functions here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.clusters import assign_clusters, cluster_centroids
from wakeline.operators.filters import positions, time_window, ts_lit
from wakeline.operators.sequence import Chunking
from wakeline.operators.tracks import assemble_tracks, assign_segments, min_points
from wakeline.settings import rows_per_chunk
from wakeline.sources.stage import materialize


def plan_chunks(spark: SparkSession, points: DataFrame, keys: Sequence[str] = ("MMSI",)) -> Chunking:
    return Chunking.plan(points, keys, rows_per_chunk(spark))


def ranged_positions(pings: DataFrame, start=None, end=None) -> DataFrame:
    """Id, time, position (double) and name of the reports in [start, end]; without a limit, all with a time."""
    return positions(time_window(pings, start, end))


def day_range(pings: DataFrame, start=None, end=None) -> tuple[Column, Column]:
    """The first and last whole day of a time range; an open limit is that of the reports (null without any)."""
    if start is None or end is None:
        first, last = pings.agg(F.min("BaseDateTime"), F.max("BaseDateTime")).first()
        if first is not None:
            start = start or first
            end = end or last - timedelta(microseconds=1) + timedelta(days=1)
    date = lambda limit: (F.lit(None) if limit is None else ts_lit(limit)).cast("date")
    return date(start), F.date_sub(date(end), 1)


def daily_positions(pings: DataFrame, start=None, end=None) -> DataFrame:
    """Reports tagged with each one-day range they fall in, both ends included.

    Day d covers d 00:00:00 to d+1 00:00:00, so a report at midnight also
    belongs to the day before it (when that day is in range). Each day is a
    separate key group, so runs restart every day. Without a limit, the range
    starts with the day of the first report and ends with that of the last one
    (a last report at midnight ends the day before).
    """
    pts = ranged_positions(pings, start, end)
    day = F.to_date("BaseDateTime")
    midnight = F.col("BaseDateTime") == day.cast("timestamp_ntz")
    first_day, last_day = day_range(pts, start, end)
    days = F.when(midnight, F.array(F.date_sub(day, 1), day)).otherwise(F.array(day))
    return (
        pts.withColumn("day", F.explode(days))
        .where(F.col("day").between(first_day, last_day))
    )


def segments(spark: SparkSession, points: DataFrame, max_gap_m: float = 500.0, keys=("MMSI",),
             keep_prev: bool = False) -> DataFrame:
    chunking = plan_chunks(spark, points, keys)
    return assign_segments(points, chunking, max_gap_m, keep_prev=keep_prev)


def tracks_from_points(spark: SparkSession, points: DataFrame, max_gap_m: float = 500.0, n_min: int = 3,
                       keys=("MMSI",)) -> DataFrame:
    """Segments of raw positions assembled into lines with at least ``n_min`` points."""
    seg = segments(spark, points, max_gap_m, keys)
    return min_points(assemble_tracks(seg, keys), n_min)


def clusters(spark: SparkSession, points: DataFrame, max_step_m: float = 100.0, keys=("MMSI",),
             chunking: Chunking | None = None) -> DataFrame:
    chunking = chunking or plan_chunks(spark, points, keys)
    return assign_clusters(points, chunking, max_step_m)


def centroids(spark: SparkSession, points: DataFrame, max_step_m: float = 100.0, keys=("MMSI",),
              chunking: Chunking | None = None) -> DataFrame:
    chunking = chunking or plan_chunks(spark, points, keys)
    clustered = clusters(spark, points, max_step_m, keys, chunking)
    return cluster_centroids(clustered, keys, parts=chunking.parts)


def centroid_tracks(spark: SparkSession, points: DataFrame, max_step_m: float = 50.0, max_gap_m: float = 100.0,
                    n_min: int = 3, keys=("MMSI",)) -> DataFrame:
    """Tracks over cluster centroids: cluster, average, then segment the centroids.

    The heavy-vessel list is planned once from the reports and reused for the
    centroids (a vessel has no more centroids than reports).
    """
    chunking = plan_chunks(spark, points, keys)
    cent = centroids(spark, points, max_step_m, keys, chunking)
    if chunking.hot is not None:
        # Split vessels need two passes over their centroids; write them once
        # so the second pass does not recompute the clusters.
        cent = materialize(spark, cent, "centroids")
    else:
        # The centroids still lie where their vessel's reports were dealt to.
        chunking = replace(chunking, parts=None)
    seg = assign_segments(cent.drop("cluster_id"), chunking, max_gap_m)
    return min_points(assemble_tracks(seg, keys), n_min)
