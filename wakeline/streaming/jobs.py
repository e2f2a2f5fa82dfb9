"""Streaming jobs over position reports and archives.

Each ``run_*`` function starts a query with a checkpoint folder and an
output folder, processes what is available (or keeps running when
``available_now=False``), and returns the query handle. The ``streaming_*``
functions run a job over the Parquet files of a table folder and return the
published result read back, so a rerun with the same checkpoint resumes
and gives the same table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_m
from wakeline.operators import ports as P
from wakeline.operators.tracks import track_summary
from wakeline.schema import PING_COLUMNS
from wakeline.settings import job_dir, path_exists, table_files
from wakeline.sources.sinks import read_archive_table, write_partitions
from wakeline.sources.stage import materialize
from wakeline.sources.versions import VersionedTable
from wakeline.streaming.sources import archive_stream, ping_stream

BUCKET = "_vessel_bucket"


def _start(df: DataFrame, checkpoint: str, handler, available_now: bool, name: str | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def finish(query) -> None:
    """Wait for a query started with ``available_now`` and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class VesselStore:
    """Reports kept by vessel bucket, and results recomputed per touched bucket.

    ``reports`` is Parquet partitioned by (bucket, batch id); ``results`` is
    a table whose buckets are replaced in one step, so a stop loses none. ``recompute`` is a batch job from the
    reports of some buckets to their result rows.
    """

    def __init__(self, root: str, recompute: Callable[[SparkSession, DataFrame], DataFrame], buckets: int = 64):
        self.root = root
        self.reports = os.path.join(root, "reports")
        self.results = VersionedTable(os.path.join(root, "results"), BUCKET)
        self.recompute = recompute
        self.buckets = buckets

    def bucket_of(self, col: str = "MMSI"):
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets)).cast("int")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store the micro-batch, then recompute the vessels it touched.

        Results are partitioned by bucket; a touched bucket is rewritten with
        the recomputed rows of its touched vessels plus the unchanged rows of
        its other vessels. A replayed micro-batch stores the same reports
        under its own batch id and recomputes the same vessels, so it leaves
        the same tables.
        """
        spark = batch.sparkSession
        rows = batch.select(*PING_COLUMNS).withColumn(BUCKET, self.bucket_of()).withColumn("_batch", F.lit(int(batch_id)))
        rows.persist()
        try:
            write_partitions(rows, self.reports, [BUCKET, "_batch"])
            touched = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
            if not touched:
                return
            # As a table its size is known, so Spark sends the list to the stored reports instead of shuffling those.
            vessels = materialize(spark, rows.select("MMSI").distinct(), "touched-vessels")
            stored = spark.read.parquet(self.reports).where(F.col(BUCKET).isin(touched)) \
                .join(vessels, "MMSI", "left_semi").select(*PING_COLUMNS, BUCKET)
            fresh = self.recompute(spark, stored).withColumn(BUCKET, self.bucket_of())
            current = self.results.read(spark)
            if current is not None:
                kept = current.where(F.col(BUCKET).isin(touched)).join(vessels, "MMSI", "left_anti")
                fresh = kept.unionByName(fresh)
            self.results.replace(fresh, rows.select(BUCKET))
        finally:
            rows.unpersist()

    def read(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        return self.results.read(spark).select(*columns)


def run_vessel_job(spark: SparkSession, source: DataFrame, root: str,
                   recompute: Callable[[SparkSession, DataFrame], DataFrame], buckets: int = 64,
                   available_now: bool = True):
    store = VesselStore(root, recompute, buckets)
    return _start(source, os.path.join(root, "checkpoint"), store.handle, available_now), store


class LatestPositions:
    """The newest known position of every vessel, kept by vessel bucket; a batch rewrites only the buckets it touches."""

    def __init__(self, root: str, buckets: int = 64) -> None:
        self.positions, self.buckets = VersionedTable(os.path.join(root, "positions"), BUCKET), buckets

    @staticmethod
    def reduce(reports: DataFrame) -> DataFrame:
        """Per vessel, the last time, the easternmost and then northernmost position at that time, and its smallest name."""
        named = reports.groupBy("MMSI", "BaseDateTime", "LON", "LAT").agg(F.min("VesselName").alias("VesselName"))
        last = named.groupBy("MMSI").agg(F.max(F.struct("BaseDateTime", "LON", "LAT", "VesselName")).alias("last"))
        return last.select("MMSI", "last.BaseDateTime", "last.LAT", "last.LON", "last.VesselName")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Merges a batch; the same batch again changes nothing, and late reports never replace newer ones."""
        usable = F.col("BaseDateTime").isNotNull() & F.col("LAT").between(-90, 90) & F.col("LON").between(-180, 180)
        spark = batch.sparkSession
        new = materialize(spark, self.reduce(batch.where(usable)).withColumn(BUCKET, F.pmod(F.xxhash64("MMSI"), F.lit(self.buckets)).cast("int")), "latest")
        touched, current = new.select(BUCKET).distinct(), self.positions.read(spark)
        both = new if current is None else new.unionByName(current.join(touched, BUCKET, "left_semi"))
        self.positions.replace(self.reduce(both).withColumn(BUCKET, F.pmod(F.xxhash64("MMSI"), F.lit(self.buckets)).cast("int")), touched)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.positions.read(spark).select("MMSI", "BaseDateTime", "LAT", "LON", "VesselName")


def run_latest_positions(spark: SparkSession, source: DataFrame, root: str, available_now: bool = True):
    latest = LatestPositions(root)
    return _start(source, os.path.join(root, "checkpoint"), latest.handle, available_now), latest


def streaming_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known position of every vessel, kept current as report files arrive."""
    query, latest = run_latest_positions(spark, _ping_source(spark, tables_dir), job_dir(spark, "streaming_latest_positions", tables_dir))
    finish(query)
    return latest.read(spark)


def _ping_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ping_stream(spark, *table_files(spark, tables_dir, "pings"))


def _vessel_query(spark: SparkSession, tables_dir: str, job: str, recompute, columns: list[str]) -> DataFrame:
    root = job_dir(spark, job, tables_dir)
    query, store = run_vessel_job(spark, _ping_source(spark, tables_dir), root, recompute)
    finish(query)
    return store.read(spark, columns)


TRACK_COLUMNS = ["MMSI", "segment_id", "VesselName", "n_points", "track"]
CLUSTER_COLUMNS = ["MMSI", "cluster_id", "BaseDateTime", "VesselName", "LAT", "LON"]


def tracks_of(spark: SparkSession, pings: DataFrame) -> DataFrame:
    """Recompute step for ``run_vessel_job``: vessel tracks of the given reports."""
    from wakeline.plans.pipeline import ranged_positions, tracks_from_points

    return tracks_from_points(spark, ranged_positions(pings))


def clusters_of(spark: SparkSession, pings: DataFrame) -> DataFrame:
    """Recompute step for ``run_vessel_job``: clustered points of the given reports."""
    from wakeline.plans.pipeline import centroids, ranged_positions

    return centroids(spark, ranged_positions(pings), 100.0).select(*CLUSTER_COLUMNS)


def port_tracks_of(tables_dir: str):
    """Recompute step for ``run_vessel_job``: port-passing tracks, ports read from ``tables_dir``."""
    def recompute(spark: SparkSession, pings: DataFrame) -> DataFrame:
        from wakeline.plans.pipeline import centroid_tracks, ranged_positions
        from wakeline.plans.ports import load_ports

        tracks = materialize(spark, centroid_tracks(spark, ranged_positions(pings)), "centroid-tracks")
        return P.tracks_near_ports(tracks, load_ports(spark, tables_dir))

    return recompute


def streaming_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel tracks kept current as report files arrive; final rows equal the batch job."""
    return _vessel_query(spark, tables_dir, "streaming_tracks", tracks_of, TRACK_COLUMNS)


def streaming_track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track and vessel counts over the streamed tracks."""
    return track_summary(_vessel_query(spark, tables_dir, "streaming_tracks", tracks_of, TRACK_COLUMNS))


def streaming_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered points kept current as report files arrive; final rows equal the batch job."""
    return _vessel_query(spark, tables_dir, "streaming_clusters", clusters_of, CLUSTER_COLUMNS)


def streaming_port_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port-passing centroid tracks kept current as report files arrive."""
    return _vessel_query(spark, tables_dir, "streaming_port_tracks", port_tracks_of(tables_dir), TRACK_COLUMNS)


def _publish(target: str):
    """A batch handler that replaces the published table with the batch's complete result."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return handle


def run_radius_counts(spark: SparkSession, pings: DataFrame, lat: float, lon: float, root: str,
                      radius_m: float = 500.0, available_now: bool = True):
    """Per-day counts of reports strictly within radius_m of a point.

    A streaming aggregation without a watermark: every day keeps its count,
    so a report counts in its own day however late it arrives.
    """
    near = haversine_m(F.col("LON"), F.col("LAT"), F.lit(float(lon)), F.lit(float(lat))) < F.lit(float(radius_m))
    counts = (
        pings.where(F.col("BaseDateTime").isNotNull() & near)
        .groupBy(F.to_date("BaseDateTime").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_within"))
    )
    target = os.path.join(root, "result")
    w = counts.writeStream.outputMode("complete").option("checkpointLocation", os.path.join(root, "checkpoint"))
    w = w.foreachBatch(_publish(target))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(), target


def streaming_radius_count(spark: SparkSession, tables_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Daily counts of reports near the largest port, kept current as report files arrive."""
    from wakeline.plans.ports import largest_port

    big = largest_port(spark, tables_dir).first()
    root = job_dir(spark, "streaming_radius_count", tables_dir)
    target = os.path.join(root, "result")
    if big is None:
        return spark.createDataFrame([], "day date, n_within bigint")
    query, target = run_radius_counts(spark, _ping_source(spark, tables_dir),
                                      float(big["LAT"]), float(big["LON"]), root, radius_m)
    finish(query)
    if not path_exists(spark, target):
        return spark.createDataFrame([], "day date, n_within bigint")
    return spark.read.parquet(target).select("day", "n_within")


def run_port_radius_counts(spark: SparkSession, pings: DataFrame, ports: DataFrame, root: str,
                           radius_m: float = 500.0, available_now: bool = True):
    """Per-port counts of nearby reports and vessels.

    The stream is joined with the static port list on latitude bands and
    aggregated per (port, vessel) in Spark's state store; each micro-batch
    then folds that state into one row per port, zeros included.
    """
    pairs = P.near_point_pairs(pings.select("MMSI", "LAT", "LON"), ports, radius_m)
    state = pairs.groupBy("RANK", "MMSI").agg(F.count(F.lit(1)).alias("_n"))
    target = os.path.join(root, "result")
    # The port list is a small fixed dimension; its ranks are carried into
    # each micro-batch's own session to list ports without matches.
    ranks = [r["RANK"] for r in ports.select("RANK").collect()]

    def handle(batch: DataFrame, batch_id: int) -> None:
        all_ports = batch.sparkSession.range(1).select(
            F.explode(F.array(*[F.lit(int(r)) for r in ranks]).cast("array<int>")).alias("RANK"))
        per_port = batch.groupBy("RANK").agg(F.sum("_n").alias("n_pings"), F.count(F.lit(1)).alias("n_vessels"))
        out = all_ports.join(per_port, "RANK", "left").select(
            "RANK",
            F.coalesce("n_pings", F.lit(0)).cast("long").alias("n_pings"),
            F.coalesce("n_vessels", F.lit(0)).cast("long").alias("n_vessels"),
        )
        out.write.mode("overwrite").parquet(target)

    w = state.writeStream.outputMode("complete").option("checkpointLocation", os.path.join(root, "checkpoint"))
    w = w.foreachBatch(handle)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(), target


def streaming_port_radius_counts(spark: SparkSession, tables_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Per-port nearby report and vessel counts, kept current as report files arrive."""
    from wakeline.plans.ports import load_ports

    ports = load_ports(spark, tables_dir)
    root = job_dir(spark, "streaming_port_radius_counts", tables_dir)
    query, target = run_port_radius_counts(spark, _ping_source(spark, tables_dir), ports, root,
                                           radius_m)
    finish(query)
    return spark.read.parquet(target).select("RANK", "n_pings", "n_vessels")


def run_archive_ingest(spark: SparkSession, archives: DataFrame, dest: str, root: str, available_now: bool = True):
    """Ingest archive files as they arrive into the day and source partitioned table.

    Each micro-batch is one ingest job, so an archive's rows appear together
    at its commit; a replayed micro-batch overwrites its sources' partitions.
    """
    from wakeline.plans.ingest import ingest_archives

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad = ingest_archives(batch.sparkSession, batch, dest)
            bad.withColumn("batch", F.lit(int(batch_id))).write.mode("append").json(os.path.join(root, "unreadable"))
        finally:
            batch.unpersist()

    return _start(archives, os.path.join(root, "checkpoint"), handle, available_now)


def streaming_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives ingested as they arrive; the final table equals the batch ingest."""
    root = job_dir(spark, "streaming_ingest", tables_dir)
    dest = os.path.join(root, "pings")
    source = archive_stream(spark, *table_files(spark, tables_dir, "archives"), fmt="parquet")
    finish(run_archive_ingest(spark, source, dest, root))
    return read_archive_table(spark, dest)
