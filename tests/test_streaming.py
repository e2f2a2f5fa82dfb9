"""Streaming jobs: after all files, results equal the batch jobs; restarts add nothing."""

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables
from wakeline.plans import clusters as PC
from wakeline.plans import ports as PP
from wakeline.plans import tracks as PT
from wakeline.schema import PING_COLUMNS, PING_SCHEMA
from wakeline.streaming import jobs as S
from wakeline.streaming.sources import ping_stream


def _land(spark, src, landing, parts=3):
    """Split the table into files in its row order (arrival order), oldest first."""
    df = spark.read.parquet(os.path.join(src, "pings.parquet")).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    ordered = df.select(*PING_COLUMNS, F.row_number().over(Window.orderBy("_i")).alias("_r"))
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        out = os.path.join(landing, f"tmp{k}")
        ordered.where((F.col("_r") > lo) & (F.col("_r") <= hi)).drop("_r").coalesce(1).write.parquet(out)
        f = [x for x in os.listdir(out) if x.endswith(".parquet")][0]
        os.rename(os.path.join(out, f), os.path.join(landing, f"pings-{k:03d}.parquet"))
        os.utime(os.path.join(landing, f"pings-{k:03d}.parquet"), (time.time() + k, time.time() + k))
    return n


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streamed_tracks_equal_batch_with_late_file_and_restart(spark, scratch):
    src = tables("sf0.01")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(spark, src, landing, parts=3)
    root = os.path.join(scratch, "tracks")
    q, store = S.run_vessel_job(spark, ping_stream(spark, landing, "pings-*.parquet", max_files=1), root, S.tracks_of)
    S.finish(q)
    assert _same(store.read(spark, S.TRACK_COLUMNS), PT.vessel_tracks(spark, src))
    # Late copies of early reports arrive in a new file: repeats must be counted again.
    late = spark.read.parquet(os.path.join(src, "pings.parquet")).limit(500)
    late.coalesce(1).write.parquet(os.path.join(scratch, "late"))
    f = [x for x in os.listdir(os.path.join(scratch, "late")) if x.endswith(".parquet")][0]
    os.rename(os.path.join(scratch, "late", f), os.path.join(landing, "pings-999.parquet"))
    q, store = S.run_vessel_job(spark, ping_stream(spark, landing, "pings-*.parquet", max_files=1), root, S.tracks_of)
    S.finish(q)
    both = spark.read.parquet(os.path.join(src, "pings.parquet")).unionByName(late)
    from wakeline.plans.pipeline import ranged_positions, tracks_from_points

    assert _same(store.read(spark, S.TRACK_COLUMNS), tracks_from_points(spark, ranged_positions(both)))
    # A restart with nothing new changes nothing.
    q, store = S.run_vessel_job(spark, ping_stream(spark, landing, "pings-*.parquet", max_files=1), root, S.tracks_of)
    S.finish(q)
    assert _same(store.read(spark, S.TRACK_COLUMNS), tracks_from_points(spark, ranged_positions(both)))


def test_streamed_clusters_and_counts_equal_batch(spark, scratch):
    src = tables("sf0.01")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(spark, src, landing, parts=2)
    q, store = S.run_vessel_job(spark, ping_stream(spark, landing, "pings-*.parquet", max_files=1),
                                os.path.join(scratch, "clusters"), S.clusters_of)
    S.finish(q)
    assert _same(store.read(spark, S.CLUSTER_COLUMNS), PC.clustered_points(spark, src))

    ports = PP.load_ports(spark, src)
    for attempt in range(2):  # the second run restarts from the checkpoint
        q, target = S.run_port_radius_counts(spark, ping_stream(spark, landing, "pings-*.parquet", max_files=1), ports,
                                             os.path.join(scratch, "radius"))
        S.finish(q)
        assert _same(spark.read.parquet(target), PP.port_radius_counts(spark, src))


def test_streaming_ingest_of_zip_folder_equals_batch(spark, scratch):
    from tests.test_archives import GOOD, HEADER, _zip
    from wakeline.plans.ingest import ingest_archives
    from wakeline.sources import archives as A
    from wakeline.sources.sinks import read_archive_table
    from wakeline.streaming.sources import archive_stream

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def drop(name, members):
        with open(os.path.join(landing, name), "wb") as f:
            f.write(members)

    drop("AIS_2024_03_01_Zone001.zip", _zip({"AIS_2024_03_01_Zone001.csv": "\n".join([HEADER] + GOOD[:2])}))
    drop("AIS_2024_03_02_Zone001.zip", b"not a zip file, made up for the test")
    root = os.path.join(scratch, "stream")
    dest = os.path.join(root, "pings")
    S.finish(S.run_archive_ingest(spark, archive_stream(spark, landing, max_files=1), dest, root))
    drop("AIS_2024_03_03_Zone001.zip", _zip({"AIS_2024_03_03_Zone001.csv": "\n".join([HEADER] + GOOD[2:])}))
    S.finish(S.run_archive_ingest(spark, archive_stream(spark, landing, max_files=1), dest, root))
    streamed = read_archive_table(spark, dest)
    batch_dest = os.path.join(scratch, "batch")
    ingest_archives(spark, A.read_archive_files(spark, landing), batch_dest)
    assert _same(streamed, read_archive_table(spark, batch_dest))
    assert streamed.count() == len(GOOD)


def test_untouched_vessels_keep_their_rows(spark, scratch):
    from datetime import datetime, timedelta

    from wakeline.plans.pipeline import ranged_positions, tracks_from_points
    from wakeline.schema import PING_SCHEMA

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    t0 = datetime(2024, 3, 4)

    def ping(m, k, lon):
        return (m, t0 + timedelta(minutes=k), 40.0, lon) + (None,) * 13

    def drop(name, rows):
        out = os.path.join(scratch, "tmp-" + name)
        spark.createDataFrame(rows, PING_SCHEMA).coalesce(1).write.parquet(out)
        f = [x for x in os.listdir(out) if x.endswith(".parquet")][0]
        os.rename(os.path.join(out, f), os.path.join(landing, name))

    # Made-up reports: two vessels in one bucket; the second file only holds late reports of vessel A.
    drop("pings-000.parquet", [ping("A", k, -70.0 + 0.001 * k) for k in range(0, 20, 2)]
         + [ping("B", k, -60.0 + 0.001 * k) for k in range(10)])
    root = os.path.join(scratch, "store")
    q, store = S.run_vessel_job(spark, ping_stream(spark, landing, "pings-*.parquet", max_files=1), root, S.tracks_of,
                                buckets=1)
    S.finish(q)
    drop("pings-001.parquet", [ping("A", k, -70.0 + 0.001 * k) for k in range(1, 20, 2)] + [ping("A", 5, -69.0)])
    q, store = S.run_vessel_job(spark, ping_stream(spark, landing, "pings-*.parquet", max_files=1), root, S.tracks_of,
                                buckets=1)
    S.finish(q)
    everything = spark.read.schema(PING_SCHEMA).parquet(landing)
    expected = tracks_from_points(spark, ranged_positions(everything))
    got = store.read(spark, S.TRACK_COLUMNS)
    assert _same(got, expected)
    assert {r.MMSI for r in got.collect()} == {"A", "B"}


def test_streams_read_tables_of_several_part_files(spark, scratch):
    from wakeline.plans import ingest as PI

    src = tables("sf0.001")
    for name in ("pings", "ports", "archives"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    near = PP.radius_pings(spark, src).where("BaseDateTime IS NOT NULL")
    pairs = [
        (S.streaming_tracks, PT.vessel_tracks(spark, src)),
        (S.streaming_track_summary, PT.track_summary(spark, src)),
        (S.streaming_clusters, PC.clustered_points(spark, src)),
        (S.streaming_port_tracks, PP.port_tracks(spark, src)),
        (S.streaming_radius_count, near.groupBy(F.to_date("BaseDateTime").alias("day")).count()),
        (S.streaming_port_radius_counts, PP.port_radius_counts(spark, src)),
        (S.streaming_ingest, PI.archive_ingest(spark, src)),
    ]
    for streamed, batch in pairs:
        assert _same(streamed(spark, scratch), batch), streamed.__name__


def test_recomputing_vessels_does_not_shuffle_the_stored_reports(spark, scratch):
    reports = spark.range(20_000).select(F.concat(F.lit("v"), F.col("id") % 5).alias("MMSI"), F.repeat(F.col("id").cast("string"), 3).alias("VesselName"))
    reports = reports.select(*(F.col(c) if c in reports.columns else F.lit(None).cast(PING_SCHEMA[c].dataType).alias(c) for c in PING_COLUMNS))
    plans = []

    def recompute(spark, pings):
        plans.append(pings._jdf.queryExecution().executedPlan().toString())
        return pings.select("MMSI").distinct()

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        store = S.VesselStore(scratch, recompute)
        store.handle(reports, 0)
        assert store.read(spark, ["MMSI"]).count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans[0] and "Exchange hashpartitioning" not in plans[0]
