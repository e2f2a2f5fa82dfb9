"""Physical plans: one shuffle per sequence pipeline, pushed filters, pruned partitions."""

import os
import re

from tests.conftest import tables
from wakeline.operators.filters import time_window
from wakeline.plans import ingest as PI
from wakeline.plans import ports as PP
from wakeline.plans import tracks as PT
from wakeline.sources.tables import read_pings


def _explain(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_tracks_and_port_tracks_shuffle_once(spark):
    d = tables("sf0.01")
    for df in (PT.vessel_tracks(spark, d), PP.centroid_tracks(spark, d)):
        plan = _executed(df)
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, plan
        assert "Join" not in plan and "CartesianProduct" not in plan
    # The port test joins the small port list on latitude bands without moving the tracks.
    plan = _executed(PP.port_tracks(spark, d)).split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, plan
    assert set(re.findall(r"\w*Join|CartesianProduct", plan)) == {"BroadcastHashJoin"}


def test_counting_tracks_builds_no_lines(spark):
    d = tables("sf0.001")
    for job in (PT.track_summary, PT.approx_track_summary, PT.daily_track_summary):
        optimized = job(spark, d)._jdf.queryExecution().optimizedPlan().toString()
        assert "collect_list" not in optimized


def test_jobs_read_only_the_days_of_their_range(spark, scratch):
    from wakeline.plans import quality as PQ

    PI.write_pings_by_day(read_pings(spark, tables("sf0.001")), os.path.join(scratch, "pings.parquet"))
    limits = {"start": "2024-03-10 00:00:00", "end": "2024-03-11 00:00:00"}
    for job in (PQ.time_window_pings, PT.vessel_tracks):
        assert re.search(r"PartitionFilters: \[[^\]]*day", _explain(spark, job(spark, scratch, **limits)))


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    d = tables("sf0.01")
    plan = _explain(spark, PT.vessel_tracks(spark, d))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"MMSI", "BaseDateTime", "LAT", "LON", "VesselName"}
    radius = _explain(spark, PP.radius_pings(spark, d))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", radius).group(1)
    assert re.search(r"GreaterThan(OrEqual)?\(LAT", pushed) and re.search(r"LessThan(OrEqual)?\(LAT", pushed)


def test_time_range_prunes_day_partitions(spark, scratch):
    dest = os.path.join(scratch, "by_day")
    PI.write_pings_by_day(read_pings(spark, tables("sf0.001")), dest)
    from wakeline.sources.sinks import read_day_table

    df = time_window(read_day_table(spark, dest), "2024-03-10 00:00:00", "2024-03-11 00:00:00")
    plan = _explain(spark, df)
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan)
    whole = read_day_table(spark, dest)
    assert df.count() == whole.where("BaseDateTime BETWEEN '2024-03-10 00:00:00' AND '2024-03-11 00:00:00'").count()


def test_day_rewrite_replaces_instead_of_appending(spark, scratch):
    from wakeline.sources.sinks import read_day_table

    dest = os.path.join(scratch, "by_day_twice")
    pings = read_pings(spark, tables("sf0.001"))
    PI.write_pings_by_day(pings, dest)
    PI.write_pings_by_day(pings, dest)
    back = read_day_table(spark, dest)
    assert back.count() == pings.count()
    assert back.drop("day").exceptAll(pings).count() == 0
