"""Large tables are dealt into parts of bounded size, with the same results."""

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, same_rows, spark_rows
from tests.conftest import tables
from wakeline.operators import spread as S
from wakeline.plans import clusters, ports, quality

DEALT = "REPARTITION_BY_NUM"


@pytest.fixture
def small_parts(monkeypatch):
    """Treats the few rows of a test as a table of many parts."""
    monkeypatch.setattr(S, "ROWS_PER_PART", 300)


def check(spark, job, sql, lazy=True):
    result = job(spark, tables("sf0.001"))
    assert not lazy or DEALT in result._jdf.queryExecution().executedPlan().toString()
    columns, expected = duck(tables("sf0.001"), sql)
    same, why = same_rows(spark_rows(result, columns), expected)
    assert same, why


def test_no_part_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_PART", 500)
    for rows in (10_000, 40_000):
        parts = S.spread(spark.range(rows), ["id"]).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        assert parts[0] < 750 and parts[1] == rows


def test_repeated_rows_of_a_large_table(spark, small_parts):
    check(spark, quality.repeated_ping_rows, quality.REPEATED_PING_ROWS_SQL)


def test_time_ties_of_a_large_table(spark, small_parts):
    check(spark, quality.time_ties, quality.TIME_TIES_SQL)


def test_cleaning_a_large_table(spark, small_parts, monkeypatch):
    dealt = []
    monkeypatch.setattr(quality, "spread", lambda df, keys: dealt.append(S.spread(df, keys)) or dealt[-1])
    check(spark, quality.clean_pings, quality.CLEAN_PINGS_SQL, lazy=False)
    assert DEALT in dealt[0]._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("chunk", [1_000_000, 150])
@pytest.mark.parametrize("job,sql", [
    (clusters.clustered_points, clusters.CLUSTERED_POINTS_SQL), (clusters.daily_clustered_points, clusters.DAILY_CLUSTERED_POINTS_SQL),
    (ports.centroid_tracks, ports.CENTROID_TRACKS_SQL),
])
def test_runs_of_a_large_table(spark, small_parts, job, sql, chunk):
    spark.conf.set("wakeline.rowsPerChunk", str(chunk))
    try:
        check(spark, job, sql)
    finally:
        spark.conf.unset("wakeline.rowsPerChunk")


@pytest.mark.parametrize("job", [clusters.clustered_points, clusters.point_markers, clusters.daily_clustered_points])
def test_centroids_of_split_vessels_are_dealt_too(spark, small_parts, job):
    spark.conf.set("wakeline.rowsPerChunk", "150")
    try:
        plan = job(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("wakeline.rowsPerChunk")
    dealt = [line for line in plan.splitlines() if DEALT in line]
    assert any("cluster_id" in line for line in dealt)
