"""Counting laws that must hold on the real tables."""

from pyspark.sql import functions as F

from tests.conftest import tables
from wakeline.operators.filters import time_window
from wakeline.plans import clusters as PC
from wakeline.plans import ingest as PI
from wakeline.plans import ports as PP
from wakeline.plans import quality as PQ
from wakeline.sources.tables import read_pings


def test_cluster_sizes_sum_to_ranged_pings(spark):
    d = tables("odd")
    total = time_window(read_pings(spark, d)).count()
    assert PC.cluster_sizes(spark, d).agg(F.sum("n_pings")).first()[0] == total


def test_daily_counts_sum_to_all_rows(spark):
    d = tables("odd")
    assert PQ.daily_ping_counts(spark, d).agg(F.sum("n_pings")).first()[0] == read_pings(spark, d).count()


def test_member_lines_add_up(spark):
    d = tables("odd")
    members = PI.archive_members(spark, d)
    blank = members.where(F.col("line").rlike(r"^\s*$") & (F.col("line_no") > 1)).groupBy("archive", "member") \
        .agg(F.count(F.lit(1)).alias("blank"))
    s = PI.ingest_summary(spark, d).where("readable").join(blank, ["archive", "member"], "left").fillna(0, ["blank"])
    bad = s.where(F.col("n_kept") + F.col("n_rejected") + F.col("blank") + F.when(F.col("n_lines") > 0, 1).otherwise(0)
                  != F.col("n_lines"))
    assert bad.count() == 0
    assert s.agg(F.sum("n_kept")).first()[0] == PI.parse_ping_lines(spark, d).count()


def test_summary_counts_agree(spark):
    d = tables("sf0.01")
    s = PP.port_tracks_summary(spark, d).first()
    assert s.n_matching == PP.port_tracks(spark, d).count() <= s.n_candidates == PP.centroid_tracks(spark, d).count()
