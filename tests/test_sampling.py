"""Seeded samples and draws do not depend on partitioning."""

from pyspark.sql import functions as F

from wakeline.operators.sampling import seeded_sample, weighted_pick


def test_same_sample_under_any_partitioning(spark):
    df = spark.range(5000).withColumn("k", F.col("id") % 7)
    a = {r.id for r in seeded_sample(df, 300, ["id"], seed=9).collect()}
    b = {r.id for r in seeded_sample(df.repartition(13), 300, ["id"], seed=9).collect()}
    c = {r.id for r in seeded_sample(df, 300, ["id"], seed=10).collect()}
    assert a == b and len(a) == 300 and a != c
    assert seeded_sample(df, 10_000, ["id"]).count() == 5000


def test_weighted_pick_follows_row_shares(spark):
    # One key holds 90% of rows; over many seeds it should win about 90% of draws.
    rows = [("hot",)] * 900 + [(f"k{i}",) for i in range(100)]
    df = spark.createDataFrame(rows, "MMSI string")
    wins = sum(weighted_pick(df, "MMSI", seed).first().MMSI == "hot" for seed in range(60))
    assert 45 <= wins <= 60
    assert weighted_pick(df.repartition(5), "MMSI", 3).first().MMSI == weighted_pick(df, "MMSI", 3).first().MMSI
