"""Data-quality views of the position archive: repeats, time ties, bad positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.spread import spread
from wakeline.schema import PING_COLUMNS


def repeated_rows(pings: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.

    Grouping treats NULL as equal to NULL, compares floats by value and text
    exactly. Nearly all rows differ, so they are dealt into small parts before
    they are counted.
    """
    return spread(pings, PING_COLUMNS).groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def time_ties(pings: DataFrame) -> DataFrame:
    """(vessel, second) groups holding at least two distinct non-NULL positions."""
    ok = F.col("LAT").isNotNull() & F.col("LON").isNotNull()
    pos = F.when(ok, F.struct("LAT", "LON"))
    timed = pings.where(F.col("BaseDateTime").isNotNull()).select("MMSI", "BaseDateTime", "LAT", "LON")
    return (
        spread(timed, ["MMSI", "BaseDateTime"])
        .groupBy("MMSI", "BaseDateTime")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(pos).alias("n_positions"))
        .where(F.col("n_positions") >= 2)
    )


def position_quality(pings: DataFrame) -> DataFrame:
    """Per vessel id: rows, missing positions, impossible positions, missing times."""
    lat, lon = F.col("LAT"), F.col("LON")
    missing = lat.isNull() | lon.isNull()
    bad = ~missing & ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))
    return pings.groupBy("MMSI").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(missing, F.lit(1))).alias("n_null"),
        F.count(F.when(bad, F.lit(1))).alias("n_out_of_range"),
        F.count(F.when(F.col("BaseDateTime").isNull(), F.lit(1))).alias("n_null_time"),
    )


def daily_counts(pings: DataFrame) -> DataFrame:
    """Per calendar day of the report time (NULL day for NULL times): rows, vessels, missing positions."""
    missing = F.col("LAT").isNull() | F.col("LON").isNull()
    return pings.groupBy(F.to_date("BaseDateTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count_distinct("MMSI").alias("n_vessels"),
        F.count(F.when(missing, F.lit(1))).alias("n_no_position"),
    )


#: What a vessel reports about itself.
VESSEL_FIELDS = ("VesselName", "IMO", "CallSign", "VesselType", "Length", "Width", "TransceiverClass")


def vessel_register(pings: DataFrame) -> DataFrame:
    """One row per vessel id with the most frequent value of each of its fields (the smallest on a tie).

    Missing and empty values don't count; names lose trailing spaces and @ signs first.
    Reports with the same fields are counted before the fields are taken apart,
    so a busy vessel weighs little more than others.
    """
    name = F.regexp_replace("VesselName", "[ @]+$", "")
    alike = pings.withColumn("VesselName", name).groupBy("MMSI", *VESSEL_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.min("BaseDateTime").alias("first"), F.max("BaseDateTime").alias("last"))
    kinds = dict(alike.dtypes)
    value = lambda field: F.when(F.col(field).cast("string") != "", F.col(field))
    single = lambda own: F.struct(F.lit(own).alias("field"), *((value(f) if f == own else F.lit(None).cast(kinds[f])).alias(f) for f in VESSEL_FIELDS))
    apart = alike.select("MMSI", "n", "first", "last", F.explode(F.array(*map(single, VESSEL_FIELDS))).alias("v"))
    counted = apart.groupBy("MMSI", "v").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    usual = lambda f: F.min(F.when(F.col(f"v.{f}").isNotNull(), F.struct(-F.col("n"), F.col(f"v.{f}").alias("value"))))["value"].alias(f)
    return counted.groupBy("MMSI").agg(
        *map(usual, VESSEL_FIELDS), F.count("v.VesselName").alias("n_names"),
        F.sum(F.when(F.col("v.field") == VESSEL_FIELDS[0], F.col("n"))).alias("n_reports"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )
