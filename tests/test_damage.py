"""Damaged archives, extreme lines and session time zones; all rows are made up for the test."""

import io
import zipfile

from pyspark.sql import functions as F

from wakeline.operators.sequence import Chunking
from wakeline.plans.clusters import point_markers_of
from wakeline.sources import archives as A

TIMES = ["2024-03-10 02:30:00", "2024-03-10T02:30:00", "2024-02-30 00:00:00"]


def line(time="2024-03-10 02:30:00", name=""):
    return f"123456780,{time},1.5,2.5,0.1,0,0,{name},,,,,,,,,A"


def test_a_damaged_member_spoils_the_whole_archive(spark):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as zf:
        zf.writestr("a_1.csv", "header\n" + (line() + "\n") * 30_000)
        zf.writestr("a_2.csv", "header\n" + (line() + "\n") * 10)
    good = file.getvalue()
    place = good.rindex(b"123456780")
    bad = good[:place] + b"9" + good[place + 1 :]
    table = spark.createDataFrame([("good", good), ("bad", bad)], "path string, content binary")
    unpacked = A.unpack_archives(table)
    assert {r.archive: r["count"] for r in A.archive_lines(unpacked).groupBy("archive").count().collect()} == {"good": 30_012}
    assert [r.archive for r in A.unreadable_archives(unpacked).collect()] == ["bad"]
    assert {r.archive: r.readable for r in A.archive_status(table).collect()} == {"good": True, "bad": False}


def test_long_quoted_fields_and_times_in_any_zone(spark):
    names = ["x," * 50_000, '""' * 10_000]
    lines = [line(name=f'"{n}"') for n in names] + [line(t) for t in TIMES]
    rows = [("a", "a.csv", i + 2, text) for i, text in enumerate(lines)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        parsed = A.parse_lines(spark.createDataFrame(rows, "archive string, member string, line_no long, line string"))
        found = parsed.select("VesselName", F.col("BaseDateTime").cast("string").alias("time")).collect()
        marked = point_markers_of(parsed.withColumn("cluster_id", F.lit(1))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.time for r in found] == ["2024-03-10 02:30:00"] * 4
    assert [r.VesselName for r in found] == [names[0], '"' * 10_000, None, None]
    assert all(r.label.endswith("Time: 2024-03-10 02:30:00") for r in marked)


def test_every_heavy_vessel_is_split(spark):
    points = spark.range(30_000).select((F.col("id") % 3_000).cast("string").alias("MMSI"), F.expr("timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, 0, id)").alias("BaseDateTime"))
    assert Chunking.plan(points, rows_per_chunk=9).hot.count() == 3_000
