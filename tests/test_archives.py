"""Archive unpacking, parsing, quarantine and ingest on small made-up archives."""

import io
import os
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wakeline.plans.ingest import ingest_archives
from wakeline.sources import archives as A
from wakeline.sources.links import archive_links
from wakeline.sources.sinks import read_archive_table
from wakeline.sources.versions import VersionedTable

HEADER = "MMSI,BaseDateTime,LAT,LON,SOG,COG,Heading,VesselName,IMO,CallSign,VesselType,Status,Length,Width,Draft,Cargo,TransceiverClass"

# Made-up report lines for the tests, good and broken.
GOOD = [
    "000000042,2024-03-02T00:00:00,20.00000,-160.00000,0.1,90.0,88.0,TEST ONE,IMO0000042,TST42,70,0,120,20,6.5,70,A",
    '000000043,2024-03-02 00:00:05,20.1,-160.1,,,,"SEA, STAR",,,70.0,,,,,,B',
    '000000044,2024-03-01T23:59:59,20.2,-160.2,1,2,3,"SAY ""HI""",,,,,,,,,',
    "000000045,,20.3,-160.3,1,2,3,  padded  ,,,,,,,,,A",
]
BAD = [
    HEADER,
    "MMSI,2024-03-02T00:00:00,20,-160,1,2,3,X,,,,,,,,,A",
    ",2024-03-02T00:00:00,20,-160,1,2,3,X,,,,,,,,,A",
    "000000046,N/A,20,-160,1,2,3,X,,,,,,,,,A",
    "000000047,2024-02-30 00:00:00,20,-160,1,2,3,X,,,,,,,,,A",
    "000000048,2024-03-02T00:00:00,abc,-160,1,2,3,X,,,,,,,,,A",
    "000000049,2024-03-02T00:00:00,20,-160,1,2,3,X,,,70.5,,,,,,A",
    "000000050,2024-03-02T00:00:00,20,-160,1,2,3,X",
    "000000051,2024-03-02T00:00:00,20,-160,1,2,3,X,,,,,,,,,A,extra",
]


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _archives(spark):
    body = "\r\n".join([HEADER] + GOOD[:2] + ["", "   "] + BAD) + "\r\n"
    second = "\n".join([HEADER] + GOOD[2:])  # no final line end
    ok = _zip({"AIS_2024_03_02_Zone001.csv": body, "readme.txt": "made up"})
    split = _zip({"AIS_2024_03_02_Zone002_1.csv": second, "AIS_2024_03_02_Zone002_2.csv": HEADER + "\n"})
    rows = [
        ("/in/AIS_2024_03_02_Zone001.zip", datetime(2024, 3, 3), len(ok), bytearray(ok)),
        ("/in/AIS_2024_03_02_Zone002.zip", datetime(2024, 3, 20), len(split), bytearray(split)),
        ("/in/AIS_2024_03_02_Zone003.zip", datetime(2024, 3, 4), 10, bytearray(ok[:10])),  # cut short
    ]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp_ntz, length bigint, content binary")


def test_members_lines_and_unreadable(spark):
    un = A.unpack_archives(_archives(spark))
    lines = A.archive_lines(un).collect()
    z1 = sorted((r.line_no, r.line) for r in lines if r.member == "AIS_2024_03_02_Zone001.csv")
    assert z1[0] == (1, HEADER) and len(z1) == 1 + 2 + 2 + len(BAD)
    assert (4, "") in z1 and (5, "   ") in z1
    z2 = [r for r in lines if r.member == "AIS_2024_03_02_Zone002_1.csv"]
    assert len(z2) == 3
    assert not any(r.member == "readme.txt" for r in lines)
    assert [r.archive for r in A.unreadable_archives(un).collect()] == ["/in/AIS_2024_03_02_Zone003.zip"]


def test_parse_keeps_good_lines_exactly(spark):
    un = A.unpack_archives(_archives(spark))
    got = {r.MMSI: r for r in A.parse_lines(A.archive_lines(un)).collect()}
    assert set(got) == {"000000042", "000000043", "000000044", "000000045"}
    assert got["000000043"].VesselName == "SEA, STAR" and got["000000043"].VesselType == 70
    assert got["000000044"].VesselName == 'SAY "HI"'
    assert got["000000045"].VesselName == "  padded  " and got["000000045"].BaseDateTime is None
    assert got["000000042"].BaseDateTime == datetime(2024, 3, 2) and got["000000042"].source_file == "AIS_2024_03_02_Zone001"
    assert got["000000044"].source_file == "AIS_2024_03_02_Zone002_1"


def test_quarantine_law(spark):
    un = A.unpack_archives(_archives(spark))
    summary = {(r.archive, r.member): r for r in A.member_summary(un).collect()}
    q = A.quarantine(A.archive_lines(un)).collect()
    assert len(q) == len(BAD) - 0
    assert {r.line for r in q} == set(BAD)
    lines = A.archive_lines(un).collect()
    for (archive, member), s in summary.items():
        if not s.readable:
            assert member is None and s.n_lines == 0
            continue
        mine = [r for r in lines if r.member == member]
        blank = sum(1 for r in mine if r.line_no > 1 and r.line.strip() == "")
        assert s.n_kept + s.n_rejected + blank + (1 if mine else 0) == s.n_lines == len(mine)
    assert summary[("/in/AIS_2024_03_02_Zone002.zip", "AIS_2024_03_02_Zone002_2.csv")].n_lines == 1


def test_ingest_rerun_and_incremental_replace(spark, scratch):
    arch = _archives(spark)
    dest = os.path.join(scratch, "pings")
    bad = ingest_archives(spark, arch, dest)
    assert [r.archive for r in bad.collect()] == ["/in/AIS_2024_03_02_Zone003.zip"]
    first = read_archive_table(spark, dest)
    n = first.count()
    ingest_archives(spark, arch, dest)
    ingest_archives(spark, arch, dest, modified_since="2024-03-15 00:00:00")
    again = read_archive_table(spark, dest)
    assert again.count() == n == 4
    days = {(r.day, r.source_file) for r in again.select("day", "source_file").collect()}
    assert (datetime(2024, 3, 1).date(), "AIS_2024_03_02_Zone002_1") in days
    assert (None, "AIS_2024_03_02_Zone002_1") in days
    assert (datetime(2024, 3, 2).date(), "AIS_2024_03_02_Zone001") in days


def test_archive_links_example(spark):
    # Made-up index page.
    html = ('<a href="a.zip">a</a> <a href="http://h/b.zip">b</a> <a href="c.ZIP">c</a> '
            "<a href='d.zip'>d</a> <a href=\"e.zip.md5\">e</a> <a href=\"a.zip\">again</a>")
    pages = spark.createDataFrame([("http://h/2024/index.html", html), ("http://h/x/index.html", "")],
                                  "page_url string, html string")
    got = sorted(r.url for r in archive_links(pages).collect())
    assert got == ["http://h/2024/a.zip", "http://h/2024/a.zip", "http://h/b.zip"]
    assert F is not None


def test_zip_folder_and_plain_csv_folder(spark, scratch):
    zips = os.path.join(scratch, "zips")
    csvs = os.path.join(scratch, "csvs")
    os.makedirs(zips)
    os.makedirs(csvs)
    body = "\r\n".join([HEADER] + GOOD + BAD)
    with open(os.path.join(zips, "AIS_2024_03_02_Zone009.zip"), "wb") as f:
        f.write(_zip({"AIS_2024_03_02_Zone009.csv": body}))
    with open(os.path.join(zips, "AIS_2024_03_03_Zone009.zip"), "wb") as f:
        f.write(b"PK\x03\x04 cut short")  # made-up broken download
    with open(os.path.join(csvs, "AIS_2024_03_02_Zone009.csv"), "w", newline="") as f:
        f.write(body + "\r\n")
    arch = A.read_archive_files(spark, zips)
    assert arch.count() == 2
    from_zip = A.parse_lines(A.archive_lines(A.unpack_archives(arch)))
    from_csv = A.read_ais_csv(spark, csvs)
    assert from_zip.count() == 4
    assert from_zip.exceptAll(from_csv).count() == 0 and from_csv.exceptAll(from_zip).count() == 0
    bad = [r.archive for r in A.archive_status(arch).where("NOT readable").collect()]
    assert len(bad) == 1 and bad[0].endswith("AIS_2024_03_03_Zone009.zip")


def test_resent_source_loses_its_old_rows(spark, scratch):
    # Made-up reports of one source: sent with two days, again with one, and again without a usable line.
    line = lambda day: GOOD[0].replace(GOOD[0].split(",")[1], f"2024-03-0{day}T10:00:00")
    sent = lambda *lines: spark.createDataFrame(
        [("/in/AIS_2024_03_02_Zone001.zip", datetime(2024, 3, 3), 1, _zip({"AIS_2024_03_02_Zone001.csv": "\n".join([HEADER, *lines])}))],
        "path string, modificationTime timestamp_ntz, length long, content binary",
    )
    other = _archives(spark).where("path like '%Zone002%'")
    dest = os.path.join(scratch, "pings")
    days = lambda: sorted(str(r.day) for r in read_archive_table(spark, dest).where("source_file = 'AIS_2024_03_02_Zone001'").collect())
    ingest_archives(spark, sent(line(1), line(2)).unionByName(other), dest)
    kept = read_archive_table(spark, dest).where("source_file like '%Zone002%'").count()
    assert days() == ["2024-03-01", "2024-03-02"] and kept
    ingest_archives(spark, sent(line(2)), dest)
    assert days() == ["2024-03-02"]
    ingest_archives(spark, sent(), dest)
    assert days() == [] and read_archive_table(spark, dest).where("source_file like '%Zone002%'").count() == kept


def test_stopped_write_leaves_the_old_table(spark, scratch):
    table = VersionedTable(scratch, "k")
    rows = lambda n: spark.createDataFrame([("a", n), ("b", n)], "k string, n int")
    assert table.read(spark) is None
    table.replace(rows(1), rows(1))
    stop = F.udf(lambda n: 1 // 0, "int")
    with pytest.raises(Exception, match="ZeroDivision"):
        table.replace(rows(2).withColumn("n", stop("n")), rows(2))
    # A list that was never completed doesn't count either.
    os.makedirs(os.path.join(scratch, "versions", "7"))
    assert {tuple(r) for r in table.read(spark).select("k", "n").collect()} == {("a", 1), ("b", 1)}
    table.replace(rows(3).where("k = 'a'"), rows(3).where("k = 'a'"))
    table.replace(rows(4).where("false"), rows(4).where("k = 'b'"))
    assert {tuple(r) for r in table.read(spark).select("k", "n").collect()} == {("a", 3)}
    assert len(table.unused_commits(spark)) == 2
