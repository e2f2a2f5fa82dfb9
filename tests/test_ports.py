"""Port list parsing, labels, the largest port and the track-port test."""

import os

import pytest

from wakeline.operators import ports as P

RAW = "RANK bigint, NAME string, STATE string, TONNAGE string, LAT float, LON float"


def test_load_ports_parses_tonnage(spark):
    raw = spark.createDataFrame([(1, "Port of A & B", "AB/CD", "12,345,678", 1.0, 2.0)], RAW)
    r = P.load_ports(raw).first()
    assert r.TONNAGE == 12345678 and r.STATE == "AB/CD" and r.NAME == "Port of A & B"


@pytest.mark.parametrize("bad", ["12x", "1.5", "9,999,999,999"])
def test_malformed_tonnage_fails(spark, bad):
    raw = spark.createDataFrame([(1, "P", "S", bad, 1.0, 2.0)], RAW)
    with pytest.raises(Exception):
        P.load_ports(raw).collect()


def test_largest_port_tie_takes_smallest_rank_and_label(spark):
    raw = spark.createDataFrame([(3, "C", "X", "5", 1.0, 1.0), (2, "B", "Y", "9", 2.0, 2.0), (1, "A", None, "9", 3.0, 3.0)], RAW)
    ports = P.load_ports(raw)
    assert P.largest_port(ports).first().RANK == 1
    labels = {r.RANK: r.label for r in P.port_markers(ports).collect()}
    assert labels[1] == "<b>Port:</b> A<br><b>State:</b> <br><b>Rank:</b> 1<br><b>Tonnage:</b> 9"
    ov = P.port_overview(ports).collect()
    assert {r.n_ports for r in ov} == {3} and {(r.center_lat, r.center_lon) for r in ov} == {(3.0, 3.0)}


def test_wider_distance_never_loses_a_track(spark):
    tracks = spark.createDataFrame(
        [("1", 0, [(0.0, 0.0), (0.001, 0.0), (0.002, 0.0)]), ("2", 0, [(179.999, 1.0), (-179.999, 1.0), (-179.998, 1.0)])],
        "MMSI string, segment_id bigint, track array<struct<lon:double,lat:double>>")
    ports = P.load_ports(spark.createDataFrame([(1, "P", "S", "1", 0.0008, 0.001), (2, "Q", "S", "2", 1.0005, 180.0)], RAW))
    near = {r.MMSI for r in P.tracks_near_ports(tracks, ports, 100.0).collect()}
    far = {r.MMSI for r in P.tracks_near_ports(tracks, ports, 1000.0).collect()}
    pairs = {r.MMSI for r in P.track_port_pairs(tracks, ports, 100.0).collect()}
    assert near == {"1", "2"} and near <= far and near == pairs


@pytest.mark.parametrize("n_ports", [50, 6000])
def test_port_results_hold_for_any_number_of_ports(spark, n_ports):
    # Ports lie on a line 0.01 degrees apart; one day's track passes port 7, the other day's passes none.
    raw = spark.range(n_ports).selectExpr("id AS RANK", "'P' AS NAME", "'S' AS STATE", "'1' AS TONNAGE",
                                          "CAST(id * 0.01 AS FLOAT) AS LAT", "CAST(10 AS FLOAT) AS LON")
    ports = P.load_ports(raw)
    tracks = spark.createDataFrame(
        [("mon", "1", 0, [(10.0, 0.0699), (10.0, 0.0701)]), ("tue", "1", 0, [(10.0, 0.074), (10.0, 0.076)])],
        "day string, MMSI string, segment_id bigint, track array<struct<lon:double,lat:double>>")
    near = P.tracks_near_ports(tracks, ports, 100.0, ("day", "MMSI", "segment_id")).collect()
    assert [r.day for r in near] == ["mon"]
    pings = spark.createDataFrame([(10.0, 0.0701), (10.0, 0.075), (10.0, 0.066), (None, 0.07)], "LON double, LAT double")
    assert {r.LAT: r.port for r in P.with_nearest_port(pings, ports).collect()} == {0.0701: 7, 0.075: None, 0.066: 7, 0.07: None}


def test_strict_port_csv(spark, scratch):
    from wakeline.sources.tables import read_ports_csv

    path = os.path.join(scratch, "ports.csv")
    # Made-up port list: other header names, a quoted comma, quoted tonnage, CRLF, no final newline.
    rows = ['Rank,"Port, Name",State,Tons,Lat,Lon', '1,Port of A & B,AB/CD,"12,345,678",33.75,-118.2',
            '2,Port of C,CA,"999",30.0,-90.0']
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(rows))
    ports = P.load_ports(read_ports_csv(spark, path))
    got = {r.RANK: r for r in ports.collect()}
    assert got[1].TONNAGE == 12345678 and got[1].NAME == "Port of A & B" and got[2].STATE == "CA"
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(rows + ["x,bad,row,1,2"]))
    with pytest.raises(Exception):
        read_ports_csv(spark, path).collect()


def test_visits_end_between_reports_of_one_second(spark, scratch):
    """Within one second a vessel is at the port, away and back: two visits."""
    from wakeline.plans.ports import port_visits
    from wakeline.schema import PING_SCHEMA

    rows = [("1", 0, 0.0), ("1", 1, 0.0), ("1", 1, 0.01), ("1", 1, 0.02), ("1", 2, 0.02)]
    pings = spark.createDataFrame(rows, "MMSI string, s int, LON float").selectExpr(
        *[{"MMSI": "MMSI", "LON": "LON", "LAT": "CAST(0 AS FLOAT) AS LAT",
           "BaseDateTime": "TIMESTAMP_NTZ'2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, s) AS BaseDateTime"}.get(
               f.name, f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}") for f in PING_SCHEMA.fields])
    pings.write.parquet(os.path.join(scratch, "pings.parquet"))
    spark.createDataFrame([(1, "P", "S", "1", 0.0, 0.0), (2, "Q", "S", "1", 0.0, 0.02)], RAW) \
        .write.parquet(os.path.join(scratch, "ports.parquet"))
    visits = sorted((r.RANK, r.arrival.second, r.departure.second, r.n_pings) for r in port_visits(spark, scratch).collect())
    assert visits == [(1, 0, 1, 2), (2, 1, 2, 2)]
