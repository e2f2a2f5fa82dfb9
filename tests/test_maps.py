"""Map jobs: the layers they write, the figures beside them, and maps without rows."""

import json
import os

from tests.conftest import tables
from wakeline.plans import clusters as PC
from wakeline.plans import maps as PM
from wakeline.plans import ports as PP
from wakeline.plans import tracks as PT
from wakeline.sources.tables import read_pings


def _report(spark, out):
    return json.loads(spark.read.text(os.path.join(out, "map.json")).first()[0])


def _first_vertex(tracks):
    first = min(tracks, key=lambda r: (r.MMSI, r.segment_id))
    return {"LAT": first.track[0].lat, "LON": first.track[0].lon, "zoom": 10}


def test_tracks_map_holds_every_track(spark, scratch):
    d = tables("sf0.001")
    tracks = PT.vessel_tracks(spark, d).collect()
    PM.full_tracks_map(spark, d, scratch)
    layer = spark.read.json(os.path.join(scratch, "features")).collect()
    assert {(r.MMSI, r.segment_id) for r in layer} == {(r.MMSI, r.segment_id) for r in tracks}
    lines = {(r.MMSI, r.segment_id): json.loads(r.feature) for r in layer}
    for r in tracks:
        feature = lines[r.MMSI, r.segment_id]
        assert feature["geometry"]["coordinates"] == [[p.lon, p.lat] for p in r.track]
        assert feature["properties"] == {"MMSI": r.MMSI, "VesselName": r.VesselName}
    assert _report(spark, scratch) == {
        "n_tracks": len(tracks), "n_vessels": len({r.MMSI for r in tracks}), "center": _first_vertex(tracks)}


def test_points_map_holds_every_point(spark, scratch):
    d = tables("odd")
    points = PC.clustered_points(spark, d).collect()
    PM.full_points_map(spark, d, scratch)
    layer = spark.read.json(os.path.join(scratch, "markers")).collect()
    assert sorted((r.MMSI, r.cluster_id) for r in layer) == sorted((r.MMSI, r.cluster_id) for r in points)
    first = min((r for r in points if r.LAT is not None), key=lambda r: (r.MMSI, r.cluster_id))
    assert _report(spark, scratch) == {"n_points": len(points), "center": {"LAT": first.LAT, "LON": first.LON, "zoom": 10}}


def test_port_maps(spark, scratch):
    d = tables("sf0.01")
    passing = PP.port_tracks(spark, d).collect()
    ports = PP.load_ports(spark, d).collect()
    PM.port_tracks_map(spark, d, os.path.join(scratch, "tracks"))
    features = spark.read.json(os.path.join(scratch, "tracks", "features")).collect()
    assert {(r.MMSI, r.segment_id) for r in features} == {(r.MMSI, r.segment_id) for r in passing}
    assert spark.read.json(os.path.join(scratch, "tracks", "port_markers")).count() == len(ports)
    assert _report(spark, os.path.join(scratch, "tracks"))["center"] == _first_vertex(passing)
    PM.port_overview_map(spark, d, os.path.join(scratch, "ports"))
    largest = max(ports, key=lambda r: (r.TONNAGE, -r.RANK))
    assert _report(spark, os.path.join(scratch, "ports")) == {
        "n_ports": len(ports), "center": {"LAT": largest.LAT, "LON": largest.LON, "zoom": 5}}


def test_no_map_without_reports(spark, scratch):
    read_pings(spark, tables("sf0.001")).where("false").write.parquet(os.path.join(scratch, "pings.parquet"))
    for job, layer in ((PM.full_tracks_map, "features"), (PM.full_points_map, "markers")):
        out = os.path.join(scratch, layer)
        assert job(spark, scratch, out).count() == 0
        assert _report(spark, out)["center"] is None and not os.path.exists(os.path.join(out, layer))
