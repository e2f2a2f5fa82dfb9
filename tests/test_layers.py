"""Map layers: GeoJSON text parses back to the tracks, NULL names stay, empty inputs give no centre."""

import json

from wakeline.operators import layers as L
from wakeline.plans.clusters import point_markers_of

TRACKS = "MMSI string, segment_id bigint, VesselName string, track array<struct<lon:double,lat:double>>"


def test_geojson_and_features_round_trip(spark):
    rows = [("001", 0, None, [(-118.0001, 33.5), (-118.0002, 33.50001), (-118.0002, 33.50001)]),
            ("002", 3, 'A "quoted", name', [(1e-4, -1e-4), (2.0, 3.0)]),
            ("003", 1, "ONE POINT", [(5.0, 5.0)])]
    tracks = spark.createDataFrame(rows, TRACKS)
    geo = {r.MMSI: json.loads(r.track_geo) for r in L.track_geojson(tracks).collect()}
    assert geo["001"] == {"type": "LineString", "coordinates": [[-118.0001, 33.5], [-118.0002, 33.50001], [-118.0002, 33.50001]]}
    assert geo["002"]["coordinates"][0] == [1e-4, -1e-4]
    feats = {r.MMSI: json.loads(r.feature) for r in L.track_features(tracks).collect()}
    assert set(feats) == {"001", "002"}  # one-point lines are skipped
    assert feats["001"]["properties"] == {"MMSI": "001", "VesselName": None}
    assert feats["002"]["properties"]["VesselName"] == 'A "quoted", name'
    assert feats["002"]["type"] == "Feature" and feats["002"]["geometry"] == geo["002"]


def test_centre_is_first_vertex_of_first_track_and_absent_when_empty(spark):
    rows = [("002", 0, "B", [(2.0, 3.0), (2.1, 3.1)]), ("001", 5, "A", [(7.0, 8.0), (7.1, 8.1)]),
            ("001", 2, "A", [(9.0, 10.0), (9.1, 10.1)])]
    tracks = spark.createDataFrame(rows, TRACKS)
    c = L.first_vertex_centre(tracks).collect()
    assert [(r.LAT, r.LON, r.zoom) for r in c] == [(10.0, 9.0, 10)]
    assert L.first_vertex_centre(tracks.limit(0)).count() == 0


def test_point_marker_label(spark):
    from datetime import datetime

    pts = spark.createDataFrame([("001", 1, datetime(2024, 3, 1, 5, 6, 7), None, 1.0, 2.0),
                                 ("002", 4, datetime(2024, 3, 2, 0, 0, 0), " Ab,c ", None, None)],
                                "MMSI string, cluster_id bigint, BaseDateTime timestamp_ntz, VesselName string, "
                                "LAT double, LON double")
    got = {r.MMSI: r for r in point_markers_of(pts).collect()}
    assert got["001"].label == "MMSI: 001 Vessel:  Time: 2024-03-01 05:06:07"
    assert got["002"].label == "MMSI: 002 Vessel:  Ab,c  Time: 2024-03-02 00:00:00" and got["002"].LAT is None
