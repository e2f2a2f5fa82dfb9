"""Each job equals its reference SQL run by DuckDB over the same Parquet tables."""

import pytest

from tests.compare import duck, same_rows, spark_rows
from tests.conftest import tables
from wakeline.plans import clusters, ingest, maps, ports, quality, tracks

CASES = [
    ("ping_sphere_steps", tracks.ping_sphere_steps, tracks.PING_SPHERE_STEPS_SQL),
    ("ping_spheroid_steps", tracks.ping_spheroid_steps, tracks.PING_SPHEROID_STEPS_SQL),
    ("ping_segments", tracks.ping_segments, tracks.PING_SEGMENTS_SQL),
    ("assemble_tracks", tracks.assemble_tracks, tracks.ASSEMBLE_TRACKS_SQL),
    ("vessel_tracks", tracks.vessel_tracks, tracks.VESSEL_TRACKS_SQL),
    ("track_summary", tracks.track_summary, tracks.TRACK_SUMMARY_SQL),
    ("daily_track_summary", tracks.daily_track_summary, tracks.DAILY_TRACK_SUMMARY_SQL),
    ("vessel_daily_distance", tracks.vessel_daily_distance, tracks.VESSEL_DAILY_DISTANCE_SQL),
    ("ping_clusters", clusters.ping_clusters, clusters.PING_CLUSTERS_SQL),
    ("clustered_points", clusters.clustered_points, clusters.CLUSTERED_POINTS_SQL),
    ("cluster_sizes", clusters.cluster_sizes, clusters.CLUSTER_SIZES_SQL),
    ("point_markers", clusters.point_markers, clusters.POINT_MARKERS_SQL),
    ("daily_clustered_points", clusters.daily_clustered_points, clusters.DAILY_CLUSTERED_POINTS_SQL),
    ("load_ports", ports.load_ports, ports.LOAD_PORTS_SQL),
    ("largest_port", ports.largest_port, ports.LARGEST_PORT_SQL),
    ("port_markers", ports.port_markers, ports.PORT_MARKERS_SQL),
    ("port_overview", ports.port_overview, ports.PORT_OVERVIEW_SQL),
    ("radius_pings", ports.radius_pings, ports.RADIUS_PINGS_SQL),
    ("radius_count_report", ports.radius_count_report, ports.RADIUS_COUNT_REPORT_SQL),
    ("port_radius_counts", ports.port_radius_counts, ports.PORT_RADIUS_COUNTS_SQL),
    ("centroid_tracks", ports.centroid_tracks, ports.CENTROID_TRACKS_SQL),
    ("track_port_pairs", ports.track_port_pairs, ports.TRACK_PORT_PAIRS_SQL),
    ("port_tracks", ports.port_tracks, ports.PORT_TRACKS_SQL),
    ("port_track_counts", ports.port_track_counts, ports.PORT_TRACK_COUNTS_SQL),
    ("port_tracks_summary", ports.port_tracks_summary, ports.PORT_TRACKS_SUMMARY_SQL),
    ("daily_port_tracks", ports.daily_port_tracks, ports.DAILY_PORT_TRACKS_SQL),
    ("port_visits", ports.port_visits, ports.PORT_VISITS_SQL),
    ("port_voyages", ports.port_voyages, ports.PORT_VOYAGES_SQL),
    ("vessel_register", quality.vessel_register, quality.VESSEL_REGISTER_SQL),
    ("map_centers", maps.map_centers, maps.MAP_CENTERS_SQL),
    ("repeated_ping_rows", quality.repeated_ping_rows, quality.REPEATED_PING_ROWS_SQL),
    ("time_ties", quality.time_ties, quality.TIME_TIES_SQL),
    ("position_quality", quality.position_quality, quality.POSITION_QUALITY_SQL),
    ("daily_ping_counts", quality.daily_ping_counts, quality.DAILY_PING_COUNTS_SQL),
    ("time_window_pings", quality.time_window_pings, quality.TIME_WINDOW_PINGS_SQL),
    ("segment_speeds", tracks.segment_speeds, tracks.SEGMENT_SPEEDS_SQL),
    ("traffic_density", quality.traffic_density, quality.TRAFFIC_DENSITY_SQL),
    ("reporting_gaps", quality.reporting_gaps, quality.REPORTING_GAPS_SQL),
    ("clean_pings", quality.clean_pings, quality.CLEAN_PINGS_SQL),
    ("archive_link_list", ingest.archive_link_list, ingest.ARCHIVE_LINK_LIST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    d = tables(folder)
    cols, expected = duck(d, sql)
    got = spark_rows(job(spark, d), cols)
    ok, why = same_rows(got, expected)
    assert ok, f"{name} on {folder}: {why}"
