"""Property checks of the per-vessel run ids on random small histories."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_sequence import SCHEMA, brute_segments
from wakeline.operators.sequence import Chunking
from wakeline.operators.tracks import assign_segments

T0 = datetime(2024, 3, 5, 12, 0, 0)

# Made-up reports: a few vessels, seconds that often collide, positions on a
# coarse grid (steps of about 0 m, 300 m or 1 km) and some missing values.
report = st.tuples(
    st.sampled_from(["000000001", "000000002", "123456789"]),
    st.integers(0, 40),
    st.one_of(st.none(), st.integers(0, 6).map(lambda k: -118.0 + k * 0.004)),
    st.one_of(st.none(), st.integers(0, 3).map(lambda k: 33.7 + k * 0.003)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(report, min_size=1, max_size=40), rows_per_chunk=st.integers(1, 8))
def test_chunked_segments_equal_definition(spark, rows, rows_per_chunk):
    data = [(m, T0 + timedelta(seconds=s * 30), lo, la, None) for m, s, lo, la in rows]
    df = spark.createDataFrame(data, SCHEMA)
    chunking = Chunking.plan(df, ["MMSI"], rows_per_chunk=rows_per_chunk)
    got = assign_segments(df, chunking, 500.0).select("MMSI", "BaseDateTime", "LON", "LAT", "segment_id").collect()
    got = sorted((tuple(r) for r in got), key=lambda x: (x[0], x[1], repr(x)))
    assert got == brute_segments([r[:4] for r in data], 500.0)


def brute_clusters(rows, limit):
    from tests.test_geo import vincenty
    from tests.test_sequence import _key

    out = []
    for m in sorted({r[0] for r in rows}):
        rs = sorted([r for r in rows if r[0] == m], key=_key)
        flags = []
        for i, r in enumerate(rs):
            p = rs[i - 1] if i else None
            if p is None or p[2] is None or p[3] is None:
                flags.append(1)
            elif r[2] is None or r[3] is None:
                flags.append(0)
            else:
                flags.append(1 if vincenty(p[2], p[3], r[2], r[3]) > limit else 0)
        for r in rs:
            out.append((r[0], r[1], r[2], r[3], sum(f for f, q in zip(flags, rs) if q[1] <= r[1])))
    return sorted(out, key=lambda x: (x[0], x[1], repr(x)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(report, min_size=1, max_size=40), rows_per_chunk=st.integers(1, 8))
def test_chunked_clusters_equal_definition(spark, rows, rows_per_chunk):
    from wakeline.operators.clusters import assign_clusters

    data = [(m, T0 + timedelta(seconds=s * 30), lo, la, None) for m, s, lo, la in rows]
    df = spark.createDataFrame(data, SCHEMA)
    chunking = Chunking.plan(df, ["MMSI"], rows_per_chunk=rows_per_chunk)
    got = assign_clusters(df, chunking, 100.0).select("MMSI", "BaseDateTime", "LON", "LAT", "cluster_id").collect()
    got = sorted((tuple(r) for r in got), key=lambda x: (x[0], x[1], repr(x)))
    assert got == brute_clusters([r[:4] for r in data], 100.0)
