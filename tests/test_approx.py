"""Approximate jobs stay within their stated error of the exact results."""

import bisect

from tests.conftest import tables
from wakeline.plans import ports as PP
from wakeline.plans import tracks as PT


def test_port_vessel_estimates(spark):
    d = tables("sf0.01")
    exact = {r.RANK: r.n_vessels for r in PP.port_radius_counts(spark, d).collect()}
    approx = {r.RANK: r.n_vessels_approx for r in PP.approx_port_vessels(spark, d).collect()}
    assert set(exact) == set(approx)
    for rank, n in exact.items():
        if n == 0:
            assert approx[rank] == 0
        elif n < 40:
            assert abs(approx[rank] - n) <= 2
        else:
            assert abs(approx[rank] - n) <= 0.05 * n


def test_step_quantile_ranks(spark):
    d = tables("sf0.01")
    steps = sorted(r.step_m for r in PT.ping_sphere_steps(spark, d).where("step_m IS NOT NULL").collect())
    n = len(steps)
    for r in PT.approx_step_quantiles(spark, d).collect():
        assert r.n_steps == n
        lo, hi = bisect.bisect_left(steps, r.step_m_approx), bisect.bisect_right(steps, r.step_m_approx)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_track_summary_estimate(spark):
    d = tables("sf0.01")
    exact = PT.track_summary(spark, d).first()
    approx = PT.approx_track_summary(spark, d).first()
    assert approx.n_tracks == exact.n_tracks and approx.n_vessels_approx == exact.n_vessels
