"""The random-vessel jobs agree with each other and with plain counts."""

from tests.conftest import tables
from wakeline.operators.filters import time_window
from wakeline.plans import quality as PQ
from wakeline.sources.tables import read_pings


def test_draw_pings_and_report_agree(spark):
    d = tables("odd")
    pick = PQ.random_vessel(spark, d, seed=7).first().MMSI
    rows = PQ.random_vessel_pings(spark, d, seed=7)
    report = PQ.random_vessel_report(spark, d, seed=7).first()
    ranged = time_window(read_pings(spark, d))
    assert {r.MMSI for r in rows.select("MMSI").distinct().collect()} == {pick} == {report.MMSI}
    assert rows.count() == report.n_vessel == ranged.where(ranged.MMSI == pick).count()
    assert report.n_window == ranged.count()
