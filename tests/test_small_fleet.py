"""Values of the analyst and anomaly jobs; the fleet, watchlist and areas are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from tests.test_hourly_summary import positions, statics, utc
from tidewatch.plans import fleet, pipeline


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Ship 1 leaves a square after two hours, ship 2 is there for one hour, ship 3 is no tanker."""
    folder = str(tmp_path_factory.mktemp("small_fleet"))
    hours = [(1, 0, 45.0), (1, 1, 45.0), (1, 2, 50.0), (2, 5, 45.0), (3, 0, 45.0)]
    reports = [(utc(2026, 2, 20, h, 10), s, lat, 30.0, 5.0, 10.0, 90, 0, 0) for s, h, lat in hours]
    reports += [(utc(2026, 2, 20, 0, 10 + k), 1, 45.0, 30.0, 5.0, 10.0 + 10 * k, 90, 0, 0) for k in range(1, 5)]
    positions(spark, reports).write.parquet(f"{folder}/position_reports.parquet")
    kinds = {1: (80, 0), 2: (89, 15), 3: (70, 1)}
    statics(spark, [dict(time=utc(2026, 2, 20, h, 20), ship_id=s, type=kinds[s][0], fix_type=kinds[s][1])
                    for s, h, _ in hours]).write.parquet(f"{folder}/static_ship_data.parquet")
    lines = ["name,ship_id,approx_date,destinations_info", "a, 1,x,y", "b,3,x,y", "c,99,x,y", "d,unknown,x,y", "e,1,x"]
    spark.createDataFrame([("l", n, line) for n, line in enumerate(lines, 1)],
                          "list_name string, line_no long, line string").write.parquet(f"{folder}/watchlist_lines.parquet")
    square = [29.0, 31.0, 31.0, 29.0], [44.0, 44.0, 46.0, 46.0]
    spark.createDataFrame([(1, "square", *square), (2, "uneven", square[0], square[1][:3]),
                           (3, "far away", [x + 50 for x in square[0]], square[1])],
                          "area_id long, area_name string, lons array<double>, lats array<double>"
                          ).write.parquet(f"{folder}/sea_areas.parquet")
    return folder


def test_hours_inside_areas(spark, root):
    got = fleet.area_visits(spark, root).select("area_id", "ship_id", "hours", F.hour("first_hour"), F.hour("last_hour"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 0, 1), (1, 2, 1, 5, 5)]


def test_watchlist_entries_with_sightings(spark, root):
    got = fleet.watchlist_matches(spark, root).select(
        "name", "ship_id", "reports", F.date_format("last_seen", "HH:mm"), "in_summary", "total_hours_avail")
    assert sorted(map(tuple, got.collect())) == [
        ("a", 1, 7, "02:10", True, 3), ("b", 3, 1, "00:10", False, None), ("c", 99, 0, None, False, None),
        ("d", None, 0, None, False, None), ("e", 1, 7, "02:10", True, 3)]


def test_approximate_medians_stay_near_the_middle(spark, root):
    approx = {(r["ship_id"], r["hour"]): r.asDict() for r in pipeline.approx_hourly_positions(spark, root).collect()}
    exact = {(r["ship_id"], r["hour"]): r.asDict() for r in pipeline.hourly_positions(spark, root).collect()}
    assert approx[1, 0].pop("cog_median") in (20.0, 30.0, 40.0)
    assert exact[1, 0].pop("cog_median") == 30.0
    assert approx == exact
