"""Stays in regions and port calls; all ships are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare, duck
from tests.test_hourly_summary import utc
from tidewatch import schemas as sch
from tidewatch.operators import voyages
from tidewatch.plans import voyages as jobs

INLAND, OUTSIDE = (45.0, 30.0), (36.0, 20.0)


@pytest.mark.parametrize("job,sql,keys", [
    (jobs.draft_watchlists, jobs.DRAFT_WATCHLISTS_SQL, ["region", "ship_id", "left_at"]),
    (jobs.ship_port_calls, jobs.SHIP_PORT_CALLS_SQL, ["ship_id", "first_hour"])], ids=["draft_watchlists", "ship_port_calls"])
def test_job_matches_sql(spark, sf001, job, sql, keys):
    problems = compare(job(spark, sf001), duck(sf001), sql, keys)
    assert not problems, problems


def tanker_hours(spark, rows):
    columns = ("ship_id", "day", "hour", "place", "name", "destination_mode")
    table = []
    for row in rows:
        r = dict(zip(columns, row))
        lat, lon = r.pop("place")
        r |= {"year": 2026, "month": 2, "latitude_min": lat, "latitude_max": lat + 0.1, "longitude_min": lon,
              "longitude_max": lon + 0.1}
        table.append(tuple(r.get(c) for c in sch.TANKER_HOUR_COLS))
    return spark.createDataFrame(table, sch.TANKER_HOURS)


def test_a_stay_lasts_over_silence_and_ends_outside(spark):
    rows = [(1, 20, 1, OUTSIDE, "EARLY", "ROTTERDAM"), (1, 20, 2, INLAND, "ALPHA", "NOVO"), (1, 22, 5, INLAND, None, "  "),
            (1, 22, 6, OUTSIDE, "LATER", None), (1, 22, 7, OUTSIDE, "LATER", "Ceyhan "), (1, 22, 8, INLAND, "ALPHA", None),
            (1, 22, 9, OUTSIDE, "ALPHA", ""), (1, 22, 10, INLAND, "ALPHA", "NOVO"), (2, 20, 1, INLAND, "BETA", "X")]
    found = voyages.region_exits(tanker_hours(spark, rows)).orderBy("left_at").collect()
    got = [(r["region"], r["ship_id"], r["name"], r["entered_at"].day, r["left_at"].day, r["left_at"].minute,
            r["declared_destination"], r["later_destination"]) for r in found]
    assert got == [("black_sea", 1, "ALPHA", 20, 22, 0, "NOVO", "Ceyhan "), ("black_sea", 1, "ALPHA", 22, 22, 0, None, None)]


def port_calls(spark, rows):
    table = [(ship, utc(2026, 2, 20 + h // 24, h % 24), speed, to, draught) for ship, h, speed, to, draught in rows]
    hours = spark.createDataFrame(table, "ship_id long, at timestamp, speed double, destination string, draught double")
    found = voyages.port_calls(hours).withColumn("h", F.timestamp_diff("HOUR", F.lit(utc(2026, 2, 20)), "first_hour"))
    return [(r["ship_id"], r["h"], r["hours"], r["old_destination"], r["new_destination"], r["draught_before"],
             r["draught_after"]) for r in found.orderBy("ship_id", "h").collect()]


def test_calls_are_cut_by_silence_and_by_moving(spark):
    rows = [(1, 0, 9.0, "a", 5.0), (1, 12, 0.5, None, 0.0), (1, 17, 0.1, " A ", None), (1, 23, 0.1, "b", 8.0),
            (1, 24, 0.6, "", 8.5), (1, 25, 0.0, "C", None), (1, 60, 0.0, "C", 9.0)]
    assert port_calls(spark, rows) == [(1, 12, 2, "A", "C", 5.0, 8.5), (1, 23, 1, "A", "C", 8.0, 8.5),
                                       (1, 25, 1, "A", "C", 8.0, 8.5)]


def test_window_of_a_call_includes_its_edges_only(spark):
    change_at = lambda h: [(1, 0, 9.0, "A", None), (1, h, 9.0, "B", None), (1, 30, 0.0, None, None), (1, 31, 0.0, "B", None)]
    assert port_calls(spark, change_at(18)) == [(1, 30, 2, "A", "B", None, None)]
    assert port_calls(spark, change_at(17)) == []
    after = [(1, 0, 0.0, "A", 0.0), (1, 12, 9.0, "B", 7.0)]
    assert port_calls(spark, after) == [(1, 0, 1, "A", "B", 7.0, 7.0)]
    assert port_calls(spark, [(1, 0, 0.0, "A", 0.0), (1, 13, 9.0, "B", 7.0)]) == []
    assert port_calls(spark, [(1, 0, None, "A", 0.0), (1, 1, 9.0, "B", 7.0)]) == []
