"""Hourly rollups, tanker-hours and the ship summary on hand-built reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewatch import schemas as sch
from tidewatch.functions.columns import hour_key, round3, top_modes
from tidewatch.operators import hourly, summary, tanker


def positions(spark, rows):
    """rows: (time, ship_id, lat, lon, sog, cog, heading, nav_status, com_state)."""
    df = spark.createDataFrame(
        [(t, s, la, lo, n, sog, cog, h, c) for t, s, la, lo, sog, cog, h, n, c in rows],
        "time timestamp, ship_id bigint, latitude double, longitude double, nav_status bigint, "
        "sog double, cog double, true_heading bigint, com_state bigint")
    return df.select("time", "ship_id", "latitude", "longitude", *hour_key("time"), "nav_status", "sog",
                     "cog", "true_heading", "com_state").select(*sch.POSITION_COLS)


def statics(spark, rows):
    """rows: dicts with time, ship_id and any static attribute."""
    full = []
    for r in rows:
        full.append(tuple(r.get(c) for c in sch.STATIC_COLS if c not in ("year", "month", "day", "hour")))
    cols = [c for c in sch.STATIC_SPEC if c[0] not in ("year", "month", "day", "hour")]
    df = spark.createDataFrame(full, ", ".join(f"{n} {t.simpleString()}" for n, t in cols))
    return df.select("time", *hour_key("time"), *[c for c, _ in cols if c != "time"]).select(*sch.STATIC_COLS)


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


SHIP = 211000001


@pytest.fixture(scope="module")
def worked(spark):
    pos = positions(spark, [
        (utc(2024, 5, 31, 23, 5), SHIP, 44.0, 37.0, 10.0, 350.0, 511, 0, 7),
        (utc(2024, 5, 31, 23, 25), SHIP, 44.15, 37.2, 12.0, 10.0, 90, 0, 7),
        (utc(2024, 5, 31, 23, 45), SHIP, 44.3, 37.4, 14.0, 20.0, 100, 5, 7),
        (utc(2024, 6, 1, 2, 10), SHIP, 48.0, 40.0, 4.0, 30.0, 511, 1, 7),
    ])
    base = dict(ship_id=SHIP, type=80, dim_a=150, dim_b=30, dim_c=10, dim_d=20)
    stat = statics(spark, [
        dict(base, time=utc(2024, 5, 31, 23, 10), max_static_draught=8.0, destination="PORT A"),
        dict(base, time=utc(2024, 6, 1, 2, 20), max_static_draught=14.0, destination="PORT B"),
    ])
    th = tanker.tanker_hours(hourly.hourly_positions(pos), hourly.hourly_statics(stat))
    return th, summary.ship_summary(th)


def test_worked_example_hours(worked):
    th, _ = worked
    rows = {r["hour"]: r for r in th.collect()}
    h23, h2 = rows[23], rows[2]
    assert (h23.ship_id_count, h23.sog_mean, h23.sog_min, h23.sog_max) == (3, 12.0, 10.0, 14.0)
    assert (h23.cog_median, h23.cog_min, h23.cog_max) == (20.0, 10.0, 350.0)
    assert (h23.true_heading_isnot511_median, h23.true_heading_isnot511_min,
            h23.true_heading_isnot511_max, h23.true_heading_isnot511_std) == (1.0, 0, 1, 0.577)
    assert h23.true_heading_is511_count == 3
    assert (h23.latitude_mean, h23.latitude_std, h23.longitude_mean, h23.longitude_std) == (44.15, 0.15, 37.2, 0.2)
    assert (h23.nav_status_mode1, h23.nav_status_mode2, h23.nav_status_mode3) == (0, 5, 5)
    assert (h2.true_heading_isnot511_median, h2.true_heading_isnot511_std, h2.latitude_std) == (0.0, None, None)
    assert (h2.nav_status_mode1, h2.nav_status_mode2, h2.nav_status_mode3) == (1, 1, 1)
    assert h2.ship_id_count_static == 1


def test_worked_example_summary(worked):
    _, s = worked
    r = s.collect()[0]
    assert (r.total_hours_avail, r.static_count, r.ship_id_count, r.max_time_gap) == (2, 2, 4, 3)
    assert (r.black_sea, r.north_west_russia, r.size, r.max_static_draught, r.destination_count) == (1, 0, 210, 8.0, 2)
    assert (r.sog_mean, r.sog_min, r.sog_max, r.true_heading_is511_count) == (8.0, 7.0, 9.0, 4)
    assert (r.latitude_mean, r.latitude_std, r.longitude_mean, r.longitude_std) == (46.075, 0.15, 38.6, 0.2)
    assert (r.distance_sum, r.distance_simple) == (0.5, 5.0)
    assert r.last_contact == dt.datetime(2024, 6, 1, 2, 0)


def test_top_modes_ranking_and_repeat(spark):
    votes = [5, 5, 1, 1, 0, 7, 7, 7]
    df = spark.createDataFrame([(1, v, None) for v in votes] + [(2, 3, None), (3, None, None)],
                               "k bigint, a bigint, b bigint")
    got = {r.k: r for r in top_modes(df, ["k"], ["a", "b"]).collect()}
    assert (got[1].a_mode1, got[1].a_mode2, got[1].a_mode3) == (7, 1, 5)
    assert (got[2].a_mode1, got[2].a_mode2, got[2].a_mode3) == (3, 3, 3)
    assert 3 not in got or got[3].a_mode1 is None
    assert got[1].b_mode1 is None


def test_first_attributes_and_eta_modes(spark):
    t0 = utc(2024, 6, 1, 10, 0)
    stat = statics(spark, [
        dict(time=t0, ship_id=1, name=None, eta_month=6, eta_day=1, eta_hour=1, destination="b"),
        dict(time=t0 + dt.timedelta(minutes=5), ship_id=1, name="SECOND", eta_month=6, eta_day=2, eta_hour=2,
             destination="a"),
        dict(time=t0 + dt.timedelta(minutes=5), ship_id=1, name="FIRST", eta_month=7, eta_day=1, eta_hour=2),
    ])
    r = hourly.hourly_statics(stat).collect()[0]
    assert r.name == "FIRST"  # tie on time goes to the smaller value
    assert (r.eta_month_mode, r.eta_day_mode, r.eta_hour_mode) == (6, 1, 2)
    assert r.destination_mode == "a"
    assert r.ship_id_count == 3


def test_corrected_heading(spark):
    t = utc(2024, 6, 1, 10, 0)
    pos = positions(spark, [(t, 1, 40.0, 30.0, 1.0, 1.0, h, 0, 0) for h in (511, 90, 100, None, 511)])
    r = hourly.hourly_positions(pos, corrected=True).collect()[0]
    assert (r.true_heading_isnot511_median, r.true_heading_isnot511_min, r.true_heading_isnot511_max) == (95.0, 90, 100)
    assert r.true_heading_is511_count == 2
    d = hourly.hourly_positions(pos).collect()[0]
    assert (d.true_heading_isnot511_min, d.true_heading_isnot511_max, d.true_heading_is511_count) == (0, 1, 5)


def test_tanker_type_filter(spark):
    t = utc(2024, 6, 1, 10, 0)
    types = [79, 80, 89, 90, None]
    pos = positions(spark, [(t, i, 40.0, 30.0, 1.0, 1.0, 0, 0, 0) for i in range(len(types))])
    stat = statics(spark, [dict(time=t, ship_id=i, type=ty) for i, ty in enumerate(types)])
    th = tanker.tanker_hours(hourly.hourly_positions(pos), hourly.hourly_statics(stat))
    assert sorted(r.type for r in th.collect()) == [80, 89]


def test_static_for_other_ship_only_drops_row_and_padding(spark):
    t = utc(2024, 6, 1, 10, 0)
    t2 = utc(2024, 6, 1, 11, 0)
    pos = positions(spark, [(t, 1, 40.0, 30.0, 1.0, 1.0, 0, 0, 0), (t2, 1, 40.0, 30.0, 1.0, 1.0, 0, 0, 0)])
    stat = statics(spark, [dict(time=t, ship_id=2, type=80)])
    hp, hs = hourly.hourly_positions(pos), hourly.hourly_statics(stat)
    assert tanker.tanker_hours(hp, hs).count() == 0
    padded = tanker.padded_join(hp, hs).collect()
    assert [(r.hour, r.ship_id_count_static, r.type) for r in padded] == [(11, None, None)]
    un = {r.hour: r.hour_has_static for r in tanker.unmatched_position_hours(hp, hs).collect()}
    assert un == {10: True, 11: False}


def test_gaps_single_and_adjacent_hours(spark):
    t = utc(2024, 6, 1, 10, 0)
    rows = [(t, 1, 40.0, 30.0, 1.0, 1.0, 0, 0, 0),
            (t, 2, 40.0, 30.0, 1.0, 1.0, 0, 0, 0), (t + dt.timedelta(hours=1), 2, 40.0, 30.0, 1.0, 1.0, 0, 0, 0)]
    pos = positions(spark, rows)
    stat = statics(spark, [dict(time=r[0], ship_id=r[1], type=80) for r in rows])
    th = tanker.tanker_hours(hourly.hourly_positions(pos), hourly.hourly_statics(stat))
    got = {r.ship_id: r.max_time_gap for r in summary.ship_summary(th).collect()}
    assert got == {1: -1, 2: 1}


def test_region_box_edges(spark):
    df = spark.createDataFrame(
        [(1, 39.0, 40.0, 30.0, 31.0), (2, 47.5, 48.0, 30.0, 31.0), (3, 83.0, 84.0, 109.0, 110.0),
         (4, 44.0, 45.0, 30.0, 31.0), (5, None, 45.0, 30.0, 31.0)],
        "ship_id bigint, latitude_min double, latitude_max double, longitude_min double, longitude_max double")
    got = {r.ship_id: (r.bs, r.nw) for r in df.select(
        "ship_id", summary.overlaps(summary.BLACK_SEA_BOX).alias("bs"),
        summary.overlaps(summary.NORTH_WEST_RUSSIA_BOX, closed_upper=True).alias("nw")).collect()}
    assert got == {1: (False, False), 2: (False, False), 3: (False, True), 4: (True, False), 5: (False, False)}


def test_round3_half_even_and_negative_zero(spark):
    df = spark.createDataFrame([(0.0625,), (0.1875,), (-0.0001,), (None,)], "x double")
    got = [r.y for r in df.select(round3(F.col("x")).alias("y")).collect()]
    assert got[:2] == [0.062, 0.188]
    assert str(got[2]) == "0.0"
    assert got[3] is None
