"""Hull tracks, linked ids, declared ports and dossiers; all ships are made up for the tests."""

import datetime as dt
import math
import random

import pyarrow as pa
import pytest

from tests.oracle import compare
from tests.test_hourly_summary import utc
from tidewatch.operators import hulls, linking, voyages


def km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def plain_tracks(reports):
    """Tracks of one ship, by looking back from each report in turn."""
    reports, tracks, followed = sorted(set(reports)), [], {}
    for i, (t, *place) in enumerate(reports):
        track = None
        for j in reversed(range(i)):
            hours = (t - reports[j][0]).total_seconds() / 3600
            if hours > 6:
                break
            apart = km(reports[j][1:], place)
            if apart <= 10 or apart <= 100 * hours:
                track = followed.pop(j, None)
                break
        if track is None:
            track = []
            tracks.append(track)
        track.append(i)
        followed[i] = track
    spans = [(reports[t[0]], reports[t[-1]][0], len(t)) for t in tracks]
    return sorted((*first, end, n, sum(f[0] <= end and e >= first[0] for f, e, _ in spans) - 1) for first, end, n in spans)


def test_tracks_of_hulls_that_share_an_id(spark):
    draw, rows = random.Random(9), []
    for ship in (1, 2):
        for hull in range(3):
            t = utc(2026, 2, 20, 3 * hull)
            for _ in range(60):
                t += dt.timedelta(minutes=draw.choice([5, 20, 60, 360, 361, 400]))
                rows.append((ship, t, 40.0 + 5 * hull + draw.random() / 5, 30.0 + draw.random() / 5))
        rows += [(ship, utc(2026, 2, 22, draw.randrange(24)), draw.uniform(-80, 80), draw.uniform(-180, 180)) for _ in range(9)]
        rows += draw.sample(rows, 9) + [(ship, utc(2026, 2, 21), 91.0, 181.0)]
    df = spark.createDataFrame(rows, "ship_id long, time timestamp, latitude double, longitude double")
    found = hulls.hull_tracks(df).collect()
    naive = lambda t: t.astimezone(dt.timezone.utc) if t.tzinfo else t
    for ship in (1, 2):
        expected = plain_tracks([(t.replace(tzinfo=None), lat, lon) for s, t, lat, lon in rows if s == ship and lat <= 90])
        got = sorted(tuple(map(lambda x: naive(x) if isinstance(x, dt.datetime) else x, tuple(r)[1:])) for r in found if r["ship_id"] == ship)
        assert got == expected and len(got) > 5


def test_tracks_of_odd_reports(spark):
    at, nan = lambda h: utc(2026, 2, 20, h), float("nan")
    rows = [(None, at(1), 1.0, 1.0), (None, at(2), 1.0, 1.0), (None, at(22), 1.0, 1.0), (1, at(2), 0.0, -0.0), (1, at(2), -0.0, 0.0),
            (1, at(2), None, 0.0), (1, at(2), nan, 0.0), (1, at(3), 3.0, 0.0), (1, at(3), 0.0, 0.0), (2, at(4), 91.0, 0.0)]
    schema = "ship_id long, time timestamp, latitude double, longitude double"
    found = [(r["ship_id"], r["latitude"], r["reports"], r["overlapping"]) for r in hulls.hull_tracks(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found, key=str) == [(1, 0.0, 2, 1), (1, 3.0, 1, 1), (None, 1.0, 1, 0), (None, 1.0, 2, 0)]
    assert hulls.hull_tracks(spark.createDataFrame([], schema)).isEmpty()


def test_one_ship_day_is_searched_in_plain_columns():
    """Rows in any order; the first lies in the day before, where one track goes on and another stays behind."""
    minutes = [30, -10, 20, 10, -20]
    day = pa.table({"ship_id": [7] * 5, "micros": [m * 60_000_000 for m in minutes], "latitude": [0.0, 0.0, 50.0, 0.0, 50.0],
                    "longitude": [0.0] * 5, "own": [m >= 0 for m in minutes]})
    pieces = hulls._pieces(day, 6, 10.0, 100.0).to_pylist()
    minute = lambda place: place and place["time"].timestamp() / 60
    assert [(p["ship_id"], minute(p["first"]), minute(p["last"]), minute(p["after"]), p["reports"]) for p in pieces] == [
        (7, 20, 20, -20, 1), (7, 10, 30, -10, 2)]


def test_ids_linked_through_others(spark):
    at = lambda day: utc(2026, 2, day)
    rows = [(at(1), 9, 9000001, "ALPHA", None), (at(2), 5, 9000001, "beta@@", "C5"), (at(3), 7, 0, " BETA ", "c5 "),
            (at(3), 7, 0, "AAA", "X"), (at(4), 7, 0, "", "X"), (at(5), 1, 0, "BETA", None), (at(5), 2, 12, None, "C5"),
            (at(6), 3, 12, None, None), (at(6), 4, 10_000_000, "", ""), (at(6), 8, 10_000_000, "@", "@")]
    df = spark.createDataFrame(rows, "time timestamp, ship_id long, imo_number long, name string, callsign string")
    found = {r["ship_id"]: (r["group_id"], r["ids"], r["latest_name"], r["last_seen"].day) for r in linking.linked_ship_ids(df).collect()}
    assert found == {5: (5, 3, "BETA", 2), 7: (5, 3, "AAA", 4), 9: (5, 3, "ALPHA", 1)}
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {(r["node"], r["group"]) for r in linking.connected(chain).collect()} == {(i, 0) for i in range(41)}


def test_a_ship_that_stops_elsewhere_than_declared(spark):
    calls, reports = [], []
    for ship, lat in ((1, 50.0), (2, 50.0), (3, 51.0)):
        calls += [(ship, utc(2026, 2, 20, 0), 9.0, "X > Port a "), (ship, utc(2026, 2, 20, 1), 0.0, "Y"), (ship, utc(2026, 2, 20, 2), 0.0, None)]
        reports += [(ship, utc(2026, 2, 20, h, 5), lat, 3.0) for h in (0, 1, 2, 3)]
    hours = spark.createDataFrame(calls, "ship_id long, at timestamp, speed double, destination string").selectExpr("*", "0D AS draught")
    raw = spark.createDataFrame(reports, "ship_id long, time timestamp, latitude double, longitude double")
    rows = {r["ship_id"]: r for r in voyages.destination_check(voyages.stops(hours), raw).collect()}
    assert {r["port"] for r in rows.values()} == {"PORT A"} and rows[1]["distance_km"] == 0 and rows[1]["port_ships"] == 3
    assert rows[3]["distance_km"] == pytest.approx(111.19, abs=0.01) and rows[3]["spread_km"] == 0
