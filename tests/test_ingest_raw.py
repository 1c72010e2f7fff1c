"""Feed decoding, rejects, lateness and raw-table checks on hand-built frames."""

import datetime as dt
import json

from tidewatch.operators import ingest, raw


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def frame(mt, body, **extra):
    msg = {"MessageType": mt, "Message": {mt: body}}
    msg.update(extra)
    return json.dumps(msg)


# Invented frames for the test, including deliberately broken ones.
GOOD_POS = frame("PositionReport", {"UserID": 271000001, "Latitude": 45.5, "Longitude": 30.25, "Sog": "NaN",
                                    "Cog": 12.5, "TrueHeading": 511.0, "NavigationalStatus": 0,
                                    "CommunicationState": 81234})
OUTSIDE = frame("PositionReport", {"UserID": 271000002, "Latitude": 10.0, "Longitude": 30.0})
NO_LAT = frame("PositionReport", {"UserID": 271000003, "Longitude": 30.0})
GOOD_STATIC = frame("ShipStaticData", {"UserID": 271000001, "Name": " TANKER ONE@@", "Type": 80.0,
                                       "Dimension": {"A": 150, "B": 30, "C": 10, "D": 20},
                                       "Eta": {"Month": 6, "Day": 1, "Hour": 4, "Minute": 0},
                                       "MaximumStaticDraught": 8.5, "Destination": "PORT>PORT", "CallSign": 7})
FRAMES = [
    (1, GOOD_POS), (2, OUTSIDE), (3, NO_LAT), (4, GOOD_STATIC),
    (5, ""), (6, '{"MessageType":"PositionReport","Message":{'), (7, "keep-alive"),
    (8, '{"error":"rate limit"}'), (9, '{"MessageType":5,"Message":{}}'),
    (10, '{"MessageType":"PositionReport","Message":null}'),
    (11, frame("ShipStaticData", "not an object")),
    (12, frame("PositionReport", {"UserID": None, "Latitude": 45.0, "Longitude": 30.0})),
    (13, frame("PositionReport", {"UserID": "271000009", "Latitude": 45.0, "Longitude": 30.0})),
    (14, frame("BaseStationReport", {"UserID": 1})),
    (15, "[1, 2]"),
]


def feed(spark, frames=FRAMES, at=utc(2026, 2, 20, 10, 30)):
    return spark.createDataFrame([(o, at, p) for o, p in frames],
                                 "msg_offset bigint, received_at timestamp, payload string")


def test_rejects_reasons(spark):
    got = {r.msg_offset: r.reason for r in ingest.rejects(ingest.decode(feed(spark))).collect()}
    assert got == {5: "not_json", 6: "not_json", 7: "not_json", 15: "not_json", 8: "no_type", 9: "no_type",
                   10: "bad_body", 11: "bad_body", 12: "bad_body", 13: "bad_body"}


def test_positions_typed_and_filtered(spark):
    rows = ingest.positions(ingest.decode(feed(spark))).collect()
    assert [r.ship_id for r in rows] == [271000001]
    r = rows[0]
    assert (r.sog, r.cog, r.true_heading, r.com_state, r.nav_status) == (None, 12.5, 511, 81234, 0)
    assert (r.year, r.month, r.day, r.hour) == (2026, 2, 20, 10)


def test_statics_flattened_and_exact_text(spark):
    rows = ingest.statics(ingest.decode(feed(spark))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.name, r.type, r.callsign, r.destination) == (" TANKER ONE@@", 80, None, "PORT>PORT")
    assert (r.dim_a, r.dim_b, r.dim_c, r.dim_d, r.eta_month, r.eta_day, r.eta_hour) == (150, 30, 10, 20, 6, 1, 4)
    assert r.max_static_draught == 8.5


def test_twice_delivered_frame_gives_two_rows(spark):
    rows = ingest.positions(ingest.decode(feed(spark, [(1, GOOD_POS), (2, GOOD_POS)]))).collect()
    assert len(rows) == 2


def test_late_frames_against_brute_force(spark):
    import random
    rnd = random.Random(7)
    base = dt.datetime(2026, 2, 20, 0, 0)
    frames = []
    for off in range(1, 400):
        t = base + dt.timedelta(minutes=off * 3)
        if rnd.random() < 0.08:
            t -= dt.timedelta(hours=rnd.choice([1, 2, 30]))
        frames.append((off * 7, t))
    df = spark.createDataFrame([(o, t.replace(tzinfo=dt.timezone.utc)) for o, t in frames],
                               "msg_offset bigint, received_at timestamp")
    readable = df.selectExpr("msg_offset", "received_at", "'position' AS kind")
    got = sorted(r.msg_offset for r in raw.late_frames(readable, block_width=300).collect())
    expected, seen = [], None
    for o, t in frames:
        hour_end = t.replace(minute=0, second=0) + dt.timedelta(hours=1)
        if seen is not None and seen >= hour_end:
            expected.append(o)
        seen = t if seen is None else max(seen, t)
    assert got == expected and expected


def test_repeated_rows_and_traffic(spark):
    t = utc(2026, 2, 20, 10, 5)
    rows = [(t, 1, 45.0, 30.0), (t, 1, 45.0, 30.0), (t, 1, 45.0, 30.0), (t, 2, 91.0, 181.0),
            (t, 3, 10.0, 30.0), (t, 4, None, 30.0)]
    df = spark.createDataFrame(rows, "time timestamp, ship_id bigint, latitude double, longitude double") \
        .selectExpr("*", "2026L AS year", "2L AS month", "20L AS day", "10L AS hour", "511L AS true_heading")
    rep = raw.repeated_rows(df, "position_reports").collect()[0]
    assert (rep.hour_rows, rep.extra_rows, rep.ships) == (6, 2, 1)
    tr = raw.hourly_traffic(df).collect()[0]
    assert (tr.reports, tr.ships, tr.no_position, tr.outside_coverage, tr.heading_unavailable) == (6, 4, 2, 1, 6)
    assert raw.coverage_filter(df).count() == 3
