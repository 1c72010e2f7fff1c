"""Stops, late changes, published tables and odd input; all frames, lists and notes are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.test_hourly_summary import positions, statics, utc
from tests.test_ingest_raw import feed
from tidewatch import schemas as sch
from tidewatch.operators import fleet as fleet_ops
from tidewatch.operators import hourly, ingest, tanker
from tidewatch.plans import feed as feed_plans
from tidewatch.plans import fleet, pipeline, refresh
from tidewatch.sources.tables import read_parquet
from tidewatch.streaming import feed as stream


def static_frame(ship, kind):
    return json.dumps({"MessageType": "ShipStaticData", "Message": {"ShipStaticData": {
        "UserID": ship, "ImoNumber": 1, "CallSign": "c", "Name": "n", "Type": kind, "FixType": 1,
        "Dimension": {"A": 1, "B": 1, "C": 1, "D": 1}, "Eta": {"Month": 1, "Day": 1, "Hour": 1, "Minute": 1},
        "MaximumStaticDraught": 5.0, "Destination": "d"}}})


def position_frame(ship):
    return json.dumps({"MessageType": "PositionReport", "Message": {"PositionReport": {
        "UserID": ship, "Latitude": 45.0, "Longitude": 30.0, "NavigationalStatus": 0, "Sog": 5.0, "Cog": 10.0,
        "TrueHeading": 90, "CommunicationState": 0}}})


def test_tanker_hours_survive_a_stop_and_a_late_change_of_type(spark, tmp_path, monkeypatch):
    landing, out, ckpt, state, hours = (str(tmp_path / n) for n in ("landing", "out", "ckpt", "state", "hours"))

    def run(clock):
        stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)
        stream.run_rollups(spark, out, state, ckpt, lambda: clock, hours)

    def batch():
        pos, stat = stream.raw_sinks(spark, out)
        return sorted(map(tuple, tanker.tanker_hours(hourly.hourly_positions(pos), hourly.hourly_statics(stat)).collect()))

    def stored():
        return sorted(map(tuple, read_parquet(spark, hours, sch.TANKER_HOURS).collect()))

    feed(spark, [(1, position_frame(7)), (2, static_frame(7, 80))], utc(2026, 2, 20, 10, 30)).write.parquet(f"{landing}/a")
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "refresh_tanker_hours", lambda *a: 1 / 0)
        with pytest.raises(Exception):
            run(dt.datetime(2026, 2, 20, 11, 5))
    run(dt.datetime(2026, 2, 20, 11, 5))
    assert len(stored()) == 1 and stored() == batch()
    # An earlier report that lands late makes the hour's only tanker another type of ship.
    feed(spark, [(3, static_frame(7, 70))], utc(2026, 2, 20, 10, 5)).write.parquet(f"{landing}/b")
    run(dt.datetime(2026, 2, 20, 11, 10))
    assert stored() == batch() == []


def test_repeated_json_keys_are_read_and_settings_stay(spark):
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None), spark.conf.get("spark.sql.codegen.hugeMethodLimit", None)
    frame = position_frame(7).replace('"UserID": 7', '"UserID": 3, "UserID": 7')
    decoded = ingest.decode(feed(spark, [(1, frame), (2, "[1]"), (3, '{"a":')], utc(2026, 2, 20, 10, 30)))
    assert [r["ship_id"] for r in ingest.positions(decoded).collect()] == [7]
    assert {r["msg_offset"]: r["reason"] for r in ingest.rejects(decoded).collect()} == {2: "not_json", 3: "not_json"}
    assert (spark.conf.get(key, None), spark.conf.get("spark.sql.codegen.hugeMethodLimit", None)) == before


def test_text_predicates_are_refused(spark):
    with pytest.raises(TypeError):
        fleet_ops.filter_fleet(spark.range(1), "NOT (id = 1)")


@pytest.fixture
def small_root(spark, tmp_path):
    root = str(tmp_path / "root")
    hours = [(ship, h) for ship in (1, 2, 3) for h in range(4)]
    positions(spark, [(utc(2026, 2, 20, h, 10 + k), s, 45.0 + k, 30.0, 5.0 + s, 10.0, 90, s % 2, 0)
                      for s, h in hours for k in range(2)]).write.parquet(f"{root}/position_reports.parquet")
    statics(spark, [dict(time=utc(2026, 2, 20, h, 20), ship_id=s, type=80) for s, h in hours]
            ).write.parquet(f"{root}/static_ship_data.parquet")
    spark.createDataFrame([("yes", "old note", 1), ("no", None, 2)], "track string, track_comment string, ship_id long"
                          ).write.parquet(f"{root}/track_comment.parquet")
    edits = [(1, utc(2026, 3, 1, 1), 1, None, None), (2, utc(2026, 3, 1, 1), 3, "", "new"), (3, utc(2026, 3, 1, 1), 9, "x", "y")]
    spark.createDataFrame(edits, "edit_id long, edited_at timestamp, ship_id long, track string, track_comment string"
                          ).write.parquet(f"{root}/annotation_edits.parquet")
    return root


def test_published_annotations_show_in_the_next_fleet_table(spark, small_root, tmp_path):
    state = str(tmp_path / "state")
    expected = {1: (None, None), 2: ("no", None), 3: ("", "new")}
    for _ in range(2):
        published = fleet.publish_annotations(spark, small_root, state)
        assert {r["ship_id"]: (r["track"], r["track_comment"]) for r in published.collect()} == expected
    page = fleet.fleet_table(spark, small_root, state_dir=state)
    assert {r["ship_id"]: (r["track"], r["track_comment"]) for r in page.collect()} == expected
    assert "position_reports" not in page._jdf.queryExecution().toString()

    track = fleet.ship_track(spark, small_root, [2], state)
    plan = track._jdf.queryExecution().toString()
    assert "position_reports" not in plan and "EqualTo(ship_id,2)" in plan
    assert sorted(map(tuple, track.collect())) == sorted(map(tuple, fleet.ship_track(spark, small_root, [2]).collect()))


def test_status_modes_speed_spread_and_traffic_of_a_small_fleet(spark, small_root):
    modes = {r["ship_id"]: r.asDict() for r in pipeline.ship_status_modes(spark, small_root).collect()}
    assert {s: m["nav_status_mode1"] for s, m in modes.items()} == {1: 1, 2: 0, 3: 1}
    assert all(m["nav_status_mode2"] == m["nav_status_mode3"] == m["nav_status_mode1"] for m in modes.values())
    spread = pipeline.ship_speed_std(spark, small_root).collect()
    assert len(spread) == 3 and all(0.0 in tuple(r)[1:] for r in spread)
    counts = feed_plans.approx_hourly_ship_counts(spark, small_root).select(F.sum("reports")).first()[0]
    assert counts == 24
