"""Hours that close in silence, rebuilds owed after a stop, and unread raw rows; all frames are made up for the tests."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tests.test_hourly_summary import utc
from tests.test_ingest_raw import feed
from tests.test_late_and_stored import position_frame, static_frame
from tidewatch import schemas as sch
from tidewatch.operators import anomaly, summary
from tidewatch.plans import refresh
from tidewatch.sources import catalog, parts
from tidewatch.sources.tables import read_parquet
from tidewatch.streaming import feed as stream


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / n) for n in ("landing", "out", "ckpt", "state", "hours")]


def ingest(spark, folders, name, frames, at):
    landing, out, ckpt, *_ = folders
    feed(spark, frames, at).write.parquet(f"{landing}/{name}")
    stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)


def test_an_hour_closes_without_a_later_file(spark, folders):
    _, out, ckpt, state, _ = folders
    now = {"clock": dt.datetime(2026, 2, 20, 10, 45)}
    ingest(spark, folders, "a", [(1, position_frame(7)), (2, position_frame(7))], utc(2026, 2, 20, 10, 30))
    stream.run_rollups(spark, out, state, ckpt, lambda: now["clock"])
    assert stream._pending(spark, state) == [(2026, 2, 20, 10)]
    now["clock"] = dt.datetime(2026, 2, 20, 11, 1)
    ticking = stream.start_hour_clock(spark, out, state, ckpt, lambda: now["clock"], every="1 second")
    try:
        give_up = time.time() + 120
        while stream._pending(spark, state) and time.time() < give_up:
            time.sleep(1)
    finally:
        ticking.stop()
    rolled = read_parquet(spark, f"{state}/hourly_positions", sch.HOURLY_POSITIONS)
    assert [(r["hour"], r["ship_id_count"]) for r in rolled.collect()] == [(10, 2)]


def test_a_stop_before_the_rebuild_loses_no_anomalies(spark, folders, monkeypatch):
    _, out, ckpt, state, hours = folders
    frames = [f for ship in range(12) for f in ((2 * ship, position_frame(ship)), (2 * ship + 1, static_frame(ship, 80)))]
    ingest(spark, folders, "a", frames, utc(2026, 2, 20, 10, 30))
    ingest(spark, folders, "b", [(100, position_frame(3)), (101, static_frame(3, 80))], utc(2026, 2, 21, 9, 30))
    run = lambda: stream.run_rollups(spark, out, state, ckpt, lambda: dt.datetime(2026, 2, 22), hours, 42)
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "rebuild_ship_tables", lambda *a: 1 / 0)
        with pytest.raises(Exception):
            run()
    assert catalog.current(spark, state, "anomalies") is None
    run()
    ships = summary.ship_summary(read_parquet(spark, hours, sch.TANKER_HOURS))
    expected, _ = anomaly.detect(anomaly.standardize(ships.select("ship_id", *anomaly.FEATURES), anomaly.FEATURES),
                                 anomaly.FEATURES, 42)
    found = catalog.read_current(spark, state, "anomalies", sch.ANOMALIES).collect()
    assert sorted(found) == sorted(expected.collect()) and [r["ship_id"] for r in found] == [3]
    assert catalog.current_source(spark, state, "anomalies") == parts.last_change(spark, hours)


def test_refresh_without_new_rows_reads_no_raw_rows(spark, folders, tmp_path):
    _, out, _, state, _ = folders
    ingest(spark, folders, "a", [(1, position_frame(7)), (2, static_frame(7, 80))], utc(2026, 2, 20, 10, 30))
    counts = tuple(parts.rows_by_hour(parts.logged(spark, f"{out}/{n}")) for n in ("positions", "statics"))
    as_of = dt.datetime(2026, 2, 21)
    assert refresh.refresh_hours(*stream.raw_sinks(spark, out), state, as_of, counts=counts) == {(2026, 2, 20, 10)}
    unreadable = F.assert_true(F.lit(False)).isNull()
    broken = tuple(df.where(unreadable) for df in stream.raw_sinks(spark, out))
    assert refresh.refresh_hours(*broken, state, as_of, counts=counts) == set()


def test_a_part_replaces_what_its_key_held_before(spark, tmp_path):
    path, hour = str(tmp_path / "t"), (2026, 2, 20)
    rows = lambda *r: spark.createDataFrame(list(r), "x long, year long, month long, day long, hour long")
    read = lambda: sorted(r["x"] for r in read_parquet(spark, path, rows((0, 0, 0, 0, 0)).schema).collect())
    parts.write_part(rows((1, *hour, 1), (2, *hour, 2), (3, *hour, 2)), path, hours=[(*hour, 1), (*hour, 2)])
    parts.write_part(rows((4, *hour, 1)), path, hours=[(*hour, 1)])
    assert read() == [2, 3, 4]
    # Files written by a job that stopped before it could log them do not count.
    rows((9, *hour, 3)).write.partitionBy("year", "month", "day", "hour").parquet(f"{path}/part=unfinished")
    parts.write_part(rows(), path, hours=[(*hour, 2)])
    assert read() == [4]
    assert {r["hour"]: r["n"] for r in parts.rows_by_hour(parts.logged(spark, path)).collect()} == {1: 1, 2: 0}
