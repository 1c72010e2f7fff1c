"""Incremental refresh, the batch cycle log, and streaming with a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_hourly_summary import positions, statics, utc
from tidewatch import schemas as sch
from tidewatch.operators import hourly, ingest, tanker
from tidewatch.plans import refresh
from tidewatch.sources.tables import read_parquet
from tidewatch.streaming import feed as stream


def _rows(hours, ship=1, per_hour=3):
    out = []
    for h in hours:
        for k in range(per_hour):
            out.append((utc(2026, 2, 20, h, 10 + k), ship, 45.0 + k, 30.0, 5.0 + k, 10.0 * k, 90, k % 2, 0))
    return out


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*sch.HOURLY_POSITION_COLS).collect())


def test_refresh_holds_open_hours_recomputes_late_and_is_idempotent(spark, tmp_path):
    state = str(tmp_path / "state")
    pos = positions(spark, _rows([1, 2, 3]))
    stat = statics(spark, [dict(time=utc(2026, 2, 20, h, 20), ship_id=1, type=80) for h in (1, 2, 3)])
    changed = refresh.refresh_hours(pos, stat, state, dt.datetime(2026, 2, 20, 3, 30))
    assert {h[3] for h in changed} == {1, 2}
    assert refresh.refresh_hours(pos, stat, state, dt.datetime(2026, 2, 20, 3, 30)) == set()
    late = pos.unionByName(positions(spark, [(utc(2026, 2, 20, 1, 55), 1, 46.0, 31.0, 9.0, 5.0, 511, 5, 0)]))
    changed = refresh.refresh_hours(late, stat, state, dt.datetime(2026, 2, 20, 5, 0))
    assert {h[3] for h in changed} == {1, 3}
    table = read_parquet(spark, f"{state}/hourly_positions", sch.HOURLY_POSITIONS)
    assert _sorted(table) == _sorted(hourly.hourly_positions(late))
    assert table.groupBy("ship_id", "year", "month", "day", "hour").count().where("count > 1").count() == 0


def test_replay_resumes_after_stop(spark, tmp_path):
    state = str(tmp_path / "replay")
    pos = positions(spark, _rows([0, 1, 2]) + _rows([0, 2], ship=2))
    stat = statics(spark, [dict(time=utc(2026, 2, 20, h, 20), ship_id=s, type=81) for h in (0, 1, 2) for s in (1, 2)])
    refresh.replay_cycles(pos, stat, state, dt.datetime(2026, 2, 20, 1), dt.datetime(2026, 2, 20, 2))
    final = refresh.replay_cycles(pos, stat, state, dt.datetime(2026, 2, 20, 1), dt.datetime(2026, 2, 20, 3))
    direct = tanker.tanker_hours(hourly.hourly_positions(pos), hourly.hourly_statics(stat))
    from tidewatch.operators import summary
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, summary.ship_summary(direct).collect()))


@pytest.mark.parametrize("restart", [True])
def test_stream_with_restart_equals_batch(spark, tmp_path, restart):
    from tests.test_ingest_raw import FRAMES, feed
    frames = feed(spark, FRAMES, utc(2026, 2, 20, 10, 30)).unionByName(
        feed(spark, [(100 + o, p) for o, p in FRAMES], utc(2026, 2, 20, 11, 45)))
    landing, out, ckpt, state = (str(tmp_path / n) for n in ("landing", "out", "ckpt", "state"))
    frames.where("msg_offset < 100").coalesce(1).write.parquet(f"{landing}/a")
    stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)
    stream.run_rollups(spark, out, state, ckpt, clock=lambda: dt.datetime(2026, 2, 21))
    frames.where("msg_offset >= 100").coalesce(1).write.parquet(f"{landing}/b")
    stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)
    stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)
    stream.run_rollups(spark, out, state, ckpt, clock=lambda: dt.datetime(2026, 2, 21))
    got_pos = read_parquet(spark, f"{out}/positions", sch.POSITIONS)
    expected = ingest.positions(ingest.decode(frames))
    assert sorted(map(tuple, got_pos.collect())) == sorted(map(tuple, expected.collect()))
    rolled = read_parquet(spark, f"{state}/hourly_positions", sch.HOURLY_POSITIONS)
    assert _sorted(rolled) == _sorted(hourly.hourly_positions(expected))
    rejects = read_parquet(spark, f"{out}/rejects", sch.REJECTS)
    assert rejects.count() == 2 * ingest.rejects(ingest.decode(feed(spark))).count()
    assert rejects.select(F.countDistinct("msg_offset")).first()[0] == rejects.count()


@pytest.mark.parametrize("tanker_hours", [False, True])
def test_a_new_hour_is_rolled_up_without_reading_earlier_hours(spark, tmp_path, tanker_hours):
    from tests.test_ingest_raw import FRAMES, feed
    landing, out, ckpt, state, hours = (str(tmp_path / n) for n in ("landing", "out", "ckpt", "state", "tanker_hours"))
    for offset, hour in ((0, 10), (100, 11)):
        feed(spark, [(offset + o, p) for o, p in FRAMES], utc(2026, 2, 20, hour, 30)).coalesce(1).write.parquet(f"{landing}/{hour}")
        stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)
        stream.run_rollups(spark, out, state, ckpt, lambda: dt.datetime(2026, 2, 21), hours if tanker_hours else None)
        for file in tmp_path.glob("*/**/hour=10/*.parquet"):
            file.write_text("made up for the test: a file that cannot be read")
    for name, schema in (("hourly_positions", sch.HOURLY_POSITIONS), ("hourly_statics", sch.HOURLY_STATICS)):
        assert read_parquet(spark, f"{state}/{name}", schema).where("hour = 11").count() > 0


def test_stream_rollup_holds_open_hour_until_it_closes(spark, tmp_path):
    from tests.test_ingest_raw import GOOD_POS, feed
    landing, out, ckpt, state = (str(tmp_path / n) for n in ("landing", "out", "ckpt", "state"))
    clock = {"now": dt.datetime(2026, 2, 20, 10, 45)}
    feed(spark, [(1, GOOD_POS), (2, GOOD_POS)], utc(2026, 2, 20, 10, 30)).write.parquet(f"{landing}/a")
    stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)
    stream.start_rollups(spark, out, state, ckpt, clock=lambda: clock["now"]).awaitTermination()
    assert stream._pending(spark, state) == [(2026, 2, 20, 10)]
    feed(spark, [(3, GOOD_POS)], utc(2026, 2, 20, 11, 5)).write.parquet(f"{landing}/b")
    stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)
    clock["now"] = dt.datetime(2026, 2, 20, 12, 10)
    stream.start_rollups(spark, out, state, ckpt, clock=lambda: clock["now"]).awaitTermination()
    rolled = read_parquet(spark, f"{state}/hourly_positions", sch.HOURLY_POSITIONS)
    assert sorted((r.hour, r.ship_id_count) for r in rolled.collect()) == [(10, 2), (11, 1)]
    assert stream._pending(spark, state) == []


def test_frames_of_one_landed_file_are_parsed_by_many_tasks(spark, tmp_path, monkeypatch):
    from tests.test_ingest_raw import GOOD_POS, feed
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    feed(spark, [(i, GOOD_POS) for i in range(50)], utc(2026, 2, 20, 10, 30)).coalesce(1).write.parquet(f"{landing}/a")
    tasks, decode = [], ingest.decode

    def counted(frames):
        tasks.append(frames.select(F.spark_partition_id()).distinct().count())
        return decode(frames)

    monkeypatch.setattr(ingest, "decode", counted)
    stream.run_ingest(stream.feed_stream(spark, f"{landing}/*"), out, ckpt)
    assert len(tasks) == 1 and tasks[0] > 1
    assert read_parquet(spark, f"{out}/positions", sch.POSITIONS).count() == 50
