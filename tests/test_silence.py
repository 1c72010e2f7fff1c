"""Live alerts on silent tankers; all frames are made up for the tests."""

import datetime as dt
import json

from tests.test_hourly_summary import utc
from tests.test_ingest_raw import feed
from tests.test_late_and_stored import static_frame
from tidewatch.streaming import alerts
from tidewatch.streaming.feed import feed_stream


def position(ship, lat):
    return json.dumps({"MessageType": "PositionReport",
                       "Message": {"PositionReport": {"UserID": ship, "Latitude": lat, "Longitude": 30.0}}})


def test_alerts_are_raised_closed_and_corrected(spark, tmp_path):
    landing, state, ckpt = (str(tmp_path / n) for n in ("landing", "state", "ckpt"))
    offset = iter(range(100))

    def after(*frames):
        for at, payload in frames:
            n = next(offset)
            feed(spark, [(n, payload)], at).write.parquet(f"{landing}/{n}")
        alerts.start_silence_watch(feed_stream(spark, f"{landing}/*"), state, ckpt).awaitTermination()
        hour = lambda t: None if t is None else (t.astimezone(dt.timezone.utc) if t.tzinfo else t).hour
        rows = alerts.read_silences(spark, state).orderBy("ship_id", "silent_from").collect()
        return [(r["ship_id"], hour(r["silent_from"]), hour(r["heard_again"]), r["latitude"]) for r in rows]

    assert alerts.read_silences(spark, state).count() == 0
    at = lambda h: utc(2026, 2, 20, h, 30)
    assert after((at(1), position(7, 45.0)), (at(2), position(8, 46.0)), (at(2), static_frame(7, 80))) == []
    assert after((at(8), "keep-alive")) == [(7, 2, None, 45.0)]
    assert after((at(16), position(7, 47.0)), (at(16), position(7, 46.5))) == [(7, 2, 16, 45.0)]
    # A frame that lands late splits the silence; what is left of it before noon is too short.
    assert after((at(8), position(7, 48.0)), (at(16), position(8, 46.0))) == [(7, 2, 8, 45.0), (7, 8, 16, 48.0)]
    assert after((at(5), position(7, 10.0)), (at(5), position(7, 44.0))) == [(7, 8, 16, 48.0)]
    assert after((at(23), "")) == [(7, 8, 16, 48.0), (7, 16, None, 46.5)]
    # Restarted without new frames nothing changes; another ship turns out to be a tanker.
    assert after() == [(7, 8, 16, 48.0), (7, 16, None, 46.5)]
    assert after((at(17), static_frame(8, 89))) == [(7, 8, 16, 48.0), (7, 16, None, 46.5), (8, 2, 16, 46.0), (8, 17, None, 46.0)]
