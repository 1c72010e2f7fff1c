"""CSV export round trip: empty strings, NULLs, commas, quotes and line breaks survive."""

import os

from tidewatch.plans import fleet


def test_export_round_trip(spark, sf001, tmp_path):
    path = str(tmp_path / "fleet_csv")
    back = fleet.export_fleet_csv(spark, sf001, path)
    direct = fleet._annotated(spark, sf001).orderBy("ship_id")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in direct.collect()]
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip().split(",")[:3] == ["track", "track_comment", "ship_id"]
