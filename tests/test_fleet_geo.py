"""Annotations, watchlists, fleet filters and polygon helpers on hand-built rows."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tidewatch.functions.geo import box_geojson, inside_polygon, polygon_geojson
from tidewatch.operators import fleet


def test_apply_edits_upsert(spark):
    ann = spark.createDataFrame([("yes", "old", 1), ("watch", None, 2), (None, "keep", 3)],
                                "track string, track_comment string, ship_id bigint")
    t = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    edits = spark.createDataFrame([
        (1, t, 1, "no", "first"), (2, t, 1, "", None),          # same time: larger edit_id wins
        (3, t, 2, None, None),                                  # clears ship 2
        (4, t - dt.timedelta(hours=1), 4, "new", "x"), (5, t, 4, "newer", "y"),
    ], "edit_id bigint, edited_at timestamp, ship_id bigint, track string, track_comment string")
    got = {r.ship_id: (r.track, r.track_comment) for r in fleet.apply_edits(ann, edits).collect()}
    assert got == {1: ("", None), 3: (None, "keep"), 4: ("newer", "y")}


def test_fleet_predicates_and_paging(spark):
    rows = [(i, None if i % 4 == 0 else i * 2, "  " if i == 3 else ("yes" if i % 5 == 0 else None),
             dt.datetime(2026, 3, 1 + i % 9, 6, tzinfo=dt.timezone.utc)) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "ship_id bigint, max_time_gap bigint, track string, last_contact timestamp")
    p = fleet.blank("track")
    assert fleet.filter_fleet(df, ~p).count() == len([r for r in rows if r[2] not in (None, "  ")])
    assert fleet.filter_fleet(df, ~fleet.compare("max_time_gap", ">", 10)).count() == len(
        [r for r in rows if not (r[1] is not None and r[1] > 10)])
    assert fleet.filter_fleet(df, fleet.date_prefix("2026-03-02")).count() == len([r for r in rows if r[3].day == 2])
    assert fleet.filter_fleet(df, None).count() == len(rows)
    sorted_ = fleet.sort_fleet(df, [("max_time_gap", False)])
    page1 = [r.ship_id for r in fleet.page(sorted_, 1, 25).collect()]
    expected = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))][25:50]
    assert page1 == expected


def test_geojson_rings(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 2.0], [5.0, 5.0, 6.0]), (2, [1.0, 2.0], [5.0]),
                                (3, [1.0, 2.0, 1.0], [5.0, 6.0, 5.0])], "id bigint, lons array<double>, lats array<double>")
    got = {r.id: r.g for r in df.select("id", polygon_geojson(F.col("lons"), F.col("lats")).alias("g")).collect()}
    ring = json.loads(got[1])["features"][0]["geometry"]["coordinates"][0]
    assert ring == [[1.0, 5.0], [2.0, 5.0], [2.0, 6.0], [1.0, 5.0]]
    assert got[2] is None
    assert len(json.loads(got[3])["features"][0]["geometry"]["coordinates"][0]) == 4
    box = spark.range(1).select(box_geojson(F.lit(1.0), F.lit(2.0), F.lit(3.0), F.lit(4.0)).alias("g")).first().g
    assert json.loads(box)["features"][0]["geometry"]["coordinates"][0] == [
        [1.0, 4.0], [3.0, 4.0], [3.0, 2.0], [1.0, 2.0], [1.0, 4.0]]


def _even_odd(px, py, xs, ys):
    inside, n = False, len(xs)
    for i in range(n):
        j = i - 1
        if (ys[i] > py) != (ys[j] > py):
            x = (xs[j] - xs[i]) * (py - ys[i]) / (ys[j] - ys[i]) + xs[i]
            if px < x:
                inside = not inside
    return inside


def test_point_in_polygon_matches_brute_force(spark):
    rnd = random.Random(3)
    xs, ys = [28.6, 29.4, 29.9, 29.1, 28.4], [40.9, 41.4, 41.1, 40.6, 40.7]
    pts = [(rnd.uniform(28, 30.5), rnd.uniform(40.3, 41.7)) for _ in range(400)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "i bigint, x double, y double")
    poly = df.withColumn("lons", F.array(*[F.lit(v) for v in xs])).withColumn("lats", F.array(*[F.lit(v) for v in ys]))
    got = {r.i: r.inside for r in poly.select(
        "i", inside_polygon(F.col("x"), F.col("y"), F.col("lons"), F.col("lats")).alias("inside")).collect()}
    assert got == {i: _even_odd(x, y, xs, ys) for i, (x, y) in enumerate(pts)}
    assert any(got.values()) and not all(got.values())
