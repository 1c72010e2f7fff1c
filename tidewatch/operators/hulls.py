"""Tracks of the separate hulls that report under one ship id.

A report follows the latest earlier one, at most some hours older, from which a ship
could have come.  Each ship's day is searched on its own, with the last hours of
the day before, so an id that very many hulls use is spread over tasks; what one
task holds is bounded by how often transponders send in a day.  The pieces of each
day are then joined to tracks by the report they follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.linking import connected
from tidewatch.operators.movements import EARTH_RADIUS_KM, HOUR_MICROS, valid_reports
from tidewatch.sources.tables import stored

PLACE = "struct<time: timestamp, latitude: double, longitude: double>"
UTC_TIME = pa.timestamp("us", "UTC")
PIECES = f"ship_id long, first {PLACE}, last {PLACE}, after {PLACE}, reports long"


def _km(lat: np.ndarray, lon: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    half = lambda x: np.sin(x / 2) ** 2
    h = half(lat[i] - lat[j]) + np.cos(lat[i]) * np.cos(lat[j]) * half(lon[i] - lon[j])
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def predecessors(micros: np.ndarray, lat: np.ndarray, lon: np.ndarray, max_hours: float, min_km: float,
                 max_km_per_hour: float) -> np.ndarray:
    """For each report, in order, the latest earlier one from which it is no jump; -1 if there is none."""
    lat, lon = np.radians(lat), np.radians(lon)
    found = np.full(len(micros), -1)
    waiting, back = np.arange(1, len(micros)), 1
    while len(waiting):
        earlier = waiting - back
        hours = (micros[waiting] - micros[earlier]) / HOUR_MICROS
        recent = hours <= max_hours
        waiting, earlier, hours = waiting[recent], earlier[recent], hours[recent]
        km = _km(lat, lon, earlier, waiting)
        reached = (km <= min_km) | (km <= max_km_per_hour * hours)
        found[waiting[reached]] = earlier[reached]
        back += 1
        waiting = waiting[~reached]
        waiting = waiting[waiting >= back]
    return found


def _pieces(day: pa.Table, max_hours: float, min_km: float, max_km_per_hour: float) -> pa.Table:
    """The tracks within one ship's day; ``after`` is the report of the day before that a track follows.

    Most ship-days are small, so a data frame for each would cost more than the search.
    """
    micros, lat, lon, own = (day[c].to_numpy() for c in ("micros", "latitude", "longitude", "own"))
    order = np.lexsort((lon, lat, micros))
    micros, lat, lon, own = micros[order], lat[order], lon[order], own[order]
    found = predecessors(micros, lat, lon, max_hours, min_km, max_km_per_hour)
    continues = np.unique(found, return_index=True)[1]  # only the first report after another continues its track
    before = np.full(len(found), -1)
    before[continues] = found[continues]

    start = np.where((before >= 0) & own[before], before, np.arange(len(before)))
    while (start[start] != start).any():
        start = start[start]
    followed = np.zeros(len(own), bool)
    followed[before[own & (before >= 0)]] = True
    last = np.flatnonzero(own & ~followed)
    first = start[last]
    reports = np.bincount(start)[first]

    places = pa.StructArray.from_arrays([pa.array(micros).cast(UTC_TIME), pa.array(lat), pa.array(lon)],
                                        ["time", "latitude", "longitude"])
    after = pa.array(before[first], mask=before[first] < 0)
    return pa.table({"ship_id": day["ship_id"].take(pa.array(first)), "first": places.take(pa.array(first)),
                     "last": places.take(pa.array(last)), "after": places.take(after), "reports": reports})


def hull_tracks(positions: DataFrame, max_hours: int = 6, min_km: float = 10.0, max_km_per_hour: float = 100.0) -> DataFrame:
    """One row per track: where and when it began, when it ended, and how many other tracks of the id it overlaps.

    A step longer than ``min_km`` and faster than ``max_km_per_hour`` is no ship's.
    Of several reports that follow the same one the first continues its track and
    the others begin new ones.
    """
    days = F.array_distinct(F.array(F.to_date("time"), F.to_date(F.col("time") + F.expr(f"INTERVAL {max_hours} HOUR"))))
    reports = valid_reports(positions).select("*", F.unix_micros("time").alias("micros"), F.explode(days).alias("day"))

    def link(day: pa.Table) -> pa.Table:
        return _pieces(day, max_hours, min_km, max_km_per_hour)

    pieces = stored(reports.withColumn("own", F.to_date("time") == F.col("day")).groupBy("ship_id", "day")
              .applyInArrow(link, PIECES)
              .select("ship_id", F.struct("ship_id", "first").alias("piece"), "last", "after", "reports"), "hull_tracks")
    earlier = pieces.select("ship_id", F.col("last").alias("after"), F.col("piece").alias("b"))
    groups = connected(pieces.join(earlier, ["ship_id", "after"]).select(F.col("piece").alias("a"), "b"))
    tracks = (pieces.join(groups, pieces["piece"] == groups["node"], "left")
              .groupBy(F.coalesce("group", "piece").alias("track"))
              .agg(F.max("last.time").alias("ended_at"), F.sum("reports").alias("reports")))
    ends = tracks.select("*", F.inline(F.array(
        F.struct(F.unix_micros("track.first.time").alias("at"), F.lit(1).alias("begins"), F.lit(0).alias("ended")),
        F.struct(F.unix_micros("ended_at").alias("at"), F.lit(0).alias("begins"), F.lit(1).alias("ended")))))
    in_time = Window.partitionBy("track.ship_id").orderBy("at")
    begun = F.sum("begins").over(in_time.rangeBetween(Window.unboundedPreceding, 0))
    gone = F.coalesce(F.sum("ended").over(in_time.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Others that began by its end, less those that had ended before it began.
    return (ends.select("*", begun.alias("begun"), gone.alias("gone")).groupBy("track", "ended_at", "reports")
            .agg((F.max(F.when(F.col("ended") == 1, F.col("begun"))) - F.max(F.when(F.col("begins") == 1, F.col("gone"))) - 1)
                 .cast("long").alias("overlapping"))
            .select("track.ship_id", F.col("track.first.time").alias("started_at"), "track.first.latitude",
                    "track.first.longitude", "ended_at", "reports", "overlapping"))
