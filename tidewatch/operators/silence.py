"""Silences of tankers, from first and last contacts per ship and hour.

A silence of some hours always lies between the last contact of one hour and the
first of the next hour with any, so those two are all that is kept of an hour.
They merge by minimum and maximum: reports may come in any order, late or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators import ingest
from tidewatch.operators.tanker import TANKER_TYPES

# Of positions sent at one time the smallest counts, so they are stored with the sign changed.
CONTACTS = ("ship_id long, at timestamp, first timestamp, last timestamp, tanker boolean, "
            "place struct<time: timestamp, south: double, west: double>")


def contacts(decoded: DataFrame) -> DataFrame:
    """Contacts per ship and hour in decoded frames, as :data:`CONTACTS`."""
    place = F.struct("time", (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west"))
    low, high = TANKER_TYPES
    is_tanker = F.coalesce((F.col("type") >= low) & (F.col("type") < high), F.lit(False))
    reports = (ingest.positions(decoded).select("ship_id", "time", F.lit(False).alias("tanker"), place.alias("place"))
               .unionByName(ingest.statics(decoded).select("ship_id", "time", is_tanker.alias("tanker")), allowMissingColumns=True))
    return reports.groupBy("ship_id", F.date_trunc("hour", "time").alias("at")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.bool_or("tanker").alias("tanker"), F.max("place").alias("place"))


def silences(found: DataFrame, until: DataFrame, min_hours: int = 6) -> DataFrame:
    """Silences of tankers of at least ``min_hours``; one that still lasts has no ``heard_again``.

    ``found`` holds rows of :func:`contacts`, possibly several for an hour, and
    ``until`` the one row ``latest``, the time up to which frames have landed.
    """
    hours = found.groupBy("ship_id", "at").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                               F.bool_or("tanker").alias("tanker"), F.max("place").alias("place"))
    in_order = Window.partitionBy("ship_id").orderBy("at")
    told = hours.select(
        "ship_id", F.col("last").alias("silent_from"), F.lead("first").over(in_order).alias("heard_again"),
        F.last("place", ignorenulls=True).over(in_order).alias("place"),
        F.bool_or("tanker").over(Window.partitionBy("ship_id")).alias("tanker"))
    lasted = F.unix_micros(F.coalesce("heard_again", "latest")) - F.unix_micros("silent_from")
    return told.where("tanker").join(F.broadcast(until)).where(lasted >= min_hours * 3_600_000_000).select(
        "ship_id", "silent_from", "heard_again", (-F.col("place.south")).alias("latitude"), (-F.col("place.west")).alias("longitude"))
