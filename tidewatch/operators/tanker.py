"""Tanker-hours: hourly position and static rollups joined per ship-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.functions.columns import round_doubles

KEYS = ["ship_id", *HOUR_COLS]

# Ship type codes of tankers: 80 <= type < 90.
TANKER_TYPES = (80, 90)


def _statics_side(hourly_static: DataFrame) -> DataFrame:
    return hourly_static.withColumnRenamed("ship_id_count", "ship_id_count_static")


def join_hourly(hourly_pos: DataFrame, hourly_static: DataFrame) -> DataFrame:
    """Inner join of the two rollups on ship and hour, unrounded, all types.

    Both inputs are aggregated on the same key order, so when they come
    straight from their rollups the sort-merge join reuses the aggregation
    shuffles instead of adding exchanges.
    """
    return hourly_pos.join(_statics_side(hourly_static), KEYS, "inner").select(*sch.TANKER_HOUR_COLS)


def tanker_filter(df: DataFrame, lo: int = TANKER_TYPES[0], hi: int = TANKER_TYPES[1]) -> DataFrame:
    """Keep rows with ``lo <= type < hi``; a NULL type is dropped."""
    return df.where((F.col("type") >= lo) & (F.col("type") < hi))


def tanker_hours(hourly_pos: DataFrame, hourly_static: DataFrame,
                 type_range: tuple[int, int] | None = TANKER_TYPES) -> DataFrame:
    """Joined, tanker-filtered and rounded hourly table (one row per ship-hour).

    The type filter is written after the join; Catalyst applies it to the
    static rollup before the join.  Every DOUBLE is rounded to 3 decimals.
    """
    joined = join_hourly(hourly_pos, hourly_static)
    if type_range is not None:
        joined = tanker_filter(joined, *type_range)
    return round_doubles(joined)


def padded_join(hourly_pos: DataFrame, hourly_static: DataFrame) -> DataFrame:
    """The join without type filter, keeping positions of hours with no static data at all.

    In an hour where some ship has static data, ships without their own
    static row stay absent (this is not a left join).  The hours that have
    static data are one small row per hour, so they are broadcast; their
    count grows with the period, not with the report volume.
    """
    static_hours = hourly_static.select(*HOUR_COLS).distinct().withColumn("hour_has_static", F.lit(True))
    joined = (hourly_pos.join(_statics_side(hourly_static), KEYS, "left")
              .join(F.broadcast(static_hours), list(HOUR_COLS), "left"))
    kept = joined.where(F.col("ship_id_count_static").isNotNull() | F.col("hour_has_static").isNull())
    return round_doubles(kept.select(*sch.TANKER_HOUR_COLS))


def unmatched_position_hours(hourly_pos: DataFrame, hourly_static: DataFrame) -> DataFrame:
    """Ship-hours with positions but no static row of that ship.

    ``hour_has_static`` tells whether any ship sent static data in the hour,
    so a dropped hour can be told apart from a feed outage.
    """
    static_hours = hourly_static.select(*HOUR_COLS).distinct().withColumn("hour_has_static", F.lit(True))
    missing = hourly_pos.select(*KEYS, "ship_id_count").join(
        hourly_static.select(*KEYS), KEYS, "left_anti")
    return (missing.join(F.broadcast(static_hours), list(HOUR_COLS), "left")
            .select(*KEYS, "ship_id_count",
                    F.coalesce(F.col("hour_has_static"), F.lit(False)).alias("hour_has_static")))


def size_band(df: DataFrame, lo: int = 148, hi: int = 178) -> DataFrame:
    """Rows whose hourly ``dim_a`` (bow to antenna, metres) lies in ``[lo, hi)``."""
    return df.where((F.col("dim_a") >= lo) & (F.col("dim_a") < hi))
