"""Hourly rollups of raw position and static reports (one row per ship-hour).

Both rollups group by ``(ship_id, year, month, day, hour)``.  Every aggregate
is a built-in that combines map-side: exact medians and modes keep one count
per distinct value, not the raw values, so a ship-hour with millions of
reports costs memory in its distinct values only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.functions.columns import earliest, mode, top_modes

KEYS = ["ship_id", *HOUR_COLS]

# Heading value meaning "not available" in transponder reports.
HEADING_UNAVAILABLE = 511


def _median(c: Column, approximate: bool) -> Column:
    if approximate:
        return F.percentile_approx(c, 0.5, 10000).cast("double")
    return F.median(c).cast("double")


def hourly_positions(positions: DataFrame, corrected: bool = False,
                     approximate_medians: bool = False) -> DataFrame:
    """Roll raw position reports up per ship and hour.

    Every row counts, repeated rows included.  By default the heading columns
    follow the established table definition: ``true_heading_isnot511_*``
    aggregate the 0/1 mask "heading is not 511" (NULL counts as 1) and
    ``true_heading_is511_count`` is the row count.  ``corrected=True`` makes
    them what their names say: statistics of the headings other than 511 and
    the number of 511 reports.  ``approximate_medians=True`` replaces the two
    exact medians with ``percentile_approx`` (a value of the input within
    0.01% of the middle rank) for very busy ship-hours.
    """
    th = F.col("true_heading")
    if corrected:
        h = F.when(th != HEADING_UNAVAILABLE, th)
        heading = [
            _median(h, approximate_medians).alias("true_heading_isnot511_median"),
            F.min(h).cast("long").alias("true_heading_isnot511_min"),
            F.max(h).cast("long").alias("true_heading_isnot511_max"),
            F.stddev_samp(h).alias("true_heading_isnot511_std"),
            F.count_if(th == HEADING_UNAVAILABLE).cast("long").alias("true_heading_is511_count"),
        ]
    else:
        m = F.when(th == HEADING_UNAVAILABLE, F.lit(0)).otherwise(F.lit(1))
        heading = [
            _median(m, approximate_medians).alias("true_heading_isnot511_median"),
            F.min(m).cast("long").alias("true_heading_isnot511_min"),
            F.max(m).cast("long").alias("true_heading_isnot511_max"),
            F.stddev_samp(m).alias("true_heading_isnot511_std"),
            F.count(F.lit(1)).alias("true_heading_is511_count"),
        ]
    stats = positions.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("ship_id_count"),
        F.avg("sog").alias("sog_mean"), F.min("sog").alias("sog_min"), F.max("sog").alias("sog_max"),
        _median(F.col("cog"), approximate_medians).alias("cog_median"),
        F.min("cog").alias("cog_min"), F.max("cog").alias("cog_max"),
        *heading,
        F.avg("latitude").alias("latitude_mean"), F.min("latitude").alias("latitude_min"),
        F.max("latitude").alias("latitude_max"), F.stddev_samp("latitude").alias("latitude_std"),
        F.avg("longitude").alias("longitude_mean"), F.min("longitude").alias("longitude_min"),
        F.max("longitude").alias("longitude_max"), F.stddev_samp("longitude").alias("longitude_std"),
    )
    modes = top_modes(positions, KEYS, ["nav_status", "com_state"])
    return stats.join(modes, KEYS, "left").select(*sch.HOURLY_POSITION_COLS)


def hourly_statics(statics: DataFrame) -> DataFrame:
    """Roll raw identity and voyage reports up per ship and hour.

    Identity attributes take the value of the earliest report by ``time``
    that has one (ties to the smallest value); the ETA parts and destination
    take their most frequent value, each on its own, ties to the smallest.
    Text is kept exactly as reported.
    """
    first = ["imo_number", "callsign", "name", "type", "fix_type", "dim_a", "dim_b", "dim_c", "dim_d"]
    return statics.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("ship_id_count"),
        *[earliest(c, "time").alias(c) for c in first],
        mode("eta_month").alias("eta_month_mode"),
        mode("eta_day").alias("eta_day_mode"),
        mode("eta_hour").alias("eta_hour_mode"),
        earliest("max_static_draught", "time").alias("max_static_draught"),
        mode("destination").alias("destination_mode"),
    ).select(*sch.HOURLY_STATIC_COLS)
