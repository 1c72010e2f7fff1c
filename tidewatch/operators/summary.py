"""Per-ship views of the tanker-hour table: gaps, regions and the ship summary.

All per-ship work shares one shuffle on ``ship_id``: the gap window and the
summary aggregate are planned over the same exchange.  A ship contributes at
most one row per hour, so even the busiest ship's partition is bounded by the
length of the period, not by its report volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.functions.columns import diagonal, earliest, extent_diagonal, hour_start, round_doubles, top_modes

# Regions of interest as (lat_lo, lat_hi, lon_lo, lon_hi) boxes.  An hour
# overlaps the inland-sea box when its extent crosses it with all four
# comparisons strict; the north-west box includes its upper edges.
BLACK_SEA_BOX = (40.0, 47.5, 26.0, 42.0)
NORTH_WEST_RUSSIA_BOX = (58.0, 83.0, 10.0, 109.0)


def overlaps(box: tuple[float, float, float, float], closed_upper: bool = False) -> Column:
    """The hour's latitude/longitude extent overlaps ``box``; NULL compares false."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    lat_min, lat_max = F.col("latitude_min"), F.col("latitude_max")
    lon_min, lon_max = F.col("longitude_min"), F.col("longitude_max")
    if closed_upper:
        cond = (lat_max > lat_lo) & (lat_min <= lat_hi) & (lon_max > lon_lo) & (lon_min <= lon_hi)
    else:
        cond = (lat_max > lat_lo) & (lat_min < lat_hi) & (lon_max > lon_lo) & (lon_min < lon_hi)
    return F.coalesce(cond, F.lit(False))


def with_hour_start(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", hour_start())


def with_time_gap(tanker_hours: DataFrame) -> DataFrame:
    """Adds ``hour_start`` and ``gap_hours``: whole hours since the ship's previous row."""
    w = Window.partitionBy("ship_id").orderBy("hour_start")
    df = with_hour_start(tanker_hours)
    return df.withColumn("gap_hours", F.timestamp_diff("HOUR", F.lag("hour_start").over(w), F.col("hour_start")))


def reporting_gaps(tanker_hours: DataFrame) -> DataFrame:
    """One row per tanker-hour with the hours since the same ship's previous tanker-hour."""
    return with_time_gap(tanker_hours).select("ship_id", *HOUR_COLS, "hour_start", "gap_hours")


def with_region_flags(df: DataFrame) -> DataFrame:
    return (df.withColumn("black_sea", overlaps(BLACK_SEA_BOX))
              .withColumn("north_west_russia", overlaps(NORTH_WEST_RUSSIA_BOX, closed_upper=True))
              .withColumn("extent_diagonal", extent_diagonal()))


def region_flags(tanker_hours: DataFrame) -> DataFrame:
    """Region overlap flags and extent diagonal of every tanker-hour."""
    return with_region_flags(tanker_hours).select(
        "ship_id", *HOUR_COLS, "black_sea", "north_west_russia", "extent_diagonal")


def ship_summary(tanker_hours: DataFrame) -> DataFrame:
    """Summarise each ship's tanker-hours (rounded inputs, rounded output).

    Totals are sums of hourly counts; speeds and stds are means of the hourly
    values; the extent is min of mins and max of maxes; first attributes are
    those of the earliest hour that has them; ``max_time_gap`` is -1 for a
    ship seen in one hour only.
    """
    df = with_region_flags(with_time_gap(tanker_hours)).withColumn(
        "size", F.col("dim_a") + F.col("dim_b") + F.col("dim_c") + F.col("dim_d"))
    agg = df.groupBy("ship_id").agg(
        F.count(F.lit(1)).alias("total_hours_avail"),
        F.sum("ship_id_count_static").alias("static_count"),
        F.sum("ship_id_count").alias("ship_id_count"),
        F.coalesce(F.max("gap_hours"), F.lit(-1)).cast("long").alias("max_time_gap"),
        F.count_if("black_sea").cast("long").alias("black_sea"),
        F.count_if("north_west_russia").cast("long").alias("north_west_russia"),
        *[earliest(c, "hour_start").alias(c) for c in ("type", "fix_type", "size", "dim_a", "max_static_draught")],
        F.count_distinct("destination_mode").alias("destination_count"),
        F.avg("sog_mean").alias("sog_mean"), F.avg("sog_min").alias("sog_min"), F.avg("sog_max").alias("sog_max"),
        F.sum("true_heading_is511_count").alias("true_heading_is511_count"),
        F.avg("latitude_mean").alias("latitude_mean"), F.min("latitude_min").alias("latitude_min"),
        F.max("latitude_max").alias("latitude_max"), F.avg("latitude_std").alias("latitude_std"),
        F.avg("longitude_mean").alias("longitude_mean"), F.min("longitude_min").alias("longitude_min"),
        F.max("longitude_max").alias("longitude_max"), F.avg("longitude_std").alias("longitude_std"),
        F.coalesce(F.sum("extent_diagonal"), F.lit(0.0)).alias("distance_sum"),
        F.max("hour_start").alias("last_contact"),
    )
    agg = agg.withColumn("distance_simple", extent_diagonal())
    return round_doubles(agg.select(*sch.SHIP_SUMMARY_COLS))


def ship_status_modes(tanker_hours: DataFrame) -> DataFrame:
    """Top three hourly navigation statuses and radio states per ship (one vote per hour)."""
    votes = tanker_hours.select("ship_id", F.col("nav_status_mode1").alias("nav_status"),
                                F.col("com_state_mode1").alias("com_state"))
    ships = tanker_hours.select("ship_id").distinct()
    modes = top_modes(votes, ["ship_id"], ["nav_status", "com_state"])
    return ships.join(modes, "ship_id", "left").select(
        "ship_id", *[f"{c}_mode{i}" for c in ("nav_status", "com_state") for i in (1, 2, 3)])


def fleet_by_type(summary: DataFrame) -> DataFrame:
    """Per type code: ships, hours, reports, mean longest gap and region visitors."""
    return summary.groupBy("type").agg(
        F.count(F.lit(1)).alias("ships"),
        F.sum("total_hours_avail").alias("hours"),
        F.sum("ship_id_count").alias("reports"),
        F.avg(F.when(F.col("max_time_gap") >= 1, F.col("max_time_gap"))).alias("mean_max_time_gap"),
        F.count_if(F.col("black_sea") > 0).cast("long").alias("black_sea_ships"),
        F.count_if(F.col("north_west_russia") > 0).cast("long").alias("north_west_ships"),
    )


def hourly_resampled(tanker_hours: DataFrame) -> DataFrame:
    """Each ship's track on a regular hourly grid from first to last tanker-hour.

    The grid is generated per ship from its span with ``sequence`` and joined
    back on (ship, hour); a ship's grid is bounded by the period length.
    """
    th = with_hour_start(tanker_hours)
    spans = th.groupBy("ship_id").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = spans.select("ship_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    seen = th.select("ship_id", "hour_start", "latitude_mean", "longitude_mean", "sog_mean",
                     "destination_mode", F.lit(True).alias("present"))
    return grid.join(seen, ["ship_id", "hour_start"], "left").select(
        "ship_id", "hour_start", F.coalesce(F.col("present"), F.lit(False)).alias("present"),
        "latitude_mean", "longitude_mean", "sog_mean", "destination_mode")


def dark_gaps(tanker_hours: DataFrame, min_gap: int = 6) -> DataFrame:
    """Reporting gaps of at least ``min_gap`` hours, with the positions either side."""
    w = Window.partitionBy("ship_id").orderBy("hour_start")
    df = (with_hour_start(tanker_hours)
          .withColumn("gap_start", F.lag("hour_start").over(w))
          .withColumn("from_lat", F.lag("latitude_mean").over(w))
          .withColumn("from_lon", F.lag("longitude_mean").over(w))
          .withColumn("gap_hours", F.timestamp_diff("HOUR", F.col("gap_start"), F.col("hour_start"))))
    return df.where(F.col("gap_hours") >= min_gap).select(
        "ship_id", "gap_start", F.col("hour_start").alias("gap_end"), "gap_hours", "from_lat", "from_lon",
        F.col("latitude_mean").alias("to_lat"), F.col("longitude_mean").alias("to_lon"),
        diagonal(F.col("longitude_mean") - F.col("from_lon"), F.col("latitude_mean") - F.col("from_lat"))
        .alias("jump_degrees"))


def destination_changes(tanker_hours: DataFrame) -> DataFrame:
    """Each hour a tanker's declared destination differs from its previous declared one."""
    w = Window.partitionBy("ship_id").orderBy("hour_start")
    df = (with_hour_start(tanker_hours).where(F.col("destination_mode").isNotNull())
          .withColumn("previous_destination", F.lag("destination_mode").over(w)))
    return df.where(F.col("previous_destination").isNotNull()
                    & (F.col("previous_destination") != F.col("destination_mode"))).select(
        "ship_id", "hour_start", "previous_destination", F.col("destination_mode").alias("destination"))


def _clean_identity(c: Column) -> Column:
    v = F.trim(F.regexp_replace(F.upper(c), "[@ ]+$", ""), F.lit(" "))
    return F.when(v != "", v)


def identity_changes(hourly_static: DataFrame) -> DataFrame:
    """Ships whose normalised hourly name, call sign or IMO number takes several values."""
    df = with_hour_start(hourly_static).select(
        "ship_id", "hour_start",
        _clean_identity(F.col("name")).alias("n"),
        _clean_identity(F.col("callsign")).alias("c"),
        F.when(F.col("imo_number") != 0, F.col("imo_number")).alias("i"))
    agg = df.groupBy("ship_id").agg(
        F.count_distinct("n").alias("names"),
        F.count_distinct("c").alias("callsigns"),
        F.count_distinct("i").alias("imos"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.max(F.when(F.col("n").isNotNull(), F.struct("hour_start", "n"))).getField("n").alias("latest_name"),
    )
    return agg.where((F.col("names") > 1) | (F.col("callsigns") > 1) | (F.col("imos") > 1))
