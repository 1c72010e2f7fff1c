"""The batch pipeline from raw report tables to the ship summary.

Each function takes a Spark session and a data root (the folder holding the
``<name>.parquet`` tables) and returns a lazy DataFrame.  Jobs whose product
is a stored table write it under a fresh folder of the shared checkpoint root
and return the table as read back, so what a caller sees is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.operators import hourly, summary, tanker
from tidewatch.session import new_workspace, use_utc
from tidewatch.sources.tables import read_parquet, read_table, write_hour_partitions, write_table


def raw_positions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "position_reports")


def raw_statics(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "static_ship_data")


def tanker_hour_frame(spark: SparkSession, root: str, corrected: bool = False) -> DataFrame:
    """Tanker-hours computed from the raw tables under ``root`` (not stored)."""
    return tanker.tanker_hours(hourly.hourly_positions(raw_positions(spark, root), corrected=corrected),
                               hourly.hourly_statics(raw_statics(spark, root)))


def summary_frame(spark: SparkSession, root: str, corrected: bool = False) -> DataFrame:
    """Ship summary computed from the raw tables under ``root`` (not stored)."""
    return summary.ship_summary(tanker_hour_frame(spark, root, corrected))


def _stored(df: DataFrame, job: str, schema, partition_by: tuple[str, ...] = ()) -> DataFrame:
    path = new_workspace(df.sparkSession, job)
    if partition_by == tuple(HOUR_COLS):
        write_hour_partitions(df, path)
    else:
        write_table(df, path, partition_by)
    return read_parquet(df.sparkSession, path, schema)


# Rollups -------------------------------------------------------------------

def hourly_positions(spark: SparkSession, root: str) -> DataFrame:
    """Hourly position rollup, written partitioned by hour."""
    df = hourly.hourly_positions(raw_positions(spark, root))
    return _stored(df, "hourly_positions", sch.HOURLY_POSITIONS, tuple(HOUR_COLS))


def hourly_positions_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Hourly position rollup whose heading columns mean what their names say."""
    return hourly.hourly_positions(raw_positions(spark, root), corrected=True)


def approx_hourly_positions(spark: SparkSession, root: str) -> DataFrame:
    """Hourly position rollup with approximate (rank-bounded) medians."""
    return hourly.hourly_positions(raw_positions(spark, root), approximate_medians=True)


def hourly_statics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly static rollup, written partitioned by hour."""
    df = hourly.hourly_statics(raw_statics(spark, root))
    return _stored(df, "hourly_statics", sch.HOURLY_STATICS, tuple(HOUR_COLS))


# Tanker-hours ----------------------------------------------------------------

def tanker_hours(spark: SparkSession, root: str) -> DataFrame:
    """The tanker-hour table, rebuilt and written partitioned by hour."""
    return _stored(tanker_hour_frame(spark, root), "tanker_hours", sch.TANKER_HOURS, tuple(HOUR_COLS))


def tanker_hours_padded(spark: SparkSession, root: str) -> DataFrame:
    """Joined rollups of all types, NULL-padding hours that have no static data at all."""
    return tanker.padded_join(hourly.hourly_positions(raw_positions(spark, root)),
                              hourly.hourly_statics(raw_statics(spark, root)))


def unmatched_position_hours(spark: SparkSession, root: str) -> DataFrame:
    """Ship-hours the join drops for want of a static report of that ship."""
    return tanker.unmatched_position_hours(hourly.hourly_positions(raw_positions(spark, root)),
                                           hourly.hourly_statics(raw_statics(spark, root)))


def size_band_tanker_hours(spark: SparkSession, root: str) -> DataFrame:
    """Tanker-hours whose hourly bow-to-antenna length is in the 148 to 178 m band."""
    return tanker.size_band(tanker_hour_frame(spark, root))


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours since each ship's previous tanker-hour."""
    return summary.reporting_gaps(tanker_hour_frame(spark, root))


def region_flags(spark: SparkSession, root: str) -> DataFrame:
    """Region overlap flags and extent diagonal of each tanker-hour."""
    return summary.region_flags(tanker_hour_frame(spark, root))


# Ship summary and its reports --------------------------------------------------

def ship_summary(spark: SparkSession, root: str) -> DataFrame:
    """The ship summary, rebuilt and written partitioned by type."""
    return _stored(summary_frame(spark, root), "ship_summary", sch.SHIP_SUMMARY, ("type",))


def ship_summary_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Ship summary whose heading count counts reports without a heading."""
    return summary_frame(spark, root, corrected=True)


def black_sea_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Tankers seen in the inland-sea box and each one's longest reporting gap."""
    return (summary_frame(spark, root).where(F.col("black_sea") > 0)
            .select("ship_id", "black_sea", "max_time_gap", "total_hours_avail", "last_contact")
            .orderBy(F.col("max_time_gap").desc(), F.col("ship_id").asc()))


def north_west_russia_tankers(spark: SparkSession, root: str) -> DataFrame:
    """Tankers seen in the north-west box with hours there, gaps and last contact."""
    return (summary_frame(spark, root).where(F.col("north_west_russia") > 0)
            .select("ship_id", "north_west_russia", "total_hours_avail", "max_time_gap",
                    "destination_count", "latitude_max", "last_contact")
            .orderBy(F.col("north_west_russia").desc(), F.col("ship_id").asc()))


def ship_status_modes(spark: SparkSession, root: str) -> DataFrame:
    """Top three hourly statuses and radio states of each tanker."""
    return summary.ship_status_modes(tanker_hour_frame(spark, root))


def ship_speed_std(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly speed deviation per tanker (the deviation the rollup leaves out)."""
    from tidewatch.functions.columns import round3
    pos = raw_positions(spark, root)
    keys = ["ship_id", *HOUR_COLS]
    sog_std = pos.groupBy(*keys).agg(round3(F.stddev_samp("sog")).alias("sog_std"))
    th = tanker_hour_frame(spark, root).select(*keys)
    return (th.join(sog_std, keys, "left").groupBy("ship_id")
            .agg(round3(F.avg("sog_std")).alias("sog_std_mean")))


def fleet_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per tanker type: ships, hours, reports, typical longest gap and region visitors."""
    return summary.fleet_by_type(summary_frame(spark, root))


def hourly_resampled_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each tanker's track on a regular hourly grid, NULL where it was not seen."""
    return summary.hourly_resampled(tanker_hour_frame(spark, root))


def dark_gaps(spark: SparkSession, root: str, min_gap: int = 6) -> DataFrame:
    """Reporting gaps of at least ``min_gap`` hours with the positions either side."""
    return summary.dark_gaps(tanker_hour_frame(spark, root), min_gap)


def destination_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a tanker's hourly declared destination."""
    return summary.destination_changes(tanker_hour_frame(spark, root))


def identity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ships whose name, call sign or IMO number changes over the period."""
    return summary.identity_changes(hourly.hourly_statics(raw_statics(spark, root)))
