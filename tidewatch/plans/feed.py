"""Jobs over the landed feed and the raw report tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.operators import ingest, raw
from tidewatch.plans.pipeline import _stored, raw_positions, raw_statics
from tidewatch.session import new_workspace, use_utc
from tidewatch.sources.tables import read_parquet, read_table, write_hour_partitions, write_table

PERIOD_START = dt.datetime(2026, 2, 20, 0)
PERIOD_LAST_HOUR = dt.datetime(2026, 3, 9, 23)


def decoded_feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ingest.decode(read_table(spark, root, "ais_feed"))


def ingest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Typed position reports inside the coverage box, written partitioned by hour.

    Unreadable frames are quarantined to their own table in the same run, which
    decodes the feed once for both.
    """
    decoded = decoded_feed(spark, root).persist()
    ws = new_workspace(spark, "ingest_positions")
    try:
        write_table(ingest.rejects(decoded), f"{ws}/rejects")
        write_hour_partitions(ingest.positions(decoded), f"{ws}/positions")
    finally:
        decoded.unpersist()
    return read_parquet(spark, f"{ws}/positions", sch.POSITIONS)


def ingest_static(spark: SparkSession, root: str) -> DataFrame:
    """Typed identity and voyage reports, written partitioned by hour."""
    decoded = decoded_feed(spark, root)
    ws = new_workspace(spark, "ingest_static")
    write_hour_partitions(ingest.statics(decoded), f"{ws}/statics")
    return read_parquet(spark, f"{ws}/statics", sch.STATICS)


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Frames that cannot be read as a report, with the reason, written to their own table."""
    return _stored(ingest.rejects(decoded_feed(spark, root)), "feed_rejects", sch.REJECTS)


def late_report_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours that received reports after they had closed."""
    decoded = decoded_feed(spark, root)
    # A position frame yields a report only inside the coverage box.
    inside = ingest.within_box(F.col("position.latitude"), F.col("position.longitude"))
    kind = F.when(inside, "position").when(F.col("static").isNotNull(), "static")
    # The kinds are stored, so the payloads are read once for the two passes over the frames.
    frames = decoded.select("msg_offset", "received_at", kind.alias("kind"))
    late = raw.late_report_hours(raw.late_frames(_stored(frames, "landed_frames", frames.schema)))
    return _stored(late, "late_report_hours", late.schema)


def coverage_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw position reports inside the coverage box."""
    return raw.coverage_filter(raw_positions(spark, root))


def closed_hour_positions(spark: SparkSession, root: str,
                          as_of: dt.datetime = dt.datetime(2026, 3, 5, 12, 30)) -> DataFrame:
    """Raw position reports of the hours closed as of ``as_of``."""
    return raw.closed_hours(raw_positions(spark, root), as_of)


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: reports, ships, reports without position or outside coverage, missing headings."""
    return raw.hourly_traffic(raw_positions(spark, root))


def approx_hourly_ship_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: exact report count and approximate distinct ships."""
    return raw.approx_hourly_ship_counts(raw_positions(spark, root))


def repeated_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Identical repeated rows per hour in both raw tables."""
    return (raw.repeated_rows(raw_positions(spark, root), "position_reports")
            .unionByName(raw.repeated_rows(raw_statics(spark, root), "static_ship_data")))


def ship_raw_reports(spark: SparkSession, root: str, ship_ids: list[int] | None = None,
                     from_hour: dt.datetime = PERIOD_START,
                     to_hour: dt.datetime = PERIOD_LAST_HOUR) -> DataFrame:
    """Raw position reports of chosen ships within an hour range, in time order.

    Without ``ship_ids`` the two busiest ships are drilled into.  The ids and
    the hour range become literal predicates, so the Parquet scan reads only
    matching row groups (and hour folders, on a partitioned table).
    """
    pos = raw_positions(spark, root)
    if ship_ids is None:
        ship_ids = [r.ship_id for r in raw.busiest_ships(pos, 2).collect()]
    return (pos.where(F.col("ship_id").isin(ship_ids) & raw.hour_between(from_hour, to_hour))
            .orderBy("ship_id", "time"))
