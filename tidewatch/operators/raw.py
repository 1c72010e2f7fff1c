"""Checks and slices of the raw report tables: coverage, closed hours, traffic, repeats, lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch.operators.ingest import COVERAGE_BOX, within_box

# Sentinel coordinates meaning "no position available".
NO_LATITUDE, NO_LONGITUDE = 91.0, 181.0


def coverage_filter(positions: DataFrame, box=COVERAGE_BOX) -> DataFrame:
    """Rows inside the coverage box, edges included; NULL and sentinel positions dropped."""
    return positions.where(within_box(F.col("latitude"), F.col("longitude"), box))


def hour_before(hour: dt.datetime) -> Column:
    """Predicate on the hour key columns: the row's hour starts before ``hour``.

    Written as comparisons on the partition columns themselves, so it prunes
    hour folders and reaches the Parquet scan as pushed filters.
    """
    y, m, d, h = (F.col(c) for c in HOUR_COLS)
    return ((y < hour.year)
            | ((y == hour.year) & ((m < hour.month)
               | ((m == hour.month) & ((d < hour.day)
                  | ((d == hour.day) & (h < hour.hour)))))))


def hour_between(lo: dt.datetime, hi: dt.datetime) -> Column:
    """Predicate on the hour key columns: ``lo <= hour <= hi`` (whole hours)."""
    return ~hour_before(lo) & hour_before(hi + dt.timedelta(hours=1))


def truncate_hour(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def closed_hours(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows of hours that closed before the hour containing ``as_of`` (UTC)."""
    return df.where(hour_before(truncate_hour(as_of)))


def hourly_traffic(positions: DataFrame, box=COVERAGE_BOX) -> DataFrame:
    """Per hour: reports, distinct ships, reports without position, outside coverage, without heading."""
    lat, lon = F.col("latitude"), F.col("longitude")
    no_pos = lat.isNull() | lon.isNull() | (lat == NO_LATITUDE) | (lon == NO_LONGITUDE)
    outside = ~no_pos & ~within_box(lat, lon, box)
    return positions.groupBy(*HOUR_COLS).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("ship_id").alias("ships"),
        F.count_if(no_pos).cast("long").alias("no_position"),
        F.count_if(outside).cast("long").alias("outside_coverage"),
        F.count_if(F.col("true_heading") == 511).cast("long").alias("heading_unavailable"),
    )


def approx_hourly_ship_counts(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact report count and a HyperLogLog++ estimate of distinct ships.

    The sketch is fixed-size per hour and merges map-side, so the count never
    needs the hour's distinct ids in one place; ``rsd`` 0.01 keeps the
    estimate well within 5% of the exact count.
    """
    return positions.groupBy(*HOUR_COLS).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("ship_id", rsd).alias("ships"),
    )


def repeated_rows(df: DataFrame, source: str) -> DataFrame:
    """Per hour with identical repeated rows: rows, extra copies and ships affected."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (counted.groupBy(*HOUR_COLS).agg(
                F.sum("copies").alias("hour_rows"),
                (F.sum("copies") - F.count(F.lit(1))).alias("extra_rows"),
                F.count_distinct(F.when(F.col("copies") > 1, F.col("ship_id"))).alias("ships"))
            .where(F.col("extra_rows") > 0)
            .select(F.lit(source).alias("source"), *HOUR_COLS, "hour_rows", "extra_rows", "ships"))


def late_frames(frames: DataFrame, block_width: int = 1_000_000) -> DataFrame:
    """Frames with a report that landed after their hour had closed.

    A frame is late when an earlier-landed frame (smaller ``msg_offset``) was
    received at or after the end of the frame's own hour.  The running
    maximum of ``received_at`` in landing order is computed in two levels so
    no single task sees the whole feed: offsets are cut into ranges of
    ``block_width`` offsets (so at most that many frames per block), each
    block's maximum is one row of a small table whose exclusive prefix maximum
    is broadcast (one row per block, about 16 bytes each), and within a block
    a window over the block's own rows finishes the prefix.

    ``frames`` holds every landed frame: ``msg_offset``, ``received_at`` and
    ``kind``, NULL for those that gave no report.
    """
    width = max(1, int(block_width))
    blocks = frames.withColumn("block", F.floor(F.col("msg_offset") / width))
    prefix = blocks.groupBy("block").agg(F.max("received_at").alias("latest")).select(
        "block", F.max("latest").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before_block"))
    in_block = Window.partitionBy("block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = blocks.withColumn("within", F.max("received_at").over(in_block)).join(F.broadcast(prefix), "block")
    hour_end = F.date_trunc("hour", F.col("received_at")) + F.expr("INTERVAL 1 HOUR")
    return seen.where(F.col("kind").isNotNull() & (F.greatest("within", "before_block") >= hour_end)).drop(
        "block", "within", "before_block")


def late_report_hours(late: DataFrame) -> DataFrame:
    """Per hour with late frames: late positions, late statics and the last late offset."""
    from tidewatch.functions.columns import hour_key
    return (late.select(*hour_key("received_at"), "kind", "msg_offset")
            .groupBy(*HOUR_COLS).agg(
                F.count_if(F.col("kind") == "position").cast("long").alias("late_positions"),
                F.count_if(F.col("kind") == "static").cast("long").alias("late_statics"),
                F.max("msg_offset").alias("last_offset")))


def busiest_ships(positions: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` ship ids with the most rows, ties to the smaller id (a top-n report)."""
    return (positions.groupBy("ship_id").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("ship_id").asc()).limit(n).select("ship_id"))
