"""Continuous ingestion of the landed feed, hourly rollups as hours close, and alerts on unusual tankers.

Ingestion parses each landed frame once and writes positions, statics and rejects
from it.  Each micro-batch is a part of its table, counted under the number of the
batch (:mod:`tidewatch.sources.parts`), so a batch that is delivered again after a
stop replaces what it wrote before: no frame is lost or repeated.  An output folder
belongs to one checkpoint.  Frames that land late are ordinary rows of a later batch.

The rollups follow the log of these parts, which tells the hours that received
rows and how many.  Each micro-batch runs :func:`tidewatch.plans.refresh.refresh_hours`
for those hours, plus hours held back as open before: hours that closed (by the
clock) and whose raw row count changed are recomputed from their raw rows and
replaced, so a late frame updates its hour instead of being dropped.  Raw rows of
other hours are not read.  Keeping medians and modes exact this way needs no
unbounded streaming state: the raw table is the state.

The anomaly table records which change of the tanker-hours it was made from.
While that is not the latest one a rebuild is owed, also after a stop.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.operators import ingest
from tidewatch.operators.raw import truncate_hour
from tidewatch.plans import refresh
from tidewatch.plans.refresh import utc_now
from tidewatch.sources import catalog, parts
from tidewatch.sources.tables import read_parquet

Clock = Callable[[], dt.datetime]


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed frames (msg_offset, received_at, payload) as a stream, oldest files first.

    ``max_files_per_trigger`` bounds the files of one micro-batch (all new
    files by default).
    """
    reader = spark.readStream.schema(sch.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def triggered(writer: DataStreamWriter, available_now: bool, every: str) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def _parsed(batch: DataFrame) -> DataFrame:
    """The decoded frames of a micro-batch, with the payload only of those that cannot be read.

    Frames are dealt out before they are parsed, so a few large files keep every core busy.
    """
    decoded = ingest.decode(batch.repartition(batch.sparkSession.sparkContext.defaultParallelism))
    return decoded.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def start_ingest(frames: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start ingestion into ``positions``, ``statics`` and ``rejects`` under ``out_dir``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = _parsed(batch).persist()
        outputs = {"positions": ingest.positions, "statics": ingest.statics, "rejects": ingest.rejects}
        try:
            for name, rows_of in outputs.items():
                parts.write_part(rows_of(decoded), f"{out_dir}/{name}", key=str(batch_id))
        finally:
            decoded.unpersist()

    return triggered(frames.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{checkpoint_dir}/ingest"),
                      available_now, "1 minute")


def run_ingest(frames: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Process every frame landed so far and stop (a catch-up run of the continuous job)."""
    start_ingest(frames, out_dir, checkpoint_dir, available_now=True).awaitTermination()


def raw_sinks(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Batch views of the position and static reports ingested so far."""
    return (read_parquet(spark, f"{out_dir}/positions", sch.POSITIONS),
            read_parquet(spark, f"{out_dir}/statics", sch.STATICS))


def start_rollups(spark: SparkSession, out_dir: str, state_dir: str, checkpoint_dir: str,
                  clock: Clock = utc_now, tanker_hours_path: str | None = None, anomaly_seed: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Follow the ingested reports and keep the hourly rollups (and tanker-hours) of closed hours current.

    ``clock`` gives the time that decides which hours are closed; it is the
    wall clock for a live feed.  With ``tanker_hours_path`` the tanker-hours of
    every recomputed hour are replaced as well, so a ship-hour whose static report
    lands late appears when it arrives.  With ``anomaly_seed`` too, the ship
    summary and the anomalies under ``state_dir`` are rebuilt after each change.
    """
    log = lambda name: spark.readStream.schema(parts.LOG).parquet(f"{out_dir}/{name}/_parts").select(*HOUR_COLS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = {tuple(r) for r in batch.distinct().collect()}
        _roll_up(spark, out_dir, state_dir, touched, clock(), tanker_hours_path, anomaly_seed)

    changes = log("positions").unionByName(log("statics"))
    return triggered(changes.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{checkpoint_dir}/rollups"),
                      available_now, "5 minutes")


def start_hour_clock(spark: SparkSession, out_dir: str, state_dir: str, checkpoint_dir: str,
                     clock: Clock = utc_now, tanker_hours_path: str | None = None, anomaly_seed: int | None = None,
                     every: str = "5 minutes") -> StreamingQuery:
    """Beside a live :func:`start_rollups`, roll up hours that close while no file lands."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def on_tick(batch: DataFrame, batch_id: int) -> None:
        _roll_up(spark, out_dir, state_dir, set(), clock(), tanker_hours_path, anomaly_seed)

    return triggered(ticks.writeStream.foreachBatch(on_tick).option("checkpointLocation", f"{checkpoint_dir}/clock"),
                      False, every)


_PENDING = T.StructType([T.StructField(c, T.LongType()) for c in HOUR_COLS])


# The rollup stream and the hour clock take turns.
_turn = threading.Lock()


def _roll_up(spark: SparkSession, out_dir: str, state_dir: str, touched: set[tuple], now: dt.datetime,
             tanker_hours_path: str | None, anomaly_seed: int | None = None) -> None:
    """Bring the touched hours, and those held back before, up to date if they have closed.

    The list of held-back hours changes only after all tables are written, and a
    stopped micro-batch is delivered again, so no hour is lost; an hour
    written twice ends the same.  Tanker-hours are rebuilt for every such
    hour, not only where a rollup changed in this run.
    """
    with _turn:
        held = set(_pending(spark, state_dir))
        candidates = sorted(touched | held)
        boundary = truncate_hour(now)
        closed = [h for h in candidates if dt.datetime(*h) < boundary]
        if closed:
            logs = (parts.logged(spark, f"{out_dir}/{name}") for name in ("positions", "statics"))
            raw = (rows.where(parts.in_hours(closed)) for rows in raw_sinks(spark, out_dir))
            refresh.refresh_hours(*raw, state_dir, now, closed,
                                  tuple(parts.rows_by_hour(log) for log in logs))
            if tanker_hours_path is not None:
                refresh.refresh_tanker_hours(spark, state_dir, set(closed), tanker_hours_path)
        if tanker_hours_path is not None and anomaly_seed is not None:
            _rebuild_if_owed(spark, state_dir, tanker_hours_path, now, anomaly_seed)
        still_open = candidates[len(closed):]
        if set(still_open) != held:
            _save_pending(spark, state_dir, still_open, now)


def _rebuild_if_owed(spark: SparkSession, state_dir: str, tanker_hours_path: str, now: dt.datetime, seed: int) -> None:
    """Rebuild ship summary and anomalies unless they were made from the latest tanker-hours."""
    change = parts.last_change(spark, tanker_hours_path)
    if change >= 0 and catalog.current_source(spark, state_dir, "anomalies") != change:
        hours = read_parquet(spark, tanker_hours_path, sch.TANKER_HOURS)
        refresh.rebuild_ship_tables(hours, state_dir, now, seed, change)


def _pending(spark: SparkSession, state_dir: str) -> list[tuple]:
    """Hours that had raw rows but were still open at the last rollup batch."""
    df = catalog.read_current(spark, state_dir, "pending_hours", _PENDING)
    return [] if df is None else [tuple(r) for r in df.collect()]


def _save_pending(spark: SparkSession, state_dir: str, hours: list[tuple], now: dt.datetime) -> None:
    path = catalog.new_version_path(state_dir, "pending_hours")
    spark.createDataFrame(hours, _PENDING).coalesce(1).write.parquet(path)
    catalog.publish(spark, state_dir, "pending_hours", path, now)


def run_rollups(spark: SparkSession, out_dir: str, state_dir: str, checkpoint_dir: str, clock: Clock = utc_now,
                tanker_hours_path: str | None = None, anomaly_seed: int | None = None) -> None:
    """Roll up everything ingested so far and stop."""
    start_rollups(spark, out_dir, state_dir, checkpoint_dir, clock, tanker_hours_path, anomaly_seed).awaitTermination()
    # Hours that closed since the last landed file are picked up without new input.
    _roll_up(spark, out_dir, state_dir, set(), clock(), tanker_hours_path, anomaly_seed)
