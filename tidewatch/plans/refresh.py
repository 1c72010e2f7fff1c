"""Incremental hourly rollups and the scheduled batch cycle.

``refresh_hours`` keeps the two hourly rollup tables equal to the rollups of
all raw rows of closed hours.  Raw tables are append-only, so an hour needs
recomputing exactly when its raw row count differs from the count its rollup
covers (``sum(ship_id_count)``): new hours, and hours that received late rows
after they were rolled up.  Only those hours are replaced, each as a whole once its
new rows are complete (see :mod:`tidewatch.sources.parts`), so a rerun on the same
input writes nothing and an hour never holds two rollups.  Medians and modes cannot be merged from a
finished rollup, which is why a changed hour is recomputed from its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.operators import anomaly, hourly, summary, tanker
from tidewatch.operators.raw import hour_before, truncate_hour
from tidewatch.sources import catalog, parts
from tidewatch.sources.tables import read_parquet, write_table

END_OF_PERIOD = dt.datetime(2026, 3, 10, 0)
FIRST_CYCLE = dt.datetime(2026, 2, 20, 1)


def utc_lit(ts: dt.datetime):
    """A naive UTC datetime as a timestamp literal, independent of the machine's time zone."""
    return F.lit(ts.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def _changed_hours(counts: DataFrame, rolled: DataFrame | None, boundary: dt.datetime,
                   candidates: list[tuple] | None) -> list[tuple]:
    """Closed hours whose number of raw rows (``counts``) is not what their rollup covers."""
    if candidates is not None:
        among = _hours_frame(counts.sparkSession, candidates)
        counts = counts.join(among, list(HOUR_COLS), "left_semi")
        rolled = None if rolled is None else rolled.where(parts.in_hours(candidates))
    changed = counts.where(hour_before(boundary))
    if rolled is not None:
        done = rolled.groupBy(*HOUR_COLS).agg(F.sum("ship_id_count").alias("done"))
        changed = changed.join(done, list(HOUR_COLS), "left").where(~F.col("done").eqNullSafe(F.col("n")))
    return [tuple(r) for r in changed.select(*HOUR_COLS).collect()]


def _counted(raw: DataFrame, candidates: list[tuple] | None) -> DataFrame:
    """Number of raw rows of each hour, from the rows themselves."""
    if candidates is not None:
        raw = raw.join(_hours_frame(raw.sparkSession, candidates), list(HOUR_COLS), "left_semi")
    return raw.groupBy(*HOUR_COLS).agg(F.count(F.lit(1)).alias("n"))


def _hours_frame(spark: SparkSession, hours: list[tuple]) -> DataFrame:
    return spark.createDataFrame(hours, "year bigint, month bigint, day bigint, hour bigint")


def _rolled(spark: SparkSession, path: str, schema) -> DataFrame | None:
    log = parts.logged(spark, path)
    return None if log is None else parts.read_parts(spark, path, schema, log)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def refresh_rollup(raw: DataFrame, rollup_path: str, schema, rollup, boundary: dt.datetime,
                   candidates: list[tuple] | None = None, counts: DataFrame | None = None) -> list[tuple]:
    """Recompute the hours of one rollup table whose raw rows changed; returns those hours.

    The list of changed hours has one row per hour of the period and selects the
    raw rows to roll up (and prunes raw hour folders when the raw table is
    partitioned).  With ``candidates`` only those hours are compared.  ``counts``
    (``year, month, day, hour, n``) gives the number of raw rows where it is known;
    otherwise they are counted.
    """
    if candidates == []:
        return []
    spark = raw.sparkSession
    hours = _changed_hours(_counted(raw, candidates) if counts is None else counts,
                           _rolled(spark, rollup_path, schema), boundary, candidates)
    if hours:
        selected = raw.join(F.broadcast(_hours_frame(spark, hours)), list(HOUR_COLS), "left_semi")
        parts.write_part(rollup(selected), rollup_path, hours=hours)
    return hours


def refresh_hours(positions: DataFrame, statics: DataFrame, state_dir: str, as_of: dt.datetime | None = None,
                  candidates: list[tuple] | None = None,
                  counts: tuple[DataFrame | None, DataFrame | None] = (None, None)) -> set[tuple]:
    """Bring ``<state_dir>/hourly_positions`` and ``hourly_statics`` up to date as of ``as_of`` (now by default).

    An hour is closed when it starts before the hour containing ``as_of``;
    open hours are held back and picked up by a later run.  ``candidates``
    limits the comparison to those hours (None compares every hour); ``counts``
    are the raw row counts of both tables, as :func:`refresh_rollup` takes them.
    Returns the hours recomputed in either table.
    """
    boundary = truncate_hour(as_of or utc_now())
    tables = [(positions, "hourly_positions", sch.HOURLY_POSITIONS, hourly.hourly_positions, counts[0]),
              (statics, "hourly_statics", sch.HOURLY_STATICS, hourly.hourly_statics, counts[1])]
    return {h for raw, name, schema, rollup, n in tables
            for h in refresh_rollup(raw, f"{state_dir}/{name}", schema, rollup, boundary, candidates, n)}


def rollups(spark: SparkSession, state_dir: str) -> tuple[DataFrame | None, DataFrame | None]:
    return (_rolled(spark, f"{state_dir}/hourly_positions", sch.HOURLY_POSITIONS),
            _rolled(spark, f"{state_dir}/hourly_statics", sch.HOURLY_STATICS))


def refresh_tanker_hours(spark: SparkSession, state_dir: str, hours: set[tuple], out_path: str) -> None:
    """Recompute the tanker-hour partitions of ``hours`` from the stored rollups.

    An hour left without tankers becomes empty.  Running it again for the same
    hours changes nothing.
    """
    pos, stat = rollups(spark, state_dir)
    if not hours or pos is None or stat is None:
        return
    th = tanker.tanker_hours(*(rollup.where(parts.in_hours(sorted(hours))) for rollup in (pos, stat)))
    parts.write_part(th, out_path, hours=sorted(hours))


def batch_cycle(positions: DataFrame, statics: DataFrame, state_dir: str,
                as_of: dt.datetime | None = None, seed: int = 42) -> DataFrame:
    """One scheduled run: refresh the rollups, then rebuild tanker-hours, summary and anomalies.

    Each rebuilt table is written to a new folder and published only when
    complete (see :mod:`tidewatch.sources.catalog`).  Returns the new summary.
    """
    spark, as_of = positions.sparkSession, as_of or utc_now()
    refresh_hours(positions, statics, state_dir, as_of)
    pos, stat = rollups(spark, state_dir)
    th_path = catalog.new_version_path(state_dir, "tanker_hours")
    if pos is None or stat is None:
        th = spark.createDataFrame([], sch.TANKER_HOURS)
    else:
        th = tanker.tanker_hours(pos, stat)
    write_table(th, th_path, tuple(HOUR_COLS))
    catalog.publish(spark, state_dir, "tanker_hours", th_path, as_of)

    return rebuild_ship_tables(read_parquet(spark, th_path, sch.TANKER_HOURS), state_dir, as_of, seed)


def rebuild_ship_tables(tanker_hours: DataFrame, state_dir: str, as_of: dt.datetime, seed: int = 42,
                        source: int | None = None) -> DataFrame:
    """Rebuild the ship summary and then the anomalies, publishing each when complete; returns the summary."""
    spark = tanker_hours.sparkSession
    sm_path = catalog.new_version_path(state_dir, "ship_summary")
    write_table(summary.ship_summary(tanker_hours), sm_path, ("type",))
    catalog.publish(spark, state_dir, "ship_summary", sm_path, as_of, source)
    ship_summary = read_parquet(spark, sm_path, sch.SHIP_SUMMARY)

    an_path = catalog.new_version_path(state_dir, "anomalies")
    if ship_summary.isEmpty():
        flagged = spark.createDataFrame([], sch.ANOMALIES)
    else:
        z = anomaly.standardize(ship_summary.select("ship_id", *anomaly.FEATURES), anomaly.FEATURES)
        flagged, _ = anomaly.detect(z, anomaly.FEATURES, seed)
    flagged.write.mode("overwrite").parquet(an_path)
    catalog.publish(spark, state_dir, "anomalies", an_path, as_of, source)
    return ship_summary


def replay_cycles(positions: DataFrame, statics: DataFrame, state_dir: str,
                  first: dt.datetime, last: dt.datetime, seed: int = 42) -> DataFrame:
    """Run the batch cycle once per hour from ``first`` to ``last``, as the schedule would.

    Run ``h`` sees only raw rows received before ``h``.  Completed runs are
    logged, and a restarted replay continues with the first run not logged.
    Returns the final ship summary.
    """
    spark = positions.sparkSession
    done = catalog.last_run(spark, state_dir, "batch_cycle")
    h = first if done is None else done + dt.timedelta(hours=1)
    result = None
    while h <= last:
        ts = utc_lit(h)
        result = batch_cycle(positions.where(F.col("time") < ts), statics.where(F.col("time") < ts),
                             state_dir, h, seed)
        catalog.record_run(spark, state_dir, "batch_cycle", h)
        h += dt.timedelta(hours=1)
    if result is None:
        path = catalog.current(spark, state_dir, "ship_summary")
        result = read_parquet(spark, path, sch.SHIP_SUMMARY) if path else spark.createDataFrame([], sch.SHIP_SUMMARY)
    return result


# Jobs over a data root ----------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    from tidewatch.plans.pipeline import raw_positions, raw_statics
    return raw_positions(spark, root), raw_statics(spark, root)


def refresh_hours_job(spark: SparkSession, root: str, state_dir: str | None = None,
                      as_of: dt.datetime = END_OF_PERIOD) -> DataFrame:
    """Refresh the rollup tables under ``state_dir`` (a new one by default); returns the position rollup."""
    from tidewatch.session import new_workspace
    state_dir = state_dir or new_workspace(spark, "rollups")
    pos, stat = _raw(spark, root)
    refresh_hours(pos, stat, state_dir, as_of)
    table, _ = rollups(spark, state_dir)
    return table.select(*sch.HOURLY_POSITION_COLS) if table is not None else spark.createDataFrame(
        [], sch.HOURLY_POSITIONS)


def hourly_batch_cycle(spark: SparkSession, root: str, state_dir: str | None = None,
                       as_of: dt.datetime = END_OF_PERIOD) -> DataFrame:
    """One scheduled batch run over the raw tables under ``root``; returns the new ship summary."""
    from tidewatch.session import new_workspace
    state_dir = state_dir or new_workspace(spark, "batch_state")
    pos, stat = _raw(spark, root)
    return batch_cycle(pos, stat, state_dir, as_of)


def replay_hourly_cycles(spark: SparkSession, root: str, state_dir: str | None = None,
                         first: dt.datetime = FIRST_CYCLE, last: dt.datetime = END_OF_PERIOD) -> DataFrame:
    """The batch cycle once per hour across the period; returns the final ship summary."""
    from tidewatch.session import new_workspace
    state_dir = state_dir or new_workspace(spark, "replay_state")
    pos, stat = _raw(spark, root)
    return replay_cycles(pos, stat, state_dir, first, last)
