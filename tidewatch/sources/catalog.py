"""Atomic publication of rebuilt tables.

A rebuilt table is written to a fresh folder and only then published by
appending one row to a small ``_published`` log next to the state.  Readers
resolve a table name to its latest published folder, so they see either the
previous complete version or the new complete one, never a half-written or
deleted table.  The same log pattern records completed batch runs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.parts import try_read
from tidewatch.sources.tables import read_parquet

_PUBLISHED = "table string, seq bigint, path string, as_of timestamp, source bigint"
_RUNS = "job string, as_of timestamp, finished_at timestamp"


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def new_version_path(state_dir: str, table: str) -> str:
    return f"{state_dir}/{table}/v-{uuid.uuid4().hex}"


def read_current(spark: SparkSession, state_dir: str, table: str, schema) -> DataFrame | None:
    """The latest published version of ``table``, or None."""
    path = current(spark, state_dir, table)
    return None if path is None else read_parquet(spark, path, schema)


def publish(spark: SparkSession, state_dir: str, table: str, path: str, as_of: dt.datetime,
            source: int | None = None) -> None:
    """Make ``path`` (completely written) the current version of ``table``.

    ``source`` may record which change of another table it was made from.
    """
    log = try_read(spark, f"{state_dir}/_published", _PUBLISHED)
    seq = 0
    if log is not None:
        last = log.where(F.col("table") == table).agg(F.max("seq")).first()[0]
        seq = 0 if last is None else last + 1
    (spark.createDataFrame([(table, seq, path, _utc(as_of), source)], _PUBLISHED)
     .coalesce(1).write.mode("append").parquet(f"{state_dir}/_published"))


def _latest(spark: SparkSession, state_dir: str, table: str) -> Row | None:
    log = try_read(spark, f"{state_dir}/_published", _PUBLISHED)
    return None if log is None else log.where(F.col("table") == table).orderBy(F.col("seq").desc()).first()


def current(spark: SparkSession, state_dir: str, table: str) -> str | None:
    """Folder of the latest published version of ``table``, or None."""
    row = _latest(spark, state_dir, table)
    return None if row is None else row["path"]


def current_source(spark: SparkSession, state_dir: str, table: str) -> int | None:
    """The ``source`` given with the latest published version of ``table``, or None."""
    row = _latest(spark, state_dir, table)
    return None if row is None else row["source"]


def record_run(spark: SparkSession, state_dir: str, job: str, as_of: dt.datetime) -> None:
    """Append a completed run of ``job`` for ``as_of`` to the run log."""
    (spark.createDataFrame([(job, _utc(as_of), dt.datetime.now(dt.timezone.utc))], _RUNS)
     .coalesce(1).write.mode("append").parquet(f"{state_dir}/_runs"))


def last_run(spark: SparkSession, state_dir: str, job: str) -> dt.datetime | None:
    """``as_of`` of the latest completed run of ``job``, or None."""
    log = try_read(spark, f"{state_dir}/_runs", _RUNS)
    if log is None:
        return None
    last = log.where(F.col("job") == job).agg(F.max("as_of")).first()[0]
    return None if last is None else last.replace(tzinfo=None)
