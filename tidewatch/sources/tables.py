"""Scans and sinks of Parquet tables.

Every reader passes a declared schema, so Spark neither infers types nor
lists more than it must; filters and projections applied later reach the
Parquet scan (``PushedFilters``, ``ReadSchema``) and hour predicates prune
hour partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.session import new_workspace, use_utc
from tidewatch.sources import parts


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data root (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables under ``root`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(sch.TABLES[name]).parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a dataset written by a job (partitioned, kept in parts or neither) with its schema."""
    log = parts.logged(spark, path)
    if log is not None:
        return parts.read_parts(spark, path, schema, log)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_hour_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by hour.

    A rebalance on the hour columns clusters each hour's rows into few tasks,
    so an hour folder gets few files, while adaptive execution splits an hour
    too big for one task instead of sending it all to one writer.
    """
    df.hint("rebalance", *HOUR_COLS).write.mode("overwrite").partitionBy(*HOUR_COLS).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a complete table to a new location (a full refresh)."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on executors that may be
    lost.  Unlike a checkpoint, which computes its last stage twice, this computes it once.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
