"""Tables written in parts that count only once they are logged.

A part is a folder ``part=<id>`` below the table, itself partitioned by hour where
the table has hours.  When all its files are written, one small file is added to
the table's log, with a row for each hour of the part: its ``key``, a running
number and how many rows the hour has.  The latest part logged under a key
replaces those before it.  So readers see the old content or the new one, never a
mixture, and a part written again after a stop counts once.

Hourly tables use the hour as key: each hour comes from the latest part that was
written for it, and an hour that lost all its rows is logged with none.  Ingested
reports use the number of the batch as key: each batch adds its rows.

Parts that were replaced stay in storage until the user's retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch import HOUR_COLS

HOURS = "year long, month long, day long, hour long"
LOG = f"key string, seq long, part string, n_rows long, {HOURS}"


def schema_of(columns: str) -> T.StructType:
    """The schema written as ``name type, ...``."""
    return T.StructType.fromDDL(columns)


def try_read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The dataset at ``path`` read with ``schema``, or None if nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def logged(spark: SparkSession, path: str) -> DataFrame | None:
    """Log rows that count now, or None if the table at ``path`` is not kept in parts."""
    log = try_read(spark, f"{path}/_parts", LOG)
    if log is None:
        return None
    latest = log.groupBy("key").agg(F.max("seq").alias("seq"))
    return log.join(latest, ["key", "seq"])


def last_change(spark: SparkSession, path: str) -> int:
    """Number of the latest part of the table, -1 if there is none."""
    log = try_read(spark, f"{path}/_parts", LOG)
    return -1 if log is None else log.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0]


def write_part(df: DataFrame, path: str, key: str | None = None, hours: list[tuple] | None = None) -> list[tuple]:
    """Write ``df`` as a new part and log it; returns the hours logged.

    With ``key`` the whole part counts under that key.  Otherwise it becomes the
    content of the given ``hours``, those included of which ``df`` has no row.
    A rebalance gives each hour few files, and splits an hour too big for one task.
    """
    spark, part = df.sparkSession, uuid.uuid4().hex
    by_hour = [c for c in HOUR_COLS if c in df.columns]
    schema = T.StructType([*df.schema.fields, T.StructField("part", T.StringType())])
    target = f"{path}/part={part}"
    if by_hour:
        df.hint("rebalance", *by_hour).write.partitionBy(*by_hour).parquet(target)
    else:
        df.write.parquet(target)
    written = spark.read.schema(schema).option("basePath", path).parquet(target).groupBy(*by_hour).agg(
        F.count(F.lit(1)).alias("n_rows"))
    if hours is not None:
        written = spark.createDataFrame(hours, HOURS).join(written, by_hour, "left")
    seq = last_change(spark, path) + 1
    name = F.lit(key) if key is not None else F.concat_ws("-", *HOUR_COLS)
    hour = [F.col(c) if c in by_hour else F.lit(None).cast("long").alias(c) for c in HOUR_COLS]
    rows = written.select(name.alias("key"), F.lit(seq).cast("long").alias("seq"), F.lit(part).alias("part"),
                          F.coalesce("n_rows", F.lit(0)).alias("n_rows"), *hour)
    found = rows.collect()
    spark.createDataFrame(found, LOG).coalesce(1).write.mode("append").parquet(f"{path}/_parts")
    return [tuple(r[c] for c in HOUR_COLS) for r in found]


def read_parts(spark: SparkSession, path: str, schema: T.StructType, log: DataFrame) -> DataFrame:
    """The rows that count now; ``log`` comes from :func:`logged`."""
    full = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    by = ["part", *(c for c in HOUR_COLS if c in schema.names)]
    return (spark.read.schema(full).parquet(path).join(log.select(*by), by, "left_semi")
            .select(*schema.names))


def in_hours(hours: list[tuple]) -> Column:
    """True for rows of the given hours.

    On a table kept in parts by hour this selects folders, so the files of other hours are not read.
    """
    listed = ", ".join(f"({', '.join(f'{n}L' for n in hour)})" for hour in hours)
    return F.expr(f"({', '.join(HOUR_COLS)}) IN ({listed})")


def rows_by_hour(log: DataFrame) -> DataFrame:
    """Rows of each hour, from the log alone: ``year, month, day, hour, n``."""
    return log.groupBy(*HOUR_COLS).agg(F.sum("n_rows").alias("n"))
