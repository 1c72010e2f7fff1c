"""Joins whose most frequent keys are spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000
HOT_ROWS = 1000
SPREAD = 256


def frequent_keys(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """The at most ``HOT_KEYS`` most frequent keys with over ``HOT_ROWS`` rows each.

    ``sizes`` has one row per key and its number of rows ``n``.  Any other key holds
    less than one in ``HOT_KEYS`` of all rows, or few rows, and fits in one task.
    """
    return sizes.where(F.col("n") > HOT_ROWS).orderBy(F.col("n").desc(), *keys).limit(HOT_KEYS).select(*keys)


def spread_join(rows: DataFrame, groups: DataFrame, keys: list[str], hot: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, which has one row per key.

    Rows with a key in ``hot``, a small table, are dealt over ``SPREAD`` tasks by a
    hash of their values, and the group of such a key is copied to each of them.
    The result is that of the plain join.
    """
    copies = F.broadcast(hot.select(*keys, F.lit(SPREAD).alias("_copies")))
    share = F.when(F.col("_copies").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    shares = F.explode(F.sequence(F.lit(0), F.coalesce("_copies", F.lit(1)) - 1))
    dealt = rows.join(copies, keys, "left").withColumn("_share", share).drop("_copies")
    copied = groups.join(copies, keys, "left").withColumn("_share", shares).drop("_copies")
    return dealt.join(copied, [*keys, "_share"], how).drop("_share")
