"""Scalar and aggregate column builders.

Everything here composes built-in ``pyspark.sql.functions`` so it stays in
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch import HOUR_COLS


def hour_key(ts: Column | str) -> list[Column]:
    """UTC year, month, day and hour of a timestamp, as BIGINT partition keys."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(ts).cast("long").alias("year"),
        F.month(ts).cast("long").alias("month"),
        F.dayofmonth(ts).cast("long").alias("day"),
        F.hour(ts).cast("long").alias("hour"),
    ]


def hour_start(prefix: str = "") -> Column:
    """UTC timestamp of the start of the hour given by the hour key columns."""
    y, m, d, h = (F.col(prefix + c) for c in HOUR_COLS)
    return F.make_timestamp(y.cast("int"), m.cast("int"), d.cast("int"), h.cast("int"),
                            F.lit(0), F.lit(0), F.lit("UTC"))


def round3(c: Column) -> Column:
    """Round half to even at 3 decimals, as ``rint(x * 1000) / 1000``; -0.0 becomes 0.0."""
    return F.rint(c * F.lit(1000.0)) / F.lit(1000.0) + F.lit(0.0)


def round_doubles(df: DataFrame) -> DataFrame:
    """Apply :func:`round3` to every DOUBLE column, keeping column order."""
    return df.select(*[
        round3(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def diagonal(dx: Column, dy: Column) -> Column:
    """Planar length in degrees of a (dx, dy) step; NULL if either is NULL."""
    return F.sqrt(dx * dx + dy * dy)


def extent_diagonal(prefix: str = "") -> Column:
    """Diagonal of a latitude/longitude min-max box, in planar degrees."""
    return diagonal(F.col(prefix + "longitude_max") - F.col(prefix + "longitude_min"),
                    F.col(prefix + "latitude_max") - F.col(prefix + "latitude_min"))


def earliest(value: str, order: Column | str) -> Column:
    """Value of ``value`` on the earliest row by ``order`` where it is not NULL.

    Rows tied on ``order`` give the smallest value.  A ``min`` over a struct
    is a plain declarative aggregate: it combines map-side and needs no sort.
    """
    order = F.col(order) if isinstance(order, str) else order
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct(order.alias("o"), v.alias("v")))).getField("v")


def mode(value: str) -> Column:
    """Most frequent non-NULL value, ties to the smallest (text by code point)."""
    return F.mode(F.col(value), deterministic=True)


def top_modes(df: DataFrame, keys: list[str], cols: list[str], k: int = 3) -> DataFrame:
    """The ``k`` most frequent values of each column in ``cols`` per group.

    Values are ranked by count descending, then value ascending; NULLs are
    not values.  With fewer than ``k`` distinct values the last one repeats,
    and a group with none gets NULL.  Output columns are ``<col>_mode1`` ..
    ``<col>_mode<k>``.

    Counts are computed first by ``(keys, column, value)`` with map-side
    combining; the ranking is a window ``row_number`` filtered to ``k``, which
    Spark plans as a group limit on a sorted (spillable) partition.  A busy
    group with very many distinct values (radio states change with nearly
    every report) therefore never has its values collected in memory.
    """
    votes = (
        df.select(*keys, F.inline(F.array(*[
            F.struct(F.lit(i).alias("slot"), F.col(c).cast("long").alias("value"))
            for i, c in enumerate(cols)])))
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "slot", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(*keys, "slot").orderBy(F.col("n").desc(), F.col("value").asc())
    top = votes.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    picks = []
    for i, _ in enumerate(cols):
        picks.append(F.max(F.when(F.col("slot") == i, F.col("r"))).alias(f"_d{i}"))
        for j in range(1, k + 1):
            picks.append(F.max(F.when((F.col("slot") == i) & (F.col("r") == j), F.col("value"))).alias(f"_v{i}_{j}"))
    ranked = top.groupBy(*keys).agg(*picks)
    out = []
    for i, c in enumerate(cols):
        d = F.col(f"_d{i}")
        for j in range(1, k + 1):
            # With d < j distinct values, rank j repeats the last one (rank d).
            pick = F.when(d >= j, F.col(f"_v{i}_{j}"))
            for last in range(j - 1, 0, -1):
                pick = pick.when(d == last, F.col(f"_v{i}_{last}"))
            out.append(pick.alias(f"{c}_mode{j}"))
    return ranked.select(*keys, *out)
