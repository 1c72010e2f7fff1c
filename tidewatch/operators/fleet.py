"""The analyst's fleet table, its filters and pages, tracks and annotations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch

PAGE_SIZE = 25

FLEET_COLS = (["track", "track_comment", "ship_id", "last_contact", "type"]
              + [c for c in sch.SHIP_SUMMARY_COLS if c not in ("ship_id", "last_contact", "type")]
              + ["id"])

TRACK_COLS = ["ship_id", *HOUR_COLS, "latitude_mean", "longitude_mean", "name", "ship_id_count",
              "ship_id_count_static", "sog_mean", "cog_median", "destination_mode"]


def with_annotations(summary: DataFrame, annotations: DataFrame) -> DataFrame:
    """Ship summary joined with its annotation, if any, in fleet-table column order.

    Annotations of ships not in the summary are ignored.  Spark chooses the
    join strategy from the measured size of the annotation table (at most one
    row per ship), broadcasting it while it stays under the threshold.
    """
    ann = annotations.select("ship_id", "track", "track_comment")
    return summary.join(ann, "ship_id", "left").withColumn("id", F.col("ship_id")).select(*FLEET_COLS)


# Predicate tests for the fleet table.  Every test but blank() is false on NULL.

def _test(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def compare(col: str, op: str, value) -> Column:
    """Comparison of a column with a number or text: one of = <> < <= > >=."""
    c, v = F.col(col), F.lit(value)
    ops = {"=": c == v, "<>": c != v, "!=": c != v, "<": c < v, "<=": c <= v, ">": c > v, ">=": c >= v}
    return _test(ops[op])


def contains(col: str, s: str) -> Column:
    """``s`` is a case-sensitive substring of the value."""
    return _test(F.col(col).contains(s))


def date_prefix(p: str, col: str = "last_contact") -> Column:
    """The timestamp written 'YYYY-MM-DD HH:MM:SS' (UTC) starts with ``p``."""
    return _test(F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss").startswith(p))


def blank(col: str, dtype: str = "string") -> Column:
    """NULL, or (for text) empty after trimming spaces."""
    c = F.col(col)
    if dtype != "string":
        return c.isNull()
    return c.isNull() | (F.trim(c, F.lit(" ")) == "")


def default_watch_predicate() -> Column:
    """Labelled ships, or ships in the inland-sea box that went quiet for six hours or more."""
    return ~blank("track") | (compare("black_sea", ">", 0) & compare("max_time_gap", ">=", 6))


def filter_fleet(fleet: DataFrame, predicate: Column | None) -> DataFrame:
    """Rows meeting the predicate, built from the tests above; none keeps every row.

    SQL text is not accepted: there a test on NULL is neither true nor false, so
    its negation would drop rows that these tests keep.
    """
    if isinstance(predicate, str):
        raise TypeError("build the predicate with compare, contains, date_prefix and blank")
    return fleet if predicate is None else fleet.where(predicate)


def sort_fleet(fleet: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by ``(column, ascending)`` keys with NULLs last, ties by ``ship_id``."""
    order = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys]
    if "ship_id" not in [c for c, _ in keys]:
        order.append(F.col("ship_id").asc())
    return fleet.orderBy(*order)


def page(fleet: DataFrame, n: int, size: int = PAGE_SIZE) -> DataFrame:
    """Page ``n`` (0-based) of ``size`` rows of a sorted table; plans as a top-k."""
    return fleet.offset(n * size).limit(size) if n else fleet.limit(size)


def fleet_table(summary: DataFrame, annotations: DataFrame, predicate: Column | None = None,
                sort: Sequence[tuple[str, bool]] = (("max_time_gap", False),), page_no: int = 0,
                page_size: int = PAGE_SIZE) -> DataFrame:
    """Annotated summary, filtered, sorted and paged."""
    fleet = filter_fleet(with_annotations(summary, annotations), predicate)
    return page(sort_fleet(fleet, sort), page_no, page_size)


def ship_track(tanker_hours: DataFrame, ship_ids: DataFrame | Sequence[int]) -> DataFrame:
    """Hourly track rows of the ships in ``ship_ids``, in time order.

    Given ids become a filter that reaches the scan of a stored table.  A
    DataFrame with ``ship_id`` is semi-joined, which keeps each track row once
    however often its id is listed.
    """
    if isinstance(ship_ids, DataFrame):
        ids = ship_ids.select("ship_id").where(F.col("ship_id").isNotNull())
        found = tanker_hours.join(ids, "ship_id", "left_semi")
    else:
        found = tanker_hours.where(F.col("ship_id").isin(*map(int, ship_ids)))
    return found.select(*TRACK_COLS).orderBy("ship_id", *HOUR_COLS)


def apply_edits(annotations: DataFrame, edits: DataFrame) -> DataFrame:
    """Keyed upsert of annotation edits; rows left with both fields NULL are dropped.

    Each ship's latest edit (by ``edited_at``, ties to the larger ``edit_id``)
    replaces its row, NULLs included; ships without edits keep theirs.  The
    latest edit is a ``max`` over a struct, so a ship with many edits is
    combined map-side.
    """
    latest = (edits.groupBy("ship_id")
              .agg(F.max(F.struct("edited_at", "edit_id", "track", "track_comment")).alias("e"))
              .select(F.col("e.track").alias("track"), F.col("e.track_comment").alias("track_comment"),
                      "ship_id"))
    cols = [c for c, _ in sch.ANNOTATION_SPEC]
    kept = annotations.join(latest.select("ship_id"), "ship_id", "left_anti").select(*cols)
    merged = kept.unionByName(latest)
    return merged.where(F.col("track").isNotNull() | F.col("track_comment").isNotNull())
