"""Analyst-facing jobs: the fleet table, tracks, annotations, watchlists and map layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import HOUR_COLS
from tidewatch import schemas as sch
from tidewatch.functions.columns import hour_start
from tidewatch.functions.geo import box_geojson, inside_polygon, polygon_geojson
from tidewatch.operators import fleet
from tidewatch.plans import refresh
from tidewatch.plans.pipeline import raw_positions, summary_frame, tanker_hour_frame
from tidewatch.session import new_workspace, use_utc
from tidewatch.sources import catalog
from tidewatch.sources.tables import read_parquet, read_table
from tidewatch.sources.watchlists import parse_watchlists

# Grid cell size (degrees) used to pair points with the areas whose bounding box covers them.
AREA_CELL_DEGREES = 1.0

CSV_TIME = "yyyy-MM-dd HH:mm:ss"


def _stored_or(build, spark: SparkSession, root: str, state_dir: str | None, table: str, schema) -> DataFrame:
    """The version of ``table`` published under ``state_dir``, or else what ``build`` makes from the raw tables."""
    found = None if state_dir is None else catalog.read_current(spark, state_dir, table, schema)
    return build(spark, root) if found is None else found


def _summary(spark: SparkSession, root: str, state_dir: str | None) -> DataFrame:
    return _stored_or(summary_frame, spark, root, state_dir, "ship_summary", sch.SHIP_SUMMARY)


def _annotations(spark: SparkSession, root: str, state_dir: str | None) -> DataFrame:
    raw = lambda spark, root: read_table(spark, root, "track_comment")
    return _stored_or(raw, spark, root, state_dir, "track_comment", sch.ANNOTATIONS)


def _annotated(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return fleet.with_annotations(_summary(spark, root, state_dir), _annotations(spark, root, state_dir))


def fleet_table(spark: SparkSession, root: str, predicate: Column | None = None,
                sort: Sequence[tuple[str, bool]] = (("max_time_gap", False),), page_no: int = 0,
                state_dir: str | None = None) -> DataFrame:
    """One page (25 rows) of the annotated fleet table, filtered and sorted.

    With ``state_dir`` the summary and annotations published there are read, as
    :func:`tidewatch.plans.refresh.batch_cycle` and :func:`publish_annotations`
    leave them; without it they are computed from the raw tables.
    """
    use_utc(spark)
    return fleet.fleet_table(_summary(spark, root, state_dir), _annotations(spark, root, state_dir),
                             predicate, sort, page_no)


def publish_annotations(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Apply the annotation edits, publish the result, and return the whole fleet with it.

    The previous snapshot stays current until the new one is complete.  Without
    a published ship summary under ``state_dir`` the batch cycle runs first.
    """
    use_utc(spark)
    state_dir = state_dir or new_workspace(spark, "batch_state")
    if catalog.current(spark, state_dir, "ship_summary") is None:
        refresh.hourly_batch_cycle(spark, root, state_dir)
    path = catalog.new_version_path(state_dir, "track_comment")
    fleet.apply_edits(_annotations(spark, root, state_dir), read_table(spark, root, "annotation_edits")
                      ).write.parquet(path)
    catalog.publish(spark, state_dir, "track_comment", path, refresh.utc_now())
    return _annotated(spark, root, state_dir)


def filter_fleet(spark: SparkSession, root: str, predicate: Column | None = None,
                 state_dir: str | None = None) -> DataFrame:
    """Every annotated fleet row meeting the predicate, ordered by ship_id.

    The default keeps labelled ships and inland-sea ships that went quiet for
    six hours or more.
    """
    if predicate is None:
        predicate = fleet.default_watch_predicate()
    return fleet.filter_fleet(_annotated(spark, root, state_dir), predicate).orderBy("ship_id")


def export_fleet_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the whole annotated fleet table, sorted by ship_id, as CSV with a header.

    NULL is written as an empty field and an empty string as ``""``; text with
    commas, quotes or line breaks is quoted (quotes doubled); surrounding
    spaces are kept.  Returns the rows as read back from the file.
    The table is written in parallel, in parts that continue each other; only the
    first begins with the header, so the parts in order of their names are one CSV.
    """
    path = path or new_workspace(spark, "export_fleet_csv")
    opts = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    table = _annotated(spark, root)
    written = lambda f: (F.date_format(f.name, CSV_TIME) if f.dataType.simpleString() == "timestamp"
                         else F.col(f.name).cast("string")).alias(f.name)
    lines = table.select(F.struct(F.lit(1), "ship_id").alias("_place"), *map(written, table.schema))
    header = spark.range(1).select(F.struct(F.lit(0), F.lit(0).cast("long")).alias("_place"), *map(F.lit, table.columns))
    header.union(lines).orderBy("_place").drop("_place").write.mode("overwrite").options(**opts).csv(path)
    # Reading back, a quoted empty field is an empty string and an unquoted one is NULL; the header has no ship id.
    marker = "\u0001"
    back = (spark.read.schema(table.schema).options(**{**opts, "emptyValue": marker}, multiLine="true", timestampFormat=CSV_TIME)
            .csv(path).where("ship_id IS NOT NULL"))
    return back.select(*[
        F.when(F.col(f.name) == marker, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name) for f in table.schema]).orderBy("ship_id")


def save_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Apply annotation edits as a keyed upsert and save the result as a new snapshot."""
    use_utc(spark)
    result = fleet.apply_edits(read_table(spark, root, "track_comment"),
                               read_table(spark, root, "annotation_edits"))
    path = new_workspace(spark, "track_comment")
    result.write.parquet(path)
    return read_parquet(spark, path, sch.ANNOTATIONS)


def ship_track(spark: SparkSession, root: str, ship_ids: Sequence[int] | None = None,
               state_dir: str | None = None) -> DataFrame:
    """Hourly tracks of chosen tankers; by default the annotated ships.

    With ``state_dir`` the published tanker-hours are read instead of the raw tables.
    """
    hours = _stored_or(tanker_hour_frame, spark, root, state_dir, "tanker_hours", sch.TANKER_HOURS)
    return fleet.ship_track(hours, _annotations(spark, root, state_dir) if ship_ids is None else ship_ids)


def read_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """The watchlists as typed entries."""
    return parse_watchlists(read_table(spark, root, "watchlist_lines"))


def watchlist_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each watchlist entry with its raw sightings and tanker summary.

    A semi join with the listed ids restricts the aggregation of raw reports to
    listed ships; Spark broadcasts the ids while they are few.
    """
    entries = read_watchlists(spark, root)
    ids = entries.select("ship_id").where(F.col("ship_id").isNotNull()).distinct()
    seen = (raw_positions(spark, root).join(ids, "ship_id", "left_semi")
            .groupBy("ship_id").agg(F.count(F.lit(1)).alias("reports"), F.max("time").alias("last_seen")))
    summ = summary_frame(spark, root).select(
        "ship_id", F.lit(True).alias("in_summary"), "total_hours_avail", "max_time_gap", "black_sea",
        "north_west_russia", "last_contact")
    return (entries.join(seen, "ship_id", "left").join(summ, "ship_id", "left")
            .select("list_name", "line_no", "name", "ship_id",
                    F.coalesce(F.col("reports"), F.lit(0)).cast("long").alias("reports"), "last_seen",
                    F.coalesce(F.col("in_summary"), F.lit(False)).alias("in_summary"),
                    "total_hours_avail", "max_time_gap", "black_sea", "north_west_russia", "last_contact"))


def watchlist_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tracks of every watchlisted ship that appears among the tanker-hours."""
    ids = read_watchlists(spark, root).select("ship_id")
    return fleet.ship_track(tanker_hour_frame(spark, root), ids)


def area_polygons_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Stored region outlines as closed GeoJSON polygons, or the reason one cannot be drawn."""
    areas = read_table(spark, root, "sea_areas")
    gj = polygon_geojson(F.col("lons"), F.col("lats"))
    return areas.select("area_id", "area_name", gj.alias("geojson"),
                        F.when(gj.isNull(), F.lit("length mismatch")).alias("error"))


def ship_extent_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Each tanker's overall extent as a closed GeoJSON rectangle."""
    s = summary_frame(spark, root)
    ext = ["longitude_min", "latitude_min", "longitude_max", "latitude_max"]
    s = s.where(F.col(ext[0]).isNotNull() & F.col(ext[1]).isNotNull()
                & F.col(ext[2]).isNotNull() & F.col(ext[3]).isNotNull())
    return s.select("ship_id", box_geojson(*[F.col(c) for c in ext]).alias("geojson"))


def _area_cells(areas: DataFrame, cell: float) -> DataFrame:
    """``area_id, cx, cy``: grid cells covered by each area's bounding box (bounded by the globe's cells)."""
    lo_x, hi_x = F.floor(F.array_min("lons") / cell), F.floor(F.array_max("lons") / cell)
    lo_y, hi_y = F.floor(F.array_min("lats") / cell), F.floor(F.array_max("lats") / cell)
    return (areas.select("area_id", F.explode(F.sequence(lo_x, hi_x)).alias("cx"), lo_y.alias("ly"), hi_y.alias("hy"))
            .select("area_id", "cx", F.explode(F.sequence("ly", "hy")).alias("cy")))


def area_visits(spark: SparkSession, root: str, cell: float = AREA_CELL_DEGREES) -> DataFrame:
    """Per area and tanker: hours whose mean position lies inside the area, first and last.

    Points and areas meet through an equi-join on grid cells, so each hourly
    point is tested only against the areas whose bounding box covers its cell.
    Vertex lists join afterwards, by area, so they are not repeated per cell.
    """
    use_utc(spark)
    areas = (read_table(spark, root, "sea_areas").select("area_id", "lons", "lats")
             .where((F.size("lons") == F.size("lats")) & (F.size("lons") >= 3)))
    th = tanker_hour_frame(spark, root).select(
        "ship_id", hour_start().alias("hour_start"), "longitude_mean", "latitude_mean")
    pts = th.withColumn("cx", F.floor(F.col("longitude_mean") / cell)).withColumn(
        "cy", F.floor(F.col("latitude_mean") / cell))
    hits = pts.join(_area_cells(areas, cell), ["cx", "cy"]).join(areas, "area_id").where(
        inside_polygon(F.col("longitude_mean"), F.col("latitude_mean"), F.col("lons"), F.col("lats")))
    return hits.groupBy("area_id", "ship_id").agg(
        F.count(F.lit(1)).alias("hours"), F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"))
