"""Voyages of tankers: stays in the regions of interest, and calls where a ship lay still.

A ship has at most one row per hour, so what a task holds of one ship is bounded
by the length of the period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import hour_start
from tidewatch.operators.movements import distance_km, valid_reports
from tidewatch.operators.summary import with_region_flags

REGIONS = ("black_sea", "north_west_russia")


def _latest(value: Column, condition: Column) -> Column:
    """``value`` of the latest row that meets the condition."""
    return F.max_by(value, F.when(condition, F.col("at")))


def region_exits(tanker_hours: DataFrame) -> DataFrame:
    """Every stay in a region that the ship has left: when, under which name and for which destinations.

    Rows are flagged by region; each flagged row after an unflagged one opens a
    stay, and all rows up to the next stay belong with it, first those inside the
    region, then those after it.  Silence does not end a stay.
    """
    flags = F.inline(F.array(*(F.struct(F.lit(r).alias("region"), F.col(r).alias("inside")) for r in REGIONS)))
    rows = (with_region_flags(tanker_hours).withColumn("at", hour_start())
            .select("ship_id", "at", "name", "destination_mode", flags))
    in_order = Window.partitionBy("region", "ship_id").orderBy("at")
    opens = F.col("inside") & ~F.lag("inside", 1, False).over(in_order)
    stays = rows.withColumn("opens", opens).withColumn("stay", F.count_if("opens").over(in_order)).where("stay > 0")
    inside, destination = F.col("inside"), F.col("destination_mode")
    declared = F.trim(destination) != ""
    return (stays.groupBy("region", "ship_id", "stay")
            .agg(_latest(F.col("name"), inside & F.col("name").isNotNull()).alias("name"),
                 F.min(F.when(inside, F.col("at"))).alias("entered_at"),
                 F.max(F.when(inside, F.col("at"))).alias("left_at"),
                 _latest(destination, inside & declared).alias("declared_destination"),
                 _latest(destination, ~inside & declared).alias("later_destination"),
                 F.bool_or(~inside).alias("left"))
            .where("left").drop("stay", "left"))


def with_calls(hours: DataFrame, max_speed: float = 0.5, max_silence: int = 6) -> DataFrame:
    """Adds ``call`` to rows of ``ship_id, at, speed``: a number shared by the rows of one call, NULL while sailing.

    A call is a series of rows at most ``max_speed`` fast without another row between
    them, each less than ``max_silence`` hours after the one before.
    """
    in_order = Window.partitionBy("ship_id").orderBy("at")
    still = F.coalesce(F.col("speed") <= max_speed, F.lit(False))
    since = F.unix_seconds("at") - F.unix_seconds(F.lag("at").over(in_order))
    goes_on = F.lag("still", 1, False).over(in_order) & (since < max_silence * 3600)
    return (hours.withColumn("still", still).withColumn("opens", F.col("still") & ~goes_on)
            .withColumn("call", F.when(F.col("still"), F.count_if("opens").over(in_order))).drop("still", "opens"))


def port_calls(hours: DataFrame, around_hours: int = 12, max_speed: float = 0.5, max_silence: int = 6) -> DataFrame:
    """Calls during or near which the ship's declared destination changed, with the draught before and after.

    ``hours`` has one row per ship and hour: ``ship_id, at, speed, destination,
    draught``.  Each row of a call looks ``around_hours`` back and ahead; together
    the rows of the call so see all from that long before it to that long after it.
    """
    in_order = Window.partitionBy("ship_id").orderBy("at")
    name = F.upper(F.trim("destination"))
    named = with_calls(hours, max_speed, max_silence).withColumn("name", F.when(name != "", name)).withColumn(
        "previous", F.last("name", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    change = F.when(F.col("name") != F.col("previous"), F.struct("at", "previous", "name"))
    laden = F.when(F.col("draught") > 0, F.struct("at", "draught"))
    seconds = around_hours * 3600
    near = Window.partitionBy("ship_id").orderBy(F.unix_seconds("at")).rangeBetween(-seconds, seconds)
    seen = {"first_change": F.min(change), "last_change": F.max(change), "first_laden": F.min(laden), "last_laden": F.max(laden)}
    calls = (named.withColumns({c: e.over(near) for c, e in seen.items()}).where("call IS NOT NULL")
             .groupBy("ship_id", "call")
             .agg(F.min("at").alias("first_hour"), F.max("at").alias("last_hour"), F.count(F.lit(1)).alias("hours"),
                  *((F.min if c.startswith("first") else F.max)(c).alias(c) for c in seen)))
    return calls.where("first_change IS NOT NULL").select(
        "ship_id", "first_hour", "last_hour", "hours", F.col("first_change.previous").alias("old_destination"),
        F.col("last_change.name").alias("new_destination"), F.col("first_laden.draught").alias("draught_before"),
        F.col("last_laden.draught").alias("draught_after"))


def stops(hours: DataFrame, max_speed: float = 0.5, max_silence: int = 6) -> DataFrame:
    """Every call with the port the ship had last declared before it: ``ship_id, first_hour, last_hour, port``.

    ``hours`` is as for :func:`port_calls`.  Of names joined by ``>`` the last counts.
    """
    before = Window.partitionBy("ship_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    name = F.upper(F.trim(F.substring_index("destination", ">", -1)))
    named = with_calls(hours, max_speed, max_silence).withColumn(
        "bound_for", F.last(F.when(name != "", name), ignorenulls=True).over(before))
    return (named.where("call IS NOT NULL").groupBy("ship_id", "call")
            .agg(F.min("at").alias("first_hour"), F.max("at").alias("last_hour"), F.min_by("bound_for", "at").alias("port"))
            .drop("call"))


def _middle(*group: str) -> list[Column]:
    return [F.median(c).alias(c) for c in group]


def destination_check(calls: DataFrame, positions: DataFrame) -> DataFrame:
    """How far from its declared port each ship really stopped, ports lying where most ships stop for them.

    ``calls`` come from :func:`stops`, ``positions`` are raw reports.  A stop lies at
    the median position of the ship's reports in its hours.  Each ship has one vote
    for the place of a port, so a ship that calls often does not move it.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    asked = calls.where("port IS NOT NULL").select("*", F.explode(F.sequence("first_hour", "last_hour", hour)).alias("at"))
    reports = valid_reports(positions).withColumn("at", F.date_trunc("hour", "time"))
    place = ("latitude", "longitude")
    lay = asked.join(reports, ["ship_id", "at"]).groupBy("ship_id", "first_hour", "last_hour", "port").agg(*_middle(*place))
    votes = lay.groupBy("port", "ship_id").agg(*_middle(*place))
    ports = votes.groupBy("port").agg(*_middle(*place), F.count(F.lit(1)).alias("port_ships")).select(
        "port", "port_ships", F.struct(*place).alias("lies"))
    apart = distance_km(F.struct(*place), F.col("lies"))
    distance = F.when(apart < 0.001, 0.0).otherwise(apart)
    spread = votes.join(ports, "port").groupBy("port").agg(F.median(distance).alias("spread_km"))
    return lay.join(ports, "port").join(spread, "port").select(
        "ship_id", "first_hour", "last_hour", "port", *place, distance.alias("distance_km"), "port_ships", "spread_km")
