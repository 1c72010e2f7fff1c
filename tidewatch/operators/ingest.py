"""Decoding landed feed frames into typed position and static reports.

A frame's payload is parsed once into a VARIANT, and each report field is read
from it with its JSON type checked: a field that is missing, null or of the
wrong JSON type becomes NULL instead of failing the frame, and an integral
number written with a fraction (``511.0``) reads as an integer.  Frames that cannot be read are classified with a reason instead of
aborting ingestion.  Everything is a built-in expression, so the same plan
runs on a batch DataFrame or a stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import session_setting
from tidewatch import schemas as sch
from tidewatch.functions.columns import hour_key

POSITION_REPORT = "PositionReport"
SHIP_STATIC_DATA = "ShipStaticData"

# Coverage box of the collector as (lat_lo, lat_hi, lon_lo, lon_hi), edges included.
COVERAGE_BOX = (30.0, 83.0, -32.0, 109.0)

_POSITION_FIELDS = ["UserID", "Latitude", "Longitude", "NavigationalStatus", "Sog", "Cog",
                    "TrueHeading", "CommunicationState"]
_STATIC_FIELDS = ["UserID", "ImoNumber", "CallSign", "Name", "Type", "FixType", "Dimension", "Eta",
                  "MaximumStaticDraught", "Destination"]

def _struct_of(fields: list[str]) -> str:
    return "struct<" + ",".join(f"{f}:variant" for f in fields) + ">"


def _is_number(x: Column) -> Column:
    """False for text and true/false, which would convert to a number; other types do not."""
    return ~F.schema_of_variant(x).isin("STRING", "BOOLEAN")


def as_double(x: Column) -> Column:
    """A JSON number as DOUBLE; NULL for anything else (text such as "NaN" included)."""
    return F.when(_is_number(x), F.try_variant_get(x, "$", "double"))


def as_long(x: Column) -> Column:
    """A JSON number with an integral value as BIGINT; NULL otherwise."""
    d = F.try_variant_get(x, "$", "double")
    return F.when(_is_number(x) & (d == F.floor(d)), F.try_variant_get(x, "$", "bigint"))


def as_string(x: Column) -> Column:
    """A JSON string as STRING, kept exactly; NULL for anything else."""
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _position(b: Column) -> Column:
    return F.struct(
        as_long(b["UserID"]).alias("ship_id"), as_double(b["Latitude"]).alias("latitude"),
        as_double(b["Longitude"]).alias("longitude"), as_long(b["NavigationalStatus"]).alias("nav_status"),
        as_double(b["Sog"]).alias("sog"), as_double(b["Cog"]).alias("cog"),
        as_long(b["TrueHeading"]).alias("true_heading"), as_long(b["CommunicationState"]).alias("com_state"))


def _static(b: Column) -> Column:
    part = lambda name, key: as_long(F.variant_get(b[name], f"$.{key}", "variant"))
    return F.struct(
        as_long(b["UserID"]).alias("ship_id"), as_long(b["ImoNumber"]).alias("imo_number"),
        as_string(b["CallSign"]).alias("callsign"), as_string(b["Name"]).alias("name"), as_long(b["Type"]).alias("type"),
        as_long(b["FixType"]).alias("fix_type"), *(part("Dimension", k).alias(f"dim_{k.lower()}") for k in "ABCD"),
        *(part("Eta", k).alias(f"eta_{k.lower()}") for k in ("Month", "Day", "Hour")),
        as_double(b["MaximumStaticDraught"]).alias("max_static_draught"), as_string(b["Destination"]).alias("destination"))


def _frame(v: Column) -> Column:
    """Type, reports and reason for rejection of a frame given as VARIANT."""
    kind = F.variant_get(v, "$.MessageType", "variant")
    body = lambda name, fields: F.try_variant_get(v, f"$.Message.{name}", _struct_of(fields))

    def judged(message_type: Column) -> Column:
        return _let(F.struct(
            F.when(message_type == POSITION_REPORT, _let(body(POSITION_REPORT, _POSITION_FIELDS), _position)).alias("p"),
            F.when(message_type == SHIP_STATIC_DATA, _let(body(SHIP_STATIC_DATA, _STATIC_FIELDS), _static)).alias("s")),
            lambda found: F.struct(
                message_type.alias("message_type"),
                F.when(message_type.isNull(), F.when(F.try_variant_get(v, "$", "map<string,variant>").isNull(), "not_json")
                                               .otherwise("no_type"))
                 .when(message_type.isin(POSITION_REPORT, SHIP_STATIC_DATA)
                       & F.coalesce(found["p"]["ship_id"], found["s"]["ship_id"]).isNull(), "bad_body").alias("reason"),
                F.when(found["p"]["ship_id"].isNotNull(), found["p"]).alias("position"),
                F.when(found["s"]["ship_id"].isNotNull(), found["s"]).alias("static")))

    return _let(as_string(kind), judged)


def decode(feed: DataFrame) -> DataFrame:
    """Parse frames: adds ``message_type``, ``reason`` and the typed ``position`` or ``static`` report.

    ``reason`` is NULL for readable frames, else the first that applies of
    ``not_json`` (not a JSON object), ``no_type`` (no text MessageType) and
    ``bad_body`` (a position or static frame whose body is not an object or
    has no integer UserID).  Frames of other message types have no reason and
    no report.  Of a repeated key the last value counts.

    Frames come out of a generator, which no later filter passes, so each payload is
    parsed once whatever is read from it.
    """
    # The parser takes this setting when the plan is analysed.
    with session_setting(feed.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        frames = F.transform(F.array(F.try_parse_json("payload")), _frame)
        return feed.select("msg_offset", "received_at", "payload", F.inline_outer(frames))


def rejects(decoded: DataFrame) -> DataFrame:
    """Frames that cannot be read, with the reason (see :func:`decode`)."""
    return decoded.where(F.col("reason").isNotNull()).select(*sch.REJECTS.fieldNames())


def within_box(lat: Column, lon: Column, box: tuple[float, float, float, float] = COVERAGE_BOX) -> Column:
    """Position lies inside the box, edges included; a NULL coordinate is outside."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return F.coalesce(lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi), F.lit(False))


def positions(decoded: DataFrame, box: tuple[float, float, float, float] | None = COVERAGE_BOX) -> DataFrame:
    """Typed position reports of readable frames, stamped with receive time and hour key."""
    df = decoded.where("position IS NOT NULL").select(F.col("received_at").alias("time"), *hour_key("received_at"), "position.*")
    if box is not None:
        df = df.where(within_box(F.col("latitude"), F.col("longitude"), box))
    return df.select(*sch.POSITION_COLS)


def statics(decoded: DataFrame) -> DataFrame:
    """Typed identity and voyage reports of readable frames, dimensions and ETA flattened."""
    return decoded.where("static IS NOT NULL").select(
        F.col("received_at").alias("time"), *hour_key("received_at"), "static.*").select(*sch.STATIC_COLS)
