"""Declared schemas of every table the jobs read or write.

All stored tables have fixed schemas; readers pass them so partition columns
come back as BIGINT and a missing column is an error instead of a surprise.
"""

from pyspark.sql import types as T

L, D, S, TS, B = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.BooleanType()


def _schema(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


def _cols(spec):
    return [n for n, _ in spec]


POSITION_SPEC = [
    ("time", TS), ("ship_id", L), ("latitude", D), ("longitude", D),
    ("year", L), ("month", L), ("day", L), ("hour", L),
    ("nav_status", L), ("sog", D), ("cog", D), ("true_heading", L), ("com_state", L),
]

STATIC_SPEC = [
    ("time", TS), ("year", L), ("month", L), ("day", L), ("hour", L),
    ("ship_id", L), ("imo_number", L), ("callsign", S), ("name", S), ("type", L), ("fix_type", L),
    ("dim_a", L), ("dim_b", L), ("dim_c", L), ("dim_d", L),
    ("eta_month", L), ("eta_day", L), ("eta_hour", L), ("max_static_draught", D), ("destination", S),
]

HOURLY_POSITION_SPEC = [
    ("ship_id", L), ("ship_id_count", L), ("year", L), ("month", L), ("day", L), ("hour", L),
    ("sog_mean", D), ("sog_min", D), ("sog_max", D),
    ("cog_median", D), ("cog_min", D), ("cog_max", D),
    ("true_heading_isnot511_median", D), ("true_heading_isnot511_min", L),
    ("true_heading_isnot511_max", L), ("true_heading_isnot511_std", D), ("true_heading_is511_count", L),
    ("latitude_mean", D), ("latitude_min", D), ("latitude_max", D), ("latitude_std", D),
    ("longitude_mean", D), ("longitude_min", D), ("longitude_max", D), ("longitude_std", D),
    ("nav_status_mode1", L), ("nav_status_mode2", L), ("nav_status_mode3", L),
    ("com_state_mode1", L), ("com_state_mode2", L), ("com_state_mode3", L),
]

HOURLY_STATIC_SPEC = [
    ("ship_id", L), ("ship_id_count", L), ("year", L), ("month", L), ("day", L), ("hour", L),
    ("imo_number", L), ("callsign", S), ("name", S), ("type", L), ("fix_type", L),
    ("dim_a", L), ("dim_b", L), ("dim_c", L), ("dim_d", L),
    ("eta_month_mode", L), ("eta_day_mode", L), ("eta_hour_mode", L),
    ("max_static_draught", D), ("destination_mode", S),
]

# Static attribute columns a tanker-hour carries, in table order.
STATIC_ATTRS = [n for n, _ in HOURLY_STATIC_SPEC[6:]]

TANKER_HOUR_SPEC = (
    HOURLY_POSITION_SPEC[:2] + [("ship_id_count_static", L)] + HOURLY_POSITION_SPEC[2:]
    + HOURLY_STATIC_SPEC[6:]
)

SHIP_SUMMARY_SPEC = [
    ("ship_id", L), ("total_hours_avail", L), ("static_count", L), ("ship_id_count", L),
    ("max_time_gap", L), ("black_sea", L), ("north_west_russia", L), ("type", L), ("fix_type", L),
    ("size", L), ("dim_a", L), ("max_static_draught", D), ("destination_count", L),
    ("sog_mean", D), ("sog_min", D), ("sog_max", D), ("true_heading_is511_count", L),
    ("latitude_mean", D), ("latitude_min", D), ("latitude_max", D), ("latitude_std", D),
    ("longitude_mean", D), ("longitude_min", D), ("longitude_max", D), ("longitude_std", D),
    ("distance_sum", D), ("distance_simple", D), ("last_contact", TS),
]

ANOMALY_SPEC = [("ship_id", L), ("anomaly", D), ("anomaly_prob_reason", S)]

IDENTITY_SPEC = [("time", TS), ("ship_id", L), ("callsign", S), ("name", S)]

ANNOTATION_SPEC = [("track", S), ("track_comment", S), ("ship_id", L)]

EDIT_SPEC = [("edit_id", L), ("edited_at", TS), ("ship_id", L), ("track", S), ("track_comment", S)]

FEED_SPEC = [("msg_offset", L), ("received_at", TS), ("payload", S)]

REJECT_SPEC = FEED_SPEC + [("reason", S)]

WATCHLIST_LINE_SPEC = [("list_name", S), ("line_no", L), ("line", S)]

WATCHLIST_SPEC = [
    ("list_name", S), ("line_no", L), ("name", S), ("ship_id", L),
    ("approx_date", S), ("destinations_info", S),
]

SEA_AREA_SPEC = [("area_id", L), ("area_name", S), ("lons", T.ArrayType(D)), ("lats", T.ArrayType(D))]

POSITIONS = _schema(POSITION_SPEC)
STATICS = _schema(STATIC_SPEC)
HOURLY_POSITIONS = _schema(HOURLY_POSITION_SPEC)
HOURLY_STATICS = _schema(HOURLY_STATIC_SPEC)
TANKER_HOURS = _schema(TANKER_HOUR_SPEC)
SHIP_SUMMARY = _schema(SHIP_SUMMARY_SPEC)
ANOMALIES = _schema(ANOMALY_SPEC)
ANNOTATIONS = _schema(ANNOTATION_SPEC)
EDITS = _schema(EDIT_SPEC)
FEED = _schema(FEED_SPEC)
REJECTS = _schema(REJECT_SPEC)
WATCHLIST_LINES = _schema(WATCHLIST_LINE_SPEC)
WATCHLISTS = _schema(WATCHLIST_SPEC)
SEA_AREAS = _schema(SEA_AREA_SPEC)

POSITION_COLS = _cols(POSITION_SPEC)
STATIC_COLS = _cols(STATIC_SPEC)
HOURLY_POSITION_COLS = _cols(HOURLY_POSITION_SPEC)
HOURLY_STATIC_COLS = _cols(HOURLY_STATIC_SPEC)
TANKER_HOUR_COLS = _cols(TANKER_HOUR_SPEC)
SHIP_SUMMARY_COLS = _cols(SHIP_SUMMARY_SPEC)

# Tables the jobs read from a data root, with their schemas.
TABLES = {
    "position_reports": POSITIONS,
    "static_ship_data": STATICS,
    "identity_archive": _schema(IDENTITY_SPEC),
    "ais_feed": FEED,
    "track_comment": ANNOTATIONS,
    "annotation_edits": EDITS,
    "watchlist_lines": WATCHLIST_LINES,
    "sea_areas": SEA_AREAS,
}
