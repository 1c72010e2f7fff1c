"""DuckDB SQL stating what the batch pipeline returns, over views named after the tables.

Each constant is a complete query; tests run it on the same Parquet files and
compare it with the Spark job of the same name.
"""

_KEYS = "ship_id, year, month, day, hour"

HOURLY_POSITIONS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN true_heading = 511 THEN 0 ELSE 1 END AS m FROM position_reports),
stats AS (
  SELECT {_KEYS}, count(*) AS ship_id_count,
    avg(sog) AS sog_mean, min(sog) AS sog_min, max(sog) AS sog_max,
    median(cog) AS cog_median, min(cog) AS cog_min, max(cog) AS cog_max,
    CAST(median(m) AS DOUBLE) AS true_heading_isnot511_median,
    CAST(min(m) AS BIGINT) AS true_heading_isnot511_min, CAST(max(m) AS BIGINT) AS true_heading_isnot511_max,
    stddev_samp(m) AS true_heading_isnot511_std, count(*) AS true_heading_is511_count,
    avg(latitude) AS latitude_mean, min(latitude) AS latitude_min, max(latitude) AS latitude_max,
    stddev_samp(latitude) AS latitude_std,
    avg(longitude) AS longitude_mean, min(longitude) AS longitude_min, max(longitude) AS longitude_max,
    stddev_samp(longitude) AS longitude_std
  FROM p GROUP BY {_KEYS}),
votes AS (
  SELECT {_KEYS}, 0 AS slot, nav_status AS value FROM p WHERE nav_status IS NOT NULL
  UNION ALL SELECT {_KEYS}, 1 AS slot, com_state AS value FROM p WHERE com_state IS NOT NULL),
counted AS (SELECT {_KEYS}, slot, value, count(*) AS n FROM votes GROUP BY {_KEYS}, slot, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEYS}, slot ORDER BY n DESC, value) AS r,
         count(*) OVER (PARTITION BY {_KEYS}, slot) AS d
  FROM counted),
modes AS (
  SELECT {_KEYS},
    max(CASE WHEN slot = 0 AND r = least(1, d) THEN value END) AS nav_status_mode1,
    max(CASE WHEN slot = 0 AND r = least(2, d) THEN value END) AS nav_status_mode2,
    max(CASE WHEN slot = 0 AND r = least(3, d) THEN value END) AS nav_status_mode3,
    max(CASE WHEN slot = 1 AND r = least(1, d) THEN value END) AS com_state_mode1,
    max(CASE WHEN slot = 1 AND r = least(2, d) THEN value END) AS com_state_mode2,
    max(CASE WHEN slot = 1 AND r = least(3, d) THEN value END) AS com_state_mode3
  FROM ranked GROUP BY {_KEYS})
SELECT s.ship_id, s.ship_id_count, s.year, s.month, s.day, s.hour,
  sog_mean, sog_min, sog_max, cog_median, cog_min, cog_max,
  true_heading_isnot511_median, true_heading_isnot511_min, true_heading_isnot511_max,
  true_heading_isnot511_std, true_heading_is511_count,
  latitude_mean, latitude_min, latitude_max, latitude_std,
  longitude_mean, longitude_min, longitude_max, longitude_std,
  nav_status_mode1, nav_status_mode2, nav_status_mode3, com_state_mode1, com_state_mode2, com_state_mode3
FROM stats s LEFT JOIN modes USING ({_KEYS})
"""


def _earliest(c: str) -> str:
    return f"arg_min({c}, (time, {c})) FILTER (WHERE {c} IS NOT NULL) AS {c}"


HOURLY_STATICS_SQL = f"""
WITH g AS (
  SELECT {_KEYS}, count(*) AS ship_id_count,
    {_earliest('imo_number')}, {_earliest('callsign')}, {_earliest('name')}, {_earliest('type')},
    {_earliest('fix_type')}, {_earliest('dim_a')}, {_earliest('dim_b')}, {_earliest('dim_c')},
    {_earliest('dim_d')}, {_earliest('max_static_draught')},
    histogram(eta_month) FILTER (WHERE eta_month IS NOT NULL) AS h_month,
    histogram(eta_day) FILTER (WHERE eta_day IS NOT NULL) AS h_day,
    histogram(eta_hour) FILTER (WHERE eta_hour IS NOT NULL) AS h_hour,
    histogram(destination) FILTER (WHERE destination IS NOT NULL) AS h_dest
  FROM static_ship_data GROUP BY {_KEYS})
SELECT ship_id, ship_id_count, year, month, day, hour, imo_number, callsign, name, type, fix_type,
  dim_a, dim_b, dim_c, dim_d,
  (SELECT k FROM (SELECT unnest(map_keys(h_month)) AS k, unnest(map_values(h_month)) AS n) ORDER BY n DESC, k LIMIT 1) AS eta_month_mode,
  (SELECT k FROM (SELECT unnest(map_keys(h_day)) AS k, unnest(map_values(h_day)) AS n) ORDER BY n DESC, k LIMIT 1) AS eta_day_mode,
  (SELECT k FROM (SELECT unnest(map_keys(h_hour)) AS k, unnest(map_values(h_hour)) AS n) ORDER BY n DESC, k LIMIT 1) AS eta_hour_mode,
  max_static_draught,
  (SELECT k FROM (SELECT unnest(map_keys(h_dest)) AS k, unnest(map_values(h_dest)) AS n) ORDER BY n DESC, k LIMIT 1) AS destination_mode
FROM g
"""

_TH_POS_COLS = """sog_mean, sog_min, sog_max, cog_median, cog_min, cog_max,
  true_heading_isnot511_median, true_heading_isnot511_min, true_heading_isnot511_max,
  true_heading_isnot511_std, true_heading_is511_count,
  latitude_mean, latitude_min, latitude_max, latitude_std,
  longitude_mean, longitude_min, longitude_max, longitude_std,
  nav_status_mode1, nav_status_mode2, nav_status_mode3, com_state_mode1, com_state_mode2, com_state_mode3"""

_DOUBLES = ["sog_mean", "sog_min", "sog_max", "cog_median", "cog_min", "cog_max",
            "true_heading_isnot511_median", "true_heading_isnot511_std",
            "latitude_mean", "latitude_min", "latitude_max", "latitude_std",
            "longitude_mean", "longitude_min", "longitude_max", "longitude_std", "max_static_draught"]


def _r3(c: str) -> str:
    return f"round_even({c} * 1e3, 0) / 1e3 + 0.0"


def _tanker_select(src: str) -> str:
    pos = ", ".join(_r3(c) + f" AS {c}" if c in _DOUBLES else c
                    for c in [x.strip() for x in _TH_POS_COLS.replace("\n", " ").split(",")])
    return f"""SELECT p.ship_id, p.ship_id_count, s.ship_id_count AS ship_id_count_static,
  p.year, p.month, p.day, p.hour, {pos},
  imo_number, callsign, name, type, fix_type, dim_a, dim_b, dim_c, dim_d,
  eta_month_mode, eta_day_mode, eta_hour_mode, {_r3('max_static_draught')} AS max_static_draught,
  destination_mode
FROM {src}"""


TANKER_HOURS_SQL = f"""
WITH p AS ({HOURLY_POSITIONS_SQL}), s AS ({HOURLY_STATICS_SQL})
{_tanker_select(f"p JOIN s USING ({_KEYS})")}
WHERE type >= 80 AND type < 90
"""

SHIP_SUMMARY_SQL = f"""
WITH t AS ({TANKER_HOURS_SQL}),
g AS (
  SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS hour_start,
    dim_a + dim_b + dim_c + dim_d AS size,
    coalesce(latitude_max > 40 AND latitude_min < 47.5 AND longitude_max > 26 AND longitude_min < 42, false) AS bs,
    coalesce(latitude_max > 58 AND latitude_min <= 83 AND longitude_max > 10 AND longitude_min <= 109, false) AS nw,
    sqrt((longitude_max - longitude_min) ^ 2 + (latitude_max - latitude_min) ^ 2) AS diag
  FROM t),
w AS (SELECT *, date_diff('hour', lag(hour_start) OVER (PARTITION BY ship_id ORDER BY hour_start), hour_start) AS gap FROM g),
a AS (
  SELECT ship_id, count(*) AS total_hours_avail, CAST(sum(ship_id_count_static) AS BIGINT) AS static_count,
    CAST(sum(ship_id_count) AS BIGINT) AS ship_id_count, CAST(coalesce(max(gap), -1) AS BIGINT) AS max_time_gap,
    CAST(count_if(bs) AS BIGINT) AS black_sea, CAST(count_if(nw) AS BIGINT) AS north_west_russia,
    arg_min(type, (hour_start, type)) FILTER (WHERE type IS NOT NULL) AS type,
    arg_min(fix_type, (hour_start, fix_type)) FILTER (WHERE fix_type IS NOT NULL) AS fix_type,
    arg_min(size, (hour_start, size)) FILTER (WHERE size IS NOT NULL) AS size,
    arg_min(dim_a, (hour_start, dim_a)) FILTER (WHERE dim_a IS NOT NULL) AS dim_a,
    arg_min(max_static_draught, (hour_start, max_static_draught)) FILTER (WHERE max_static_draught IS NOT NULL) AS max_static_draught,
    count(DISTINCT destination_mode) AS destination_count,
    avg(sog_mean) AS sog_mean, avg(sog_min) AS sog_min, avg(sog_max) AS sog_max,
    CAST(sum(true_heading_is511_count) AS BIGINT) AS true_heading_is511_count,
    avg(latitude_mean) AS latitude_mean, min(latitude_min) AS latitude_min, max(latitude_max) AS latitude_max,
    avg(latitude_std) AS latitude_std,
    avg(longitude_mean) AS longitude_mean, min(longitude_min) AS longitude_min, max(longitude_max) AS longitude_max,
    avg(longitude_std) AS longitude_std,
    coalesce(sum(diag), 0.0) AS distance_sum, max(hour_start) AS last_contact
  FROM w GROUP BY ship_id)
SELECT ship_id, total_hours_avail, static_count, ship_id_count, max_time_gap, black_sea, north_west_russia,
  type, fix_type, size, dim_a, {_r3('max_static_draught')} AS max_static_draught, destination_count,
  {_r3('sog_mean')} AS sog_mean, {_r3('sog_min')} AS sog_min, {_r3('sog_max')} AS sog_max,
  true_heading_is511_count,
  {_r3('latitude_mean')} AS latitude_mean, {_r3('latitude_min')} AS latitude_min,
  {_r3('latitude_max')} AS latitude_max, {_r3('latitude_std')} AS latitude_std,
  {_r3('longitude_mean')} AS longitude_mean, {_r3('longitude_min')} AS longitude_min,
  {_r3('longitude_max')} AS longitude_max, {_r3('longitude_std')} AS longitude_std,
  {_r3('distance_sum')} AS distance_sum,
  {_r3('sqrt((longitude_max - longitude_min) ^ 2 + (latitude_max - latitude_min) ^ 2)')} AS distance_simple,
  last_contact
FROM a
"""

BLACK_SEA_GAP_REPORT_SQL = f"""
SELECT ship_id, black_sea, max_time_gap, total_hours_avail, last_contact
FROM ({SHIP_SUMMARY_SQL}) WHERE black_sea > 0 ORDER BY max_time_gap DESC, ship_id
"""

NORTH_WEST_RUSSIA_TANKERS_SQL = f"""
SELECT ship_id, north_west_russia, total_hours_avail, max_time_gap, destination_count, latitude_max, last_contact
FROM ({SHIP_SUMMARY_SQL}) WHERE north_west_russia > 0 ORDER BY north_west_russia DESC, ship_id
"""

FLEET_BY_TYPE_SQL = f"""
SELECT type, count(*) AS ships, CAST(sum(total_hours_avail) AS BIGINT) AS hours,
  CAST(sum(ship_id_count) AS BIGINT) AS reports,
  avg(CASE WHEN max_time_gap >= 1 THEN max_time_gap END) AS mean_max_time_gap,
  CAST(count_if(black_sea > 0) AS BIGINT) AS black_sea_ships,
  CAST(count_if(north_west_russia > 0) AS BIGINT) AS north_west_ships
FROM ({SHIP_SUMMARY_SQL}) GROUP BY type
"""

SIZE_BAND_TANKER_HOURS_SQL = f"""
SELECT * FROM ({TANKER_HOURS_SQL}) WHERE dim_a >= 148 AND dim_a < 178
"""

REPORTING_GAPS_SQL = f"""
WITH t AS (SELECT ship_id, year, month, day, hour, make_timestamp(year, month, day, hour, 0, 0) AS hour_start
           FROM ({TANKER_HOURS_SQL}))
SELECT ship_id, year, month, day, hour, hour_start,
  date_diff('hour', lag(hour_start) OVER (PARTITION BY ship_id ORDER BY hour_start), hour_start) AS gap_hours
FROM t
"""

REGION_FLAGS_SQL = f"""
SELECT ship_id, year, month, day, hour,
  coalesce(latitude_max > 40 AND latitude_min < 47.5 AND longitude_max > 26 AND longitude_min < 42, false) AS black_sea,
  coalesce(latitude_max > 58 AND latitude_min <= 83 AND longitude_max > 10 AND longitude_min <= 109, false)
    AS north_west_russia,
  sqrt((longitude_max - longitude_min) ^ 2 + (latitude_max - latitude_min) ^ 2) AS extent_diagonal
FROM ({TANKER_HOURS_SQL})
"""

UNMATCHED_POSITION_HOURS_SQL = f"""
WITH p AS ({HOURLY_POSITIONS_SQL}), s AS ({HOURLY_STATICS_SQL}),
sh AS (SELECT DISTINCT year, month, day, hour FROM s)
SELECT p.ship_id, p.year, p.month, p.day, p.hour, p.ship_id_count,
  EXISTS (SELECT 1 FROM sh WHERE sh.year = p.year AND sh.month = p.month AND sh.day = p.day AND sh.hour = p.hour)
    AS hour_has_static
FROM p ANTI JOIN s USING ({_KEYS})
"""

DESTINATION_CHANGES_SQL = f"""
WITH t AS (SELECT ship_id, make_timestamp(year, month, day, hour, 0, 0) AS hour_start, destination_mode
           FROM ({TANKER_HOURS_SQL}) WHERE destination_mode IS NOT NULL),
w AS (SELECT *, lag(destination_mode) OVER (PARTITION BY ship_id ORDER BY hour_start) AS previous_destination FROM t)
SELECT ship_id, hour_start, previous_destination, destination_mode AS destination
FROM w WHERE previous_destination IS NOT NULL AND previous_destination <> destination_mode
"""

DARK_GAPS_SQL = f"""
WITH t AS (SELECT ship_id, make_timestamp(year, month, day, hour, 0, 0) AS hour_start, latitude_mean, longitude_mean
           FROM ({TANKER_HOURS_SQL})),
w AS (SELECT *, lag(hour_start) OVER o AS gap_start, lag(latitude_mean) OVER o AS from_lat,
        lag(longitude_mean) OVER o AS from_lon
      FROM t WINDOW o AS (PARTITION BY ship_id ORDER BY hour_start))
SELECT ship_id, gap_start, hour_start AS gap_end, date_diff('hour', gap_start, hour_start) AS gap_hours,
  from_lat, from_lon, latitude_mean AS to_lat, longitude_mean AS to_lon,
  sqrt((longitude_mean - from_lon) ^ 2 + (latitude_mean - from_lat) ^ 2) AS jump_degrees
FROM w WHERE date_diff('hour', gap_start, hour_start) >= 6
"""

SHIP_TRACK_SQL = f"""
SELECT ship_id, year, month, day, hour, latitude_mean, longitude_mean, name, ship_id_count, ship_id_count_static,
  sog_mean, cog_median, destination_mode
FROM ({TANKER_HOURS_SQL}) WHERE ship_id IN (SELECT ship_id FROM track_comment)
ORDER BY ship_id, year, month, day, hour
"""

HOURLY_POSITIONS_CORRECTED_SQL = (
    HOURLY_POSITIONS_SQL
    .replace("CAST(median(m) AS DOUBLE) AS true_heading_isnot511_median",
             "CAST(median(h) AS DOUBLE) AS true_heading_isnot511_median")
    .replace("CAST(min(m) AS BIGINT) AS true_heading_isnot511_min, CAST(max(m) AS BIGINT) AS true_heading_isnot511_max",
             "CAST(min(h) AS BIGINT) AS true_heading_isnot511_min, CAST(max(h) AS BIGINT) AS true_heading_isnot511_max")
    .replace("stddev_samp(m) AS true_heading_isnot511_std, count(*) AS true_heading_is511_count",
             "stddev_samp(h) AS true_heading_isnot511_std, "
             "CAST(coalesce(count_if(true_heading = 511), 0) AS BIGINT) AS true_heading_is511_count")
    .replace("CASE WHEN true_heading = 511 THEN 0 ELSE 1 END AS m FROM position_reports",
             "CASE WHEN true_heading <> 511 THEN true_heading END AS h FROM position_reports")
)

SHIP_SUMMARY_CORRECTED_SQL = SHIP_SUMMARY_SQL.replace(HOURLY_POSITIONS_SQL, HOURLY_POSITIONS_CORRECTED_SQL)

TANKER_HOURS_PADDED_SQL = f"""
WITH p AS ({HOURLY_POSITIONS_SQL}), s AS ({HOURLY_STATICS_SQL})
{_tanker_select(f"p LEFT JOIN s USING ({_KEYS})")}
WHERE s.ship_id_count IS NOT NULL
   OR (year, month, day, hour) NOT IN (SELECT (year, month, day, hour) FROM s)
"""

IDENTITY_CHANGES_SQL = f"""
WITH s AS ({HOURLY_STATICS_SQL}),
n AS (
  SELECT ship_id, make_timestamp(year, month, day, hour, 0, 0) AS hs,
    nullif(trim(regexp_replace(upper(name), '[@ ]+$', ''), ' '), '') AS n,
    nullif(trim(regexp_replace(upper(callsign), '[@ ]+$', ''), ' '), '') AS c,
    nullif(imo_number, 0) AS i
  FROM s)
SELECT ship_id, count(DISTINCT n) AS names, count(DISTINCT c) AS callsigns, count(DISTINCT i) AS imos,
  min(hs) AS first_hour, max(hs) AS last_hour, arg_max(n, hs) FILTER (WHERE n IS NOT NULL) AS latest_name
FROM n GROUP BY ship_id
HAVING count(DISTINCT n) > 1 OR count(DISTINCT c) > 1 OR count(DISTINCT i) > 1
"""

HOURLY_RESAMPLED_TRACKS_SQL = f"""
WITH t AS (SELECT ship_id, make_timestamp(year, month, day, hour, 0, 0) AS hs, latitude_mean, longitude_mean,
             sog_mean, destination_mode FROM ({TANKER_HOURS_SQL})),
span AS (SELECT ship_id, min(hs) AS lo, max(hs) AS hi FROM t GROUP BY ship_id),
grid AS (SELECT ship_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span)
SELECT g.ship_id, g.hour_start, t.ship_id IS NOT NULL AS present, t.latitude_mean, t.longitude_mean, t.sog_mean,
  t.destination_mode
FROM grid g LEFT JOIN t ON t.ship_id = g.ship_id AND t.hs = g.hour_start
"""

WATCHLIST_TRACKS_SQL = SHIP_TRACK_SQL.replace(
    "WHERE ship_id IN (SELECT ship_id FROM track_comment)",
    "WHERE ship_id IN (SELECT TRY_CAST(trim(string_split(line, ',')[2], ' ') AS BIGINT) FROM watchlist_lines "
    "WHERE line_no > 1)")

SHIP_RAW_REPORTS_SQL = """
WITH top AS (SELECT ship_id FROM position_reports GROUP BY ship_id ORDER BY count(*) DESC, ship_id LIMIT 2)
SELECT * FROM position_reports WHERE ship_id IN (SELECT ship_id FROM top) ORDER BY ship_id, time
"""
