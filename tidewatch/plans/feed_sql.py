"""DuckDB SQL stating what the raw-table and annotation jobs return, over views named after the tables."""

COVERAGE_FILTER_SQL = """
SELECT * FROM position_reports WHERE latitude BETWEEN 30 AND 83 AND longitude BETWEEN -32 AND 109
"""

CLOSED_HOUR_POSITIONS_SQL = """
SELECT * FROM position_reports
WHERE make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-03-05 12:00:00'
"""

HOURLY_TRAFFIC_SQL = """
WITH p AS (SELECT *, (latitude IS NULL OR longitude IS NULL OR latitude = 91 OR longitude = 181) AS no_pos
           FROM position_reports)
SELECT year, month, day, hour, count(*) AS reports, count(DISTINCT ship_id) AS ships,
  CAST(count_if(no_pos) AS BIGINT) AS no_position,
  CAST(count_if(NOT no_pos AND NOT (latitude BETWEEN 30 AND 83 AND longitude BETWEEN -32 AND 109)) AS BIGINT)
    AS outside_coverage,
  CAST(count_if(true_heading = 511) AS BIGINT) AS heading_unavailable
FROM p GROUP BY year, month, day, hour
"""

REPEATED_RAW_ROWS_SQL = """
WITH pc AS (SELECT year, month, day, hour, ship_id, count(*) AS c FROM position_reports GROUP BY ALL),
sc AS (SELECT year, month, day, hour, ship_id, count(*) AS c FROM static_ship_data GROUP BY ALL),
ph AS (SELECT 'position_reports' AS source, year, month, day, hour, CAST(sum(c) AS BIGINT) AS hour_rows,
         CAST(sum(c) - count(*) AS BIGINT) AS extra_rows, count(DISTINCT ship_id) FILTER (WHERE c > 1) AS ships
       FROM pc GROUP BY year, month, day, hour),
sh AS (SELECT 'static_ship_data' AS source, year, month, day, hour, CAST(sum(c) AS BIGINT) AS hour_rows,
         CAST(sum(c) - count(*) AS BIGINT) AS extra_rows, count(DISTINCT ship_id) FILTER (WHERE c > 1) AS ships
       FROM sc GROUP BY year, month, day, hour)
SELECT * FROM ph WHERE extra_rows > 0 UNION ALL SELECT * FROM sh WHERE extra_rows > 0
"""
# Repeats are equal in every column, so the row groups above list all columns.

_POS_ALL = ("time, ship_id, latitude, longitude, year, month, day, hour, nav_status, sog, cog, true_heading, "
            "com_state")
_STAT_ALL = ("time, year, month, day, hour, ship_id, imo_number, callsign, name, type, fix_type, dim_a, dim_b, "
             "dim_c, dim_d, eta_month, eta_day, eta_hour, max_static_draught, destination")
REPEATED_RAW_ROWS_SQL = REPEATED_RAW_ROWS_SQL.replace(
    "SELECT year, month, day, hour, ship_id, count(*) AS c FROM position_reports GROUP BY ALL",
    f"SELECT {_POS_ALL}, count(*) AS c FROM position_reports GROUP BY {_POS_ALL}").replace(
    "SELECT year, month, day, hour, ship_id, count(*) AS c FROM static_ship_data GROUP BY ALL",
    f"SELECT {_STAT_ALL}, count(*) AS c FROM static_ship_data GROUP BY {_STAT_ALL}")

SAVE_ANNOTATIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ship_id ORDER BY edited_at DESC, edit_id DESC) AS r
  FROM annotation_edits),
latest AS (SELECT ship_id, track, track_comment FROM ranked WHERE r = 1),
merged AS (
  SELECT track, track_comment, ship_id FROM track_comment WHERE ship_id NOT IN (SELECT ship_id FROM latest)
  UNION ALL SELECT track, track_comment, ship_id FROM latest)
SELECT * FROM merged WHERE track IS NOT NULL OR track_comment IS NOT NULL
"""

READ_WATCHLISTS_SQL = """
WITH l AS (SELECT list_name, line_no, string_split(line, ',') AS p FROM watchlist_lines
           WHERE line_no > 1 AND trim(line, ' ') <> '')
SELECT list_name, line_no, trim(p[1], ' ') AS name,
  CASE WHEN regexp_full_match(trim(p[2], ' '), '[+-]?[0-9]{1,18}') THEN CAST(trim(p[2], ' ') AS BIGINT) END
    AS ship_id,
  CASE WHEN len(p) >= 3 THEN trim(p[3], ' ') END AS approx_date,
  CASE WHEN len(p) >= 4 THEN trim(array_to_string(p[4:], ','), ' ') END AS destinations_info
FROM l
"""
