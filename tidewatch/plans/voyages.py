"""Jobs on the voyages of tankers, and DuckDB SQL stating what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import hour_start
from tidewatch.operators import movements, voyages
from tidewatch.operators.tanker import KEYS
from tidewatch.plans.feed_sql import READ_WATCHLISTS_SQL
from tidewatch.plans.fleet import read_watchlists
from tidewatch.plans.pipeline import raw_positions, tanker_hour_frame
from tidewatch.plans.pipeline_sql import REGION_FLAGS_SQL, TANKER_HOURS_SQL

DRAFT_WATCHLISTS_SQL = f"""
WITH hours AS (SELECT ship_id, make_timestamp(year, month, day, hour, 0, 0) AS seen, name, destination_mode, black_sea,
                 north_west_russia
               FROM ({TANKER_HOURS_SQL}) JOIN ({REGION_FLAGS_SQL}) USING (ship_id, year, month, day, hour)),
flagged AS (SELECT 'black_sea' AS region, * EXCLUDE (black_sea, north_west_russia), black_sea AS inside FROM hours
            UNION ALL SELECT 'north_west_russia', * EXCLUDE (black_sea, north_west_russia), north_west_russia FROM hours),
-- Rows of one stay share the number of rows outside the region that came before them.
stays AS (SELECT *, count(*) FILTER (NOT inside) OVER (PARTITION BY region, ship_id ORDER BY seen) AS stay FROM flagged),
visits AS (SELECT region, ship_id, min(seen) AS entered_at, max(seen) AS left_at, arg_max(name, seen) FILTER (name IS NOT NULL) AS name,
             arg_max(destination_mode, seen) FILTER (trim(destination_mode) <> '') AS declared_destination
           FROM stays WHERE inside GROUP BY region, ship_id, stay),
bounded AS (SELECT *, lead(entered_at) OVER (PARTITION BY region, ship_id ORDER BY entered_at) AS next_entry FROM visits),
later AS (SELECT b.region, b.ship_id, b.left_at,
            arg_max(f.destination_mode, f.seen) FILTER (trim(f.destination_mode) <> '') AS later_destination
          FROM bounded b JOIN flagged f ON f.region = b.region AND f.ship_id = b.ship_id AND f.seen > b.left_at
            AND (b.next_entry IS NULL OR f.seen < b.next_entry) GROUP BY ALL)
SELECT region, ship_id, name, entered_at, left_at, declared_destination, later_destination,
  ship_id IN (SELECT ship_id FROM ({READ_WATCHLISTS_SQL}) WHERE ship_id IS NOT NULL) AS listed
FROM bounded JOIN later USING (region, ship_id, left_at)
"""

_CALLS = f"""speeds AS (SELECT ship_id, year, month, day, hour, round_even(avg(sog) FILTER (sog < 102.3), 3) AS speed
                FROM position_reports GROUP BY ALL),
hours AS (SELECT ship_id, make_timestamp(year, month, day, hour, 0, 0) AS seen, coalesce(speed <= 0.5, false) AS still,
            nullif(upper(trim(destination_mode)), '') AS name, destination_mode, max_static_draught AS draught
          FROM ({TANKER_HOURS_SQL}) JOIN speeds USING (ship_id, year, month, day, hour)),
marked AS (SELECT *, still AND NOT (coalesce(lag(still) OVER w, false) AND seen - lag(seen) OVER w < INTERVAL 6 HOUR) AS opens
           FROM hours WINDOW w AS (PARTITION BY ship_id ORDER BY seen)),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ship_id ORDER BY seen) AS call FROM marked),
calls AS (SELECT ship_id, min(seen) AS first_hour, max(seen) AS last_hour, count(*) AS hours
          FROM numbered WHERE still GROUP BY ship_id, call)
"""

SHIP_PORT_CALLS_SQL = f"""
WITH {_CALLS},
changes AS (SELECT * FROM (SELECT ship_id, seen, name, lag(name) OVER (PARTITION BY ship_id ORDER BY seen) AS previous
                           FROM hours WHERE name IS NOT NULL) WHERE name <> previous),
changed AS (SELECT c.*, arg_min(x.previous, x.seen) AS old_destination, arg_max(x.name, x.seen) AS new_destination
            FROM calls c JOIN changes x ON x.ship_id = c.ship_id
              AND x.seen BETWEEN c.first_hour - INTERVAL 12 HOUR AND c.last_hour + INTERVAL 12 HOUR GROUP BY ALL)
SELECT c.*, arg_min(h.draught, h.seen) AS draught_before, arg_max(h.draught, h.seen) AS draught_after
FROM changed c LEFT JOIN hours h ON h.ship_id = c.ship_id AND h.draught > 0
  AND h.seen BETWEEN c.first_hour - INTERVAL 12 HOUR AND c.last_hour + INTERVAL 12 HOUR GROUP BY ALL
"""

DESTINATION_CHECK_SQL = f"""
WITH {_CALLS},
ports AS (SELECT ship_id, seen, nullif(upper(trim(string_split(destination_mode, '>')[-1])), '') AS port FROM hours),
bound AS (SELECT c.ship_id, c.first_hour, c.last_hour, arg_max(p.port, p.seen) AS port
          FROM calls c JOIN ports p ON p.ship_id = c.ship_id AND p.seen < c.first_hour AND p.port IS NOT NULL GROUP BY ALL),
valid AS (SELECT DISTINCT ship_id, time, latitude, longitude FROM position_reports
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
lay AS (SELECT b.*, median(latitude) AS latitude, median(longitude) AS longitude FROM bound b JOIN valid v
          ON v.ship_id = b.ship_id AND v.time >= b.first_hour AND v.time < b.last_hour + INTERVAL 1 HOUR
        GROUP BY b.ship_id, b.first_hour, b.last_hour, b.port),
votes AS (SELECT port, ship_id, median(latitude) AS lat, median(longitude) AS lon FROM lay GROUP BY ALL),
places AS (SELECT port, median(lat) AS lat0, median(lon) AS lon0, count(*) AS port_ships FROM votes GROUP BY port),
spreads AS (SELECT port, median(CASE WHEN km < 0.001 THEN 0 ELSE km END) AS spread_km FROM (
    SELECT port, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat0 - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(lat0)) * pow(sin(radians(lon0 - lon) / 2), 2)))) AS km
    FROM votes JOIN places USING (port)) GROUP BY port),
away AS (SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat0 - latitude) / 2), 2)
      + cos(radians(latitude)) * cos(radians(lat0)) * pow(sin(radians(lon0 - longitude) / 2), 2)))) AS km
    FROM lay JOIN places USING (port))
SELECT ship_id, first_hour, last_hour, port, latitude, longitude, CASE WHEN km < 0.001 THEN 0 ELSE km END AS distance_km,
  port_ships, spread_km FROM away JOIN spreads USING (port)
"""


def draft_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """Tankers that left a region of interest, as entries for the analysts' watchlists."""
    exits = voyages.region_exits(tanker_hour_frame(spark, root))
    known = read_watchlists(spark, root).where("ship_id IS NOT NULL").select("ship_id", F.lit(True).alias("known")).distinct()
    return exits.join(known, "ship_id", "left").select(
        "region", "ship_id", "name", "entered_at", "left_at", "declared_destination", "later_destination",
        F.coalesce("known", F.lit(False)).alias("listed"))


def tanker_stops(spark: SparkSession, root: str) -> DataFrame:
    """Speed, destination and draught of every tanker-hour: ``ship_id, at, speed, destination, draught``."""
    speeds = movements.hourly_places(raw_positions(spark, root)).select(*KEYS, "speed")
    return (tanker_hour_frame(spark, root).select(*KEYS, "destination_mode", "max_static_draught").join(speeds, KEYS)
            .select("ship_id", hour_start().alias("at"), "speed", F.col("destination_mode").alias("destination"),
                    F.col("max_static_draught").alias("draught")))


def ship_port_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls of tankers around a change of destination, to spot cargo transfers."""
    return voyages.port_calls(tanker_stops(spark, root))


def destination_check(spark: SparkSession, root: str) -> DataFrame:
    """Where tankers stopped, and how far that is from the port they had declared."""
    calls = voyages.stops(tanker_stops(spark, root))
    return voyages.destination_check(calls, raw_positions(spark, root))
