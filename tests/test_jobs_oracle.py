"""Further jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from tests.oracle import compare, duck
from tidewatch.plans import feed, feed_sql, fleet, pipeline, pipeline_sql

KEYS = ["ship_id", "year", "month", "day", "hour"]
H = ["year", "month", "day", "hour"]

CASES = [
    (pipeline.north_west_russia_tankers, pipeline_sql.NORTH_WEST_RUSSIA_TANKERS_SQL, ["ship_id"], 0.0011),
    (pipeline.fleet_by_type, pipeline_sql.FLEET_BY_TYPE_SQL, ["type"], 0.0),
    (pipeline.size_band_tanker_hours, pipeline_sql.SIZE_BAND_TANKER_HOURS_SQL, KEYS, 0.0011),
    (pipeline.reporting_gaps, pipeline_sql.REPORTING_GAPS_SQL, KEYS, 0.0),
    (pipeline.region_flags, pipeline_sql.REGION_FLAGS_SQL, KEYS, 0.0015),
    (pipeline.unmatched_position_hours, pipeline_sql.UNMATCHED_POSITION_HOURS_SQL, KEYS, 0.0),
    (pipeline.destination_changes, pipeline_sql.DESTINATION_CHANGES_SQL, ["ship_id", "hour_start"], 0.0),
    (pipeline.dark_gaps, pipeline_sql.DARK_GAPS_SQL, ["ship_id", "gap_end"], 0.0015),
    (fleet.ship_track, pipeline_sql.SHIP_TRACK_SQL, KEYS, 0.0011),
    (feed.hourly_traffic, feed_sql.HOURLY_TRAFFIC_SQL, H, 0.0),
    (pipeline.hourly_positions_corrected, pipeline_sql.HOURLY_POSITIONS_CORRECTED_SQL, KEYS, 0.0),
    (pipeline.ship_summary_corrected, pipeline_sql.SHIP_SUMMARY_CORRECTED_SQL, ["ship_id"], 0.0011),
    (pipeline.tanker_hours_padded, pipeline_sql.TANKER_HOURS_PADDED_SQL, KEYS, 0.0011),
    (pipeline.identity_changes, pipeline_sql.IDENTITY_CHANGES_SQL, ["ship_id"], 0.0),
    (pipeline.hourly_resampled_tracks, pipeline_sql.HOURLY_RESAMPLED_TRACKS_SQL, ["ship_id", "hour_start"], 0.0011),
    (fleet.watchlist_tracks, pipeline_sql.WATCHLIST_TRACKS_SQL, KEYS, 0.0011),
    (feed.repeated_raw_rows, feed_sql.REPEATED_RAW_ROWS_SQL, ["source", *H], 0.0),
    (fleet.save_annotations, feed_sql.SAVE_ANNOTATIONS_SQL, ["ship_id"], 0.0),
    (fleet.read_watchlists, feed_sql.READ_WATCHLISTS_SQL, ["list_name", "line_no"], 0.0),
]


@pytest.mark.parametrize("job,sql,keys,rounded_tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, keys, rounded_tol):
    problems = compare(job(spark, sf001), duck(sf001), sql, keys, tol=1e-9, rounded_tol=rounded_tol)
    assert not problems, problems


@pytest.mark.parametrize("job,sql", [(feed.coverage_filter, feed_sql.COVERAGE_FILTER_SQL),
                                     (feed.closed_hour_positions, feed_sql.CLOSED_HOUR_POSITIONS_SQL),
                                     (feed.ship_raw_reports, pipeline_sql.SHIP_RAW_REPORTS_SQL)])
def test_row_sets_match_sql(spark, sf001, job, sql):
    got = job(spark, sf001)
    con = duck(sf001)
    expected = con.sql(f"SELECT count(*), count(DISTINCT (ship_id, time)) FROM ({sql})").fetchall()[0]
    assert (got.count(), got.select("ship_id", "time").distinct().count()) == expected
