"""The batch pipeline against its DuckDB statements on the sf0.01 tables."""

import pytest

from tests.oracle import compare, duck
from tidewatch.plans import pipeline, pipeline_sql

KEYS = ["ship_id", "year", "month", "day", "hour"]

CASES = [
    ("hourly_positions", pipeline_sql.HOURLY_POSITIONS_SQL, KEYS, 0.0),
    ("hourly_statics", pipeline_sql.HOURLY_STATICS_SQL, KEYS, 0.0),
    # Rounded means may land either side of a midpoint when summation order differs.
    ("tanker_hours", pipeline_sql.TANKER_HOURS_SQL, KEYS, 0.0011),
    ("ship_summary", pipeline_sql.SHIP_SUMMARY_SQL, ["ship_id"], 0.0011),
    ("black_sea_gap_report", pipeline_sql.BLACK_SEA_GAP_REPORT_SQL, ["ship_id"], 0.0),
]


@pytest.mark.parametrize("name,sql,keys,rounded_tol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, keys, rounded_tol):
    df = getattr(pipeline, name)(spark, sf001)
    problems = compare(df, duck(sf001), sql, keys, tol=1e-9, rounded_tol=rounded_tol)
    assert not problems, problems
