"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

VIEWS = ["position_reports", "static_ship_data", "identity_archive", "ais_feed", "track_comment", "annotation_edits",
         "watchlist_lines", "sea_areas"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in VIEWS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"  # equal to itself and different from NULL
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records),
                  key=lambda t: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in t))


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, con, sql: str, keys: list[str], tol: float = 1e-9, rounded_tol: float = 0.0) -> list[str]:
    """Returns a list of differences (empty when equal) keyed by ``keys``."""
    left = spark_rows(spark_df)
    right = duck_rows(con, sql)
    cols = list(spark_df.columns)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    lk = {tuple(_norm(r[k]) for k in keys): r for r in left}
    rk = {tuple(_norm(r[k]) for k in keys): r for r in right}
    for k in set(lk) | set(rk):
        if k not in lk or k not in rk:
            problems.append(f"key {k} only in {'spark' if k in lk else 'duckdb'}")
            continue
        for c in cols:
            a, b = _norm(lk[k][c]), _norm(rk[k][c])
            t = tol
            if not close(a, b, t):
                if rounded_tol and a is not None and b is not None and abs(float(a) - float(b)) <= rounded_tol:
                    continue
                problems.append(f"{k} {c}: {a!r} != {b!r}")
    return problems[:50]
