"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["track_points", "trajectory_lines", "recordings", "road_sites", "arrivals", "stored_samples",
          "peak_points", "peak_recordings"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{folder}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    return v


def rows_of(df, digits=9) -> list[tuple]:
    return sorted((_norm(tuple(r), digits) for r in df.collect()), key=repr)


def assert_matches(df, folder: str, sql: str, digits: int = 9, allow_empty: bool = False):
    """Same columns, same multiset of rows; doubles compared after rounding to ``digits``."""
    got = rows_of(df, digits)
    want_raw, cols = duck(folder, sql)
    want = sorted((_norm(tuple(r), digits) for r in want_raw), key=repr)
    assert df.columns == cols, (df.columns, cols)
    if not allow_empty:
        assert want, "oracle returned no rows; the comparison would prove nothing"
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
