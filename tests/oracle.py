"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("bids", "lookup_docs", "report_lines", "stations", "daily_readings", "hourly_values",
          "grid_rows", "postal_zones", "zone_impacts", "country_panel", "cohort_study", "power_readings")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_matches(df, sql: str, root: str, digits: int = 6):
    cols = df.columns
    got = rows_of([tuple(r) for r in df.collect()], digits)
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = rows_of(want_raw, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
