"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

LANDED = ("timing_sessions", "timing_meetings", "timing_drivers", "timing_stints", "timing_laps",
          "timing_pits", "timing_weather", "event_schedule", "classified_results", "qualifying_times",
          "team_standings", "driver_standings")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.timedelta):
        return ("us", v.days * 86_400_000_000 + v.seconds * 1_000_000 + v.microseconds)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(rows, columns, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in rows)


def assert_same(spark_df, sql: str, folder: str, digits: int = 6) -> int:
    """Assert the Spark frame equals the SQL result as a multiset; return the row count."""
    cols = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    exp = [dict(zip(names, r)) for r in cur.fetchall()]
    assert set(cols) <= set(names), f"columns {cols} vs {names}"
    a, b = canon(got, cols, digits), canon(exp, cols, digits)
    missing = list((b - a).elements())
    extra = list((a - b).elements())
    # Values on a rounding boundary may land on either side: pair leftovers within a tolerance.
    for row in list(missing):
        match = next((x for x in extra if _close(row, x, digits)), None)
        if match is not None:
            missing.remove(row)
            extra.remove(match)
    if missing or extra:
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; missing {missing[:5]}; extra {extra[:5]}")
    return len(got)


def _close(a, b, digits: int) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=2 * 10 ** -digits):
                return False
        elif x != y:
            return False
    return True
