"""Approximate quantiles and distinct counts stay within their stated error."""

from __future__ import annotations

import math

from paddock import jobs
from tests.compare import duck
from tests.conftest import sf_dir


def _rank_ok(values: list[float], v: float, q: float, tol: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n <= target <= hi + tol * n


def test_top_speed_quantiles_rank_error(spark):
    folder = sf_dir("sf0.01")
    got = {(r.series_id, r.year): r for r in jobs.approx_top_speed_quantiles(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute("""SELECT s.series_id, s.year, list(l.st_speed), max(l.st_speed)
        FROM timing_laps l JOIN timing_sessions s ON l.session_key = s.session_key
        WHERE l.st_speed IS NOT NULL GROUP BY ALL""").fetchall()
    assert set(got) == {(a, b) for a, b, _, _ in rows}
    for a, b, values, mx in rows:
        r = got[(a, b)]
        assert r.readings == len(values) and r.max_speed == mx
        assert _rank_ok(values, r.p50, 0.5, 0.01) and _rank_ok(values, r.p95, 0.95, 0.01)


def test_distinct_lap_keys_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    got = {(r.series_id, r.year): r for r in jobs.approx_distinct_lap_keys(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute("""SELECT s.series_id, s.year, count(*),
          count(DISTINCT (l.session_key, l.driver_number, l.lap_number)),
          count(DISTINCT (l.session_key, l.driver_number))
        FROM timing_laps l LEFT JOIN timing_sessions s ON l.session_key = s.session_key GROUP BY ALL""").fetchall()
    assert set(got) == {(a, b) for a, b, *_ in rows}
    for a, b, n, laps, cars in rows:
        r = got[(a, b)]
        assert r.records == n
        assert abs(r.distinct_laps - laps) <= 0.05 * laps
        assert abs(r.distinct_cars - cars) <= 0.05 * cars
