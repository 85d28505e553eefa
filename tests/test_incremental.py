"""Redoing only changed races, and the tyre model, against a full run and a direct solution."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np

from paddock.plans import incremental, timing_feed, tyre_model
from paddock.plans.refresh import timing_feed_tables
from paddock.plans.weekly import LandedUntil
from tests.conftest import sf_dir

PREVIOUS, AS_OF = "2026-06-15T00:00:00Z", "2026-07-01T00:00:00Z"


def _files(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_update_equals_a_full_run_and_leaves_other_races_alone(spark):
    folder, root = sf_dir("sf0.001"), os.path.join(tempfile.mkdtemp(prefix="races-"), "tables")
    old = LandedUntil(spark, folder, PREVIOUS)
    before = timing_feed.race_calendar(old.timing_sessions, old.timing_meetings, PREVIOUS)
    incremental.write_races(timing_feed_tables(old, before), before, root)
    first = _files(root)
    counts = incremental.incremental_refresh(spark, folder, root, PREVIOUS, AS_OF).collect()
    assert all(r.races_updated > 0 and r.races_kept > 0 for r in counts)
    kept = set(first.items()) & set(_files(root).items())
    assert len({os.path.dirname(path) for path, _ in kept}) >= 5 * counts[0].races_kept
    new = LandedUntil(spark, folder, AS_OF)
    full = timing_feed_tables(new, timing_feed.race_calendar(new.timing_sessions, new.timing_meetings, AS_OF))
    for r in counts:
        stored = incremental.read_races(spark, root, r.table_name)
        assert stored.count() == full[r.table_name].count() == r.rows
        assert stored.exceptAll(full[r.table_name]).isEmpty()
    assert incremental.incremental_refresh(spark, folder, root, PREVIOUS, AS_OF).collect() == counts


def test_small_races_and_a_crowded_one_are_shared_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_A_FILE", 100, raising=False)
    races = spark.range(200).selectExpr("id AS session_key", "1L AS SeriesId", "2025 AS Season", "cast(id AS int) AS Round")
    laps = spark.range(1_200).selectExpr("1L AS SeriesId", "2025 AS Season", "cast(if(id < 200, id, 7) AS int) AS Round", "id AS lap")
    root = os.path.join(tempfile.mkdtemp(prefix="races-"), "tables")
    incremental.write_races({"laps": laps}, races, root)
    tasks = {os.path.basename(path).split("-")[1] for path in _files(root)}
    crowded = [path for path in _files(root) if "/session_key=7/" in path]
    assert len(tasks) >= 4 and len(crowded) >= 5
    stored = spark.read.parquet(f"{root}/laps").filter("not is_mark")
    assert sorted((r.session_key, r.lap) for r in stored.collect()) == sorted((i if i < 200 else 7, i) for i in range(1_200))


def test_tyre_model_matches_a_direct_solution(spark):
    rng, rows = random.Random(9), []  # lap times made up for the test
    for car in range(1, 7):
        stop = 8 + 3 * car
        for lap in range(2, 40):
            compound, age = ("SOFT", lap - 1) if lap < stop else (("HARD", "MEDIUM")[car % 2], lap - stop)
            time = 90 + car / 5 - 0.05 * lap + {"SOFT": -0.4, "MEDIUM": 0.0, "HARD": 0.4}[compound] + 0.07 * age + rng.gauss(0, 0.1)
            rows.append((1, 2025, 3, car, float(lap), time, compound, float(age), None, None))
    laps = spark.createDataFrame([*rows, (1, 2025, 3, 1, 41.0, 120.0, "SOFT", 1.0, None, None), (1, 2025, 3, 1, 42.0, 91.0, None, None, None, None)],
                                 "SeriesId long, Season int, Round int, DriverNumber int, LapNumber double, LapTime_Seconds double, Compound string, "
                                 "TyreLife double, PitInTime string, PitOutTime string")
    names = ["HARD", "MEDIUM", "SOFT"]
    design = np.array([[lap, *[c == n for n in names], *[(c == n) * age for n in names], *[car == k for k in range(1, 7)]]
                       for _, _, _, car, lap, _, c, age, _, _ in rows], float)
    exact = np.linalg.solve(design.T @ design + np.diag([1.0] * 7 + [0.0] * 6), design.T @ np.array([r[5] for r in rows]))
    found = {r.Compound: r for r in tyre_model.tyre_wear_model(laps).collect()}
    assert list(sorted(found)) == names and sum(r.laps for r in found.values()) == len(rows)
    for i, name in enumerate(names):
        assert np.allclose([found[name].fuel_seconds_per_lap, found[name].pace_seconds, found[name].wear_seconds_per_lap], [exact[0], exact[1 + i], exact[4 + i]], atol=1e-7)
    assert abs(sum(r.pace_seconds for r in found.values())) < 1e-7
