"""Passes, undercuts, strategies, sprints, team names and car effects on hand-worked rows, all made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from paddock.plans import race_craft, team_analysis
from tests.rows import result_row, table

TRACE = "session_key long, driver_number int, lap_number int, position int, gap_to_leader_seconds double"


def _trace(spark, laps: dict[int, list]):
    """Running order from lists of cars; a list in it holds cars that share a place."""
    rows = []
    for lap, order in laps.items():
        place = 1
        for cars in order:
            cars = cars if isinstance(cars, list) else [cars]
            rows += [(1, car, lap, place, place - 1.0) for car in cars]
            place += len(cars)
    return spark.createDataFrame(rows, TRACE)


def _pits(spark, stops: list[tuple[int, int]]):
    return table(spark, "timing_pits", [{"session_key": 1, "driver_number": car, "lap_number": lap, "rec_no": i} for i, (car, lap) in enumerate(stops)])


def _calendar(spark, key: int = 1):
    return spark.createDataFrame([(key, 70, 1, 2025, 4)], "session_key long, meeting_key long, SeriesId long, Season int, Round int")


def test_undercut_waits_for_both_stops(spark):
    # Car 2 follows car 1 and stops on lap 3; car 1 answers on lap 4 and comes out behind.
    trace = _trace(spark, {2: [1, 2, 3], 3: [1, 3, 2], 4: [3, 2, 1], 5: [2, 3, 1], 6: [2, 1, 3]})
    found = {(r.driver_number, r.stop_lap): tuple(r)[3:] for r in
             race_craft.undercut_report(trace, _pits(spark, [(2, 3), (2, 3), (1, 4), (3, 5), (3, 6)]), _calendar(spark)).collect()}
    led = (None,) * 5
    assert found == {
        (2, 3): (1, 1.0, 4, -2.0, 3),  # from one place behind to two ahead
        (1, 4): led, (3, 5): led,
        (3, 6): (2, 1.0, None, None, None)}  # car 2 stops no more


def test_car_ahead_of_a_shared_place(spark):
    trace = _trace(spark, {1: [4, [2, 1], 3]})
    found = {r.driver_number: r.car_ahead for r in race_craft.undercut_report(trace, _pits(spark, [(3, 2), (2, 2), (1, 2), (4, 2)]), _calendar(spark)).collect()}
    assert found == {3: 1, 2: 4, 1: 4, 4: None}


def test_passes_of_random_fields_match_all_pairs(spark):
    rng, cars = random.Random(1), list(range(1, 12))
    laps = {}
    for lap in range(1, 7):
        rng.shuffle(cars)
        laps[lap] = [cars[:2], *cars[2:-1]] if lap % 2 else list(cars)  # two level, one not timed
    stops = [(3, 2), (5, 4), (5, 5)]
    place = {(r.lap_number, r.driver_number): r.position for r in _trace(spark, laps).collect()}
    near = {(lap + k, car) for car, lap in stops for k in (0, 1)}
    expected = {car: [0, 0, 0, 0] for car in cars}
    for lap, (a, b) in itertools.product(range(2, 7), itertools.permutations(cars, 2)):
        if all((x, c) in place for x in (lap - 1, lap) for c in (a, b)) and place[lap - 1, a] > place[lap - 1, b] and place[lap, a] < place[lap, b]:
            pit = 2 * ((lap, a) in near or (lap, b) in near)
            expected[a][pit] += 1
            expected[b][pit + 1] += 1
    found = race_craft.overtake_report(_trace(spark, laps), _pits(spark, stops), _calendar(spark)).collect()
    assert {r.driver_number: list(r)[2:] for r in found} == expected


def test_strategies_with_dropped_and_repeated_stints(spark):
    stint = lambda car, n, compound, first, last, rec: {"session_key": 1, "driver_number": car, "stint_number": n, "compound": compound,
                                                        "lap_start": first, "lap_end": last, "rec_no": rec}
    stints = table(spark, "timing_stints", [
        stint(1, 2, "HARD", 11, None, 3), stint(1, 1, "SOFT", 1, 10, 2), stint(1, 3, "WET", 20, 19, 4),
        stint(2, 1, "MEDIUM", 1, 10, 1), stint(2, 1, "SOFT", 1, 10, 9), stint(2, 2, "HARD", 11, 20, 5), stint(3, 1, None, 1, 20, 6)])
    results = spark.createDataFrame([(1, 2025, 7, 1, 4.0), (1, 2025, 7, 1, 4.0), (1, 2025, 7, 2, 1.0), (1, 2025, 7, 3, None)],
                                    "SeriesId long, Season int, Round int, DriverNumber int, Position double")
    rounds = spark.createDataFrame([(1, 1, 2025, 7)], "session_key long, SeriesId long, Season int, schedule_round int")
    found = {tuple(r) for r in race_craft.strategy_outcomes(stints, _calendar(spark), results, rounds).collect()}
    assert found == {(1, "SOFT-HARD", 2, 2, 1.0, 2.5), (1, "UNKNOWN", 1, 0, None, None)}


def test_sprint_order_by_laps_then_time(spark):
    lap = lambda car, n, start, took: {"session_key": 9, "driver_number": car, "lap_number": n, "lap_duration": took, "rec_no": car * 10 + n,
                                       "date_start": f"2025-05-03T10:{start:02d}:00+00:00"}
    laps = table(spark, "timing_laps", [lap(1, 1, 0, 60.0), lap(1, 2, 1, 70.0), lap(2, 1, 0, 65.0), lap(2, 2, 1, 65.0), lap(2, 3, 2, None), lap(3, 2, 1, 70.0), lap(4, 1, 0, 50.0)])
    sprints = spark.createDataFrame([(9, 70, 1, 2025)], "session_key long, meeting_key long, SeriesId long, Season int")
    drivers = table(spark, "timing_drivers", [{"session_key": 9, "driver_number": 2, "name_acronym": "TWO", "rec_no": 1}])
    found = {r.driver_number: (r.Round, r.Driver, r.laps, r.position, r.points) for r in race_craft.sprint_results(laps, drivers, sprints, _calendar(spark)).collect()}
    assert found == {2: (4, "TWO", 2, 1, 8.0), 1: (4, None, 2, 2, 7.0), 3: (4, None, 2, 2, 7.0), 4: (4, None, 1, 4, 5.0)}


def test_renamed_team_keeps_its_constructor(spark):
    results = spark.createDataFrame([(1, 2025, "Old Name", "AAA"), (1, 2025, "Old Name", "BBB"), (1, 2025, "Split", "CCC"), (1, 2025, "Split", "DDD"), (1, 2025, "New", "EEE")],
                                    "SeriesId long, Season int, TeamName string, Abbreviation string")
    driver = lambda code, ids: {"SeriesId": 1, "Season": 2025, "driverCode": code, "constructorIds": ids}
    standings = table(spark, "driver_standings", [driver("AAA", ["x", "x"]), driver("BBB", ["y", "x", None]), driver("CCC", ["x"]), driver("DDD", ["y"])])
    teams = table(spark, "team_standings", [{"SeriesId": 1, "Season": 2025, "constructorId": "x", "constructorName": n, "position": p} for n, p in (("Later", 2), ("New Name", 1))])
    found = {r.TeamName: tuple(r)[3:] for r in team_analysis.team_name_crosswalk(results, standings, teams).collect()}
    assert found == {"Old Name": ("x", 2, "New Name", False), "Split": (None, None, None, None), "New": (None, None, None, None)}


def test_driver_and_car_effects_match_a_direct_solution(spark):
    rng, rows = random.Random(6), []
    drivers = [f"D{i:02d}" for i in range(14)]
    for season, rnd in itertools.product((2023, 2024, 2025), range(1, 9)):
        for k, code in enumerate(drivers):
            pos = None if rng.random() < 0.1 else float(1 + (k * 3 + rnd * season) % 14)
            rows.append(result_row(rnd, code, pos, team=f"T{(k + (season - 2023) * (k % 3)) % 7}", season=season))
    results = table(spark, "classified_results", [*rows, rows[0]])
    raced = [r for r in rows if r["Position"] is not None]
    names = sorted({("driver", r["Abbreviation"], None) for r in raced}) + sorted({("car", r["TeamName"], r["Season"]) for r in raced})
    design = np.zeros((len(raced), 1 + len(names)))
    design[:, 0] = 1
    for i, r in enumerate(raced):
        design[i, 1 + names.index(("driver", r["Abbreviation"], None))] = design[i, 1 + names.index(("car", r["TeamName"], r["Season"]))] = 1
    penalty = np.diag([0.0] + [1.0] * len(names))
    exact = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([r["Position"] for r in raced]))
    found = {(r.kind, r.name, r.Season): (r.races, r.expected_position) for r in team_analysis.driver_car_effects(results).collect()}
    assert set(found) == set(names)
    for i, name in enumerate(names):
        assert found[name][0] == design[:, 1 + i].sum() and abs(found[name][1] - exact[0] - exact[1 + i]) < 1e-6


def test_sector_bests_sort_only_the_laps_that_reach_them(spark):
    from paddock.plans import race_analysis

    rows = [(1, 2025, None, "BBB", 3.0, 30.0, None, 28.0), (1, 2025, None, "AAA", 5.0, 30.0, None, 29.0),
            (1, 2025, None, "AAA", 4.0, 30.0, None, None), (1, 2025, None, None, 1.0, 10.0, 10.0, 10.0)]
    laps = spark.createDataFrame(rows, "SeriesId long, Season int, Round int, Driver string, LapNumber double, "
                                       "Sector1Time_Seconds double, Sector2Time_Seconds double, Sector3Time_Seconds double")
    best = race_analysis.sector_bests(laps)
    assert sorted(tuple(r)[3:] for r in best.collect()) == [(1, 30.0, "AAA", 4.0), (3, 28.0, "BBB", 3.0)]
    assert "min(Sector1Time_Seconds" in best._jdf.queryExecution().optimizedPlan().toString()
