"""Race plans and title chances against trying out everything, on rows made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from paddock import jobs
from paddock.plans import title_odds, tyre_model, win_odds
from tests.conftest import sf_dir


@pytest.mark.parametrize("stop_seconds", [0.5, 4.0, 60.0])
def test_cheapest_stints_match_trying_all_plans(stop_seconds):
    tyres, race_laps = [("HARD", 0.3, 0.05), ("SOFT", -0.4, 0.3)], 9
    cost = {(c, n): pace * n + wear * n * (n - 1) / 2 for c, pace, wear in tyres for n in range(1, race_laps + 1)}
    plans = []
    for cuts in itertools.product([False, True], repeat=race_laps - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [race_laps]
        stints = [b - a for a, b in zip([0, *ends], ends)]
        plans.append(sum(min(cost[c, n] for c in ("HARD", "SOFT")) for n in stints) + stop_seconds * (len(stints) - 1))
    seconds, stints = tyre_model.cheapest_stints(race_laps, tyres, stop_seconds)
    assert sum(n for _, n in stints) == race_laps
    assert seconds == pytest.approx(min(plans)) == pytest.approx(sum(cost[s] for s in stints) + stop_seconds * (len(stints) - 1))


def test_title_chances_match_all_draws(spark):
    by_round = {1: {"AAA": 25.0, "BBB": 18.0}, 2: {"BBB": 25.0, "CCC": 18.0}, 3: {"AAA": 18.0, "CCC": 25.0}, 4: {"BBB": 1.0}}
    results = [(1, 2025, r, d, p) for r, gained in by_round.items() for d, p in gained.items()]
    points = {d: sum(g.get(d, 0.0) for g in by_round.values()) for d in ("AAA", "BBB", "CCC")}
    done = [(2, 2025, 1, "AAA", 5.0), (2, 2025, 1, "BBB", 5.0), (2, 2025, 1, "CCC", 1.0)]
    contention = [(1, 2025, d, p, 3) for d, p in points.items()] + [(2, 2025, d, p, 0) for _, _, _, d, p in done]
    found = {(r.SeriesId, r.driver): r for r in title_odds.title_odds(
        spark.createDataFrame(contention, "SeriesId long, Season int, driver string, points double, remaining_rounds long"),
        spark.createDataFrame(results + done, "SeriesId long, Season int, Round int, Abbreviation string, Points double")).collect()}
    exact = dict.fromkeys(points, 0.0)
    for drawn in itertools.product(by_round.values(), repeat=3):
        total = {d: p + sum(g.get(d, 0.0) for g in drawn) for d, p in points.items()}
        first = [d for d, t in total.items() if t == max(total.values())]
        for d in first:
            exact[d] += 1 / len(first) / 4 ** 3
    assert all(abs(found[1, d].title_probability - exact[d]) < 0.01 for d in points)
    assert found[1, "AAA"].expected_points == points["AAA"] * 7 / 4
    assert [found[2, d].title_probability for d in points] == [0.5, 0.5, 0.0]


def test_forecasts_cover_their_races_and_seasons(spark):
    folder = sf_dir("sf0.001")
    plans = jobs.fastest_strategy(spark, folder).collect()
    assert plans and all(r.stops == r.strategy.count(",") and sum(int(s.split()[-1]) for s in r.strategy.split(", ")) == r.race_laps for r in plans)
    odds = jobs.title_odds(spark, folder).toPandas()
    assert len(odds) == jobs.title_contention(spark, folder).count()
    assert np.allclose(odds.groupby(["SeriesId", "Season"]).title_probability.sum(), 1)


def test_winning_chances_come_from_earlier_seasons_only(spark):
    calendar = spark.createDataFrame([(k, 2020 + k // 10) for k in (1, 2, 11, 12, 21)], "session_key long, Season int")
    # The car that leads is number 1 in every race; it wins all races of 2020 and none later.
    trace = spark.createDataFrame([(k, car, lap, car, car - 1.0) for k in (1, 2, 11, 12, 21) for car in (1, 2, 3) for lap in (1, 2, 3)],
                                  "session_key long, driver_number int, lap_number int, position int, gap_to_leader_seconds double")

    def chances(winners: dict[int, int]) -> dict[tuple, float]:
        finishes = spark.createDataFrame([(k, car, 1.0) for k, car in winners.items()], "session_key long, driver_number int, finish double")
        return {(r.session_key, r.driver_number, r.lap_number): r.win_probability for r in win_odds.win_probability_by_lap(trace, calendar, finishes).collect()}

    found = chances({1: 1, 2: 1, 11: 3, 12: 3})
    assert len(found) == 45 and all(abs(sum(found[k, car, lap] for car in (1, 2, 3)) - 1) < 1e-9 for k in (1, 11, 21) for lap in (1, 2, 3))
    assert found[1, 1, 3] == found[2, 3, 1] == pytest.approx(1 / 3)
    assert found[11, 1, 3] > found[11, 3, 3] and found[21, 3, 2] == pytest.approx(found[21, 1, 2])
    other = chances({1: 1, 2: 1, 11: 2, 21: 2})
    assert all(other[k] == found[k] for k in found if k[0] < 20)
