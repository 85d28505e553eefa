"""Teams and cars behind the results: who is who in both feeds, and what is the car's share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.common import SEASON_KEYS

EFFECTS = "SeriesId bigint, kind string, name string, Season int, races bigint, expected_position double"


def team_name_crosswalk(race_results: DataFrame, driver_standings: DataFrame, team_standings: DataFrame) -> DataFrame:
    """The constructor of every team name in the results, found by the drivers both have in common.

    Each driver of the team votes once for every constructor that the standings list for
    that driver code.  Most votes win; a tie, or no vote, leaves the constructor null.
    Names play no part, so a renamed team keeps its constructor.
    """
    team = [*SEASON_KEYS, "TeamName"]
    members = race_results.select(*team, F.col("Abbreviation").alias("driverCode")).distinct()
    listed = driver_standings.select(*SEASON_KEYS, "driverCode", F.explode("constructorIds").alias("constructorId")).filter("constructorId is not null").distinct()
    votes = members.join(listed, [*SEASON_KEYS, "driverCode"]).groupBy(*team, "constructorId").agg(F.count("*").alias("votes"))
    # Of the constructors with equally many votes, only how many there are and one of them is kept.
    level = votes.groupBy(*team, "votes").agg(F.count("*").alias("level"), F.min("constructorId").alias("constructorId"))
    top = level.groupBy(*team).agg(F.max(F.struct("votes", "level", "constructorId")).alias("top")).filter("top.level = 1")
    won = top.select(*team, "top.constructorId", F.col("top.votes").alias("supporting_drivers"))
    names = team_standings.groupBy(*SEASON_KEYS, "constructorId").agg(F.min_by("constructorName", "position").alias("constructorName"))
    found = members.select(*team).distinct().join(won, team, "left").join(names, [*SEASON_KEYS, "constructorId"], "left")
    return found.select(*team, "constructorId", "supporting_drivers", "constructorName", (F.col("constructorName") == F.col("TeamName")).alias("same_name"))


def penalised_effects(row: np.ndarray, column: np.ndarray, n: np.ndarray, total: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Base, row and column effects that minimise squared errors plus the effects' squares.

    Pair k has `n[k]` observations with the sum `total[k]`.  Conjugate gradients on the
    normal equations, which are positive definite, scaled by their diagonal.
    """
    rows, columns = row.max() + 1, column.max() + 1
    sums = lambda x: np.concatenate([[x.sum()], np.bincount(row, x, rows), np.bincount(column, x, columns)])
    penalty = np.concatenate([[0.0], np.ones(rows + columns)])
    scale = sums(n) + penalty
    times = lambda v: sums(n * (v[0] + v[1 + row] + v[1 + rows + column])) + penalty * v
    solution = np.zeros(len(scale))
    rest = sums(total)
    goal = 1e-12 * np.linalg.norm(rest)
    step = rest / scale
    heading, size = step, rest @ step
    for _ in range(20 * len(scale)):
        if np.linalg.norm(rest) <= goal:
            break
        moved = times(heading)
        length = size / (heading @ moved)
        solution, rest = solution + length * heading, rest - length * moved
        step = rest / scale
        size, before = rest @ step, size
        heading = step + size / before * heading
    return solution[0], solution[1:1 + rows], solution[1 + rows:]


def _series_effects(pairs: pd.DataFrame) -> pd.DataFrame:
    driver, drivers = pd.factorize(pairs["driver"])
    car, cars = pd.factorize(pd.MultiIndex.from_frame(pairs[["team", "Season"]]))
    n = pairs["n"].to_numpy(float)
    base, driver_effect, car_effect = penalised_effects(driver, car, n, pairs["total"].to_numpy(float))
    of_drivers = pd.DataFrame({"kind": "driver", "name": drivers, "Season": pd.array([None] * len(drivers), "Int32"),
                               "races": np.bincount(driver, n).astype(int), "expected_position": base + driver_effect})
    of_cars = pd.DataFrame({"kind": "car", "name": [c[0] for c in cars], "Season": pd.array([c[1] for c in cars], "Int32"),
                            "races": np.bincount(car, n).astype(int), "expected_position": base + car_effect})
    return pd.concat([of_drivers, of_cars]).assign(SeriesId=pairs["SeriesId"].iloc[0])


def driver_car_effects(race_results: DataFrame) -> DataFrame:
    """Expected finish of every driver in an average car, and of every car with an average driver.

    Each finish is taken as base + driver + car, a car being a team in one season; drivers
    who changed cars tell the two apart.  Results are first summed by driver and car, so
    a series is solved from one row for each such pair, however many races it has.
    """
    raced = race_results.filter("Position is not null").distinct()
    pairs = raced.groupBy("SeriesId", "Season", F.col("Abbreviation").alias("driver"), F.col("TeamName").alias("team")).agg(
        F.count("*").alias("n"), F.sum("Position").alias("total"))
    return pairs.groupBy("SeriesId").applyInPandas(_series_effects, EFFECTS)
