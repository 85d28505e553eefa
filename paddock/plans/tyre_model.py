"""Tyre wear told apart from fuel burn-off, for every race from its clean laps.

Within one stint the tyres age as the fuel burns, so a fit of single stints cannot tell the
two apart.  Cars that change tyres on different laps can.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.common import ROUND_KEYS
from paddock.plans.race_analysis import clean_lap

WEAR = ("SeriesId bigint, Season int, Round int, Compound string, laps bigint, pace_seconds double, "
        "wear_seconds_per_lap double, fuel_seconds_per_lap double")
#: Sums of products from which the model is solved, by car and compound.
MOMENTS = {"lap": "lap", "age": "age", "time": "time", "lap_lap": "lap * lap", "age_age": "age * age", "lap_age": "lap * age",
           "lap_time": "lap * time", "age_time": "age * time"}


def _race_wear(cars: pd.DataFrame) -> pd.DataFrame:
    """Solve one race. Its unknowns are fuel, then each compound's pace, then each compound's wear."""
    at, compounds = pd.factorize(cars["Compound"], sort=True)
    k = len(compounds)
    size = 1 + 2 * k
    left, right = np.eye(size), np.zeros(size)  # a penalty of 1 on every unknown but the cars' levels
    for _, car in cars.assign(at=at).groupby("DriverNumber"):
        sums, level = np.zeros(size), car["time"].sum() / car["n"].sum()
        for r in car.itertuples():
            pace, wear = 1 + r.at, 1 + k + r.at
            sums[[0, pace, wear]] += r.lap, r.n, r.age
            left[np.ix_([0, pace, wear], [0, pace, wear])] += [[r.lap_lap, r.lap, r.lap_age], [r.lap, r.n, r.age], [r.lap_age, r.age, r.age_age]]
            right[[0, pace, wear]] += r.lap_time, r.time, r.age_time
        # Taking out the car's level leaves products of what differs from its means.
        left -= np.outer(sums, sums) / car["n"].sum()
        right -= sums * level
    found = np.linalg.solve(left, right)
    keys = {c: cars[c].iloc[0] for c in ROUND_KEYS}
    return pd.DataFrame({**keys, "Compound": compounds, "laps": np.bincount(at, cars["n"]).astype(int), "pace_seconds": found[1:1 + k],
                         "wear_seconds_per_lap": found[1 + k:], "fuel_seconds_per_lap": found[0]})


def tyre_wear_model(lap_table: DataFrame, threshold: float = 1.07) -> DataFrame:
    """Pace and wear of each compound, and the effect of a lap's fuel, in every race.

    A clean lap's time is taken as the car's level + fuel x lap number + the compound's pace +
    its wear x tyre life; the values minimise the squared errors plus the squares of all
    but the levels.  Laps slower than `threshold` times the best are left out.  `lap_table`
    holds repeated rows once.  Laps are summed by car and compound first, so a race is
    solved from a few rows a car.
    """
    clean = lap_table.filter(clean_lap())
    best = clean.groupBy(*ROUND_KEYS).agg(F.min("LapTime_Seconds").alias("best"))
    used = (clean.join(best, ROUND_KEYS).filter((F.col("LapTime_Seconds") <= threshold * F.col("best")) & F.col("Compound").isNotNull() & F.col("TyreLife").isNotNull())
            .select(*ROUND_KEYS, "DriverNumber", "Compound", F.col("LapNumber").alias("lap"), F.col("TyreLife").alias("age"), F.col("LapTime_Seconds").alias("time")))
    sums = used.groupBy(*ROUND_KEYS, "DriverNumber", "Compound").agg(F.count("*").alias("n"), *[F.sum(F.expr(x)).alias(name) for name, x in MOMENTS.items()])
    return sums.groupBy(*ROUND_KEYS).applyInPandas(_race_wear, WEAR)


def cheapest_stints(race_laps: int, compounds: list[tuple[str, float, float]], stop_seconds: float) -> tuple[float, list[tuple[str, int]]]:
    """The least time that tyres and stops cost over a race, and the stints (compound, laps) of such a plan.

    `compounds` holds name, pace and wear of each.  The best plan up to a lap extends the best
    one up to the start of its last stint.
    """
    n = np.arange(1, race_laps + 1)
    costs = np.array([pace * n + wear * n * (n - 1) / 2 for _, pace, wear in compounds])
    choice, stint = costs.argmin(axis=0), costs.min(axis=0) + stop_seconds
    best, length = np.zeros(race_laps + 1), np.zeros(race_laps + 1, int)
    best[0] = -stop_seconds  # the first stint needs no stop
    for lap in range(1, race_laps + 1):
        totals = best[lap - 1::-1] + stint[:lap]
        length[lap] = totals.argmin() + 1
        best[lap] = totals.min()
    stints, lap = [], race_laps
    while lap:
        stints.append((compounds[choice[length[lap] - 1]][0], int(length[lap])))
        lap -= length[lap]
    return float(best[-1]), stints


def _race_plan(race: pd.DataFrame) -> pd.DataFrame:
    laps, stop = int(race["race_laps"].iloc[0]), float(race["stop_seconds"].iloc[0])
    tyres = list(race.sort_values("Compound")[["Compound", "pace_seconds", "wear_seconds_per_lap"]].itertuples(index=False, name=None))
    seconds, stints = cheapest_stints(laps, tyres, stop)
    text = ", ".join(f"{compound} {n}" for compound, n in sorted(stints, key=lambda s: (s[0], -s[1])))
    return pd.DataFrame([{**{c: race[c].iloc[0] for c in ROUND_KEYS}, "race_laps": laps, "stop_seconds": stop, "stops": len(stints) - 1,
                          "strategy": text, "plan_seconds": seconds}])


def fastest_strategy(wear: DataFrame, lap_table: DataFrame, pits: DataFrame, calendar: DataFrame) -> DataFrame:
    """The stops and tyres that would have been fastest in each race, by its `tyre_wear_model` and its median stop."""
    laps = lap_table.groupBy(*ROUND_KEYS).agg(F.max("LapNumber").cast("int").alias("race_laps"))
    stops = (pits.distinct().join(calendar.select("session_key", *ROUND_KEYS), "session_key").filter("lane_duration is not null")
             .groupBy(*ROUND_KEYS).agg(F.median("lane_duration").alias("stop_seconds")))
    return wear.join(laps, ROUND_KEYS).join(stops, ROUND_KEYS).groupBy(*ROUND_KEYS).applyInPandas(
        _race_plan, "SeriesId bigint, Season int, Round int, race_laps int, stop_seconds double, stops int, strategy string, plan_seconds double")
