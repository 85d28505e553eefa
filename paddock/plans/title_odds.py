"""Chances of winning the championship, from drawing the rounds to come out of those past."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.common import SEASON_KEYS

ODDS = ("SeriesId bigint, Season int, driver string, points double, remaining_rounds bigint, expected_points double, "
        "title_probability double")
#: Seasons drawn; the standard error of a chance is 0.0016 at most.
DRAWS, BLOCK = 100_000, 10_000


def title_chances(points: np.ndarray, by_round: np.ndarray, remaining: int, seed: list[int]) -> np.ndarray:
    """Each driver's expected share of the title. `by_round`: points of each past round (row) and driver (column)."""
    rng, shares = np.random.default_rng(seed), np.zeros(len(points))
    draws = DRAWS if remaining else 1  # nothing is left to chance without rounds to come
    for _ in range(0, draws, BLOCK):
        often = rng.multinomial(remaining, np.full(len(by_round), 1 / len(by_round)), min(BLOCK, draws))
        total = points + often @ by_round
        first = total == total.max(axis=1, keepdims=True)
        shares += (first / first.sum(axis=1, keepdims=True)).sum(axis=0)
    return shares / draws


def _season_odds(rows: pd.DataFrame) -> pd.DataFrame:
    by_round = rows.pivot_table(index="Round", columns="driver", values="gained", aggfunc="sum", fill_value=0.0).sort_index()
    season = rows.drop_duplicates("driver").set_index("driver").loc[by_round.columns]
    points, remaining = season["points"].to_numpy(float), int(season["remaining_rounds"].iloc[0])
    key = [int(rows[c].iloc[0]) for c in SEASON_KEYS]
    return pd.DataFrame({"SeriesId": key[0], "Season": key[1], "driver": by_round.columns, "points": points, "remaining_rounds": remaining,
                         "expected_points": points + remaining * points / len(by_round),
                         "title_probability": title_chances(points, by_round.to_numpy(float), remaining, [abs(k) for k in key])})


def title_odds(contention: DataFrame, race_results: DataFrame) -> DataFrame:
    """Every driver's chance of the title if each round to come repeats a past one, drawn at random for all drivers alike.

    Drivers level on most points share the title.  A season is judged from one row for
    each driver and round.  The draws depend only on the season, so reruns agree.
    """
    gained = race_results.groupBy(*SEASON_KEYS, "Round", F.col("Abbreviation").alias("driver")).agg(F.sum("Points").alias("gained"))
    rows = contention.select(*SEASON_KEYS, "driver", "points", "remaining_rounds").join(gained, [*SEASON_KEYS, "driver"])
    return rows.groupBy(*SEASON_KEYS).applyInPandas(_season_odds, ODDS)
