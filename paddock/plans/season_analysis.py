"""Championship analysis over the conformed results, points and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import SEASON_KEYS

ROUND_POINTS_FOR_WIN = 25


def season_points_reconciliation(points: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Summed race points beside fetched standings points per driver code."""
    race = (points.groupBy(*SEASON_KEYS, F.col("Abbreviation").alias("driver"))
            .agg(F.sum("Points").alias("race_points")))
    fetched = (driver_standings.groupBy(*SEASON_KEYS, F.col("driverCode").alias("driver"))
               .agg(F.sum("points").alias("standings_points")))
    j = race.join(fetched, [*SEASON_KEYS, "driver"], "full_outer")
    return j.select(*SEASON_KEYS, "driver", "race_points", "standings_points",
                    (F.col("standings_points") - F.col("race_points")).alias("difference"))


def computed_driver_standings(points: DataFrame) -> DataFrame:
    """Driver championship table from race points: points, then wins, decide the rank."""
    agg = points.groupBy(*SEASON_KEYS, F.col("Abbreviation").alias("driver")).agg(
        F.sum("Points").alias("points"), F.count(F.when(F.col("Position") == 1, 1)).alias("wins"),
        F.count(F.lit(1)).alias("races"))
    w = Window.partitionBy(*SEASON_KEYS).orderBy(F.col("points").desc(), F.col("wins").desc())
    return agg.withColumn("position", F.rank().over(w))


def constructor_cumulative_points(points: DataFrame) -> DataFrame:
    """Team points per round with the team's running season total."""
    per = (points.repartition(*SEASON_KEYS, "TeamName")
           .groupBy(*SEASON_KEYS, F.col("TeamName").alias("team"), F.col("Round").alias("round"))
           .agg(F.sum("Points").alias("round_points")))
    w = (Window.partitionBy(*SEASON_KEYS, "team").orderBy("round")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per.withColumn("cumulative_points", F.sum("round_points").over(w))


def teammate_head_to_head(race_results: DataFrame) -> DataFrame:
    """Per team and driver pair, shared classified rounds and who finished ahead.

    Teammates are cars of one team in one race (the entry list, two or three
    cars), so the pairing inside a (race, team) group is bounded by the entry
    list, not by the data volume.  Each driver contributes one row per race.
    """
    keys = [*SEASON_KEYS, "Round", "TeamName"]
    entries = (race_results.filter(F.col("Position").isNotNull())
               .groupBy(*keys, "Abbreviation").agg(F.min("Position").alias("pos")))
    a = entries.alias("a")
    b = entries.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    cond.append(F.col("a.Abbreviation") < F.col("b.Abbreviation"))
    pairs = a.join(b, cond, "inner").select(
        *[F.col(f"a.{k}").alias(k) for k in keys],
        F.col("a.Abbreviation").alias("driver_a"), F.col("b.Abbreviation").alias("driver_b"),
        F.col("a.pos").alias("pa"), F.col("b.pos").alias("pb"))
    return pairs.groupBy(*SEASON_KEYS, F.col("TeamName").alias("team"), "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"), F.count(F.when(F.col("pa") < F.col("pb"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("pb") < F.col("pa"), 1)).alias("b_ahead"))


def mid_season_team_changes(race_results: DataFrame) -> DataFrame:
    """Drivers with more than one team in a season and the rounds of each stay."""
    stays = race_results.groupBy(*SEASON_KEYS, F.col("Abbreviation").alias("driver"),
                                 F.col("TeamName").alias("team")).agg(
        F.min("Round").alias("first_round"), F.max("Round").alias("last_round"),
        F.count_distinct("Round").alias("rounds"))
    w = Window.partitionBy(*SEASON_KEYS, "driver")
    return (stays.withColumn("_teams", F.count(F.lit(1)).over(w)).filter(F.col("_teams") >= 2)
            .drop("_teams"))


def places_gained_by_season(delta: DataFrame) -> DataFrame:
    """Season totals of places gained from qualifying to finish per driver."""
    return delta.groupBy(*SEASON_KEYS, "driver").agg(
        F.count(F.lit(1)).alias("races"), F.sum("places_gained").alias("total_places_gained"),
        F.avg("places_gained").alias("avg_places_gained"), F.max("places_gained").alias("best_gain"),
        F.min("places_gained").alias("worst_gain"))


def grid_penalty_report(race_results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Races where the starting slot differs from the qualifying position."""
    r = race_results.distinct().select(*SEASON_KEYS, "Round", "Abbreviation", "GridPosition")
    q = qualifying.filter(F.col("Position").isNotNull()).select(
        *SEASON_KEYS, "Round", "Abbreviation", F.col("Position").alias("qualifying_position"))
    j = r.join(q, [*SEASON_KEYS, "Round", "Abbreviation"], "inner").filter(
        F.col("qualifying_position") != F.col("GridPosition"))
    return j.select(*SEASON_KEYS, F.col("Round").alias("round"), F.col("Abbreviation").alias("driver"),
                    "qualifying_position", F.col("GridPosition").alias("grid_position"),
                    (F.col("GridPosition") == 0).alias("pit_lane_start"),
                    (F.col("GridPosition") - F.col("qualifying_position")).alias("grid_change"))


STATUS_COLUMNS = {"finished": "Finished", "lapped": "Lapped", "retired": "Retired",
                  "not_started": "Did not start"}


def retirement_rates(race_results: DataFrame) -> DataFrame:
    """Per team and season: entries by classification status and the retirement rate."""
    counts = [F.count(F.when(F.col("Status") == status, 1)).alias(name) for name, status in STATUS_COLUMNS.items()]
    agg = (race_results.distinct().groupBy(*SEASON_KEYS, F.col("TeamName").alias("team"))
           .agg(F.count(F.lit(1)).alias("entries"), *counts))
    return agg.withColumn("retirement_rate", F.col("retired") / F.col("entries"))


def title_contention(standings: DataFrame, race_results: DataFrame, schedule: DataFrame,
                     points_per_win: int = ROUND_POINTS_FOR_WIN) -> DataFrame:
    """Drivers who can still win the title: points plus a win in every remaining round."""
    last = race_results.groupBy(*SEASON_KEYS).agg(F.max("Round").alias("last_round"))
    remaining = (schedule.filter(~F.col("EventFormat").eqNullSafe("testing"))
                 .join(last, SEASON_KEYS, "inner").filter(F.col("RoundNumber") > F.col("last_round"))
                 .groupBy(*SEASON_KEYS).agg(F.count(F.lit(1)).alias("remaining_rounds")))
    s = standings.join(remaining, SEASON_KEYS, "left").fillna(0, ["remaining_rounds"])
    w = Window.partitionBy(*SEASON_KEYS)
    out = s.select(*SEASON_KEYS, "driver", "points", "remaining_rounds",
                   (F.col("points") + F.lit(points_per_win) * F.col("remaining_rounds")).alias("max_possible"),
                   F.max("points").over(w).alias("leader_points"))
    return out.withColumn("can_win", F.col("max_possible") >= F.col("leader_points"))


def season_report_history(rolling: DataFrame, cumulative: DataFrame) -> DataFrame:
    """Rolling form beside the cumulative points of the same driver, team and round."""
    c = cumulative.select(*SEASON_KEYS, "round", "driver", "team", "cumulative_points")
    return rolling.join(c, [*SEASON_KEYS, "round", "driver", "team"], "left").select(
        *SEASON_KEYS, "round", "driver", "team", "rolling_3race_avg_position", "cumulative_points")


def championship_leader_by_round(cumulative: DataFrame) -> DataFrame:
    """Championship leader(s) after every round and whether the lead changed.

    Totals only grow (points are never negative), so the leading total after
    round r is the highest running total reached in rounds up to r, and the
    leaders are the drivers who had reached exactly that total by round r.
    Drivers who skip a round keep their total, without building a
    drivers-by-rounds grid: each (driver, total) pair is joined to the rounds
    whose leading total it equals.
    """
    totals = cumulative.groupBy(*SEASON_KEYS, "round", "driver").agg(F.max("cumulative_points").alias("total"))
    per_round = totals.groupBy(*SEASON_KEYS, "round").agg(F.max("total").alias("_round_max"))
    w = Window.partitionBy(*SEASON_KEYS).orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leading = per_round.select(*SEASON_KEYS, "round", F.max("_round_max").over(w).alias("leader_points"))
    reached = totals.groupBy(*SEASON_KEYS, "driver", "total").agg(F.min("round").alias("_first")).select(
        F.col("SeriesId").alias("_sid"), F.col("Season").alias("_season"), F.col("driver").alias("_driver"),
        F.col("total").alias("_total"), "_first")
    cond = ((F.col("SeriesId") == F.col("_sid")) & (F.col("Season") == F.col("_season"))
            & (F.col("leader_points") == F.col("_total")) & (F.col("_first") <= F.col("round")))
    leaders = (leading.join(reached, cond, "left")
               .groupBy(*SEASON_KEYS, "round", "leader_points")
               .agg(F.array_sort(F.collect_list("_driver")).alias("leaders")))
    prev = F.lag("leaders").over(Window.partitionBy(*SEASON_KEYS).orderBy("round"))
    return leaders.select(*SEASON_KEYS, "round", "leader_points", "leaders",
                          F.coalesce(prev != F.col("leaders"), F.lit(True)).alias("lead_changed"))
