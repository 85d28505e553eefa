"""Season reports over the conformed results, points and standings.

Every window and aggregate is partitioned by series and season (plus the
driver or team), so seasons never mix and no task sees more than one
driver-season of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import round_half_up


def driver_rolling_form(race_results: DataFrame, n: int = 3) -> DataFrame:
    """Mean of each driver's last `n` classified finishes (rows, not rounds), 2 dp.

    The frame counts rows, so a missed round is spanned and the first frames are
    short; a team change does not restart it.
    """
    classified = race_results.filter(F.col("Position").isNotNull())
    w = (Window.partitionBy("SeriesId", "Season", "Abbreviation")
         .orderBy("Round", "DriverNumber", "TeamName", "Position")
         .rowsBetween(-(n - 1), Window.currentRow))
    mean = F.avg(F.col("Position").cast("decimal(18,6)")).over(w)
    return classified.select(
        F.col("Abbreviation").alias("driver"), F.col("TeamName").alias("team"),
        F.col("Round").alias("round"), F.col("EventName").alias("event"),
        F.col("Position").alias("finish_position"),
        round_half_up(mean).alias("rolling_3race_avg_position"),
        "SeriesId", "Season",
    ).orderBy("SeriesId", "Season", "driver", "round")


def cumulative_championship_points(points: DataFrame) -> DataFrame:
    """Points per round, driver and team, with the driver's running season total.

    The running total uses a RANGE frame on the round, so rows of one round
    (a driver listed for two teams) share the same total.  Rows are clustered by
    series, season and driver once, and both the per-round sum and the window
    reuse that partitioning.
    """
    per_round = (points.repartition("SeriesId", "Season", "Abbreviation")
                 .groupBy("SeriesId", "Season", "Round", "Abbreviation", "TeamName")
                 .agg(F.sum("Points").alias("round_points")))
    w = (Window.partitionBy("SeriesId", "Season", "Abbreviation").orderBy("Round")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per_round.select(
        F.col("Round").alias("round"), F.col("Abbreviation").alias("driver"),
        F.col("TeamName").alias("team"), "round_points",
        F.sum("round_points").over(w).alias("cumulative_points"), "SeriesId", "Season",
    ).orderBy("SeriesId", "Season", "driver", "round", "team")


def driver_consistency_ranking(race_results: DataFrame, min_races: int = 5) -> DataFrame:
    """Drivers with at least `min_races` classified races, ranked by finish spread.

    The rank is taken on the rounded sample deviation, so equal rounded values
    share a rank and leave a gap.
    """
    stats = (race_results.filter(F.col("Position").isNotNull())
             .groupBy("SeriesId", "Season", "Abbreviation", "TeamName")
             .agg(F.count(F.lit(1)).alias("races_completed"),
                  F.avg(F.col("Position").cast("decimal(18,6)")).alias("_avg"),
                  F.stddev_samp("Position").alias("_sd"))
             .filter(F.col("races_completed") >= min_races)
             .select(F.col("Abbreviation").alias("driver"), F.col("TeamName").alias("team"),
                     "races_completed", round_half_up(F.col("_avg")).alias("avg_finish"),
                     round_half_up(F.col("_sd")).alias("finish_stddev"), "SeriesId", "Season"))
    w = Window.partitionBy("SeriesId", "Season").orderBy(F.col("finish_stddev").asc_nulls_last())
    return stats.select(
        "driver", "team", "races_completed", "avg_finish", "finish_stddev",
        F.rank().over(w).alias("consistency_rank"), "SeriesId", "Season",
    ).orderBy("SeriesId", "Season", "consistency_rank", "driver", "team")


def places_gained(race_results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Qualifying position minus finish for every classified driver and round, in no order."""
    r = race_results.filter(F.col("Position").isNotNull()).select(
        "SeriesId", "Season", "Round", "Abbreviation", "EventName", "TeamName",
        F.col("Position").alias("finish_position"))
    q = qualifying.filter(F.col("Position").isNotNull()).select(
        "SeriesId", "Season", "Round", "Abbreviation", F.col("Position").alias("grid_position"))
    return r.join(q, ["SeriesId", "Season", "Round", "Abbreviation"], "inner").select(
        F.col("Round").alias("round"), F.col("EventName").alias("event"),
        F.col("Abbreviation").alias("driver"), F.col("TeamName").alias("team"),
        "grid_position", "finish_position",
        (F.col("grid_position") - F.col("finish_position")).alias("places_gained"),
        "SeriesId", "Season")


def qualifying_vs_race_delta(race_results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Places gained from qualifying to finish, largest gain first."""
    return places_gained(race_results, qualifying).orderBy(
        F.col("places_gained").desc(), "SeriesId", "Season", "round", "driver")


def last_n_rounds(points: DataFrame, n: int = 3) -> DataFrame:
    """Rows whose Round is within the last `n` round numbers of their series and season."""
    latest = points.groupBy("SeriesId", "Season").agg(F.max("Round").alias("_max_round"))
    return (points.join(latest, ["SeriesId", "Season"], "inner")
            .filter(F.col("Round") > F.col("_max_round") - n).drop("_max_round"))


def constructor_momentum(points: DataFrame, team_standings: DataFrame, n: int = 3) -> DataFrame:
    """Each constructor's standing beside its points in the last `n` round numbers.

    Teams are matched on display name; a standing without recent rows gets null.
    """
    recent = (last_n_rounds(points, n).groupBy("SeriesId", "Season", "TeamName")
              .agg(F.sum("Points").alias("points_last_3_rounds")))
    s = team_standings.select("SeriesId", "Season", "constructorName", "position", "points")
    joined = s.join(recent, (s.SeriesId == recent.SeriesId) & (s.Season == recent.Season)
                    & (s.constructorName == recent.TeamName), "left")
    return joined.select(
        s.constructorName.alias("team"), s.position.alias("season_position"),
        s.points.alias("season_points"), recent.points_last_3_rounds,
        s.SeriesId, s.Season,
    ).orderBy("SeriesId", "Season", "season_position")
