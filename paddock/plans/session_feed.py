"""Session-results feed: schedule, standings, qualifying, results and points.

All series and seasons are processed in one plan; the round tags come from a
join with the (small) started-events table, never from a loop over rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.durations import duration_text_micros, micros_to_interval, micros_to_seconds
from paddock.plans.common import as_of_column
from paddock.schemas import landed_schema


def season_schedule(schedule: DataFrame) -> DataFrame:
    """All numbered rounds (round 0 is pre-season testing), future ones included."""
    return schedule.filter(F.col("RoundNumber") > 0)


def started_events(schedule: DataFrame, as_of: str | None = None) -> DataFrame:
    """Non-testing events whose first session began strictly before `as_of`.

    A null format is kept (null-safe comparison).
    """
    return schedule.filter(
        ~F.col("EventFormat").eqNullSafe("testing") & (F.col("Session1DateUtc") < as_of_column(as_of))
    ).select("SeriesId", "Season", "RoundNumber", "EventName", "EventFormat", "Session1DateUtc")


def _tag_rounds(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Keep facts of started events and add their EventName."""
    ev = events.select(
        "SeriesId", "Season", F.col("RoundNumber").alias("Round"), "EventName")
    return facts.join(ev, ["SeriesId", "Season", "Round"], "inner")


def complete_race_results(results: DataFrame, schedule: DataFrame, as_of: str | None = None) -> DataFrame:
    """Race classification of started events, with Time as interval and seconds."""
    tagged = _tag_rounds(results, started_events(schedule, as_of))
    micros = duration_text_micros(F.col("Time"))
    return tagged.select(
        "DriverNumber", "Abbreviation", "FullName", "TeamName", "Position", "GridPosition", "Points",
        "Status", micros_to_interval(micros).alias("Time"), "Round", "EventName",
        micros_to_seconds(micros).alias("Time_Seconds"), "SeriesId", "Season")


def qualifying_results(qualifying: DataFrame, schedule: DataFrame, as_of: str | None = None) -> DataFrame:
    """Qualifying classification of started events with Q1-Q3 as intervals and seconds."""
    tagged = _tag_rounds(qualifying, started_events(schedule, as_of))
    qs = ["Q1", "Q2", "Q3"]
    return tagged.select(
        "DriverNumber", "Abbreviation", "FullName", "TeamName", "Position",
        *[micros_to_interval(duration_text_micros(F.col(q))).alias(q) for q in qs],
        "Round", "EventName",
        *[micros_to_seconds(duration_text_micros(F.col(q))).alias(f"{q}_Seconds") for q in qs],
        "SeriesId", "Season")


def driver_points_per_round(race_results: DataFrame) -> DataFrame:
    """Seven-column points fact taken from the conformed race results."""
    return race_results.select(
        "Round", "EventName", "DriverNumber", "Abbreviation", "TeamName", "Position", "Points",
        "SeriesId", "Season")


def driver_standings_snapshot(standings: DataFrame) -> DataFrame:
    """Fetched driver standings, passed through unchanged."""
    return standings.select(*landed_schema("driver_standings").names)


def constructor_standings_snapshot(standings: DataFrame) -> DataFrame:
    """Fetched constructor standings, passed through unchanged."""
    return standings.select(
        "SeriesId", "Season", "position", "positionText", "points", "wins", "constructorId",
        "constructorUrl", "constructorName", "constructorNationality")


def constructor_points_breakdown(standings: DataFrame) -> DataFrame:
    """Position, points, name and id of each constructor standing."""
    return standings.select("position", "points", "constructorName", "constructorId", "SeriesId", "Season")


def driver_master(standings: DataFrame) -> DataFrame:
    """Driver dimension per series and season: distinct driver records of the standings."""
    return standings.select(
        "SeriesId", "Season", "driverId", "driverNumber", "driverCode", "driverUrl", "givenName",
        "familyName", "dateOfBirth", "driverNationality").distinct()


def constructor_master(standings: DataFrame) -> DataFrame:
    """Constructor dimension per series and season: distinct constructor records."""
    return standings.select(
        "SeriesId", "Season", "constructorId", "constructorUrl", "constructorName",
        "constructorNationality").distinct()
