"""Interchange codecs over whole tables: duration text and list text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.durations import duration_text_seconds, format_duration_seconds
from paddock.functions.lists import format_list_text, parse_list_text


def duration_text_parse(qualifying: DataFrame) -> DataFrame:
    """Seconds of the Q1, Q2 and Q3 duration texts of every qualifying row."""
    return qualifying.select("SeriesId", "Season", "Round", "DriverNumber",
                             *[duration_text_seconds(F.col(q)).alias(f"{q}_Seconds") for q in ("Q1", "Q2", "Q3")])


def duration_text_format(laps: DataFrame) -> DataFrame:
    """Interchange duration text of every lap duration."""
    return laps.select("session_key", "driver_number", "lap_number", "rec_no",
                       format_duration_seconds(F.col("lap_duration")).alias("LapTime_Text"))


def list_text_codec(driver_standings: DataFrame) -> DataFrame:
    """Constructor name lists rendered as bracketed text and parsed back."""
    text = format_list_text(F.col("constructorNames"))
    return driver_standings.select("SeriesId", "Season", "position", text.alias("constructor_names_text"),
                                   parse_list_text(text).alias("constructor_names_back"))
