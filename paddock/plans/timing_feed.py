"""Timing feed: raw endpoint records conformed into the season tables.

Plan shape.  The race calendar (one row per race session) is tiny and is
joined to every fact table by `session_key`; Spark broadcasts it when its
measured size is under the broadcast threshold and shuffles otherwise.  All
per-car lookups (driver code, stints, pit stops) are first reduced to one
"car context" row per (session_key, driver_number), so the large lap table is
joined exactly once, on keys that spread a crowded endurance race across many
tasks.  The stint search (first covering stint in payload order) and the pit
lookups (in-lap and following lap) then run inside each lap row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.durations import (
    elapsed_micros, micros_to_interval, micros_to_seconds, parse_instant, seconds_to_interval,
    seconds_to_micros,
)
from paddock.operators.relational import first_covering, latest_by_key
from paddock.plans.common import as_of_column

CAR_KEYS = ["session_key", "driver_number"]
CALENDAR_TAGS = ["Round", "EventName", "SeriesId", "Season"]


def meeting_names(meetings: DataFrame) -> DataFrame:
    """Current name of each meeting: the record with the highest rec_no wins, even if null."""
    return (meetings.groupBy("meeting_key")
            .agg(F.max_by("meeting_name", "rec_no").alias("meeting_name"),
                 F.count(F.lit(1)).alias("records")))


def finished_sessions(sessions: DataFrame, name: str, as_of: str | None = None) -> DataFrame:
    """Uncancelled sessions called `name` in any case (not trimmed) that ended by `as_of`.

    A null cancel flag counts as not cancelled; an end that does not parse, as not ended.
    """
    end = parse_instant(F.col("date_end"))
    return sessions.filter(
        (F.lower(F.col("session_name")) == F.lit(name))
        & (end <= as_of_column(as_of))
        & ~F.col("is_cancelled").eqNullSafe(True)
    ).select("session_key", "meeting_key", F.col("series_id").alias("SeriesId"),
             F.col("year").alias("Season"), parse_instant(F.col("date_start")).alias("SessionStart"))


def race_calendar(sessions: DataFrame, meetings: DataFrame, as_of: str | None = None) -> DataFrame:
    """Finished, uncancelled races numbered 1..n per series and year by start time."""
    races = finished_sessions(sessions, "race", as_of)
    w = Window.partitionBy("SeriesId", "Season").orderBy(F.col("SessionStart").asc_nulls_last(), "session_key")
    numbered = races.withColumn("Round", F.row_number().over(w))
    names = meeting_names(meetings).select("meeting_key", "meeting_name")
    return numbered.join(names, "meeting_key", "left").select(
        "session_key", "meeting_key", "SeriesId", "Season", "Round",
        F.coalesce(F.col("meeting_name"), F.concat(F.lit("Round "), F.col("Round").cast("string")))
        .alias("EventName"),
        "SessionStart")


def usable_driver_entries(drivers: DataFrame) -> DataFrame:
    """Driver entries with a car number and a non-empty acronym."""
    return drivers.filter(
        F.col("driver_number").isNotNull() & F.col("name_acronym").isNotNull()
        & (F.col("name_acronym") != F.lit("")))


def driver_codes(drivers: DataFrame, with_team: bool = False) -> DataFrame:
    """One code per (session_key, driver_number): the usable entry with the highest rec_no."""
    values = ["name_acronym", "team_name"] if with_team else ["name_acronym"]
    codes = latest_by_key(usable_driver_entries(drivers), CAR_KEYS, "rec_no", values)
    return codes.withColumnRenamed("name_acronym", "Driver")


def _in_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    return df.join(calendar.select("session_key"), "session_key", "left_semi")


def _latest_pits(pits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per car and in-lap, the pit record with the highest rec_no (even if its values are null),
    with entry and exit as microseconds from the race start."""
    latest = latest_by_key(pits.filter(F.col("lap_number").isNotNull()),
                           [*CAR_KEYS, "lap_number"], "rec_no", ["date", "lane_duration"])
    start = calendar.select("session_key", "SessionStart")
    entry = elapsed_micros(parse_instant(F.col("date")), F.col("SessionStart"))
    return latest.join(start, "session_key", "inner").select(
        *CAR_KEYS, "lap_number", entry.alias("entry_us"),
        (entry + seconds_to_micros(F.col("lane_duration"))).alias("exit_us"))


def car_context(calendar: DataFrame, drivers: DataFrame, stints: DataFrame,
                pits: DataFrame | None = None) -> DataFrame:
    """One row per car of a calendar race: code, stint list sorted by rec_no, pit map by in-lap.

    The three sources are tagged, unioned and reduced by a single grouped
    aggregation, so building the context costs one shuffle of small tables.
    """
    code_t = "struct<rec_no:int,acronym:string>"
    stint_t = ("struct<_order:int,_lo:int,_hi:int,stint_number:int,compound:string,lap_start:int,"
               "tyre_age_at_start:int>")
    pit_t = "struct<lap_number:int,times:struct<entry_us:bigint,exit_us:bigint>>"
    none = {"code": F.lit(None).cast(code_t), "stint": F.lit(None).cast(stint_t), "pit": F.lit(None).cast(pit_t)}

    def tagged(df: DataFrame, **cols: Column) -> DataFrame:
        return df.select(*CAR_KEYS, *[cols.get(k, none[k]).alias(k) for k in ("code", "stint", "pit")])

    parts = [
        tagged(_in_calendar(usable_driver_entries(drivers), calendar),
               code=F.struct(F.col("rec_no"), F.col("name_acronym").alias("acronym"))),
        tagged(_in_calendar(stints, calendar),
               stint=F.struct(F.col("rec_no").alias("_order"), F.col("lap_start").alias("_lo"),
                              F.col("lap_end").alias("_hi"), "stint_number", "compound", "lap_start",
                              "tyre_age_at_start")),
    ]
    if pits is not None:
        parts.append(tagged(_latest_pits(_in_calendar(pits, calendar), calendar),
                            pit=F.struct("lap_number", F.struct("entry_us", "exit_us").alias("times"))))
    u = parts[0]
    for extra in parts[1:]:
        u = u.unionByName(extra)
    aggs = [F.max_by(F.col("code.acronym"), F.col("code.rec_no")).alias("Driver"),
            F.array_sort(F.collect_list("stint")).alias("stints")]
    if pits is not None:
        aggs.append(F.map_from_entries(F.collect_list("pit")).alias("pits"))
    return u.groupBy(*CAR_KEYS).agg(*aggs)


def _tags(calendar: DataFrame) -> DataFrame:
    return calendar.select("session_key", "SessionStart", *CALENDAR_TAGS)


def tyre_strategy(stints: DataFrame, drivers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stint records of calendar races with driver code and inclusive stint length."""
    codes = driver_codes(drivers)
    s = stints.join(_tags(calendar), "session_key", "inner").join(codes, CAR_KEYS, "left")
    return s.select(
        "Round", "EventName", "Driver", F.col("stint_number").cast("double").alias("Stint"),
        F.col("compound").alias("Compound"),
        F.col("lap_start").cast("double").alias("StintStartLap"),
        F.col("lap_end").cast("double").alias("StintEndLap"),
        (F.col("lap_end") - F.col("lap_start") + 1).cast("int").alias("TotalLapsOnStint"),
        "SeriesId", "Season")


def _covering_stint(point: Column) -> Column:
    return first_covering(F.col("stints"), point)


def _lap_columns(with_pits: bool) -> list[Column]:
    stint = F.col("_stint")
    lap = F.col("lap_number")
    age = stint["tyre_age_at_start"]
    cols = [
        F.col("Driver"), F.col("driver_number").alias("DriverNumber"),
        lap.cast("double").alias("LapNumber"),
        seconds_to_interval(F.col("lap_duration")).alias("LapTime"),
        stint["stint_number"].cast("double").alias("Stint"),
        stint["compound"].alias("Compound"),
        (age + lap - stint["lap_start"]).cast("double").alias("TyreLife"),
        F.coalesce(age == F.lit(0), F.lit(False)).alias("FreshTyre"),
        seconds_to_interval(F.col("duration_sector_1")).alias("Sector1Time"),
        seconds_to_interval(F.col("duration_sector_2")).alias("Sector2Time"),
        seconds_to_interval(F.col("duration_sector_3")).alias("Sector3Time"),
        (F.col("lap_duration").isNotNull() & F.col("duration_sector_1").isNotNull()
         & F.col("duration_sector_2").isNotNull() & F.col("duration_sector_3").isNotNull())
        .alias("IsAccurate"),
    ]
    if with_pits:
        pit_in = F.try_element_at(F.col("pits"), lap)["entry_us"]
        pit_out = F.try_element_at(F.col("pits"), lap - F.lit(1))["exit_us"]
        cols += [micros_to_interval(pit_out).alias("PitOutTime"),
                 micros_to_interval(pit_in).alias("PitInTime")]
    cols += [
        F.col("Round"), F.col("EventName"),
        F.col("lap_duration").alias("LapTime_Seconds"),
        F.col("duration_sector_1").alias("Sector1Time_Seconds"),
        F.col("duration_sector_2").alias("Sector2Time_Seconds"),
        F.col("duration_sector_3").alias("Sector3Time_Seconds"),
        F.col("SeriesId"), F.col("Season"),
    ]
    return cols


# Raw lap fields that determine a lap-table row; equal fields give equal rows.
LAP_ROW_FIELDS = ["session_key", "driver_number", "lap_number", "lap_duration", "duration_sector_1",
                  "duration_sector_2", "duration_sector_3"]


def _laps_with_context(laps: DataFrame, calendar: DataFrame, drivers: DataFrame, stints: DataFrame,
                       pits: DataFrame | None, distinct: bool = False) -> DataFrame:
    ctx = car_context(calendar, drivers, stints, pits)
    if distinct:
        # Clustering by car once serves both the de-duplication and the car-context join.
        # Laps of sessions outside the calendar go before anything moves.
        laps = laps.join(_tags(calendar).select("session_key"), "session_key", "left_semi")
        laps = laps.select(*LAP_ROW_FIELDS).repartition(*CAR_KEYS).distinct()
    return _with_context(laps, calendar, ctx)


def _with_context(laps: DataFrame, calendar: DataFrame, context: DataFrame) -> DataFrame:
    joined = laps.join(_tags(calendar), "session_key", "inner").join(context, CAR_KEYS, "left")
    return joined.withColumn("_stint", _covering_stint(F.col("lap_number")))


def laps_in_context(laps: DataFrame, calendar: DataFrame, context: DataFrame) -> DataFrame:
    """The lap table from a `car_context` (with pit stops) that was built before."""
    return _with_context(laps, calendar, context).select(*_lap_columns(True))


def enrich_laps(laps: DataFrame, stints: DataFrame, drivers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each lap of a calendar race with code, covering stint, tyre life, freshness and accuracy."""
    return _laps_with_context(laps, calendar, drivers, stints, None).select(*_lap_columns(False))


def lap_by_lap_data(laps: DataFrame, stints: DataFrame, pits: DataFrame, drivers: DataFrame,
                    calendar: DataFrame, distinct: bool = False) -> DataFrame:
    """Enriched laps plus pit entry on the in-lap and pit exit on the following lap.

    With `distinct`, exact repeated lap-table rows are kept once.  A row is
    determined by the raw fields in `LAP_ROW_FIELDS`, so the raw laps are
    de-duplicated on those before the join, which is exact and far cheaper
    than comparing the wide enriched rows.
    """
    return _laps_with_context(laps, calendar, drivers, stints, pits, distinct).select(*_lap_columns(True))


def pit_stop_summary(pits: DataFrame, stints: DataFrame, drivers: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per pit record of a calendar race, with the in-lap's stint and compound."""
    ctx = car_context(calendar, drivers, stints, None)
    p = pits.join(_tags(calendar), "session_key", "inner").join(ctx, CAR_KEYS, "left")
    stint = _covering_stint(F.col("lap_number"))
    entry = elapsed_micros(parse_instant(F.col("date")), F.col("SessionStart"))
    return p.select(
        "Round", "EventName", "Driver", F.col("lap_number").cast("double").alias("LapNumber"),
        stint["stint_number"].cast("double").alias("Stint"), stint["compound"].alias("Compound"),
        micros_to_interval(entry).alias("PitInTime"),
        micros_to_interval(entry + seconds_to_micros(F.col("lane_duration"))).alias("PitOutTime"),
        "SeriesId", "Season")


def conform_weather(weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weather samples of calendar races, renamed and cast, with offset from the start."""
    w = weather.join(_tags(calendar), "session_key", "inner")
    offset = elapsed_micros(parse_instant(F.col("date")), F.col("SessionStart"))
    return w.select(
        micros_to_interval(offset).alias("Time"),
        F.col("air_temperature").alias("AirTemp"), F.col("humidity").alias("Humidity"),
        F.col("pressure").alias("Pressure"), (F.col("rainfall") != F.lit(0)).alias("Rainfall"),
        F.col("track_temperature").alias("TrackTemp"), F.col("wind_direction").alias("WindDirection"),
        F.col("wind_speed").alias("WindSpeed"), "Round", "EventName",
        micros_to_seconds(offset).alias("Time_Seconds"), "SeriesId", "Season")


def fastest_laps(lap_table: DataFrame) -> DataFrame:
    """Each driver's quickest timed lap per race; ties go to the lowest lap number.

    Drivers are grouped by code.  `min_by` over a (time, lap) struct is a
    partial aggregate, so a crowded race never gathers in one task.
    """
    timed = lap_table.filter(F.col("LapTime_Seconds").isNotNull() & F.col("Driver").isNotNull())
    best = F.min_by(F.struct("EventName", "LapNumber", "Compound", "LapTime_Seconds"),
                    F.struct("LapTime_Seconds", "LapNumber"))
    return (timed.groupBy("SeriesId", "Season", "Round", "Driver").agg(best.alias("_b"))
            .select("Round", F.col("_b.EventName").alias("EventName"), "Driver",
                    F.col("_b.LapNumber").alias("LapNumber"), F.col("_b.Compound").alias("Compound"),
                    F.col("_b.LapTime_Seconds").alias("LapTime_Seconds"), "SeriesId", "Season"))


def stints_from_laps(lap_table: DataFrame) -> DataFrame:
    """First lap, last lap and lap count per driver, stint and compound."""
    keys = ["SeriesId", "Season", "Round", "EventName", "Driver", "Stint", "Compound"]
    rows = lap_table.filter(F.col("Driver").isNotNull() & F.col("Stint").isNotNull()
                            & F.col("Compound").isNotNull())
    return rows.groupBy(*keys).agg(
        F.min("LapNumber").alias("StintStartLap"), F.max("LapNumber").alias("StintEndLap"),
        F.count(F.lit(1)).alias("TotalLapsOnStint"),
    ).select("Round", "EventName", "Driver", "Stint", "Compound", "StintStartLap", "StintEndLap",
             "TotalLapsOnStint", "SeriesId", "Season")


def pit_laps(lap_table: DataFrame) -> DataFrame:
    """Laps carrying a pit entry or a pit exit (usually two rows per stop)."""
    return lap_table.filter(F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull()).select(
        "Round", "EventName", "Driver", "LapNumber", "Stint", "Compound", "PitInTime", "PitOutTime",
        "SeriesId", "Season")
