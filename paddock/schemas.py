"""Declared schemas of the landed inputs and the conformed tables.

Inputs are read with these schemas rather than inferred, so a changed file
fails loudly instead of silently changing types.  Conformed tables keep the
public column names and order of the season tables, with `SeriesId` and
`Season` appended so that any number of series and seasons share one table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_SESSION_SLOTS = ", ".join(
    f"Session{n} string, Session{n}Date string, Session{n}DateUtc timestamp" for n in range(1, 6)
)

# Landed tables: the timing feed (raw endpoint records) and the session-results feed.
LANDED_DDL = {
    "timing_sessions": "session_key bigint, meeting_key bigint, series_id bigint, year int, "
    "session_name string, session_type string, date_start string, date_end string, "
    "is_cancelled boolean, gmt_offset string, rec_no int",
    "timing_meetings": "meeting_key bigint, series_id bigint, year int, meeting_name string, "
    "meeting_official_name string, location string, gmt_offset string, rec_no int",
    "timing_drivers": "session_key bigint, driver_number int, name_acronym string, full_name string, "
    "team_name string, rec_no int",
    "timing_stints": "session_key bigint, driver_number int, stint_number int, compound string, "
    "lap_start int, lap_end int, tyre_age_at_start int, rec_no int",
    "timing_laps": "session_key bigint, driver_number int, lap_number int, date_start string, "
    "lap_duration double, duration_sector_1 double, duration_sector_2 double, "
    "duration_sector_3 double, is_pit_out_lap boolean, st_speed int, rec_no int, fetched_at timestamp",
    "timing_pits": "session_key bigint, driver_number int, lap_number int, date string, "
    "lane_duration double, pit_duration double, rec_no int, fetched_at timestamp",
    "timing_weather": "session_key bigint, date string, air_temperature double, humidity double, "
    "pressure double, rainfall int, track_temperature double, wind_direction int, wind_speed double, "
    "rec_no int, fetched_at timestamp",
    "event_schedule": "SeriesId bigint, Season int, RoundNumber int, Country string, Location string, "
    "OfficialEventName string, EventDate date, EventName string, EventFormat string, "
    f"{_SESSION_SLOTS}, ApiSupport boolean",
    "classified_results": "DriverNumber int, Abbreviation string, FullName string, TeamName string, "
    "Position double, GridPosition double, Points double, Status string, Time string, "
    "SeriesId bigint, Season int, Round int",
    "qualifying_times": "DriverNumber int, Abbreviation string, FullName string, TeamName string, "
    "Position double, Q1 string, Q2 string, Q3 string, SeriesId bigint, Season int, Round int",
    "team_standings": "SeriesId bigint, Season int, position int, positionText string, points double, "
    "wins int, constructorId string, constructorUrl string, constructorName string, "
    "constructorNationality string",
    "driver_standings": "SeriesId bigint, Season int, position int, positionText string, points double, "
    "wins int, driverId string, driverNumber int, driverCode string, driverUrl string, "
    "givenName string, familyName string, dateOfBirth date, driverNationality string, "
    "constructorIds array<string>, constructorUrls array<string>, constructorNames array<string>, "
    "constructorNationalities array<string>",
}

TIMING_TABLES = ("timing_sessions", "timing_meetings", "timing_drivers", "timing_stints",
                 "timing_laps", "timing_pits", "timing_weather")
SESSION_TABLES = ("event_schedule", "classified_results", "qualifying_times", "team_standings",
                  "driver_standings")

_DUR = "interval day to second"
_TAIL = "SeriesId bigint, Season int"

# Conformed tables written by the refresh jobs, in their published column order.
CONFORMED_DDL = {
    "season_schedule": LANDED_DDL["event_schedule"],
    "driver_master": "SeriesId bigint, Season int, driverId string, driverNumber int, driverCode string, "
    "driverUrl string, givenName string, familyName string, dateOfBirth date, driverNationality string",
    "constructor_master": "SeriesId bigint, Season int, constructorId string, constructorUrl string, "
    "constructorName string, constructorNationality string",
    "driver_standings_snapshot": LANDED_DDL["driver_standings"],
    "constructor_standings_snapshot": LANDED_DDL["team_standings"],
    "driver_master": "SeriesId bigint, Season int, driverId string, driverNumber int, driverCode string, "
    "driverUrl string, givenName string, familyName string, dateOfBirth date, driverNationality string",
    "constructor_master": "SeriesId bigint, Season int, constructorId string, constructorUrl string, "
    "constructorName string, constructorNationality string",
    "constructor_points_breakdown": f"position int, points double, constructorName string, "
    f"constructorId string, {_TAIL}",
    "qualifying_results": f"DriverNumber int, Abbreviation string, FullName string, TeamName string, "
    f"Position double, Q1 {_DUR}, Q2 {_DUR}, Q3 {_DUR}, Round int, EventName string, "
    f"Q1_Seconds double, Q2_Seconds double, Q3_Seconds double, {_TAIL}",
    "complete_race_results": f"DriverNumber int, Abbreviation string, FullName string, TeamName string, "
    f"Position double, GridPosition double, Points double, Status string, Time {_DUR}, Round int, "
    f"EventName string, Time_Seconds double, {_TAIL}",
    "driver_points_per_round": f"Round int, EventName string, DriverNumber int, Abbreviation string, "
    f"TeamName string, Position double, Points double, {_TAIL}",
    "tyre_strategy": f"Round int, EventName string, Driver string, Stint double, Compound string, "
    f"StintStartLap double, StintEndLap double, TotalLapsOnStint int, {_TAIL}",
    "lap_by_lap_data": f"Driver string, DriverNumber int, LapNumber double, LapTime {_DUR}, "
    f"Stint double, Compound string, TyreLife double, FreshTyre boolean, Sector1Time {_DUR}, "
    f"Sector2Time {_DUR}, Sector3Time {_DUR}, IsAccurate boolean, PitOutTime {_DUR}, "
    f"PitInTime {_DUR}, Round int, EventName string, LapTime_Seconds double, "
    f"Sector1Time_Seconds double, Sector2Time_Seconds double, Sector3Time_Seconds double, {_TAIL}",
    "fastest_laps": f"Round int, EventName string, Driver string, LapNumber double, Compound string, "
    f"LapTime_Seconds double, {_TAIL}",
    "pit_stop_summary": f"Round int, EventName string, Driver string, LapNumber double, Stint double, "
    f"Compound string, PitInTime {_DUR}, PitOutTime {_DUR}, {_TAIL}",
    "weather_data": f"Time {_DUR}, AirTemp double, Humidity double, Pressure double, Rainfall boolean, "
    f"TrackTemp double, WindDirection int, WindSpeed double, Round int, EventName string, "
    f"Time_Seconds double, {_TAIL}",
}


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "interval day to second": T.DayTimeIntervalType(T.DayTimeIntervalType.DAY, T.DayTimeIntervalType.SECOND),
}


def _data_type(text: str) -> T.DataType:
    text = text.strip().lower()
    if text.startswith("array<") and text.endswith(">"):
        return T.ArrayType(_data_type(text[6:-1]))
    return _SIMPLE_TYPES[text]


def struct(ddl: str) -> T.StructType:
    """StructType of a column list written as `name type, ...` (the types used here)."""
    fields = []
    for part in ddl.split(","):
        name, _, type_text = part.strip().partition(" ")
        fields.append(T.StructField(name, _data_type(type_text), True))
    return T.StructType(fields)


def landed_schema(name: str) -> T.StructType:
    return struct(LANDED_DDL[name])


def conformed_schema(name: str) -> T.StructType:
    return struct(CONFORMED_DDL[name])
