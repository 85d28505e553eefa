"""Small hand-built tables with the landed schemas (unset columns are null).

All rows are made up for the tests: codes, teams and events are invented.
"""

from __future__ import annotations

import datetime as dt

from paddock.schemas import landed_schema

UTC = dt.timezone.utc


def table(spark, name: str, rows: list[dict]):
    schema = landed_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).astimezone(UTC)


def schedule_row(series: int, season: int, rnd: int, start: str, fmt: str = "conventional", name=None) -> dict:
    return {"SeriesId": series, "Season": season, "RoundNumber": rnd, "Country": "X", "Location": "Y",
            "OfficialEventName": f"EVENT {rnd}", "EventDate": dt.date(season, 3, 1), "EventName": name or f"GP {rnd}",
            "EventFormat": fmt, "Session1": "Practice 1", "Session1Date": start, "Session1DateUtc": ts(start),
            "ApiSupport": True}


def result_row(rnd: int, code: str, pos, team: str = "Team A", points: float = 0.0, season: int = 2025,
               grid: float = 1.0, status: str = "Finished", time: str | None = None, number: int = 1) -> dict:
    return {"DriverNumber": number, "Abbreviation": code, "FullName": code, "TeamName": team, "Position": pos,
            "GridPosition": grid, "Points": points, "Status": status, "Time": time, "SeriesId": 1,
            "Season": season, "Round": rnd}
