"""Whole-run jobs: counts, reruns and keeping earlier output."""

from __future__ import annotations

import os
import tempfile

from paddock import jobs
from paddock.plans import refresh, session_feed
from paddock.schemas import CONFORMED_DDL, struct
from paddock.sources.interchange import read_interchange
from tests.conftest import sf_dir


def test_session_feed_refresh_counts_match_tables(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="session-feed-")
    counts = {r.table_name: r.rows for r in refresh.session_feed_refresh(spark, folder, out).collect()}
    assert counts["complete_race_results"] == jobs.complete_race_results(spark, folder).count()
    assert counts["qualifying_results"] == jobs.qualifying_results(spark, folder).count()
    back = read_interchange(spark, os.path.join(out, "qualifying_results.csv"),
                            struct(CONFORMED_DDL["qualifying_results"]))
    assert back.count() == counts["qualifying_results"]
    assert os.path.isdir(os.path.join(out, "counts", "row_counts.csv"))


def test_season_refresh_is_rerunnable(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="season-")
    first = sorted(map(tuple, refresh.season_refresh(spark, folder, out).collect()))
    second = sorted(map(tuple, refresh.season_refresh(spark, folder, out).collect()))
    assert first == second and len(first) == 12
    sources = {name: source for name, source, _ in first}
    assert sources["lap_by_lap_data"] == "timing"
    laps = read_interchange(spark, os.path.join(out, "lap_by_lap_data.csv"), struct(CONFORMED_DDL["lap_by_lap_data"]))
    assert laps.count() == jobs.lap_by_lap_data(spark, folder).count()


def test_empty_calendar_writes_nothing_and_keeps_output(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="timing-")
    before = {r.table_name: r.rows for r in refresh.timing_feed_refresh(spark, folder, out).collect()}
    assert before["lap_by_lap_data"] > 0
    empty = {r.table_name: r.rows for r in
             refresh.timing_feed_refresh(spark, folder, out, as_of="2000-01-01T00:00:00Z").collect()}
    assert set(empty.values()) == {0}
    kept = read_interchange(spark, os.path.join(out, "lap_by_lap_data.csv"), struct(CONFORMED_DDL["lap_by_lap_data"]))
    assert kept.count() == before["lap_by_lap_data"]


def test_report_pack_stores_each_report(spark):
    folder = sf_dir("sf0.001")
    counts = {r.report: r.rows for r in jobs.report_pack(spark, folder).collect()}
    assert counts["driver_rolling_form"] == jobs.driver_rolling_form(spark, folder).count()
    assert counts["constructor_momentum"] == jobs.constructor_momentum(spark, folder).count()
    assert spark.table("qualifying_vs_race_delta").count() == counts["qualifying_vs_race_delta"]


def test_a_batch_of_many_rounds_is_written_as_few_files(spark):
    from tests.rows import result_row, schedule_row, table

    rounds = range(1, 31)
    sched = table(spark, "event_schedule", [schedule_row(1, 2025, r, "2025-03-01T10:00:00+00:00") for r in rounds])
    store = os.path.join(tempfile.mkdtemp(prefix="rounds-"), "results")
    refresh.upsert_rounds(table(spark, "classified_results", [result_row(r, "AAA", 1.0) for r in rounds]), sched, store)
    assert sorted(r.Round for r in refresh.read_round_store(spark, store).collect()) == list(rounds)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(store) for f in files) < 10


def test_upsert_replaces_whole_rounds_and_keeps_others(spark):
    from tests.rows import result_row, schedule_row, table

    sched = table(spark, "event_schedule", [schedule_row(1, 2025, r, "2025-03-01T10:00:00+00:00") for r in (1, 2)])
    store = os.path.join(tempfile.mkdtemp(prefix="rounds-"), "results")
    first = [result_row(1, c, float(i)) for i, c in enumerate(["AAA", "BBB", "CCC"], start=1)]
    refresh.upsert_rounds(table(spark, "classified_results", first), sched, store)
    refresh.upsert_rounds(table(spark, "classified_results", [result_row(2, "AAA", 1.0)]), sched, store)
    # Round 1 delivered again with fewer rows replaces the stored round as a whole.
    refresh.upsert_rounds(table(spark, "classified_results", first[:2]), sched, store)
    got = sorted((r.Round, r.Abbreviation) for r in refresh.read_round_store(spark, store).collect())
    assert got == [(1, "AAA"), (1, "BBB"), (2, "AAA")]
    # Round 1 is taken off the schedule and delivered once more: its stored rows go.
    refresh.upsert_rounds(table(spark, "classified_results", first), sched.filter("RoundNumber = 2"), store)
    assert [(r.Round, r.Abbreviation) for r in refresh.read_round_store(spark, store).collect()] == [(2, "AAA")]


def test_refresh_writes_masters_apart_from_the_tables(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="masters-")
    counts = {r.table_name for r in refresh.session_feed_refresh(spark, folder, out).collect()}
    assert "driver_master" not in counts
    for name, job in (("driver_master", jobs.driver_master), ("constructor_master", jobs.constructor_master)):
        back = read_interchange(spark, os.path.join(out, "masters", f"{name}.csv"), struct(CONFORMED_DDL[name]))
        expected = job(spark, folder)
        assert back.columns == expected.columns
        assert expected.count() == back.count() > 0 and back.exceptAll(expected).isEmpty()


def test_masters_hold_each_driver_and_team_once(spark):
    from tests.rows import table

    # Made-up standings: one driver listed twice, and once more in the next season.
    rows = [{"SeriesId": 1, "Season": s, "driverId": "abc", "driverCode": "ABC", "points": p}
            for s, p in ((2024, 1.0), (2024, 2.0), (2025, 3.0))]
    drivers = session_feed.driver_master(table(spark, "driver_standings", rows)).collect()
    assert sorted((r.Season, r.driverId) for r in drivers) == [(2024, "abc"), (2025, "abc")]
    teams = [{"SeriesId": 1, "Season": 2024, "constructorId": "t", "points": p} for p in (1.0, 2.0)]
    assert session_feed.constructor_master(table(spark, "team_standings", teams)).count() == 1


def test_session_tables_take_the_official_round(spark):
    from tests.rows import schedule_row, table, ts

    start = "2025-03-02T14:00:00+00:00"
    # Round 4 of the schedule is the race that the timing feed numbers as its first.
    race = {**schedule_row(1, 2025, 4, "2025-03-01T10:00:00+00:00", name="Made-up GP"),
            "Session5": "Race", "Session5DateUtc": ts(start)}
    schedule = table(spark, "event_schedule", [race])
    calendar = spark.createDataFrame([(1, 2025, 1, ts(start)), (1, 2025, 2, ts("2025-04-01T14:00:00+00:00"))],
                                     "SeriesId long, Season int, Round int, SessionStart timestamp")
    rows = spark.createDataFrame([("AAA", 1, "timing name", 1, 2025), ("AAA", 2, "not scheduled", 1, 2025)],
                                 "Driver string, Round int, EventName string, SeriesId long, Season int")
    for tag in (refresh.session_laps, refresh.session_weather):
        assert list(map(tuple, tag(rows, calendar, schedule).collect())) == [("AAA", 4, "Made-up GP", 1, 2025)]


def test_season_refresh_uses_one_name_for_each_table(spark):
    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="season-names-")
    season = {r.table_name for r in refresh.season_refresh(spark, folder, out).collect()}
    assert season == set(CONFORMED_DDL) - {"driver_master", "constructor_master"}
    assert os.path.isdir(os.path.join(out, "counts", "row_counts.csv"))
