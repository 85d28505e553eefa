"""Runnable jobs: each takes a SparkSession and the folder of landed tables
(`<folder>/<table>.parquet`) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; the plan modules
hold the DataFrame -> DataFrame logic and can be composed directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import (
    audits, codecs, incremental, race_analysis, race_craft, refresh, reports, season_analysis, session_feed, team_analysis, timing_feed,
    title_odds as odds, tyre_model, weekly, win_odds,
)
from paddock.plans.common import DEFAULT_AS_OF
from paddock.schemas import SESSION_TABLES, TIMING_TABLES
from paddock.session import fresh_dir, materialize
from paddock.sources.landed import Landed
from paddock.streaming import jobs as stream_jobs


def _race_results(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return session_feed.complete_race_results(t.classified_results, t.event_schedule, as_of)


def _qualifying(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return session_feed.qualifying_results(t.qualifying_times, t.event_schedule, as_of)


def _points(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return session_feed.driver_points_per_round(_race_results(spark, folder, as_of))


# Session-results feed tables.

def season_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return session_feed.season_schedule(Landed(spark, folder).event_schedule)


def started_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return session_feed.started_events(Landed(spark, folder).event_schedule, as_of)


def complete_race_results(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _race_results(spark, folder, as_of)


def qualifying_results(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _qualifying(spark, folder, as_of)


def driver_points_per_round(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _points(spark, folder, as_of)


def driver_standings_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return session_feed.driver_standings_snapshot(Landed(spark, folder).driver_standings)


def constructor_standings_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return session_feed.constructor_standings_snapshot(Landed(spark, folder).team_standings)


def constructor_points_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return session_feed.constructor_points_breakdown(Landed(spark, folder).team_standings)


def driver_master(spark: SparkSession, folder: str) -> DataFrame:
    return session_feed.driver_master(Landed(spark, folder).driver_standings)


def constructor_master(spark: SparkSession, folder: str) -> DataFrame:
    return session_feed.constructor_master(Landed(spark, folder).team_standings)


# Season reports.

def driver_rolling_form(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.driver_rolling_form(_race_results(spark, folder, as_of))


def cumulative_championship_points(spark: SparkSession, folder: str,
                                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.cumulative_championship_points(_points(spark, folder, as_of))


def driver_consistency_ranking(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.driver_consistency_ranking(_race_results(spark, folder, as_of))


def qualifying_vs_race_delta(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.qualifying_vs_race_delta(_race_results(spark, folder, as_of),
                                            _qualifying(spark, folder, as_of))


def constructor_momentum(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.constructor_momentum(_points(spark, folder, as_of),
                                        Landed(spark, folder).team_standings)


# Timing feed tables.

def _calendar(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return timing_feed.race_calendar(t.timing_sessions, t.timing_meetings, as_of)


def _lap_table(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, distinct: bool = False) -> DataFrame:
    t = Landed(spark, folder)
    return timing_feed.lap_by_lap_data(t.timing_laps, t.timing_stints, t.timing_pits, t.timing_drivers,
                                       _calendar(spark, folder, as_of), distinct)


def race_calendar(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _calendar(spark, folder, as_of)


def meeting_names(spark: SparkSession, folder: str) -> DataFrame:
    return timing_feed.meeting_names(Landed(spark, folder).timing_meetings)


def driver_codes(spark: SparkSession, folder: str) -> DataFrame:
    return timing_feed.driver_codes(Landed(spark, folder).timing_drivers)


def tyre_strategy(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return timing_feed.tyre_strategy(t.timing_stints, t.timing_drivers, _calendar(spark, folder, as_of))


def enrich_laps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return timing_feed.enrich_laps(t.timing_laps, t.timing_stints, t.timing_drivers,
                                   _calendar(spark, folder, as_of))


def lap_by_lap_data(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _lap_table(spark, folder, as_of)


def pit_stop_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return timing_feed.pit_stop_summary(t.timing_pits, t.timing_stints, t.timing_drivers,
                                        _calendar(spark, folder, as_of))


def conform_weather(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return timing_feed.conform_weather(Landed(spark, folder).timing_weather, _calendar(spark, folder, as_of))


def fastest_laps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return timing_feed.fastest_laps(_lap_table(spark, folder, as_of))


def stints_from_laps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return timing_feed.stints_from_laps(_lap_table(spark, folder, as_of))


def pit_laps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return timing_feed.pit_laps(_lap_table(spark, folder, as_of))


# Race analysis.

def race_position_trace(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.race_position_trace(Landed(spark, folder).timing_laps, _calendar(spark, folder, as_of))


def theoretical_best_lap(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.theoretical_best_lap(_lap_table(spark, folder, as_of))


def stint_degradation(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.stint_degradation(_lap_table(spark, folder, as_of, distinct=True), distinct_rows=True)


def pit_lane_time_by_team(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return race_analysis.pit_lane_time_by_team(t.timing_pits, t.timing_drivers, _calendar(spark, folder, as_of))


def tyre_compound_usage(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.tyre_compound_usage(_lap_table(spark, folder, as_of, distinct=True), distinct_rows=True)


def pit_stop_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.pit_stop_counts(pit_stop_summary(spark, folder, as_of))


def laps_with_weather(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return race_analysis.laps_with_weather(t.timing_laps, t.timing_weather, _calendar(spark, folder, as_of))


def weather_race_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.weather_race_summary(conform_weather(spark, folder, as_of))


def lap_time_outliers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.lap_time_outliers(_lap_table(spark, folder, as_of, distinct=True), distinct_rows=True)


def race_pace_median(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.race_pace_median(_lap_table(spark, folder, as_of, distinct=True), distinct_rows=True)


def fastest_lap_of_race(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.fastest_lap_of_race(fastest_laps(spark, folder, as_of))


def sector_bests(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.sector_bests(_lap_table(spark, folder, as_of))


def approx_lap_time_quantiles(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.approx_lap_time_quantiles(Landed(spark, folder).timing_laps,
                                                   _calendar(spark, folder, as_of))


def approx_distinct_lap_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return race_analysis.approx_distinct_lap_keys(t.timing_laps, t.timing_sessions)


def approx_top_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return race_analysis.approx_top_speed_quantiles(t.timing_laps, t.timing_sessions)


def undercut_report(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    trace = materialize(race_position_trace(spark, folder, as_of), "running-order")
    return race_craft.undercut_report(trace, Landed(spark, folder).timing_pits, _calendar(spark, folder, as_of))


def overtake_report(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    trace = materialize(race_position_trace(spark, folder, as_of), "running-order")
    return race_craft.overtake_report(trace, Landed(spark, folder).timing_pits, _calendar(spark, folder, as_of))


def strategy_outcomes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_craft.strategy_outcomes(Landed(spark, folder).timing_stints, _calendar(spark, folder, as_of),
                                        _race_results(spark, folder, as_of), round_alignment_check(spark, folder, as_of))


def sprint_results(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    sprints = timing_feed.finished_sessions(t.timing_sessions, "sprint", as_of)
    return race_craft.sprint_results(t.timing_laps, t.timing_drivers, sprints, _calendar(spark, folder, as_of))


def results_cross_check(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_craft.results_cross_check(Landed(spark, folder).timing_laps, _calendar(spark, folder, as_of),
                                          _race_results(spark, folder, as_of), round_alignment_check(spark, folder, as_of))


def tyre_wear_model(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return tyre_model.tyre_wear_model(_lap_table(spark, folder, as_of, distinct=True))


def fastest_strategy(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    laps = materialize(_lap_table(spark, folder, as_of, distinct=True), "lap-table")
    return tyre_model.fastest_strategy(tyre_model.tyre_wear_model(laps), laps, Landed(spark, folder).timing_pits, _calendar(spark, folder, as_of))


def win_probability_by_lap(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    trace = materialize(race_position_trace(spark, folder, as_of), "running-order")
    finishes = race_craft.official_finishes(_race_results(spark, folder, as_of), round_alignment_check(spark, folder, as_of))
    return win_odds.win_probability_by_lap(trace, _calendar(spark, folder, as_of), finishes)


# Championship analysis.

def title_odds(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return odds.title_odds(title_contention(spark, folder, as_of), _race_results(spark, folder, as_of))


def team_name_crosswalk(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    return team_analysis.team_name_crosswalk(_race_results(spark, folder, as_of), t.driver_standings, t.team_standings)


def driver_car_effects(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return team_analysis.driver_car_effects(_race_results(spark, folder, as_of))


def season_points_reconciliation(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.season_points_reconciliation(_points(spark, folder, as_of),
                                                        Landed(spark, folder).driver_standings)


def computed_driver_standings(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.computed_driver_standings(_points(spark, folder, as_of))


def constructor_cumulative_points(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.constructor_cumulative_points(_points(spark, folder, as_of))


def teammate_head_to_head(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.teammate_head_to_head(_race_results(spark, folder, as_of))


def mid_season_team_changes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.mid_season_team_changes(_race_results(spark, folder, as_of))


def places_gained_by_season(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.places_gained_by_season(
        reports.places_gained(_race_results(spark, folder, as_of), _qualifying(spark, folder, as_of)))


def grid_penalty_report(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.grid_penalty_report(_race_results(spark, folder, as_of),
                                               _qualifying(spark, folder, as_of))


def retirement_rates(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.retirement_rates(_race_results(spark, folder, as_of))


def title_contention(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.title_contention(computed_driver_standings(spark, folder, as_of),
                                            _race_results(spark, folder, as_of),
                                            Landed(spark, folder).event_schedule)


def season_report_history(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.season_report_history(driver_rolling_form(spark, folder, as_of),
                                                 cumulative_championship_points(spark, folder, as_of))


# Audits and codecs.

def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return audits.column_null_profile({name: getattr(t, name) for name in (*TIMING_TABLES, *SESSION_TABLES)})


def duplicate_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return audits.duplicate_record_audit({name: getattr(t, name) for name in audits.NATURAL_KEYS})


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return audits.late_arrival_report(t.timing_laps, t.timing_pits, t.timing_sessions)


def uncovered_laps_audit(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return audits.uncovered_laps_audit(enrich_laps(spark, folder, as_of))


def driver_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.driver_code_conflicts(Landed(spark, folder).timing_drivers)


def round_alignment_check(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return audits.round_alignment_check(_calendar(spark, folder, as_of), Landed(spark, folder).event_schedule)


def table_row_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return audits.table_row_counts(weekly.round_tables(Landed(spark, folder), as_of))


def refresh_change_report(spark: SparkSession, folder: str, previous: str = "2026-06-15T00:00:00Z",
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return weekly.refresh_change_report(spark, folder, previous, as_of)


def duration_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    return codecs.duration_text_parse(Landed(spark, folder).qualifying_times)


def duration_text_format(spark: SparkSession, folder: str) -> DataFrame:
    return codecs.duration_text_format(Landed(spark, folder).timing_laps)


def list_text_codec(spark: SparkSession, folder: str) -> DataFrame:
    return codecs.list_text_codec(Landed(spark, folder).driver_standings)


# Whole-run jobs.  Outputs go to a new folder under the shared work folder
# (`spark.checkpoint.dir`), so runs never overwrite each other.

def session_feed_refresh(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return refresh.session_feed_refresh(spark, folder, fresh_dir(spark, "session-feed"), as_of)


def timing_feed_refresh(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return refresh.timing_feed_refresh(spark, folder, fresh_dir(spark, "timing-feed"), as_of)


def season_refresh(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return refresh.season_refresh(spark, folder, fresh_dir(spark, "season"), as_of)


def incremental_refresh(spark: SparkSession, folder: str, previous: str = "2026-06-15T00:00:00Z", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return incremental.incremental_refresh(spark, folder, fresh_dir(spark, "races"), previous, as_of)


def weekly_update(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return weekly.weekly_update(spark, folder, fresh_dir(spark, "tables"), as_of)


def report_pack(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return refresh.publish_and_report(spark, folder, fresh_dir(spark, "report-pack"), as_of)


def csv_round_trip(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    laps = materialize(_lap_table(spark, folder, as_of), "lap-table")
    return refresh.csv_round_trip(spark, laps, "lap_by_lap_data",
                                  f"{fresh_dir(spark, 'round-trip')}/lap_by_lap_data.csv")


def session_laps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    calendar = _calendar(spark, folder, as_of)
    return refresh.session_laps(_lap_table(spark, folder, as_of), calendar, t.event_schedule, as_of)


def session_weather(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    calendar = _calendar(spark, folder, as_of)
    return refresh.session_weather(conform_weather(spark, folder, as_of), calendar, t.event_schedule, as_of)


# Streaming jobs: the landed table is read as a stream until all of it has
# arrived, then the store is returned.  State and checkpoints live in a new
# folder under the shared work folder.

def lap_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "lap-store")
    stream = stream_jobs.stream_table(spark, folder, "timing_laps")
    stream_jobs.ingest_laps(stream, f"{work}/store", f"{work}/checkpoint")
    return stream_jobs.lap_store(f"{work}/store").read(spark).select(*stream_jobs.LAP_STORE_COLUMNS)


def live_fastest_laps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Landed(spark, folder)
    work = fresh_dir(spark, "live-fastest")
    query = stream_jobs.live_fastest_laps_query(stream_jobs.stream_table(spark, folder, "timing_laps"),
                                                t.timing_stints, t.timing_pits, t.timing_drivers,
                                                _calendar(spark, folder, as_of))
    stream_jobs.run_live_fastest_laps(query, f"{work}/store", f"{work}/checkpoint")
    return stream_jobs.fastest_store(f"{work}/store").read(spark).select(
        "Round", "EventName", "Driver", "LapNumber", "Compound", "LapTime_Seconds", "SeriesId", "Season")


def weather_stream_windows(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "weather-windows")
    query = stream_jobs.weather_windows_query(stream_jobs.stream_table(spark, folder, "timing_weather"))
    stream_jobs.run_weather_windows(query, f"{work}/store", f"{work}/checkpoint")
    return stream_jobs.weather_store(f"{work}/store").read(spark).select(
        "session_key", "window_start", "samples", "avg_air_temperature", "avg_track_temperature",
        "max_wind_speed", "rain")


def compound_pace(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return race_analysis.compound_pace(_lap_table(spark, folder, as_of, distinct=True), distinct_rows=True)


def championship_leader_by_round(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return season_analysis.championship_leader_by_round(cumulative_championship_points(spark, folder, as_of))
