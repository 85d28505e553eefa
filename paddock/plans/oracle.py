"""Reference SQL of every query that has one, keyed by query name (DuckDB dialect)."""

from paddock.streaming import streaming_sql

from paddock.plans import race_craft_sql, reports_sql

ORACLE_SQL = {
    "driver_rolling_form": reports_sql.DRIVER_ROLLING_FORM,
    "cumulative_championship_points": reports_sql.CUMULATIVE_CHAMPIONSHIP_POINTS,
    "driver_consistency_ranking": reports_sql.DRIVER_CONSISTENCY_RANKING,
    "qualifying_vs_race_delta": reports_sql.QUALIFYING_VS_RACE_DELTA,
    "constructor_momentum": reports_sql.CONSTRUCTOR_MOMENTUM,
    "lap_stream_ingest": streaming_sql.LAP_STREAM_INGEST,
    "live_fastest_laps": streaming_sql.LIVE_FASTEST_LAPS,
    "weather_stream_windows": streaming_sql.WEATHER_STREAM_WINDOWS,
    "undercut_report": race_craft_sql.UNDERCUT_REPORT,
    "overtake_report": race_craft_sql.OVERTAKE_REPORT,
    "strategy_outcomes": race_craft_sql.STRATEGY_OUTCOMES,
    "sprint_results": race_craft_sql.SPRINT_RESULTS,
    "team_name_crosswalk": race_craft_sql.TEAM_NAME_CROSSWALK,
    "results_cross_check": race_craft_sql.RESULTS_CROSS_CHECK,
}
