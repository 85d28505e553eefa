"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from paddock.plans.timing_feed_sql import FASTEST_LAPS

LAP_STREAM_INGEST = """
SELECT session_key, driver_number, lap_number, date_start, lap_duration, duration_sector_1, duration_sector_2,
       duration_sector_3, is_pit_out_lap, st_speed, rec_no, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number
                                   ORDER BY fetched_at DESC, rec_no DESC) AS rn FROM timing_laps)
WHERE rn = 1
"""

LIVE_FASTEST_LAPS = FASTEST_LAPS

WEATHER_STREAM_WINDOWS = """
WITH s AS (SELECT DISTINCT *, epoch_us(try_cast(date AS TIMESTAMPTZ)) AS us FROM timing_weather
           WHERE try_cast(date AS TIMESTAMPTZ) IS NOT NULL)
SELECT session_key, make_timestamp(CAST(floor(us / 600000000) AS BIGINT) * 600000000) AS window_start,
       count(*) AS samples, avg(air_temperature) AS avg_air_temperature,
       avg(track_temperature) AS avg_track_temperature, max(wind_speed) AS max_wind_speed,
       coalesce(bool_or(rainfall <> 0), false) AS rain
FROM s GROUP BY ALL
"""
