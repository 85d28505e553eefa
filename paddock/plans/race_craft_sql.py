"""Reference SQL (DuckDB dialect) for passes, undercuts, tyre strategies, sprints and team names."""

from paddock.plans.analysis_sql import RACE_POSITION_TRACE, ROUND_ALIGNMENT_CHECK
from paddock.plans.session_feed_sql import COMPLETE_RACE_RESULTS
from paddock.plans.timing_feed_sql import DRIVER_CODES, RACE_CALENDAR, micros_sql

_STOPS = f"""SELECT DISTINCT session_key, driver_number, lap_number AS stop_lap
  FROM timing_pits WHERE session_key IN (SELECT session_key FROM ({RACE_CALENDAR}))"""

UNDERCUT_REPORT = f"""
WITH t AS MATERIALIZED ({RACE_POSITION_TRACE}),
s AS MATERIALIZED ({_STOPS}),
n AS (SELECT *, lead(stop_lap) OVER (PARTITION BY session_key, driver_number ORDER BY stop_lap) AS next_lap FROM s),
a AS (
  SELECT n.*, o.position, o.gap_to_leader_seconds AS gap,
         (SELECT arg_min(x.driver_number, -x.position::BIGINT * 1000000 + x.driver_number) FROM t x
          WHERE x.session_key = n.session_key AND x.lap_number = n.stop_lap - 1 AND x.position < o.position) AS car_ahead
  FROM n LEFT JOIN t o ON o.session_key = n.session_key AND o.driver_number = n.driver_number AND o.lap_number = n.stop_lap - 1),
r AS (
  SELECT a.*, (SELECT min(x.stop_lap) FROM s x WHERE x.session_key = a.session_key AND x.driver_number = a.car_ahead
               AND x.stop_lap >= a.stop_lap - 1 AND (a.next_lap IS NULL OR x.stop_lap < a.next_lap)) AS rival_stop_lap
  FROM a)
SELECT r.session_key, r.driver_number, r.stop_lap, r.car_ahead,
       round(r.gap - b.gap_to_leader_seconds, 3) AS gap_before_seconds, r.rival_stop_lap,
       round(o.gap_to_leader_seconds - c.gap_to_leader_seconds, 3) AS gap_after_seconds,
       CAST((r.position - b.position) - (o.position - c.position) AS INTEGER) AS places_gained
FROM r
LEFT JOIN t b ON b.session_key = r.session_key AND b.driver_number = r.car_ahead AND b.lap_number = r.stop_lap - 1
LEFT JOIN t o ON o.session_key = r.session_key AND o.driver_number = r.driver_number
  AND r.rival_stop_lap IS NOT NULL AND o.lap_number = greatest(r.stop_lap, r.rival_stop_lap) + 1
LEFT JOIN t c ON c.session_key = r.session_key AND c.driver_number = r.car_ahead
  AND r.rival_stop_lap IS NOT NULL AND c.lap_number = greatest(r.stop_lap, r.rival_stop_lap) + 1
"""

OVERTAKE_REPORT = f"""
WITH t AS MATERIALIZED ({RACE_POSITION_TRACE}),
s AS ({_STOPS}),
m AS MATERIALIZED (
  SELECT a.session_key, a.driver_number, a.lap_number, b.position AS old, a.position AS new,
         EXISTS (SELECT 1 FROM s WHERE s.session_key = a.session_key AND s.driver_number = a.driver_number
                 AND s.stop_lap IN (a.lap_number - 1, a.lap_number)) AS pitted
  FROM t a JOIN t b ON a.session_key = b.session_key AND a.driver_number = b.driver_number AND b.lap_number = a.lap_number - 1),
p AS (
  SELECT a.session_key, a.driver_number AS maker, b.driver_number AS loser, a.pitted OR b.pitted AS pit
  FROM m a JOIN m b ON a.session_key = b.session_key AND a.lap_number = b.lap_number AND a.old > b.old AND a.new < b.new),
c AS (
  SELECT session_key, maker AS driver_number, NOT pit AS tm, false AS ts, pit AS pm, false AS ps FROM p
  UNION ALL SELECT session_key, loser, false, NOT pit, false, pit FROM p
  UNION ALL SELECT DISTINCT session_key, driver_number, false, false, false, false FROM t)
SELECT session_key, driver_number, count(*) FILTER (tm) AS track_passes_made, count(*) FILTER (ts) AS track_passes_suffered,
       count(*) FILTER (pm) AS pit_passes_made, count(*) FILTER (ps) AS pit_passes_suffered
FROM c GROUP BY ALL
"""

STRATEGY_OUTCOMES = f"""
WITH s AS (
  SELECT * FROM timing_stints WHERE session_key IN (SELECT session_key FROM ({RACE_CALENDAR})) AND (lap_end IS NULL OR lap_end >= lap_start)
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, stint_number ORDER BY rec_no DESC) = 1),
c AS (
  SELECT session_key, driver_number, string_agg(coalesce(compound, 'UNKNOWN'), '-' ORDER BY stint_number) AS strategy
  FROM s GROUP BY ALL),
f AS (
  SELECT a.session_key, r.DriverNumber AS driver_number, min(r.Position) AS finish
  FROM ({ROUND_ALIGNMENT_CHECK}) a JOIN ({COMPLETE_RACE_RESULTS}) r
    ON a.SeriesId = r.SeriesId AND a.Season = r.Season AND a.schedule_round = r.Round GROUP BY ALL)
SELECT session_key, strategy, count(*) AS cars, count(finish) AS classified_cars, min(finish) AS best_position, avg(finish) AS mean_position
FROM c LEFT JOIN f USING (session_key, driver_number) GROUP BY ALL
"""

SPRINT_RESULTS = f"""
WITH sprints AS (
  SELECT * FROM timing_sessions WHERE lower(session_name) = 'sprint' AND is_cancelled IS DISTINCT FROM true
    AND try_cast(date_end AS TIMESTAMPTZ) <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
d AS (
  SELECT session_key, driver_number, lap_number, epoch_us(try_cast(date_start AS TIMESTAMPTZ)) + {micros_sql('lap_duration')} AS done, rec_no
  FROM timing_laps WHERE session_key IN (SELECT session_key FROM sprints)),
k AS (
  SELECT * FROM d WHERE done IS NOT NULL QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY rec_no DESC) = 1),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_number DESC) = 1),
p AS (SELECT *, CAST(rank() OVER (PARTITION BY session_key ORDER BY lap_number DESC, done) AS INTEGER) AS position FROM l)
SELECT p.session_key, s.series_id AS SeriesId, s.year AS Season,
       (SELECT min(Round) FROM ({RACE_CALENDAR}) c WHERE c.meeting_key = s.meeting_key) AS Round,
       p.driver_number, n.Driver, p.lap_number AS laps, p.position, CAST(greatest(9 - p.position, 0) AS DOUBLE) AS points
FROM p JOIN sprints s ON p.session_key = s.session_key
LEFT JOIN ({DRIVER_CODES}) n ON n.session_key = p.session_key AND n.driver_number = p.driver_number
"""

TEAM_NAME_CROSSWALK = f"""
WITH r AS (SELECT DISTINCT SeriesId, Season, TeamName, Abbreviation FROM ({COMPLETE_RACE_RESULTS})),
i AS (SELECT DISTINCT SeriesId, Season, driverCode, unnest(constructorIds) AS id FROM driver_standings),
v AS (
  SELECT r.SeriesId, r.Season, r.TeamName, i.id, count(DISTINCT Abbreviation) AS n
  FROM r JOIN i ON r.SeriesId = i.SeriesId AND r.Season = i.Season AND r.Abbreviation = i.driverCode
  WHERE i.id IS NOT NULL GROUP BY ALL),
w AS (SELECT * FROM v QUALIFY rank() OVER (PARTITION BY SeriesId, Season, TeamName ORDER BY n DESC) = 1
      AND count(*) OVER (PARTITION BY SeriesId, Season, TeamName, n) = 1),
t AS (SELECT DISTINCT SeriesId, Season, TeamName FROM r),
x AS (
  SELECT t.*, w.id AS constructorId, w.n AS supporting_drivers,
         (SELECT arg_min(constructorName, position) FROM team_standings s
          WHERE s.SeriesId = t.SeriesId AND s.Season = t.Season AND s.constructorId = w.id) AS constructorName
  FROM t LEFT JOIN w USING (SeriesId, Season, TeamName))
SELECT *, constructorName = TeamName AS same_name FROM x
"""

RESULTS_CROSS_CHECK = f"""
WITH d AS (
  SELECT session_key, driver_number, lap_number, epoch_us(try_cast(date_start AS TIMESTAMPTZ)) + {micros_sql('lap_duration')} AS done, rec_no
  FROM timing_laps WHERE session_key IN (SELECT session_key FROM ({RACE_CALENDAR}))),
k AS (
  SELECT * FROM d WHERE done IS NOT NULL QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY rec_no DESC) = 1),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_number DESC) = 1),
t AS (
  SELECT l.session_key, a.SeriesId, a.Season, a.schedule_round AS Round, l.driver_number, l.lap_number AS laps,
         CAST(rank() OVER (PARTITION BY l.session_key ORDER BY l.lap_number DESC, l.done) AS INTEGER) AS timing_position
  FROM l JOIN ({ROUND_ALIGNMENT_CHECK}) a ON a.session_key = l.session_key),
o AS (SELECT DISTINCT SeriesId, Season, Round, DriverNumber, Status, Position FROM ({COMPLETE_RACE_RESULTS}))
SELECT t.session_key, coalesce(t.SeriesId, o.SeriesId) AS SeriesId, coalesce(t.Season, o.Season) AS Season, coalesce(t.Round, o.Round) AS Round,
       coalesce(t.driver_number, o.DriverNumber) AS driver_number, o.Status, o.Position AS official_position, t.laps, t.timing_position,
       CASE WHEN t.session_key IS NULL THEN 'no timing' WHEN o.SeriesId IS NULL THEN 'no result' WHEN o.Position IS NULL THEN 'unplaced'
            WHEN o.Position = t.timing_position THEN 'same' ELSE 'different' END AS verdict
FROM t FULL JOIN o ON t.SeriesId = o.SeriesId AND t.Season = o.Season AND t.Round = o.Round AND t.driver_number = o.DriverNumber
"""
