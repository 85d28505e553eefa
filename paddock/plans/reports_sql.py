"""Reference SQL (DuckDB dialect) for the season reports.

Means of whole-number positions are rounded half away from zero with integer
arithmetic, so the check does not depend on floating-point rounding.
"""

from paddock.plans.session_feed_sql import COMPLETE_RACE_RESULTS, DRIVER_POINTS_PER_ROUND, QUALIFYING_RESULTS


def _round_mean_2dp(total: str, n: str) -> str:
    return f"CAST(((200 * CAST({total} AS BIGINT) + {n}) // (2 * {n})) / 100.0 AS DECIMAL(10,2))"


DRIVER_ROLLING_FORM = f"""
WITH r AS (SELECT * FROM ({COMPLETE_RACE_RESULTS}) WHERE Position IS NOT NULL),
w AS (
  SELECT *, sum(Position) OVER f AS t, count(*) OVER f AS n FROM r
  WINDOW f AS (PARTITION BY SeriesId, Season, Abbreviation
               ORDER BY Round, DriverNumber, TeamName, Position
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT Abbreviation AS driver, TeamName AS team, Round AS round, EventName AS event,
       Position AS finish_position, {_round_mean_2dp('t', 'n')} AS rolling_3race_avg_position,
       SeriesId, Season
FROM w
"""

CUMULATIVE_CHAMPIONSHIP_POINTS = f"""
WITH p AS (
  SELECT SeriesId, Season, Round, Abbreviation, TeamName, sum(Points) AS round_points
  FROM ({DRIVER_POINTS_PER_ROUND}) GROUP BY ALL)
SELECT Round AS round, Abbreviation AS driver, TeamName AS team, round_points,
       sum(round_points) OVER (PARTITION BY SeriesId, Season, Abbreviation ORDER BY Round
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points,
       SeriesId, Season
FROM p
"""

DRIVER_CONSISTENCY_RANKING = f"""
WITH s AS (
  SELECT SeriesId, Season, Abbreviation AS driver, TeamName AS team, count(*) AS races_completed,
         {_round_mean_2dp('sum(Position)', 'count(*)')} AS avg_finish,
         CAST(round(CAST(stddev_samp(Position) AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) AS finish_stddev
  FROM ({COMPLETE_RACE_RESULTS}) WHERE Position IS NOT NULL
  GROUP BY SeriesId, Season, Abbreviation, TeamName
  HAVING count(*) >= 5)
SELECT driver, team, races_completed, avg_finish, finish_stddev,
       CAST(rank() OVER (PARTITION BY SeriesId, Season ORDER BY finish_stddev ASC NULLS LAST) AS INTEGER)
         AS consistency_rank,
       SeriesId, Season
FROM s
"""

QUALIFYING_VS_RACE_DELTA = f"""
SELECT r.Round AS round, r.EventName AS event, r.Abbreviation AS driver, r.TeamName AS team,
       q.Position AS grid_position, r.Position AS finish_position,
       q.Position - r.Position AS places_gained, r.SeriesId, r.Season
FROM ({COMPLETE_RACE_RESULTS}) r
JOIN ({QUALIFYING_RESULTS}) q
  ON r.SeriesId = q.SeriesId AND r.Season = q.Season AND r.Round = q.Round
 AND r.Abbreviation = q.Abbreviation
WHERE r.Position IS NOT NULL AND q.Position IS NOT NULL
"""

CONSTRUCTOR_MOMENTUM = f"""
WITH p AS ({DRIVER_POINTS_PER_ROUND}),
m AS (SELECT SeriesId, Season, max(Round) AS mx FROM p GROUP BY ALL),
rf AS (
  SELECT p.SeriesId, p.Season, p.TeamName, sum(p.Points) AS points_last_3_rounds
  FROM p JOIN m ON p.SeriesId = m.SeriesId AND p.Season = m.Season
  WHERE p.Round > m.mx - 3 GROUP BY ALL)
SELECT s.constructorName AS team, s.position AS season_position, s.points AS season_points,
       rf.points_last_3_rounds, s.SeriesId, s.Season
FROM team_standings s
LEFT JOIN rf ON s.SeriesId = rf.SeriesId AND s.Season = rf.Season AND s.constructorName = rf.TeamName
"""
