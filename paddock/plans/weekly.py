"""The weekly run: lasting tables, the reports beside them, and what changed since the last one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.relational import conform, union_rounds
from paddock.plans import session_feed, timing_feed
from paddock.plans.common import DEFAULT_AS_OF, ROUND_KEYS
from paddock.plans.refresh import REPORT_INPUTS, REPORTS, WRITE_CONCURRENCY, stored, timing_feed_tables
from paddock.schemas import conformed_schema
from paddock.session import materialize
from paddock.sources.landed import Landed
from paddock.sources.table_store import TableStore


class LandedUntil(Landed):
    """The landed tables as they stood at an instant: later records of laps, pits and weather are not there yet."""

    def __init__(self, spark: SparkSession, folder: str, until: str, fmt: str = "parquet"):
        super().__init__(spark, folder, fmt)
        self.until = until

    def __getattr__(self, name: str) -> DataFrame:
        df = super().__getattr__(name)
        return df.filter(F.col("fetched_at") <= F.to_timestamp(F.lit(self.until))) if "fetched_at" in df.columns else df


def round_tables(t: Landed, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The eight tables that have a row's Round, by name, each built once and stored."""
    calendar = materialize(timing_feed.race_calendar(t.timing_sessions, t.timing_meetings, as_of), "calendar")
    results = session_feed.complete_race_results(t.classified_results, t.event_schedule, as_of)
    return stored({
        "qualifying_results": session_feed.qualifying_results(t.qualifying_times, t.event_schedule, as_of),
        "complete_race_results": results,
        "driver_points_per_round": session_feed.driver_points_per_round(results),
    }) | timing_feed_tables(t, calendar)


def changed_rows(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Rows added and removed for each table and round, in two versions of the same tables.

    Whole rows are compared as they repeat: equal ones cancel out, nulls equal nulls.
    """
    frames = []
    for name, new in later.items():
        both = new.withColumn("_n", F.lit(1)).unionByName(earlier[name].withColumn("_n", F.lit(-1)))
        left = both.groupBy(*new.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
        frames.append(left.groupBy(*ROUND_KEYS).agg(
            F.sum(F.greatest("_n", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("rows_removed"))
            .select(F.lit(name).alias("table_name"), *ROUND_KEYS, "rows_added", "rows_removed"))
    return union_rounds(frames)


def refresh_change_report(spark: SparkSession, folder: str, previous: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What a refresh at `as_of` changes against one at `previous`, late records included."""
    earlier, later = (round_tables(LandedUntil(spark, folder, at), at) for at in (previous, as_of))
    return changed_rows(earlier, later)


def weekly_update(spark: SparkSession, folder: str, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh all tables and masters in the store at `root`, then the reports from what is stored.

    Each table is replaced as a whole.  One that fails or has no rows keeps its earlier
    version and does not stop the others; reports are replaced even by no rows.
    Returns the rows of every table that a new session finds.
    """
    t, store = Landed(spark, folder), TableStore(spark, root)
    calendar = materialize(timing_feed.race_calendar(t.timing_sessions, t.timing_meetings, as_of), "calendar")
    results = lambda: session_feed.complete_race_results(t.classified_results, t.event_schedule, as_of)
    laps = lambda: timing_feed.lap_by_lap_data(t.timing_laps, t.timing_stints, t.timing_pits, t.timing_drivers, calendar)
    tables = {
        "season_schedule": lambda: session_feed.season_schedule(t.event_schedule),
        "driver_standings_snapshot": lambda: session_feed.driver_standings_snapshot(t.driver_standings),
        "constructor_standings_snapshot": lambda: session_feed.constructor_standings_snapshot(t.team_standings),
        "constructor_points_breakdown": lambda: session_feed.constructor_points_breakdown(t.team_standings),
        "qualifying_results": lambda: session_feed.qualifying_results(t.qualifying_times, t.event_schedule, as_of),
        "complete_race_results": results,
        "driver_points_per_round": lambda: session_feed.driver_points_per_round(results()),
        "driver_master": lambda: session_feed.driver_master(t.driver_standings),
        "constructor_master": lambda: session_feed.constructor_master(t.team_standings),
        "tyre_strategy": lambda: timing_feed.tyre_strategy(t.timing_stints, t.timing_drivers, calendar),
        "lap_by_lap_data": laps,
        "fastest_laps": lambda: timing_feed.fastest_laps(laps()),
        "pit_stop_summary": lambda: timing_feed.pit_stop_summary(t.timing_pits, t.timing_stints, t.timing_drivers, calendar),
        "weather_data": lambda: timing_feed.conform_weather(t.timing_weather, calendar),
    }

    def refresh(name: str) -> None:
        # Stored first: the plan runs once, for the check on rows and the table alike.
        store.try_replace(name, lambda: materialize(conform(tables[name](), conformed_schema(name)), name))

    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        list(pool.map(refresh, tables))
        found = store.tables()
        inputs = {name: found.get(name, spark.createDataFrame([], conformed_schema(name))) for name in REPORT_INPUTS}
        list(pool.map(lambda name: store.try_replace(name, lambda: REPORTS[name](inputs), keep_if_empty=False), REPORTS))
        later = TableStore(spark.newSession(), root).tables()
        rows = list(zip(later, pool.map(DataFrame.count, later.values())))
    return spark.createDataFrame(rows, "table_name string, rows bigint")
