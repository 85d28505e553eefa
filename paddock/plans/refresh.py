"""Whole-run jobs: rebuild the conformed tables from landed inputs and write them.

Every table's plan runs once: its rows go, in their published columns, to the shared
work folder (`spark.checkpoint.dir`), which also cuts their lineage for recovery after
a lost executor.  Counts and the published files are taken from there.  Files go to a
folder of interchange CSV tables (`<out>/<table>.csv`), each replaced as a whole.  A
table that comes out empty is not written, so the previous output stays.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.relational import conform, union_rounds
from paddock.plans import reports, session_feed, timing_feed
from paddock.plans.common import DEFAULT_AS_OF
from paddock.sources.catalog import load_csv_folder, publish_table
from paddock.sources.interchange import read_interchange, write_interchange
from paddock.session import materialize
from paddock.schemas import conformed_schema
from paddock.sources.landed import Landed
from paddock.sources.table_store import TableStore

log = logging.getLogger(__name__)

TIMING_FEED_TABLES = ("tyre_strategy", "lap_by_lap_data", "fastest_laps", "pit_stop_summary", "weather_data")
COUNTS_SCHEMA = "table_name string, rows bigint"
# Tables built or written at once; Spark runs their jobs side by side on the cluster.
WRITE_CONCURRENCY = 4


def stored(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Run each table's plan once, in its published columns, and return the tables read back from the work folder."""
    def one(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        return name, materialize(conform(df, conformed_schema(name)), name)

    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        return dict(pool.map(one, tables.items()))


def session_feed_tables(t: Landed, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The session-results feed's tables, by name, each built once."""
    results = session_feed.complete_race_results(t.classified_results, t.event_schedule, as_of)
    return stored({
        "season_schedule": session_feed.season_schedule(t.event_schedule),
        "driver_standings_snapshot": session_feed.driver_standings_snapshot(t.driver_standings),
        "constructor_standings_snapshot": session_feed.constructor_standings_snapshot(t.team_standings),
        "constructor_points_breakdown": session_feed.constructor_points_breakdown(t.team_standings),
        "qualifying_results": session_feed.qualifying_results(t.qualifying_times, t.event_schedule, as_of),
        "complete_race_results": results,
        "driver_points_per_round": session_feed.driver_points_per_round(results),
    })


def timing_feed_tables(t: Landed, calendar: DataFrame) -> dict[str, DataFrame]:
    """The timing feed's five tables, by name, each built once; the fastest laps come from the stored lap table."""
    laps = timing_feed.lap_by_lap_data(t.timing_laps, t.timing_stints, t.timing_pits, t.timing_drivers, calendar)
    tables = stored({
        "lap_by_lap_data": laps,
        "tyre_strategy": timing_feed.tyre_strategy(t.timing_stints, t.timing_drivers, calendar),
        "pit_stop_summary": timing_feed.pit_stop_summary(t.timing_pits, t.timing_stints, t.timing_drivers,
                                                         calendar),
        "weather_data": timing_feed.conform_weather(t.timing_weather, calendar),
    })
    tables |= stored({"fastest_laps": timing_feed.fastest_laps(tables["lap_by_lap_data"])})
    return {name: tables[name] for name in TIMING_FEED_TABLES}


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write stored tables to `<out_dir>/<name>.csv` side by side and return their rows.

    An empty table is not written, so its earlier output stays.
    """
    def one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        rows = df.count()
        if rows:
            write_interchange(df, f"{out_dir}/{name}.csv")
        log.info("table %s: %d rows", name, rows)
        return name, rows

    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        return dict(pool.map(one, tables.items()))


def write_round_counts(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Rows per table and round of stored tables, as `counts/row_counts` apart from the tables."""
    per_round = [df.groupBy("SeriesId", "Season", "Round").count()
                 .select(F.lit(name).alias("table_name"), "SeriesId", "Season", "Round", F.col("count").alias("rows"))
                 for name, df in tables.items() if "Round" in df.columns]
    write_interchange(union_rounds(per_round), f"{out_dir}/counts/row_counts.csv")


def write_masters(t: Landed, out_dir: str) -> dict[str, int]:
    """Write the driver and constructor dimensions to `masters/`, each unless empty."""
    masters = {"driver_master": session_feed.driver_master(t.driver_standings),
               "constructor_master": session_feed.constructor_master(t.team_standings)}
    return write_tables(stored(masters), f"{out_dir}/masters")


def session_feed_refresh(spark: SparkSession, folder: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and write the session-results feed's tables and both masters; one row count per table."""
    t = Landed(spark, folder)
    tables = session_feed_tables(t, as_of)
    counts = write_tables(tables, out_dir)
    write_round_counts(tables, out_dir)
    write_masters(t, out_dir)
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA)


def timing_feed_refresh(spark: SparkSession, folder: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Conform and write the timing feed's five tables; an empty calendar writes nothing."""
    t = Landed(spark, folder)
    calendar = materialize(timing_feed.race_calendar(t.timing_sessions, t.timing_meetings, as_of), "calendar")
    if calendar.isEmpty():
        return spark.createDataFrame([(n, 0) for n in TIMING_FEED_TABLES], COUNTS_SCHEMA)
    tables = timing_feed_tables(t, calendar)
    counts = write_tables(tables, out_dir)
    write_round_counts(tables, out_dir)
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA)


def session_laps(lap_table: DataFrame, calendar: DataFrame, schedule: DataFrame,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lap table tagged the session-results way: official round number and event name.

    A timing-feed race belongs to the started event of its series and season
    whose race session (any slot named 'Race') starts at the same instant.
    """
    slots = [F.struct(F.col(f"Session{n}").alias("name"), F.col(f"Session{n}DateUtc").alias("utc")) for n in range(1, 6)]
    events = session_feed.started_events(schedule, as_of).select("SeriesId", "Season", "RoundNumber", "EventName")
    race_starts = (schedule.select("SeriesId", "Season", "RoundNumber", F.explode(F.array(*slots)).alias("s"))
                   .filter(F.col("s.name") == "Race")
                   .select("SeriesId", "Season", "RoundNumber", F.col("s.utc").alias("SessionStart"))
                   .join(events, ["SeriesId", "Season", "RoundNumber"], "inner"))
    link = (calendar.select("SeriesId", "Season", "Round", "SessionStart")
            .join(race_starts, ["SeriesId", "Season", "SessionStart"], "inner")
            .select("SeriesId", "Season", "Round", F.col("RoundNumber").alias("_official"),
                    F.col("EventName").alias("_event")))
    cols = [F.col("_official").alias(c) if c == "Round" else F.col("_event").alias(c) if c == "EventName"
            else F.col(c) for c in lap_table.columns]
    return lap_table.join(link, ["SeriesId", "Season", "Round"], "inner").select(*cols)


def session_weather(weather_table: DataFrame, calendar: DataFrame, schedule: DataFrame,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weather table tagged with the official round number and event name."""
    return session_laps(weather_table, calendar, schedule, as_of)


def session_feed_lap_tables(t: Landed, laps: DataFrame, weather: DataFrame, calendar: DataFrame,
                            as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The session feed's versions of the five lap-derived tables, from the conformed timing tables."""
    session = session_laps(laps, calendar, t.event_schedule, as_of)
    return {
        "tyre_strategy": timing_feed.stints_from_laps(session),
        "lap_by_lap_data": session,
        "fastest_laps": timing_feed.fastest_laps(session),
        "pit_stop_summary": timing_feed.pit_laps(session),
        "weather_data": session_weather(weather, calendar, t.event_schedule, as_of),
    }


def season_refresh(spark: SparkSession, folder: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly full recompute of all twelve tables and both masters.

    For the five tables that both feeds produce, the timing version is written when
    it has rows, else the session version; if that is empty too, older output stays.
    No session-shaped laps are landed, so the session version comes from the timing tables too.
    """
    t = Landed(spark, folder)
    calendar = materialize(timing_feed.race_calendar(t.timing_sessions, t.timing_meetings, as_of), "calendar")
    timing = timing_feed_tables(t, calendar)
    from_session = session_feed_lap_tables(t, timing["lap_by_lap_data"], timing["weather_data"], calendar, as_of)
    from_session = stored({name: df for name, df in from_session.items() if timing[name].isEmpty()})
    tables = {**session_feed_tables(t, as_of), **timing, **from_session}
    counts = write_tables(tables, out_dir)
    write_round_counts(tables, out_dir)
    write_masters(t, out_dir)
    out = [(name, "timing" if name in timing and name not in from_session else "session", rows)
           for name, rows in counts.items()]
    return spark.createDataFrame(out, "table_name string, source string, rows bigint")


REPORTS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "driver_rolling_form": lambda p: reports.driver_rolling_form(p["complete_race_results"]),
    "cumulative_championship_points": lambda p: reports.cumulative_championship_points(p["driver_points_per_round"]),
    "driver_consistency_ranking": lambda p: reports.driver_consistency_ranking(p["complete_race_results"]),
    "qualifying_vs_race_delta": lambda p: reports.qualifying_vs_race_delta(p["complete_race_results"],
                                                                           p["qualifying_results"]),
    "constructor_momentum": lambda p: reports.constructor_momentum(p["driver_points_per_round"],
                                                                   p["constructor_standings_snapshot"]),
}

REPORT_INPUTS = ("complete_race_results", "driver_points_per_round", "qualifying_results",
                 "constructor_standings_snapshot")


def report_pack(spark: SparkSession, published: dict[str, DataFrame], target: str) -> DataFrame:
    """Run the five reports over published tables and store each as a named table."""
    counts = []
    for name, build in REPORTS.items():
        obs = Observation()
        publish_table(build(published).observe(obs, F.count(F.lit(1)).alias("rows")), name, target)
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "report string, rows bigint")


def publish_and_report(spark: SparkSession, folder: str, work: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Session refresh to CSV, load the CSV tables, then run the report pack over them."""
    csv_dir = f"{work}/tables"
    session_feed_refresh(spark, folder, csv_dir, as_of)
    load_csv_folder(spark, csv_dir, f"{work}/published")
    published = {name: spark.table(name) for name in REPORT_INPUTS}
    return report_pack(spark, published, f"{work}/reports")


LAP_KEYS = ("SeriesId", "Season", "Round", "DriverNumber", "LapNumber")


def _with_digests(df: DataFrame) -> DataFrame:
    """Rows with two digests; each value is hashed by itself first, so that a null keeps its place in the row."""
    return df.select("*", F.xxhash64(*[F.xxhash64(c) for c in df.columns]).alias("_long"), F.xxhash64(*[F.hash(c) for c in df.columns]).alias("_short"))


def uneven_rows(written: DataFrame, back: DataFrame) -> DataFrame:
    """Digests of the rows that one table has more often than the other, and `_n`, how much more often `written` has them."""
    sides = [_with_digests(df).select("_long", "_short", F.lit(side).alias("_side")) for df, side in ((written, 1), (back, -1))]
    return materialize(sides[0].unionByName(sides[1]).groupBy("_long", "_short").agg(F.sum("_side").alias("_n")).filter("_n != 0"), "uneven-rows")


def changed_values(written: DataFrame, back: DataFrame, keys: list[str], uneven: DataFrame | None = None) -> DataFrame:
    """(column_name, mismatches): rows whose value differs between two tables of the same columns.

    Rows that are equal as a whole cancel out, by their digests, so that whole rows move only if
    they are `uneven_rows`.  These are paired by `keys` in the order of their values; a row
    without a partner differs in every column.
    """
    cols = written.columns
    uneven = uneven_rows(written, back) if uneven is None else uneven
    sides = _with_digests(written).withColumn("_side", F.lit(1)).unionByName(_with_digests(back).withColumn("_side", F.lit(-1)))
    sides = sides.join(uneven, ["_long", "_short"], "left_semi")
    left = sides.groupBy(*cols).agg(F.sum("_side").alias("_n")).filter("_n != 0")
    rows = left.select(F.struct(*cols).alias("_row"), F.struct(*keys).alias("_key"), (F.col("_n") > 0).alias("_old"),
                       F.explode(F.sequence(F.lit(1), F.abs("_n"))))
    order = Window.partitionBy("_key", "_old").orderBy("_row")
    rows = rows.withColumn("_at", F.row_number().over(order))
    pairs = rows.groupBy("_key", "_at").agg(F.max(F.when(F.col("_old"), F.col("_row"))).alias("a"),
                                            F.max(F.when(~F.col("_old"), F.col("_row"))).alias("b"))
    alone = F.col("a").isNull() | F.col("b").isNull()
    differs = F.array(*[F.struct(F.lit(c).alias("column_name"), (alone | ~F.col("a")[c].eqNullSafe(F.col("b")[c])).cast("long").alias("n"))
                        for c in cols])
    return pairs.select(F.explode(differs).alias("d")).groupBy("d.column_name").agg(F.sum("d.n").alias("mismatches"))


def csv_round_trip(spark: SparkSession, table: DataFrame, name: str, path: str, keys: tuple[str, ...] = LAP_KEYS) -> DataFrame:
    """Write `table` as interchange CSV, read it back typed, and count rows with a changed value for each column.

    `keys` pair a changed row with its original (those that the table has).
    """
    obs = Observation()
    write_interchange(table.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    back = read_interchange(spark, path, table.schema)
    uneven = uneven_rows(table, back)
    missing, any_uneven = uneven.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count("*") > 0).first()
    keys = [k for k in keys if k in table.columns] or table.columns[:1]
    counts = {r.column_name: r.mismatches for r in changed_values(table, back, keys, uneven).collect()} if any_uneven else {}
    written = int(obs.get["rows"])
    rows = [(c, written, written - missing, counts.get(c, 0)) for c in table.columns]
    return spark.createDataFrame(rows, "column_name string, rows_written bigint, rows_read bigint, mismatches bigint")


UPSERT_COLUMNS = ["DriverNumber", "Abbreviation", "TeamName", "Position", "Points", "Status", "Time_Seconds",
                  "Round", "SeriesId", "Season"]
ROUND_KEYS = ["SeriesId", "Season", "Round"]


def upsert_rounds(results_batch: DataFrame, schedule: DataFrame, store: str, as_of: str = DEFAULT_AS_OF) -> None:
    """Merge a batch of raw results into the stored race results, replacing whole rounds.

    Each batch is written as the store's next version, in one go and however many rounds
    it holds, with one row for each delivered round that only marks it.  A round's rows are those
    of the latest version that marks it, so a round whose results no longer count is gone too.
    Earlier versions stay until whoever owns the folder removes them.
    """
    conformed = session_feed.complete_race_results(results_batch, schedule, as_of).select(*UPSERT_COLUMNS)
    marks = results_batch.select(*ROUND_KEYS).distinct().withColumn("is_mark", F.lit(True))
    rows = conformed.withColumn("is_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    root, name = store.rstrip("/").rsplit("/", 1)
    TableStore(results_batch.sparkSession, root).replace(name, rows.hint("rebalance"))


def read_round_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored race results with their declared types."""
    root, name = store.rstrip("/").rsplit("/", 1)
    batches = spark.read.option("basePath", store).parquet(*TableStore(spark, root).paths(name))
    latest = batches.filter("is_mark").groupBy(*[F.col(k).alias(f"_{k}") for k in ROUND_KEYS]).agg(F.max("version").alias("_version"))
    same_round = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*ROUND_KEYS, "version"]]
    df = batches.filter("not is_mark").join(latest, same_round, "left_semi")
    return df.select(*UPSERT_COLUMNS[:-3], F.col("Round").cast("int"), F.col("SeriesId").cast("long"),
                     F.col("Season").cast("int"))
