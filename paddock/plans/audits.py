"""Data-quality audits of the landed feeds and the conformed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.durations import micros_to_seconds, parse_instant
from paddock.operators.relational import union_rounds
from paddock.plans.timing_feed import driver_codes, usable_driver_entries


def _union(frames: list[DataFrame]) -> DataFrame:
    return union_rounds(frames)


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, empty strings and distinct non-null values per table column.

    Every table is unpivoted into (table, column, value-as-text) cells and the
    cells of all tables are aggregated together: distinct pairs first, then
    counts per column.  Two shuffles in all, both partially aggregated, so a
    low-cardinality column with billions of rows never gathers in one task.
    """
    frames = []
    for name, df in tables.items():
        cells = []
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            nested = isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
            text = F.to_json(c) if nested else c.cast("string")
            empty = (c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(False)
            cells.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("value"), empty.alias("empty")))
        frames.append(df.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("_c"))
                      .select("table_name", "_c.*"))
    per_value = union_rounds(frames).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("empty").cast("int")).alias("empty"))
    profile = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("empty") == 1, F.col("n")).otherwise(0)).alias("empty_strings"),
        F.count("value").alias("distinct_values"))
    spark = profile.sparkSession
    columns = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns],
                                    "table_name string, column_name string")  # an empty table keeps its columns
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return columns.join(profile, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *map(count, ("rows", "nulls", "empty_strings", "distinct_values")))


# Natural keys of the per-session timing tables (besides session_key).
NATURAL_KEYS = {
    "timing_drivers": ["driver_number"],
    "timing_stints": ["driver_number", "stint_number"],
    "timing_laps": ["driver_number", "lap_number"],
    "timing_pits": ["driver_number", "lap_number"],
    "timing_weather": ["date"],
}


def duplicate_record_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and session: records, distinct records and repeated natural keys."""
    frames = []
    for name, keys in NATURAL_KEYS.items():
        df = tables[name]
        exact = (df.groupBy(*df.columns).count().groupBy("session_key")
                 .agg(F.sum("count").alias("records"), F.count(F.lit(1)).alias("distinct_records")))
        keyed = df.groupBy("session_key", *keys).count().groupBy("session_key").agg(
            F.count(F.lit(1)).alias("_keys"))
        frames.append(exact.join(keyed, "session_key", "inner").select(
            F.lit(name).alias("table_name"), "session_key", F.col("records").cast("long"),
            "distinct_records", (F.col("records") - F.col("_keys")).cast("long").alias("key_repeats")))
    return _union(frames)


def late_arrival_report(laps: DataFrame, pits: DataFrame, sessions: DataFrame,
                        lateness_hours: float = 24.0) -> DataFrame:
    """Lap and pit records fetched more than `lateness_hours` after their session ended."""
    ends = (sessions.select("session_key", parse_instant(F.col("date_end")).alias("_end"))
            .filter(F.col("_end").isNotNull()))
    limit_us = int(lateness_hours * 3600 * 1_000_000)
    frames = []
    for source, df in (("laps", laps), ("pits", pits)):
        delay = F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("_end"))
        agg = (df.select("session_key", "fetched_at").join(ends, "session_key", "inner")
               .withColumn("_delay", delay)
               .groupBy("session_key").agg(
                   F.count(F.when(F.col("_delay") > limit_us, 1)).alias("late_records"),
                   F.count(F.lit(1)).alias("total_records"), F.max("_delay").alias("_max")))
        frames.append(agg.filter(F.col("late_records") > 0).select(
            F.lit(source).alias("source"), "session_key", "late_records", "total_records",
            micros_to_seconds(F.col("_max")).alias("max_delay_seconds")))
    return _union(frames)


def uncovered_laps_audit(enriched: DataFrame) -> DataFrame:
    """Per race: laps, laps without a stint, without a driver code, and inaccurate laps."""
    return enriched.groupBy("SeriesId", "Season", "Round").agg(
        F.count(F.lit(1)).alias("laps"), F.count(F.when(F.col("Stint").isNull(), 1)).alias("no_stint"),
        F.count(F.when(F.col("Driver").isNull(), 1)).alias("no_driver"),
        F.count(F.when(~F.col("IsAccurate"), 1)).alias("inaccurate"))


def driver_code_conflicts(drivers: DataFrame) -> DataFrame:
    """Cars listed under two or more usable acronyms in a session, with the winning code."""
    keys = ["session_key", "driver_number"]
    sets = (usable_driver_entries(drivers).groupBy(*keys)
            .agg(F.array_sort(F.collect_set("name_acronym")).alias("codes"))
            .filter(F.size("codes") >= 2))
    return sets.join(driver_codes(drivers), keys, "inner").select(
        *keys, "codes", F.col("Driver").alias("chosen"))


def round_alignment_check(calendar: DataFrame, schedule: DataFrame) -> DataFrame:
    """Timing-feed round numbers beside the schedule's round for the same race start."""
    s = schedule.select(F.col("SeriesId").alias("_sid"), F.col("Season").alias("_season"),
                        F.col("Session5DateUtc").alias("_start"), F.col("RoundNumber").alias("schedule_round"))
    cond = ((calendar.SeriesId == s._sid) & (calendar.Season == s._season)
            & (calendar.SessionStart == s._start))
    j = calendar.join(s, cond, "left")
    return j.select("session_key", "SeriesId", "Season", F.col("Round").alias("timing_round"),
                    "schedule_round",
                    (~F.col("Round").eqNullSafe(F.col("schedule_round"))).alias("mismatch"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per conformed table and round."""
    frames = [df.groupBy("SeriesId", "Season", "Round").count().select(
        F.lit(name).alias("table_name"), "SeriesId", "Season", "Round", F.col("count").alias("rows"))
        for name, df in tables.items()]
    return _union(frames)
