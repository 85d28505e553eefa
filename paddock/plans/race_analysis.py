"""Race analysis over the conformed lap, pit and weather tables.

Skew note: one endurance race can hold a large share of all laps.  Nothing
here windows or groups over a whole race's laps in one task: per-race
figures are partial aggregates (`min`, `percentile_approx`, `min_by`) joined
back as one small row per race, and windows over cars are keyed by driver or by
(race, lap number, time span), never by race alone.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.durations import micros_to_seconds, parse_instant, seconds_to_micros
from paddock.operators.relational import latest_by_key
from paddock.plans.timing_feed import CAR_KEYS, driver_codes
from paddock.session import materialize

RACE_KEYS = ["SeriesId", "Season", "Round"]


def clean_lap() -> Column:
    """A representative racing lap: timed, not lap 1, no pit entry or exit."""
    return (F.col("LapTime_Seconds").isNotNull() & (F.col("LapNumber") > 1)
            & F.col("PitInTime").isNull() & F.col("PitOutTime").isNull())


#: Cars are ranked within spans of ten seconds (in microseconds), so that no task orders a whole field.
TRACE_SPAN = 10_000_000


def lap_completions(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """When each car of the given sessions completed each lap: lap start + lap duration, in microseconds (`_done`).

    Laps without both are left out; of several records of a lap the one with the highest rec_no counts.
    """
    done = (laps.join(sessions.select("session_key"), "session_key", "left_semi")
            .withColumn("_done", F.unix_micros(parse_instant(F.col("date_start")))
                        + seconds_to_micros(F.col("lap_duration")))
            .filter(F.col("_done").isNotNull()))
    return latest_by_key(done, ["session_key", "lap_number", "driver_number"], "rec_no", ["_done"])


def race_position_trace(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Running order and gap to the leader at the end of every lap.

    A car's position is its rank within its time span plus the number of cars in
    earlier spans of that lap; cars of equal completion share a span, so ties share a position.
    """
    latest = lap_completions(laps, calendar)
    latest = latest.withColumn("_span", F.floor(F.col("_done") / TRACE_SPAN))
    spans = latest.groupBy(F.col("session_key").alias("_session"), F.col("lap_number").alias("_lap"),
                           F.col("_span").alias("_at")).agg(F.count("*").alias("_cars"), F.min("_done").alias("_first"))
    lap = Window.partitionBy("_session", "_lap")
    earlier = lap.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_session", "_lap", "_at", F.min("_first").over(lap).alias("_leader"),
                         F.coalesce(F.sum("_cars").over(earlier), F.lit(0)).alias("_ahead"))
    here = ((F.col("session_key") == F.col("_session")) & F.col("lap_number").eqNullSafe(F.col("_lap"))
            & (F.col("_span") == F.col("_at")))
    within = Window.partitionBy("session_key", "lap_number", "_span").orderBy("_done")
    return latest.join(spans, here).select(
        "session_key", "driver_number", "lap_number",
        (F.rank().over(within) + F.col("_ahead")).cast("int").alias("position"),
        micros_to_seconds(F.col("_done") - F.col("_leader")).alias("gap_to_leader_seconds"))


def theoretical_best_lap(lap_table: DataFrame) -> DataFrame:
    """Sum of each driver's best three sectors per race beside the best actual lap."""
    agg = (lap_table.filter(F.col("Driver").isNotNull())
           .groupBy(*RACE_KEYS, "Driver")
           .agg(F.min("Sector1Time_Seconds").alias("best_s1"), F.min("Sector2Time_Seconds").alias("best_s2"),
                F.min("Sector3Time_Seconds").alias("best_s3"), F.min("LapTime_Seconds").alias("best_lap")))
    theo = F.col("best_s1") + F.col("best_s2") + F.col("best_s3")
    return agg.select(*RACE_KEYS, "Driver", "best_s1", "best_s2", "best_s3", theo.alias("theoretical_best"),
                      "best_lap", (F.col("best_lap") - theo).alias("potential_gain"))


def _once(lap_table: DataFrame, distinct_rows: bool) -> DataFrame:
    """Exact repeated rows once; a table built with `distinct=True` already is."""
    return lap_table if distinct_rows else lap_table.distinct()


def stint_degradation(lap_table: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Least-squares lap-time slope and intercept on tyre life for every stint.

    Exact repeated rows count once (pass `distinct_rows=True` for a lap table
    that is already free of repeats).  The fit needs at least three distinct
    tyre-life values; the per-stint set is as small as the stint.
    """
    keys = [*RACE_KEYS, "Driver", "Stint"]
    clean = _once(lap_table, distinct_rows).filter(
        clean_lap() & F.col("Driver").isNotNull() & F.col("Stint").isNotNull() & F.col("TyreLife").isNotNull())
    fit = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("laps"), F.min("Compound").alias("compound"),
        F.size(F.collect_set("TyreLife")).alias("_lives"),
        F.regr_slope("LapTime_Seconds", "TyreLife").alias("_slope"),
        F.regr_intercept("LapTime_Seconds", "TyreLife").alias("_icpt"))
    enough = F.col("_lives") >= 3
    return fit.select(*keys, "compound", "laps",
                      F.when(enough, F.col("_slope")).alias("slope_seconds_per_lap"),
                      F.when(enough, F.col("_icpt")).alias("intercept_seconds"))


def pit_lane_time_by_team(pits: DataFrame, drivers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pit stop count and pit lane time per team and season (exact repeats once)."""
    teams = driver_codes(drivers, with_team=True).select(*CAR_KEYS, F.col("team_name").alias("team"))
    p = (pits.join(calendar.select("session_key", "SeriesId", "Season"), "session_key", "inner")
         .distinct().join(teams, CAR_KEYS, "inner"))
    return p.groupBy("SeriesId", "Season", "team").agg(
        F.count(F.lit(1)).alias("stops"), F.count("lane_duration").alias("timed_stops"),
        F.avg("lane_duration").alias("avg_lane_seconds"), F.min("lane_duration").alias("min_lane_seconds"))


def tyre_compound_usage(lap_table: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Laps per compound and race and their share of the race's laps (exact repeats once)."""
    per = (_once(lap_table, distinct_rows).groupBy(*RACE_KEYS, "Compound")
           .agg(F.count(F.lit(1)).alias("laps"), F.count_distinct("Driver").alias("drivers")))
    total = F.sum("laps").over(Window.partitionBy(*RACE_KEYS))
    return per.select(*RACE_KEYS, "Compound", "laps", "drivers", (F.col("laps") / total).alias("share"))


def pit_stop_counts(pit_summary: DataFrame) -> DataFrame:
    """Stops (distinct in-laps) and first and last stop lap per driver and race."""
    return (pit_summary.filter(F.col("Driver").isNotNull())
            .groupBy(*RACE_KEYS, "Driver")
            .agg(F.count_distinct("LapNumber").alias("stops"), F.min("LapNumber").alias("first_stop_lap"),
                 F.max("LapNumber").alias("last_stop_lap")))


# Width of the time buckets used to turn the as-of weather lookup into an equi-join; samples come
# about once a minute, so a span rarely covers more than two buckets while a long race spreads
# over many join keys.
WEATHER_BUCKET_SECONDS = 60


def laps_with_weather(laps: DataFrame, weather: DataFrame, calendar: DataFrame,
                      bucket_seconds: int = WEATHER_BUCKET_SECONDS) -> DataFrame:
    """Each race lap with the latest weather sample taken at or before the lap began.

    As-of join without a per-race window over laps: every sample owns the
    half-open span until the next sample of its session (the last one until
    the session's last lap start).  Each time bucket that holds a lap gets the
    samples inside it and the latest one before it, however old, and laps join
    them on (session, bucket) plus the span test.  Exactly one
    span can contain a lap start, so no ranking of candidates is needed.
    """
    bucket_us = bucket_seconds * 1_000_000
    sessions = calendar.select("session_key")
    lap_rows = (laps.join(sessions, "session_key", "inner")
                .withColumn("_ts", F.unix_micros(parse_instant(F.col("date_start")))))
    last_lap = lap_rows.groupBy("session_key").agg(F.max("_ts").alias("_last"))
    samples = (weather.join(sessions, "session_key", "left_semi")
               .withColumn("_ts", F.unix_micros(parse_instant(F.col("date"))))
               .filter(F.col("_ts").isNotNull()))
    latest = latest_by_key(samples, ["session_key", "_ts"], "rec_no",
                           ["air_temperature", "track_temperature", "rainfall"])
    w = Window.partitionBy("session_key").orderBy("_ts")
    spans = (latest.join(last_lap, "session_key", "inner")
             .withColumn("_to", F.coalesce(F.lead("_ts").over(w), F.col("_last") + F.lit(1)))
             .filter(F.col("_to") > F.col("_ts")))
    sample = F.struct(F.col("_ts").alias("_from"), "_to", "air_temperature", "track_temperature", "rainfall")
    spans = spans.select("session_key", "_ts", F.lit(1).alias("_kind"), sample.alias("_sample"))
    # Only buckets with a lap matter; each gets the latest sample from before its start.
    starts = lap_rows.filter("_ts is not null").select("session_key", (F.floor(F.col("_ts") / bucket_us) * bucket_us).alias("_ts")).distinct()
    starts = starts.select("session_key", "_ts", F.lit(0).alias("_kind"), F.lit(None).cast(spans.schema["_sample"].dataType).alias("_sample"))
    so_far = Window.partitionBy("session_key").orderBy("_ts", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.unionByName(starts).withColumn("_sample", F.last("_sample", ignorenulls=True).over(so_far)).filter("_sample is not null")
    spans = spans.select("session_key", F.floor(F.col("_ts") / bucket_us).alias("_bucket"), "_sample.*")
    keyed = lap_rows.withColumn("_bucket", F.floor(F.col("_ts") / bucket_us))
    cond = ((keyed.session_key == spans.session_key) & (keyed._bucket == spans._bucket)
            & (spans._from <= keyed._ts) & (keyed._ts < spans._to))
    j = keyed.join(spans, cond, "left")
    return j.select(keyed.session_key, "driver_number", "lap_number", "rec_no", "lap_duration",
                    "air_temperature", "track_temperature", (F.col("rainfall") != 0).alias("rain"))


def weather_race_summary(weather_table: DataFrame) -> DataFrame:
    """Temperature, wind and rain summary of each race from samples after the start."""
    s = weather_table.filter(F.col("Time_Seconds") >= 0).distinct()
    return s.groupBy(*RACE_KEYS).agg(
        F.count(F.lit(1)).alias("samples"), F.min("AirTemp").alias("min_air"), F.max("AirTemp").alias("max_air"),
        F.avg("AirTemp").alias("avg_air"), F.max("TrackTemp").alias("max_track"),
        F.max("WindSpeed").alias("max_wind"), F.count(F.when(F.col("Rainfall"), 1)).alias("rain_samples"),
    ).withColumn("wet", F.col("rain_samples") > 0)


def lap_time_outliers(lap_table: DataFrame, threshold: float = 1.07, distinct_rows: bool = False) -> DataFrame:
    """Clean laps slower than `threshold` times the race's fastest clean lap (exact repeats once)."""
    clean = _once(lap_table, distinct_rows).filter(clean_lap())
    best = clean.groupBy(*RACE_KEYS).agg(F.min("LapTime_Seconds").alias("best"))
    return (clean.join(best, RACE_KEYS, "inner")
            .filter(F.col("LapTime_Seconds") > F.lit(threshold) * F.col("best"))
            .select(*RACE_KEYS, "Driver", "DriverNumber", "LapNumber", "LapTime_Seconds", "best",
                    (F.col("LapTime_Seconds") / F.col("best")).alias("ratio")))


def race_pace_median(lap_table: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Median clean-lap time per driver and race, ranked within the race (exact repeats once)."""
    clean = _once(lap_table, distinct_rows).filter(F.col("Driver").isNotNull() & clean_lap())
    med = clean.groupBy(*RACE_KEYS, "Driver").agg(
        F.count(F.lit(1)).alias("clean_laps"), F.median("LapTime_Seconds").alias("median_lap_seconds"))
    w = Window.partitionBy(*RACE_KEYS).orderBy("median_lap_seconds")
    return med.withColumn("pace_rank", F.rank().over(w))


def fastest_lap_of_race(fastest: DataFrame) -> DataFrame:
    """The single fastest lap of each race: lowest time, then lap number, then code."""
    best = F.min_by(F.struct("EventName", "Driver", "LapNumber", "Compound", "LapTime_Seconds"),
                    F.struct("LapTime_Seconds", "LapNumber", "Driver"))
    return fastest.groupBy(*RACE_KEYS).agg(best.alias("_b")).select(
        *RACE_KEYS, "_b.EventName", "_b.Driver", "_b.LapNumber", "_b.Compound", "_b.LapTime_Seconds")


def sector_bests(lap_table: DataFrame) -> DataFrame:
    """Fastest time in each sector of each race, the driver and the lap it was set on.

    The best times come first, as plain numbers that need no sorting; only the laps that
    reach them are then compared by driver and lap.
    """
    times = [f"Sector{n}Time_Seconds" for n in (1, 2, 3)]
    laps = materialize(lap_table.filter(F.col("Driver").isNotNull()).select(*RACE_KEYS, "Driver", "LapNumber", *times), "sector-times")
    best = laps.groupBy(*[F.col(k).alias(f"_{k}") for k in RACE_KEYS]).agg(*[F.min(t).alias(f"_{t}") for t in times])
    same_race = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in RACE_KEYS])
    reached = F.array(*[F.when(F.col(t) == F.col(f"_{t}"), F.struct(F.lit(n).alias("sector"), F.col(t).alias("secs")))
                        for n, t in enumerate(times, 1)])
    fastest = (laps.join(best, same_race).filter(reduce(or_, [F.col(t) == F.col(f"_{t}") for t in times]))
               .select(*RACE_KEYS, "Driver", "LapNumber", F.explode(reached).alias("_s")).filter(F.col("_s").isNotNull()))
    return fastest.groupBy(*RACE_KEYS, "_s.sector").agg(
        F.min("_s.secs").alias("best_seconds"), F.min(F.struct("Driver", "LapNumber")).alias("_b")).select(
        *RACE_KEYS, "sector", "best_seconds", F.col("_b.Driver").alias("driver"), F.col("_b.LapNumber").alias("lap_number"))


def approx_lap_time_quantiles(laps: DataFrame, calendar: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap time per race (rank error <= 1/accuracy)."""
    timed = (laps.join(calendar.select("session_key"), "session_key", "left_semi")
             .filter(F.col("lap_duration").isNotNull()))
    q = F.percentile_approx("lap_duration", [0.1, 0.5, 0.9], accuracy)
    return timed.groupBy("session_key").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q")).select(
        "session_key", "laps", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"))


def approx_distinct_lap_keys(laps: DataFrame, sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct laps and cars per series and year (HyperLogLog++)."""
    s = sessions.select("session_key", "series_id", "year")
    j = laps.select("session_key", "driver_number", "lap_number").join(s, "session_key", "left")
    return j.groupBy("series_id", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.struct("session_key", "driver_number", "lap_number"), rsd).alias("distinct_laps"),
        F.approx_count_distinct(F.struct("session_key", "driver_number"), rsd).alias("distinct_cars"))


def approx_top_speed_quantiles(laps: DataFrame, sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile speed-trap reading per series and year."""
    s = sessions.select("session_key", "series_id", "year")
    j = laps.filter(F.col("st_speed").isNotNull()).select("session_key", "st_speed").join(s, "session_key")
    q = F.percentile_approx("st_speed", [0.5, 0.95], accuracy)
    return j.groupBy("series_id", "year").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"), F.max("st_speed").alias("max_speed")).select(
        "series_id", "year", "readings", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"), "max_speed")


def compound_pace(lap_table: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Clean-lap pace of each tyre compound per race: laps, mean, median and best time.

    Laps without a known compound are left out; exact repeated rows count once.
    """
    clean = _once(lap_table, distinct_rows).filter(clean_lap() & F.col("Compound").isNotNull())
    return clean.groupBy(*RACE_KEYS, "Compound").agg(
        F.count(F.lit(1)).alias("clean_laps"), F.avg("LapTime_Seconds").alias("mean_lap_seconds"),
        F.median("LapTime_Seconds").alias("median_lap_seconds"), F.min("LapTime_Seconds").alias("best_lap_seconds"))
