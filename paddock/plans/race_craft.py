"""What decided a race: passes, undercuts, tyre strategies and sprints.

All build on one running order (`race_analysis.race_position_trace`), stored once by the
caller where a report reads it several times.  Cars are looked up by equal keys:
nothing pairs all cars of a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.relational import latest_by_key
from paddock.plans.race_analysis import lap_completions
from paddock.plans.timing_feed import CAR_KEYS, driver_codes

LAP_KEYS = ["session_key", "driver_number", "lap_number"]


def pit_stop_laps(pits: DataFrame, calendar: DataFrame) -> DataFrame:
    """(session_key, driver_number, stop_lap) of every stop in a calendar race, once."""
    return (pits.join(calendar.select("session_key"), "session_key", "left_semi")
            .select(*CAR_KEYS, F.col("lap_number").alias("stop_lap")).distinct())


def undercut_report(trace: DataFrame, pits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Position and time gained on the car ahead by each stop, once both cars have stopped.

    The car ahead is taken on the lap before the stop.  Its own stop is the first one
    from that lap on and before this car stops again; the result is read a lap after
    the later stop.
    """
    stops = pit_stop_laps(pits, calendar)
    next_stop = F.lead("stop_lap").over(Window.partitionBy(*CAR_KEYS).orderBy("stop_lap"))
    own = trace.select(*CAR_KEYS, (F.col("lap_number") + 1).alias("stop_lap"), F.col("position").alias("_place"),
                       F.col("gap_to_leader_seconds").alias("_gap"))
    # Cars that share a place leave as many numbers free, so the next place ahead ends where this one begins.
    ahead = trace.groupBy("session_key", (F.col("lap_number") + 1).alias("stop_lap"), F.col("position").alias("_ahead_place")).agg(
        F.min("driver_number").alias("car_ahead"), F.min("gap_to_leader_seconds").alias("_ahead_gap"), F.count("*").alias("_cars"))
    ahead = ahead.withColumn("_place", (F.col("_ahead_place") + F.col("_cars")).cast("int")).drop("_cars")
    found = (stops.withColumn("_next", next_stop).join(own, [*CAR_KEYS, "stop_lap"], "left")
             .join(ahead, ["session_key", "stop_lap", "_place"], "left"))

    rival = stops.select("session_key", F.col("driver_number").alias("car_ahead"), F.col("stop_lap").alias("_rival_lap"))
    in_time = (F.col("_rival_lap") >= F.col("stop_lap") - 1) & (F.col("_next").isNull() | (F.col("_rival_lap") < F.col("_next")))
    answers = (found.join(rival, ["session_key", "car_ahead"]).filter(in_time)
               .groupBy(*CAR_KEYS, "stop_lap").agg(F.min("_rival_lap").alias("rival_stop_lap")))
    settled = (found.join(answers, [*CAR_KEYS, "stop_lap"], "left")
               .withColumn("_settled", F.when(F.col("rival_stop_lap").isNotNull(), F.greatest("stop_lap", "rival_stop_lap") + 1)))

    def on_lap(car: str, name: str) -> DataFrame:
        return trace.select("session_key", F.col("driver_number").alias(car), F.col("lap_number").alias("_settled"),
                            F.col("position").alias(f"_{name}_place"), F.col("gap_to_leader_seconds").alias(f"_{name}_gap"))

    both = (settled.join(on_lap("driver_number", "own_then"), ["session_key", "driver_number", "_settled"], "left")
            .join(on_lap("car_ahead", "ahead_then"), ["session_key", "car_ahead", "_settled"], "left"))
    gained = (F.col("_place") - F.col("_ahead_place")) - (F.col("_own_then_place") - F.col("_ahead_then_place"))
    return both.select(*CAR_KEYS, "stop_lap", "car_ahead", F.round(F.col("_gap") - F.col("_ahead_gap"), 3).alias("gap_before_seconds"),
                       "rival_stop_lap", F.round(F.col("_own_then_gap") - F.col("_ahead_then_gap"), 3).alias("gap_after_seconds"),
                       gained.cast("int").alias("places_gained"))


def overtake_report(trace: DataFrame, pits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Passes made and suffered by each car of a race, on track and through pit stops.

    A car passes another when it was behind it after one lap and is ahead after the next.
    A pass belongs to the pits if either car stopped on one of the two laps.  Two places
    differ first in one binary digit, so cars are grouped by the digits above it and
    passes counted there by running sums: a field of n cars takes n log n steps.
    """
    by_car = Window.partitionBy(*CAR_KEYS).orderBy("lap_number")
    moved = trace.select(*LAP_KEYS, F.col("position").alias("_new"), F.when(F.lag("lap_number").over(by_car) == F.col("lap_number") - 1,
                                                                           F.lag("position").over(by_car)).alias("_old")).filter("_old is not null")
    stops = pit_stop_laps(pits, calendar)
    near = stops.select(*CAR_KEYS, F.explode(F.array("stop_lap", F.col("stop_lap") + 1)).alias("lap_number")).distinct()
    moved = moved.join(near.withColumn("_stopped", F.lit(True)), LAP_KEYS, "left").withColumn("_racing", F.col("_stopped").isNull())
    digits = trace.groupBy("session_key").agg(F.length(F.bin(F.max("position"))).alias("_digits"))
    each = moved.join(digits, "session_key").withColumn("_digit", F.explode(F.sequence(F.lit(0), F.col("_digits") - 1)))
    above = F.floor(F.col("_old") / F.pow(F.lit(2), F.col("_digit") + 1)).alias("_above")
    behind = F.floor(F.col("_old") / F.pow(F.lit(2), F.col("_digit"))) % 2 == 1
    each = each.select("*", above, behind.alias("_behind"))

    group = Window.partitionBy("session_key", "lap_number", "_digit", "_above")
    overtaken = group.orderBy(F.desc("_new")).rangeBetween(Window.unboundedPreceding, -1)  # those further back now
    not_ahead = group.orderBy(F.desc("_new")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    one = {"all": F.lit(True), "track": F.col("_racing")}
    # A car counts on one side only: what was ahead of it, or what was behind.
    made = {k: F.when(F.col("_behind"), F.count(F.when(~F.col("_behind") & v, 1)).over(overtaken)).otherwise(0) for k, v in one.items()}
    lost = {k: F.when(~F.col("_behind"), F.count(F.when(F.col("_behind") & v, 1)).over(group)
                      - F.count(F.when(F.col("_behind") & v, 1)).over(not_ahead)).otherwise(0) for k, v in one.items()}
    counted = each.select(*CAR_KEYS, "_racing", made["all"].alias("_made"), made["track"].alias("_made_track"),
                          lost["all"].alias("_lost"), lost["track"].alias("_lost_track"))
    on_track = lambda c: F.sum(F.when(F.col("_racing"), F.col(c)).otherwise(0))
    sums = counted.groupBy(*CAR_KEYS).agg(
        on_track("_made_track").alias("track_passes_made"), on_track("_lost_track").alias("track_passes_suffered"),
        F.sum("_made").alias("_made"), F.sum("_lost").alias("_lost"))
    every = trace.select(*CAR_KEYS).distinct().join(sums, CAR_KEYS, "left").na.fill(0)
    return every.select(*CAR_KEYS, "track_passes_made", "track_passes_suffered",
                        (F.col("_made") - F.col("track_passes_made")).alias("pit_passes_made"),
                        (F.col("_lost") - F.col("track_passes_suffered")).alias("pit_passes_suffered"))


def car_strategies(stints: DataFrame, calendar: DataFrame) -> DataFrame:
    """(session_key, driver_number, strategy): the compounds that a car ran, in order, like 'SOFT-HARD'."""
    run = stints.join(calendar.select("session_key"), "session_key", "left_semi").filter("lap_end is null or lap_end >= lap_start")
    run = latest_by_key(run, [*CAR_KEYS, "stint_number"], "rec_no", ["compound"])
    in_turn = F.sort_array(F.collect_list(F.struct("stint_number", F.coalesce("compound", F.lit("UNKNOWN")).alias("compound"))))
    return run.groupBy(*CAR_KEYS).agg(F.array_join(F.transform(in_turn, lambda s: s["compound"]), "-").alias("strategy"))


def official_finishes(race_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """(session_key, driver_number, finish) from the classification; `rounds` pairs sessions with schedule rounds."""
    official = race_results.select("SeriesId", "Season", F.col("Round").alias("schedule_round"), F.col("DriverNumber").alias("driver_number"), "Position")
    return (rounds.join(official, ["SeriesId", "Season", "schedule_round"]).groupBy(*CAR_KEYS).agg(F.min("Position").alias("finish")))


def strategy_outcomes(stints: DataFrame, calendar: DataFrame, race_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Which tyre strategies were run in each race, by how many cars, and where they finished."""
    cars = car_strategies(stints, calendar).join(official_finishes(race_results, rounds), CAR_KEYS, "left")
    return cars.groupBy("session_key", "strategy").agg(
        F.count("*").alias("cars"), F.count("finish").alias("classified_cars"),
        F.min("finish").alias("best_position"), F.avg("finish").alias("mean_position"))


def lap_classification(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Order of the cars of each session worked out from their laps: most laps first, then who completed them first."""
    last = lap_completions(laps, sessions).groupBy(*CAR_KEYS).agg(F.max(F.struct("lap_number", "_done")).alias("_last"))
    order = Window.partitionBy("session_key").orderBy(F.desc("_last.lap_number"), "_last._done")
    return last.select(*CAR_KEYS, F.col("_last.lap_number").alias("laps"), F.rank().over(order).cast("int").alias("position"))


def sprint_results(laps: DataFrame, drivers: DataFrame, sprints: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classification and points of every sprint: 8 for the winner, one fewer for each place behind."""
    rounds = calendar.groupBy("meeting_key").agg(F.min("Round").alias("Round"))
    tags = sprints.select("session_key", "meeting_key", "SeriesId", "Season").join(rounds, "meeting_key", "left")
    placed = lap_classification(laps, sprints).join(tags, "session_key").join(driver_codes(drivers), CAR_KEYS, "left")
    return placed.select("session_key", "SeriesId", "Season", "Round", "driver_number", "Driver", "laps", "position",
                         F.greatest(F.lit(9) - F.col("position"), F.lit(0)).cast("double").alias("points"))


def results_cross_check(laps: DataFrame, calendar: DataFrame, race_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Every car of the official results and of the lap data side by side, with what differs.

    A session without a round in the schedule matches nothing, but its cars are listed.
    """
    tags = rounds.select("session_key", "SeriesId", "Season", F.col("schedule_round").alias("Round"))
    timed = lap_classification(laps, calendar).join(tags, "session_key").withColumnRenamed("position", "timing_position")
    official = race_results.select("SeriesId", "Season", "Round", F.col("DriverNumber").alias("driver_number"), "Status",
                                   F.col("Position").alias("official_position"), F.lit(True).alias("_official")).distinct()
    both = timed.join(official, ["SeriesId", "Season", "Round", "driver_number"], "full")
    verdict = (F.when(F.col("session_key").isNull(), "no timing").when(F.col("_official").isNull(), "no result")
               .when(F.col("official_position").isNull(), "unplaced")
               .when(F.col("official_position") == F.col("timing_position"), "same").otherwise("different"))
    return both.select("session_key", "SeriesId", "Season", "Round", "driver_number", "Status", "official_position", "laps",
                       "timing_position", verdict.alias("verdict"))
