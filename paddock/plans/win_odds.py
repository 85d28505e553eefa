"""Chances of winning a race after each lap, learned from the races of earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a race's distance, places and classes of gaps that are told apart.
PARTS, PLACES, GAPS = 10, 12, 8
#: Weight of the share of all cars that win, in cars, for a standing that was seldom seen.
PRIOR_CARS = 5.0
STANDING = ["part", "place", "gap"]


def standings_by_lap(trace: DataFrame) -> DataFrame:
    """`trace` with each car's standing: how far the race is, its place, and its gap to the leader."""
    distance = trace.groupBy("session_key").agg(F.max("lap_number").alias("distance"))
    part = F.least(F.floor(PARTS * F.col("lap_number") / F.greatest("distance", F.lit(1))), F.lit(PARTS)).cast("int")
    gap = F.least(F.floor(F.log2(F.col("gap_to_leader_seconds") + 1)), F.lit(GAPS)).cast("int")
    return trace.join(distance, "session_key").select("session_key", "driver_number", "lap_number", part.alias("part"),
                                                      F.least("position", F.lit(PLACES)).alias("place"), gap.alias("gap"))


def win_probability_by_lap(trace: DataFrame, calendar: DataFrame, finishes: DataFrame) -> DataFrame:
    """Every car's chance to win as of each lap; the chances of a lap sum to 1.

    A standing's chance is how often cars that stood so went on to win, in all seasons before the
    race's own.  `finishes` (session_key, driver_number, finish) names the winners; a race
    without one teaches nothing.  Where nothing is known yet all cars have equal chances.
    """
    stood = standings_by_lap(trace).join(calendar.select("session_key", "Season"), "session_key")
    winners = finishes.filter("finish = 1").select("session_key", F.col("driver_number").alias("winner")).distinct()
    won = F.max(F.col("driver_number") == F.col("winner")).cast("int")
    # Races with several official winners count each of them once.
    taught = stood.join(winners, "session_key").groupBy("Season", "session_key", "driver_number", "lap_number", *STANDING).agg(won.alias("won"))
    seen = taught.groupBy("Season", *STANDING).agg(F.count("*").alias("cars"), F.sum("won").alias("wins"))
    # One row for each season and standing: few, whatever the number of races.
    later = calendar.select(F.col("Season").alias("of")).distinct()
    before = seen.join(later, F.col("Season") < F.col("of")).groupBy("of", *STANDING).agg(F.sum("cars").alias("cars"), F.sum("wins").alias("wins"))
    overall = before.groupBy("of").agg((F.sum("wins") / F.sum("cars")).alias("share"))
    rows = (stood.join(before.withColumnRenamed("of", "Season"), ["Season", *STANDING], "left")
            .join(overall.withColumnRenamed("of", "Season"), "Season", "left"))
    chance = (F.coalesce("wins", F.lit(0)) + PRIOR_CARS * F.col("share")) / (F.coalesce("cars", F.lit(0)) + PRIOR_CARS)
    rows = rows.withColumn("chance", F.when(F.col("share") > 0, chance).otherwise(1.0))
    whole = F.sum("chance").over(Window.partitionBy("session_key", "lap_number"))
    return rows.select("session_key", "driver_number", "lap_number", (F.col("chance") / whole).alias("win_probability"))
