"""Streaming jobs over landed timing records.

Each job reads its source as a file stream (`readStream` with the declared
schema), checkpoints progress in the given checkpoint folder, and writes
through `foreachBatch` into a `KeyedBatchStore`.  Stopping and restarting with
the same checkpoint resumes from the last committed batch; a batch that ran
but was not committed is replayed and overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.durations import parse_instant
from paddock.plans import timing_feed
from paddock.schemas import landed_schema
from paddock.session import materialize
from paddock.streaming.store import KeyedBatchStore

LAP_KEYS = ["session_key", "driver_number", "lap_number"]
# Columns of the lap report; the store itself keeps every column of the feed.
LAP_STORE_COLUMNS = landed_schema("timing_laps").names


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed table `<folder>/<name>.parquet` read as a stream.

    The table may be a folder of Parquet files (new files are picked up as they
    land) or a single file, which is streamed through a file-name filter on its
    folder.
    """
    reader = spark.readStream.schema(landed_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(query_df: DataFrame, store: KeyedBatchStore, checkpoint: str, output_mode: str = "append",
         available_now: bool = True):
    """Run a stream into `store`; with mode `update`, a batch holds the keys whose aggregate changed."""
    writer = (query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(store.write_batch))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def lap_store(path: str) -> KeyedBatchStore:
    """Lap store: per (session, car, lap) the record with the latest fetched_at, then highest rec_no."""
    return KeyedBatchStore(path, LAP_KEYS, ["fetched_at", "rec_no"])


def ingest_laps(laps_stream: DataFrame, store_path: str, checkpoint: str, available_now: bool = True):
    """Upsert a stream of lap records into the lap store; returns the streaming query."""
    return _run(laps_stream, lap_store(store_path), checkpoint, available_now=available_now)


def live_fastest_laps_query(laps_stream: DataFrame, stints: DataFrame, pits: DataFrame, drivers: DataFrame,
                            calendar: DataFrame) -> DataFrame:
    """Running fastest lap per race and driver over a lap stream.

    The calendar and each car's stints, pit stops and code are built once, before the
    stream starts; a micro-batch only joins to them.
    """
    context = materialize(timing_feed.car_context(calendar, drivers, stints, pits), "car-context")
    return timing_feed.fastest_laps(timing_feed.laps_in_context(laps_stream, materialize(calendar, "calendar"), context))


FASTEST_KEYS = ["SeriesId", "Season", "Round", "Driver"]


def fastest_store(path: str) -> KeyedBatchStore:
    # Later batches carry the newer running minimum of a key.
    return KeyedBatchStore(path, FASTEST_KEYS, ["_batch"])


def run_live_fastest_laps(query_df: DataFrame, store_path: str, checkpoint: str, available_now: bool = True):
    return _run(query_df, fastest_store(store_path), checkpoint, "update", available_now)


WINDOW_KEYS = ["session_key", "window_start"]


def weather_windows_query(weather_stream: DataFrame, minutes: int = 10) -> DataFrame:
    """Ten-minute weather summaries per session; repeated samples count once.

    A sample's identity is (session_key, rec_no): equal identities are copies.
    """
    samples = (weather_stream.withColumn("_ts", parse_instant(F.col("date")))
               .filter(F.col("_ts").isNotNull())
               .dropDuplicates(["session_key", "rec_no"]))
    agg = samples.groupBy("session_key", F.window("_ts", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("air_temperature").alias("avg_air_temperature"),
        F.avg("track_temperature").alias("avg_track_temperature"), F.max("wind_speed").alias("max_wind_speed"),
        F.max(F.col("rainfall") != 0).alias("_rain"))
    return agg.select("session_key", F.col("w.start").alias("window_start"), "samples", "avg_air_temperature",
                      "avg_track_temperature", "max_wind_speed",
                      F.coalesce(F.col("_rain"), F.lit(False)).alias("rain"))


def run_weather_windows(query_df: DataFrame, store_path: str, checkpoint: str, available_now: bool = True):
    return _run(query_df, weather_store(store_path), checkpoint, "update", available_now)


def weather_store(path: str) -> KeyedBatchStore:
    return KeyedBatchStore(path, WINDOW_KEYS, ["_batch"])
