"""Streaming jobs: the final store does not depend on batch split, stops or restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock import jobs
from paddock.sources.landed import Landed
from paddock.streaming import jobs as sj
from paddock.streaming.store import KeyedBatchStore
from paddock.streaming.streaming_sql import LAP_STREAM_INGEST, WEATHER_STREAM_WINDOWS
from tests.compare import assert_same
from tests.conftest import sf_dir


def _split_by_arrival(spark, folder: str, name: str, parts: int, out: str) -> list[str]:
    """Write the table as `parts` files in arrival (fetched_at) order; return their folders."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at", "rec_no")))
    paths = []
    for i in range(1, parts + 1):
        p = f"{out}/part{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(spark, src: str, landing: str, name: str) -> None:
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_lap_store_survives_restart_and_batches(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="lap-stream-")
    parts = _split_by_arrival(spark, folder, "timing_laps", 4, f"{work}/parts")
    landing, store, ckpt = f"{work}/landing", f"{work}/store", f"{work}/ckpt"
    # First run sees two files, one per micro-batch; then the job stops.
    for i in (0, 1):
        _land(spark, parts[i], landing, "timing_laps")
    sj.ingest_laps(sj.stream_table(spark, landing, "timing_laps", 1), store, ckpt)
    # Restart on the same checkpoint after the rest has landed.
    for i in (2, 3):
        _land(spark, parts[i], landing, "timing_laps")
    sj.ingest_laps(sj.stream_table(spark, landing, "timing_laps", 1), store, ckpt)
    result = sj.lap_store(store).read(spark).select(*sj.LAP_STORE_COLUMNS)
    assert_same(result, LAP_STREAM_INGEST, folder)


def test_replayed_batch_is_not_counted_twice(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="lap-replay-")
    store = sj.lap_store(f"{work}/store")
    laps = spark.read.parquet(f"{folder}/timing_laps.parquet").select(*sj.LAP_STORE_COLUMNS)
    store.write_batch(laps, 0)
    store.write_batch(laps, 0)
    assert_same(store.read(spark), LAP_STREAM_INGEST, folder)


def test_weather_windows_independent_of_arrival(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="weather-stream-")
    parts = _split_by_arrival(spark, folder, "timing_weather", 3, f"{work}/parts")
    landing, store, ckpt = f"{work}/landing", f"{work}/store", f"{work}/ckpt"
    # Land the newest part first: the late parts must still count.
    for i in (2, 0):
        _land(spark, parts[i], landing, "timing_weather")
    q = sj.weather_windows_query(sj.stream_table(spark, landing, "timing_weather", 1))
    sj.run_weather_windows(q, store, ckpt)
    _land(spark, parts[1], landing, "timing_weather")
    _land(spark, parts[1], landing, "timing_weather")
    q = sj.weather_windows_query(sj.stream_table(spark, landing, "timing_weather", 1))
    sj.run_weather_windows(q, store, ckpt)
    result = sj.weather_store(store).read(spark).select(
        "session_key", "window_start", "samples", "avg_air_temperature", "avg_track_temperature",
        "max_wind_speed", "rain")
    assert_same(result, WEATHER_STREAM_WINDOWS, folder)


def test_live_fastest_equals_batch(spark):
    folder = sf_dir("sf0.001")
    live = jobs.live_fastest_laps(spark, folder)
    batch = jobs.fastest_laps(spark, folder)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, batch.collect()))


def test_live_fastest_laps_resume_after_a_stop(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="live-fastest-")
    parts = _split_by_arrival(spark, folder, "timing_laps", 2, f"{work}/parts")
    t = Landed(spark, folder)
    calendar = jobs.race_calendar(spark, folder)
    for part in reversed(parts):  # the late half comes first
        _land(spark, part, f"{work}/landing", "timing_laps")
        stream = sj.stream_table(spark, f"{work}/landing", "timing_laps", 1)
        query = sj.live_fastest_laps_query(stream, t.timing_stints, t.timing_pits, t.timing_drivers, calendar)
        sj.run_live_fastest_laps(query, f"{work}/store", f"{work}/checkpoint")
    batch = jobs.fastest_laps(spark, folder)
    live = sj.fastest_store(f"{work}/store").read(spark).select(*batch.columns)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, batch.collect()))


def test_merged_store_reads_few_folders_and_loses_nothing(spark):
    store = KeyedBatchStore(f"{tempfile.mkdtemp(prefix='merged-')}/store", ["k"], ["_batch"], merge_every=2)
    write = lambda i: store.write_batch(spark.createDataFrame([(0, f"v{i}"), (i + 1, f"v{i}")], "k int, v string"), i)
    for i in (0, 1, 2, 3, 3, 4):  # batch 3 is replayed after its merge
        write(i)
    assert [f.rsplit("/", 1)[1] for f in store.folders(spark)] == ["merged-3", "batch-4"]
    assert sorted(map(tuple, store.read(spark).collect())) == [(0, "v4"), *[(i + 1, f"v{i}") for i in range(5)]]


def test_lap_store_keeps_every_column(spark):
    folder = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="lap-columns-")
    stream = sj.stream_table(spark, folder, "timing_laps")
    sj.ingest_laps(stream, f"{work}/store", f"{work}/checkpoint")
    assert set(sj.lap_store(f"{work}/store").read(spark).columns) == set(stream.columns)
