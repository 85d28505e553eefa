"""Interchange CSV, publishing and payload parsing round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from paddock import jobs
from paddock.functions.durations import duration_text_seconds
from paddock.functions.lists import format_list_text, parse_list_text
from paddock.plans.audits import column_null_profile
from paddock.plans.refresh import changed_values, csv_round_trip, write_tables
from paddock.sources.catalog import load_csv_folder
from paddock.sources.interchange import read_interchange, write_interchange
from paddock.session import materialize
from tests.conftest import sf_dir

ODD_SCHEMA = ("name string, t interval day to second, ok boolean, teams array<string>, x double, "
              "d date, n int")


def _odd_rows(spark):
    # Made up for the test: invented names, a comma inside a value, empty and null fields.
    rows = [
        ("Zoë Ñandú", dt.timedelta(seconds=79, microseconds=507000), True, ["Aurel GP", "Brava Works"], 0.1,
         dt.date(1999, 1, 2), 1),
        ("with, comma", dt.timedelta(seconds=-1.5), False, [], -0.0, None, None),
        ("", None, None, None, None, dt.date(2026, 6, 30), 3),
        (None, dt.timedelta(days=2, seconds=1), True, ["Ünïcode Team"], 1e-7, None, -4),
    ]
    return spark.createDataFrame(rows, ODD_SCHEMA)


def test_interchange_round_trip_of_odd_values(spark):
    df = _odd_rows(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "odd.csv")
    write_interchange(df, path)
    back = read_interchange(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_round_trip_of_lap_table_has_no_mismatches(spark):
    out = {r.column_name: r for r in jobs.csv_round_trip(spark, sf_dir("sf0.001")).collect()}
    assert len(out) == 22
    assert all(r.rows_written == r.rows_read and r.mismatches == 0 for r in out.values())


def test_round_trip_of_odd_values_has_no_mismatches(spark):
    df = _odd_rows(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t.csv")
    out = csv_round_trip(spark, df, "t", path).collect()
    assert len(out) == len(df.columns)
    assert all(r.rows_written == 4 and r.rows_read == 4 and r.mismatches == 0 for r in out)


def test_empty_result_keeps_previous_output(spark):
    folder = tempfile.mkdtemp(prefix="keep-")
    df = _odd_rows(spark).drop("teams")
    assert write_tables({"t": df}, folder) == {"t": 4}
    assert write_tables({"t": df.limit(0)}, folder) == {"t": 0}
    assert read_interchange(spark, os.path.join(folder, "t.csv"), df.schema).count() == 4


def test_folder_load_statuses(spark):
    folder = tempfile.mkdtemp(prefix="publish-")
    write_interchange(_odd_rows(spark), os.path.join(folder, "odd.csv"))
    # Made up for the test: an empty file and a file whose rows break the declared types.
    open(os.path.join(folder, "nothing.csv"), "w").close()
    with open(os.path.join(folder, "fastest_laps.csv"), "w") as fh:
        fh.write("Round,EventName,Driver,LapNumber,Compound,LapTime_Seconds,SeriesId,Season\n")
        fh.write("one,GP,AAA,1.0,SOFT,80.0,1,2025\n")
    status = {r.table_name: r.status for r in
              load_csv_folder(spark, folder, tempfile.mkdtemp(prefix="published-")).collect()}
    assert status == {"odd": "loaded", "nothing": "empty", "fastest_laps": "failed"}
    assert spark.table("odd").count() == 4


def test_landed_csv_and_json_read_like_parquet(spark):
    from paddock.plans import timing_feed
    from paddock.sources.landed import Landed

    folder = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="landed-")
    parquet = Landed(spark, folder)
    for name in ("timing_sessions", "timing_meetings", "timing_laps", "timing_stints", "timing_pits",
                 "timing_drivers"):
        df = getattr(parquet, name)
        write_interchange(df, f"{out}/{name}.csv")
        df.write.json(f"{out}/{name}.json")

    def fastest(t):
        cal = timing_feed.race_calendar(t.timing_sessions, t.timing_meetings)
        laps = timing_feed.lap_by_lap_data(t.timing_laps, t.timing_stints, t.timing_pits, t.timing_drivers, cal)
        return sorted(map(tuple, timing_feed.fastest_laps(laps).collect()))

    expected = fastest(parquet)
    assert fastest(Landed(spark, out, "csv")) == expected
    assert fastest(Landed(spark, out, "json")) == expected


def test_round_trip_report_counts_rows_with_swapped_values(spark):
    before = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", None)], "k int, s string, x double")
    after = spark.createDataFrame([(1, "b", 1.0), (2, "a", 2.0)], "k int, s string, x double")
    found = {r.column_name: r.mismatches for r in changed_values(before, after, ["k"]).collect()}
    assert found == {"k": 1, "s": 3, "x": 1}


def test_round_trip_compares_whole_rows_only_if_some_changed(spark, monkeypatch):
    monkeypatch.setattr("paddock.plans.refresh.changed_values", None)
    rows = spark.createDataFrame([(1, None, "a"), (2, "a", None), (2, "a", None)], "k int, s string, t string")
    found = csv_round_trip(spark, rows, "t", os.path.join(tempfile.mkdtemp(prefix="trip-"), "t.csv")).collect()
    assert [tuple(r) for r in found] == [(c, 3, 3, 0) for c in "kst"]


def test_failed_load_keeps_the_old_table(spark):
    folder, target = tempfile.mkdtemp(prefix="publish-"), tempfile.mkdtemp(prefix="published-")
    path = os.path.join(folder, "pit_stop_summary_kept.csv")
    schema = {"pit_stop_summary_kept": spark.createDataFrame([], "a string, t interval day to second").schema}
    for clock, status in (("0 days 00:00:01", "loaded"), ("garbage", "failed")):
        with open(path, "w") as fh:  # made up for the test: the second file has a malformed duration
            fh.write(f"a,t\nx,{clock}\n")
        assert load_csv_folder(spark, folder, target, schema).first().status == status
        assert spark.table("pit_stop_summary_kept").first().t == dt.timedelta(seconds=1)


def test_text_codecs_reject_malformed_text_and_keep_apostrophes(spark):
    texts = ["0 days 1:99:99", "123456789012345678901 days 00:00:01", "1 days 00:00:01"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in rows.orderBy("i").select(duration_text_seconds("t")).collect()] == [None, None, 86401.0]
    lists = spark.createDataFrame([(["Drivers'", "B"],), ([],), (["'"],)], "a array<string>")
    assert all(r.a == r.b for r in lists.select("a", parse_list_text(format_list_text("a")).alias("b")).collect())


def test_null_profile_lists_columns_of_empty_tables(spark):
    found = column_null_profile({"t": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted(map(tuple, found)) == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0)]


def test_materializing_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    folders = [str(d) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffles() -> set[str]:
        return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}

    before, own = shuffles(), spark.conf.get(setting)
    counts = materialize(spark.range(100_000).groupBy((F.col("id") % 50_000).alias("x")).count(), "counts")
    until = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before and spark.conf.get(setting) == own
    assert counts.count() == 50_000
