"""Lasting tables, the weekly run, and what changes between two refreshes."""

from __future__ import annotations

import os
import tempfile

from paddock import jobs
from paddock.plans import weekly
from paddock.sources.table_store import TableStore
from tests.conftest import sf_dir


def test_a_table_changes_only_as_a_whole(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    assert store.tables() == {} and store.path("t") is None
    store.try_replace("t", lambda: spark.range(3))
    store.try_replace("t", lambda: spark.range(0))
    store.try_replace("t", lambda: spark.range(9).selectExpr("raise_error('broken')"))
    store.try_replace("u", lambda: spark.range(0), keep_if_empty=False)
    os.makedirs(os.path.join(root, "t", "version=99"))  # a write that never ended
    later = TableStore(spark.newSession(), root)
    assert {name: df.count() for name, df in later.tables().items()} == {"t": 3, "u": 0}
    later.replace("t", spark.range(5))
    assert later.register() == ["t", "u"] and later.spark.table("t").count() == 5


def test_weekly_update_leaves_the_same_tables_when_run_again(spark):
    folder, root = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="weekly-")
    first = {r.table_name: r.rows for r in weekly.weekly_update(spark, folder, root).collect()}
    assert len(first) == 19
    assert first["lap_by_lap_data"] == jobs.lap_by_lap_data(spark, folder).count()
    assert first["driver_rolling_form"] == jobs.driver_rolling_form(spark, folder).count()
    # Before any season there are no races: their tables stay, as do the reports made from them.
    again = {r.table_name: r.rows for r in weekly.weekly_update(spark, folder, root, "2000-01-01T00:00:00Z").collect()}
    assert again == first


def test_changed_rows_count_repeats_and_nulls(spark):
    kind = "SeriesId bigint, Season int, Round int, x string"
    old = spark.createDataFrame([(1, 1, 1, "a"), (1, 1, 1, "a"), (1, 1, 2, None), (1, 1, 3, "b")], kind)
    new = spark.createDataFrame([(1, 1, 1, "a"), (1, 1, 2, None), (1, 1, 3, "c"), (1, 1, 4, "d"), (1, 1, 4, "d")], kind)
    found = {(r.Round, r.rows_added, r.rows_removed) for r in weekly.changed_rows({"t": old}, {"t": new}).collect()}
    assert found == {(1, 0, 1), (3, 1, 1), (4, 2, 0)}


def test_change_report_explains_the_difference_in_row_counts(spark):
    folder, previous = sf_dir("sf0.001"), "2026-06-15T00:00:00Z"
    report = jobs.refresh_change_report(spark, folder).collect()
    assert report and all(r.rows_added or r.rows_removed for r in report)
    old, new = (weekly.round_tables(weekly.LandedUntil(spark, folder, at), at) for at in (previous, "2026-07-01T00:00:00Z"))
    for name in new:
        assert new[name].count() - old[name].count() == sum(r.rows_added - r.rows_removed for r in report if r.table_name == name)
