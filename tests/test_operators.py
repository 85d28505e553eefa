"""Relational building blocks on small hand-built frames."""

from __future__ import annotations

import datetime as dt

from paddock.operators.relational import conform, latest_by_key, union_rounds, with_seconds
from paddock.schemas import struct


def test_latest_by_key_keeps_null_of_latest_record(spark):
    df = spark.createDataFrame([(1, 1, "A"), (1, 2, None), (2, 5, "B")], "k int, o int, v string")
    got = sorted(map(tuple, latest_by_key(df, ["k"], "o").collect()))
    assert got == [(1, 2, None), (2, 5, "B")]


def test_union_rounds_aligns_by_name_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "Round int, v string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "v string, Round int")
    c = spark.createDataFrame([(3,)], "Round int")
    got = sorted(map(tuple, union_rounds([a, b, c]).collect()), key=str)
    assert got == [(1, "x"), (2, "y"), (2, "y"), (3, None)]


def test_with_seconds_skips_absent_columns(spark):
    df = spark.createDataFrame([(dt.timedelta(seconds=-1.5),), (None,)], "Time interval day to second")
    out = with_seconds(df, "Time", "Missing")
    assert out.columns == ["Time", "Time_Seconds"]
    assert [r.Time_Seconds for r in out.collect()] == [-1.5, None]


def test_conform_orders_casts_and_fills(spark):
    df = spark.createDataFrame([(1.0, "x", "extra")], "Stint double, Driver string, junk string")
    out = conform(df, struct("Driver string, Stint double, Round int"))
    assert out.columns == ["Driver", "Stint", "Round"]
    assert tuple(out.collect()[0]) == ("x", 1.0, None)
