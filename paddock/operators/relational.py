"""Relational operators built from Spark's own aggregates, joins and windows.

- `latest_by_key`: last-write-wins per key (highest order value), one
  partial/final aggregation with `max_by`, no sort.
- `first_covering`: the first interval of a sorted array that covers a point.
- `conform`: exact column order and types, missing columns as nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str,
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the highest `order`.

    Rows with equal key and order must be copies (identical); then the choice
    among them does not matter.  Aggregation is partial on the map side, so a
    hot key never moves all its rows to one task.
    """
    values = [c for c in (values or df.columns) if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def first_covering(intervals: Column, point: Column) -> Column:
    """The first interval struct of a sorted array whose closed range covers `point`.

    Null bounds never cover; no covering interval gives null.  The point is
    zipped into the array first so the search lambda refers only to its own
    element (adaptive re-optimization mishandles lambdas that capture outer
    columns).
    """
    zipped = F.arrays_zip(intervals.alias("iv"), F.array_repeat(point, F.size(intervals)).alias("pt"))
    covering = F.filter(zipped, lambda z: (z["iv"]["_lo"] <= z["pt"]) & (z["pt"] <= z["iv"]["_hi"]))
    return F.get(covering, 0)["iv"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exact column order and types of `schema`; absent columns become nulls."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def union_rounds(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all of per-round (or per-table) frames aligned by column name; duplicates stay.

    A column missing from some frames is null there.
    """
    frames = list(frames)
    out = frames[0]
    for extra in frames[1:]:
        out = out.unionByName(extra, allowMissingColumns=True)
    return out


def with_seconds(df: DataFrame, *columns: str) -> DataFrame:
    """Add `<col>_Seconds` (double) beside each duration column; absent columns are skipped."""
    from paddock.functions.durations import interval_seconds

    for c in columns:
        if c in df.columns:
            df = df.withColumn(f"{c}_Seconds", interval_seconds(F.col(c)))
    return df
