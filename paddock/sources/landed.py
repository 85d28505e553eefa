"""Scans of the landed input tables.

Every table is read with its declared schema, so a changed file fails loudly
instead of drifting.  Parquet is the default (column pruning and filter
pushdown reach the scan); landed CSV (interchange text: durations, booleans
and lists as text) and JSON lines are read with the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.schemas import landed_schema

FORMATS = ("parquet", "csv", "json")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_landed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table (`<folder>/<name>.<fmt>`, a file or a folder of parts)."""
    schema = landed_schema(name)
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        from paddock.sources.interchange import read_interchange
        return read_interchange(spark, path, schema)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


class Landed:
    """Lazy accessor for the landed tables of one folder: `Landed(spark, dir).timing_laps`."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_landed(self.spark, self.folder, name, self.fmt)
