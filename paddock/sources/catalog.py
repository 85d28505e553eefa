"""Publishing folders of interchange CSV as named tables.

Every `<name>.csv` entry of a folder (a file or a directory of parts) is
loaded into the table `<name>`, replacing it.  Empty entries leave the table
unchanged and an entry that does not parse is reported as failed without
stopping the others.  Tables are stored as Parquet under a target folder and
registered as views, or written over JDBC when a URL is given.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.schemas import CONFORMED_DDL, struct
from paddock.sources.interchange import CSV_OPTIONS, read_interchange

STATUS_SCHEMA = "table_name string, rows bigint, status string, reason string"

# Files loaded at once; each load is a handful of small Spark jobs.
LOAD_CONCURRENCY = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_csv_entries(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table name, path) of every `*.csv` entry in `folder`, sorted by name."""
    p, fs = _fs(spark, folder)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(".csv"):
            out.append((name[: -len(".csv")], status.getPath().toString()))
    return sorted(out)


def _header(spark: SparkSession, path: str) -> list[str] | None:
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return None
    return [h.strip().strip('"') for h in first[0][0].split(",")]


def publish_table(df: DataFrame, name: str, target: str, jdbc_url: str | None = None,
                  jdbc_properties: dict | None = None) -> None:
    """Replace table `name`: over JDBC when a URL is given, else as a catalog table of Parquet under `target`.

    Parquet goes to a new folder, and the catalog turns to it only once it is
    complete: a failed write leaves the old table as it was.
    """
    if jdbc_url:
        df.write.jdbc(jdbc_url, name, mode="overwrite", properties=jdbc_properties or {})
        return
    path = f"{target.rstrip('/')}/{name}/{os.urandom(6).hex()}"
    df.write.parquet(path)
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")


def load_csv_folder(spark: SparkSession, folder: str, target: str,
                    schemas: dict[str, T.StructType] | None = None, jdbc_url: str | None = None) -> DataFrame:
    """Load every CSV table of `folder`; one status row per entry.

    Known tables are typed with their declared schema (durations and lists
    parsed back from text); other tables keep their header's columns as text.
    """
    declared = {name: struct(ddl) for name, ddl in CONFORMED_DDL.items()}
    declared.update(schemas or {})

    def load(entry: tuple[str, str]) -> tuple:
        name, path = entry
        try:
            header = _header(spark, path)
            if header is None:
                return name, 0, "empty", "no header"
            schema = declared.get(name) or T.StructType([T.StructField(h, T.StringType()) for h in header])
            if header != [f.name for f in schema.fields]:
                raise ValueError(f"header {header} does not match the declared columns")
            df = read_interchange(spark, path, schema, strict=True)
            if df.isEmpty():
                return name, 0, "empty", "no data rows"
            publish_table(df, name, target, jdbc_url)
            rows = df.count() if jdbc_url else spark.table(name).count()
            return name, rows, "loaded", None
        except Exception as exc:  # a bad file must not stop the others
            return name, 0, "failed", str(exc).splitlines()[0][:300]

    with ThreadPoolExecutor(max_workers=LOAD_CONCURRENCY) as pool:
        results = list(pool.map(load, list_csv_entries(spark, folder)))
    return spark.createDataFrame(results, STATUS_SCHEMA)


__all__ = ["CSV_OPTIONS", "list_csv_entries", "load_csv_folder", "publish_table"]
