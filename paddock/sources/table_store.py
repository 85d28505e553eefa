"""Named tables that outlive the session, as files: `<root>/<table>/version=<n>/`.

A version counts once Spark has marked its folder complete (`_SUCCESS`), and the latest
such version is the table.  So a table changes as a whole, a failed write leaves the
earlier version in place, and any later session finds the tables by their folders.
Earlier versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class TableStore:
    """The tables under one folder that all executors can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in `path`; none if it does not exist."""
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in files.listStatus(where) if s.isDirectory()] if files.exists(where) else []

    def _complete(self, path: str) -> bool:
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)

    def _versions(self, name: str) -> list[int]:
        """Numbers of all versions, unfinished ones included, latest first."""
        found = (f.partition("=") for f in self._folders(f"{self.root}/{name}"))
        return sorted((int(n) for key, _, n in found if key == "version" and n.isdigit()), reverse=True)

    def paths(self, name: str) -> list[str]:
        """Folders of all complete versions of the table, latest first."""
        return [p for p in (f"{self.root}/{name}/version={n}" for n in self._versions(name)) if self._complete(p)]

    def path(self, name: str) -> str | None:
        """Folder of the table's current version, or None if there is none."""
        return next(iter(self.paths(name)), None)

    def tables(self) -> dict[str, DataFrame]:
        """All tables, by name."""
        paths = {name: self.path(name) for name in sorted(self._folders(self.root))}
        return {name: self.spark.read.parquet(p) for name, p in paths.items() if p}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the table's next version and return it as stored."""
        path = f"{self.root}/{name}/version={max(self._versions(name), default=0) + 1}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def try_replace(self, name: str, build: Callable[[], DataFrame], keep_if_empty: bool = True) -> None:
        """Replace a table by what `build` gives. If that fails, or has no rows, the earlier version stays.

        With `keep_if_empty` unset a result without rows replaces the table as well.
        """
        try:
            df = build()
            if keep_if_empty and df.isEmpty():
                log.info("table %s: no rows, earlier version kept", name)
            else:
                self.replace(name, df)
        except Exception:  # one table must not stop the others
            log.exception("table %s: failed, earlier version kept", name)

    def register(self) -> list[str]:
        """Make every table known to the session by its name, and return the names."""
        tables = self.tables()
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return list(tables)
