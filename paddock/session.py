"""Spark session helpers.

`build_session` gives a session configured the way the jobs expect (UTC
session time zone, adaptive execution, no web UI).  `work_dir` returns the
shared folder used for checkpoints, stream state and written tables.
"""

from __future__ import annotations

import os
import tempfile
import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (e.g. the weather de-duplication keys) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Of each session and key, the user's own setting once for every piece of work that is under way with another one.
_HELD, _HELD_LOCK = defaultdict(list), threading.Lock()


def build_session(master: str | None = None, app_name: str = "paddock",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to storage every executor can reach.  Only
    in local mode, when it is unset, a fresh local folder is created and set,
    so tests and single-machine runs work out of the box.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="paddock-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing sub-folder of the work folder for one run."""
    base = work_dir(spark)
    token = os.urandom(6).hex()
    return f"{base.rstrip('/')}/{name}-{token}"


@contextmanager
def holding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session's setting `key` is `value` for what runs within, in any number of threads; then its own one is back."""
    with _HELD_LOCK:
        own = _HELD[spark, key]
        own.append(own[0] if own else spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _HELD_LOCK:
            before = own.pop()
            if not own:
                spark.conf.set(key, before)
                del _HELD[spark, key]


def materialize(df, name: str, **options: str):
    """Write `df` as Parquet, with the writer's `options`, to a new folder under the work folder and read it back.

    Cuts the lineage (a lost executor recomputes from the written table, not
    from the raw scans) and lets several outputs reuse one computation.  The
    shuffle files of the computation are of no more use then, and go at once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    with holding(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
