"""Bringing stored timing tables up to date by redoing only the races that changed.

Each table is Parquet with one folder per race session.  A race is redone if its calendar
row changed or if records of it arrived since the last run; its folders are replaced as
a whole and all others stay as they are.  A redone race also leaves one row that only
marks it, so that rows which no longer come out are gone from the store too.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.relational import union_rounds
from paddock.plans import timing_feed
from paddock.plans.common import DEFAULT_AS_OF, ROUND_KEYS
from paddock.plans.refresh import TIMING_FEED_TABLES, WRITE_CONCURRENCY, timing_feed_tables
from paddock.plans.weekly import LandedUntil
from paddock.schemas import conformed_schema
from paddock.session import holding, materialize
from paddock.sources.landed import Landed

#: Files that one task writes, and rows of a race beyond which it gets another file.
FILES_A_TASK, ROWS_A_FILE = 50, 1_000_000
#: Tasks that list a table's folders; by default Spark starts one for each folder.
LISTING_TASKS = "64"


def write_races(tables: dict[str, DataFrame], races: DataFrame, root: str) -> None:
    """Replace the given `races` (calendar rows) in the stored tables, and no others."""
    keys = races.select("session_key", *ROUND_KEYS)

    def write(name: str) -> None:
        rows = tables[name].join(keys, ROUND_KEYS).withColumn("is_mark", F.lit(False))
        marked = rows.unionByName(races.select("session_key", F.lit(True).alias("is_mark")), allowMissingColumns=True)
        # Small races take time by their number and not by their size, so tasks get equal numbers of files.
        sizes = marked.groupBy("session_key").agg(F.ceil(F.count("*") / ROWS_A_FILE).alias("files"))
        files, most = sizes.agg(F.coalesce(F.sum("files"), F.lit(0)), F.coalesce(F.max("files"), F.lit(0))).first()
        dealt = ["session_key"]
        if most > 1:  # a crowded race is spread over several tasks
            marked = marked.join(sizes, "session_key").withColumn("file", F.pmod(F.xxhash64(*marked.columns), "files")).drop("files")
            dealt.append("file")
        (marked.repartition(math.ceil(files / FILES_A_TASK) or 1, *dealt).drop("file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("session_key").parquet(f"{root}/{name}"))

    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        list(pool.map(write, tables))


def read_races(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table in its published columns."""
    with holding(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS):
        stored = spark.read.parquet(f"{root}/{name}")
    return stored.filter("not is_mark").select(*conformed_schema(name).names)


def touched_races(t: Landed, before: DataFrame, calendar: DataFrame, previous: str) -> DataFrame:
    """Rows of `calendar` that are not in `before`, or of whose races records arrived after `previous`."""
    late = [df.filter(F.col("fetched_at") > F.to_timestamp(F.lit(previous))).select("session_key")
            for df in (t.timing_laps, t.timing_pits, t.timing_weather)]
    changed = calendar.exceptAll(before).select("session_key")
    return calendar.join(union_rounds([changed, *late]).distinct(), "session_key", "left_semi")


def incremental_refresh(spark: SparkSession, folder: str, root: str, previous: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Update the tables stored at `root`, which stand as of `previous`, to `as_of`; an empty store is filled first.

    The result equals a full run at `as_of` over the records that had arrived by then.
    """
    def calendar_at(t: Landed, at: str) -> DataFrame:
        return materialize(timing_feed.race_calendar(t.timing_sessions, t.timing_meetings, at), "calendar")

    old, new = LandedUntil(spark, folder, previous), LandedUntil(spark, folder, as_of)
    before, calendar = calendar_at(old, previous), calendar_at(new, as_of)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where):
        write_races(timing_feed_tables(old, before), before, root)
    touched = materialize(touched_races(new, before, calendar, previous), "touched-races")
    write_races(timing_feed_tables(new, touched), touched, root)
    updated = touched.count()
    kept = calendar.count() - updated
    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        rows = pool.map(lambda name: read_races(spark, root, name).count(), TIMING_FEED_TABLES)
        counts = [(name, n, updated, kept) for name, n in zip(TIMING_FEED_TABLES, rows)]
    return spark.createDataFrame(counts, "table_name string, rows bigint, races_updated bigint, races_kept bigint")
