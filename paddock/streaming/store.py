"""Keyed store fed by micro-batches.

Each micro-batch writes its rows to its own folder `<path>/batch-<id>`, replacing
that folder, so a batch replayed after a restart rewrites the same rows instead of
adding them twice.  After every `merge_every` batches the store is merged by key
into `<path>/merged-<id>`.  Reading starts from the last merged table and adds the
few batches after it, so neither a batch nor a read grows with the number of
batches.  Folders before the last merged table are no longer read; how long they
are kept is left to the storage's retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.relational import latest_by_key


class KeyedBatchStore:
    """Latest row per key of a stream; a store belongs to one stream checkpoint.

    `order` names the columns whose highest values win.  `_batch`, the number of
    the micro-batch, may be one of them: later batches then win.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str], merge_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.merge_every = merge_every

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows.withColumn("_order", F.struct(*self.order)), self.keys, "_order").drop("_order")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, reduced to one row per key; merge the store when it is due."""
        rows = self._latest(batch.withColumn("_batch", F.lit(batch_id).cast("long")))
        rows.write.mode("overwrite").parquet(f"{self.path}/batch-{batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            merged = self._merged(batch.sparkSession, batch_id)
            merged.write.mode("overwrite").parquet(f"{self.path}/merged-{batch_id}")

    def folders(self, spark: SparkSession, replayed: int | None = None) -> list[str]:
        """The finished folders that make up the store; a merged table of batch `replayed` is left out."""
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [status.getPath().getName().split("-") for status in fs.listStatus(root)]
        finished = lambda kind, i: fs.exists(hadoop.Path(f"{self.path}/{kind}-{i}/_SUCCESS"))
        merged = sorted((int(i) for kind, i in found if kind == "merged" and int(i) != replayed), reverse=True)
        start = next((i for i in merged if finished("merged", i)), -1)
        later = sorted(int(i) for kind, i in found if kind == "batch" and int(i) > start)
        parts = [f"{self.path}/batch-{i}" for i in later if finished("batch", i)]
        return ([f"{self.path}/merged-{start}"] if start >= 0 else []) + parts

    def _merged(self, spark: SparkSession, replayed: int | None = None) -> DataFrame:
        return self._latest(spark.read.parquet(*self.folders(spark, replayed)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged store: one row per key, the highest order winning."""
        return self._merged(spark).drop("_batch")
