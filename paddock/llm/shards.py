"""Dealing documents into shards that are alike in bytes, tokens and rows.

Vector bin packing: equal texts form a group, small groups are bundled by hash into
a fixed number of parcels, a larger group is a parcel of its own, and each parcel goes
to the shard whose free capacity has the highest dot product with the parcel's needs.
Only a group that would fill over half a shard is split, so no text can overfill one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.mixture import word_count
from paddock.session import materialize

#: Parcels for each shard. The packing plan has a few times as many rows a shard at most, whatever the input.
PARCELS = 256
#: Rows that are numbered together; a larger parcel is numbered in several runs.
RUN_ROWS = 20_000


def pack(needs: np.ndarray, n_shards: int) -> list[int]:
    """The shard of each parcel. `needs`: parcels x (bytes, tokens, rows).

    Largest parcels first, each to the shard where it fits best: all its needs
    within the free capacity if possible, then the highest dot product with it.
    """
    share = needs / np.maximum(needs.sum(axis=0), 1) * n_shards  # a shard's even part is 1 in every dimension
    free, shard_of = np.ones((n_shards, share.shape[1])), [0] * len(share)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = (free >= share[i] - 1e-9).all(axis=1)
        # Bytes decide where nothing fits: the emptiest shard takes the parcel.
        score = np.where(fits, free @ share[i], free[:, 0] - 1e6)
        shard_of[i] = int(np.argmax(score))
        free[shard_of[i]] -= share[i]
    return shard_of


def assign_shards(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """`docs` as struct `row`, with size (UTF-8 bytes and 8 more), shard and slot.

    Reads `doc_id` and `text`; a null text has no bytes.  Slots count the rows of a
    shard from 0 without gaps.  Equal texts share a shard unless they alone would
    fill over half of it.  Repeated rows are placed like any others.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("group"), F.xxhash64("doc_id").alias("spot"),
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), word_count(F.col("text")).alias("tokens"))
    light = materialize(sized.select("group", "spot", "size", "tokens"), "sizes")
    totals = light.agg(F.sum("size").alias("size"), F.count("*").alias("rows")).first()
    parcel_bytes, parcel_rows = (max(1, (x or 0) // (n_shards * PARCELS)) for x in totals)
    # So many groups at most pass a parcel's size: the table is bounded.
    of_shard = F.greatest(F.col("bytes") / (totals["size"] or 1), F.col("rows") / (totals["rows"] or 1)) * n_shards
    large = (light.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
             .where((F.col("bytes") > parcel_bytes) | (F.col("rows") > parcel_rows))
             .select("group", F.when(of_shard > 0.5, F.ceil(of_shard * PARCELS / 4)).otherwise(1).alias("parts"),
                     F.ceil(F.col("rows") / min(parcel_rows, RUN_ROWS)).alias("group_runs")))
    large = materialize(large, "large_groups")
    bundle = F.pmod(F.xxhash64("group"), F.lit(n_shards * PARCELS))
    parcel = F.when(F.col("parts").isNull(), bundle).otherwise(F.xxhash64("group", F.pmod("spot", "parts"))).alias("parcel")
    runs = max(1, (totals["rows"] or 0) // (n_shards * PARCELS * RUN_ROWS))
    # A large group's rows are numbered in runs as small as a parcel, so that no task gets them all.
    own_runs = F.greatest(F.ceil(F.col("group_runs") / F.col("parts")), F.lit(1))
    run = F.pmod(F.xxhash64("spot", "group"), F.coalesce(own_runs, F.lit(runs))).cast("int").alias("run")

    dealt = light.join(large, "group", "left").select("size", "tokens", parcel, run)
    counts = materialize(dealt.groupBy("parcel", "run").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "parcels")
    parcels = counts.groupBy("parcel").agg(*[F.sum(c).alias(c) for c in ("size", "tokens", "rows")]).orderBy("parcel").collect()
    shard_of = pack(np.array([[p["size"], p["tokens"], p["rows"]] for p in parcels], float).reshape(-1, 3), n_shards)
    plan = spark.createDataFrame([(p.parcel, s) for p, s in zip(parcels, shard_of)], "parcel long, shard int")

    # A parcel's rows in a run start where the shard's earlier rows end.
    before = Window.partitionBy("shard").orderBy("parcel", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(plan, "parcel").select("parcel", "run", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    starts = materialize(starts, "starts")
    rows = sized.join(large, "group", "left").select("row", "spot", "group", "size", parcel, run)
    within = Window.partitionBy("parcel", "run").orderBy("spot", "group")
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(starts, ["parcel", "run"])
            .select("row", "size", "shard", (F.col("start") + F.col("place")).alias("slot")))
