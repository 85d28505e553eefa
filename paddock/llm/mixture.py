"""Mixing sources to target weights without sorting the corpus.

Every document gets a hash.  A histogram of words by source and hash range shows
in which range a source's budget runs out; only that range is then counted again
in finer steps.  Documents below the threshold found that way are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

#: Bits of the hash told apart by each pass over the histogram, from the highest down.
STEPS = (14, 14, 14)
HASH_BITS = sum(STEPS)


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    `sizes` has (source, source_size), one row for each source.  Weights go to the
    sources by code point, null last, and repeat.  All words are shared by weight;
    a source stops at `most_repeats` times its size and the others share the rest.
    Sources are few against documents, so they are ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
               .withColumn("most", F.lit(float(most_repeats)) * F.col("source_size")))
    # The source that fills up first comes first. While it would pass its limit, it stops there.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / shares).withColumn("full", F.col("most") < F.col("weight") * F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * level))
    return sources.select("source", "source_size", target.alias("target"))


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, below): the documents of `source` with `spot` under `below` come closest to `budget` words."""
    open_ranges = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("low"))
    shift = HASH_BITS
    for bits in STEPS:
        inside = docs.withColumn("outer", F.shiftright("spot", shift))
        shift -= bits
        counts = (inside.join(open_ranges.select(F.col("source").alias("s"), F.col("low").alias("outer_low")),
                              F.col("source").eqNullSafe(F.col("s")) & (F.col("outer") == F.col("outer_low")), "left_semi")
                  .groupBy("source", F.shiftright("spot", shift).alias("range")).agg(F.sum("size").alias("words")))
        running = Window.partitionBy("source").orderBy("range")  # 2^14 ranges for a source at most
        found = (counts.withColumn("so_far", F.sum("words").over(running))
                 .join(open_ranges.select(F.col("source").alias("s"), "left"), F.col("source").eqNullSafe(F.col("s")))
                 .where(F.col("so_far") > F.col("left"))
                 .groupBy("source").agg(F.min(F.struct("range", "so_far", "words", "left")).alias("m"))
                 .select("source", F.col("m.range").alias("low"), F.col("m.words").alias("words"),
                         (F.col("m.left") - F.col("m.so_far") + F.col("m.words")).alias("left")))
        open_ranges = materialize(found, "budget_ranges")
    # What is left falls into one hash: take it if that comes closer to the budget.
    return open_ranges.select("source", (F.col("low") + (F.col("left") * 2 >= F.col("words")).cast("long")).alias("below"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """How often each document is taken: `docs` as struct `row`, with size, source_size, target and repeats.

    Reads `doc_id`, `text` and `source`.  A source's whole passes come first (a
    target of 2.4 times its size takes everything twice), then the documents under
    its threshold once more, so `repeats` is at most `most_repeats`.  The hash is
    taken from doc_id and text: reruns agree and repeated rows are taken alike.
    Documents without words have size 0.
    """
    parts = [F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("spot"),
             word_count(F.col("text")).alias("size"), "source"]
    sized = materialize(docs.select(*parts), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(0))
    sources = materialize(sources.withColumn("passes", whole.cast("int")), "sources")
    budgets = sources.withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")).where(F.col("passes") < most_repeats)
    plan = sources.join(_thresholds(sized, budgets).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
    plan = materialize(plan.select(F.struct("source_size", "target", "passes", "below").alias("plan"), F.col("source").alias("of")), "mixture")
    placed = docs.select(F.struct("*").alias("row"), *parts)
    again = (F.col("spot") < F.coalesce("plan.below", F.lit(0))).cast("int")
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "plan.source_size", "plan.target", (F.col("plan.passes") + again).alias("repeats")))


def take_mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The mixed corpus: `docs` with each row as often as the mixture takes it."""
    taken = mix(docs, weights, most_repeats).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")
