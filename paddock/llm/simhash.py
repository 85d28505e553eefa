"""Near-duplicate documents: SimHash fingerprints searched with vantage-point trees.

A fingerprint summarises the word shingles of a text in 64 bits; texts whose
fingerprints differ in a few bits are near copies.  The fingerprints are cut into
shards by their Hamming distance to vantage points.  By the triangle inequality a
pair within `max_bits` can only be parted at a threshold if both ends lie close to
it, so fingerprints in that boundary band go to both sides and every linked pair
meets in at least one shard.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import component_labels
from paddock.session import materialize

#: Fingerprints drawn to choose the first vantage points, and those drawn from each shard that is to be split further.
TREE_SAMPLE, SPLIT_SAMPLE = 16_384, 1_024
#: Fingerprints that a shard should hold, and those that one task may search.
SHARD_ROWS, TASK_ROWS = 4_096, 65_536
#: Below this size, or where distances no longer part the points, all pairs of a block are compared.
BLOCK = 512
HASH_SEED = 42


def _text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII case and blanks only
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends, joined, width = (ends - 1).tolist(), b" ".join(words), min(words_per_shingle, len(words))
    counts, n = np.zeros(64, np.int64), len(words) - width + 1
    for low in range(0, n, 65_536):
        hashes = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
                  for s, e in zip(starts[low:min(low + 65_536, n)], ends[low + width - 1:])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    Words are runs of anything but ASCII blanks, with A-Z lower-cased; repeated
    shingles count each time.  A text shorter than a shingle is one shingle; a
    text without words, or null, has fingerprint 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return simhash(text)


def _distance(a, b):
    return np.bitwise_count(a ^ b)


def _cut(points: np.ndarray, rng: np.random.Generator, max_bits: int):
    """A vantage point and threshold that part `points`, with both sides; None where nothing is gained."""
    best = None
    for vantage in rng.choice(points, size=min(8, len(points)), replace=False):
        far = _distance(points, vantage)
        threshold = int(np.median(far))
        near, rest = points[far <= threshold], points[far > threshold - max_bits]
        if best is None or max(len(near), len(rest)) < max(len(best[2]), len(best[3])):
            best = (vantage, threshold, near, rest)
    return best if best and max(len(best[2]), len(best[3])) <= 0.8 * len(points) else None


def plan_shards(sample: np.ndarray, total: int, shard_rows: int, max_bits: int) -> list[tuple[int, int, int, int]]:
    """Nodes of a tree that parts `total` points, known by a `sample`, into shards of about `shard_rows`.

    A node is (vantage, threshold, near child, far child), the root first; a child below 0 is shard -child - 1.
    """
    rng, nodes, shards = np.random.default_rng(0), [], 0

    def grow(points: np.ndarray) -> int:
        nonlocal shards
        crowded = len(points) * total > shard_rows * len(sample) and len(points) >= 32
        cut = _cut(points, rng, max_bits) if crowded else None
        if cut is None:
            shards += 1
            return -shards
        at = len(nodes)
        nodes.append(None)
        nodes[at] = (int(cut[0]), cut[1], grow(cut[2]), grow(cut[3]))
        return at

    grow(sample)
    return nodes


class ShardTree:
    """Vantage-point tree whose leaves are shards; any shard can be split further by a tree of its own.

    At first all points are in shard 0.
    """

    def __init__(self, max_bits: int) -> None:
        self.max_bits, self.shards, self.roots = max_bits, 1, {}
        self.vantages, self.links = array("Q"), array("q")

    def split(self, shard: int, nodes: list[tuple[int, int, int, int]]) -> None:
        """Replaces a shard by the shards of a tree from `plan_shards`."""
        first = len(self.vantages)
        if nodes:
            self.roots[shard] = first
        for vantage, threshold, *children in nodes:
            self.vantages.append(vantage)
            self.links.extend((threshold, *(first + c if c >= 0 else c - self.shards for c in children)))
        self.shards += len(nodes) + 1

    def route(self, points: np.ndarray, shard: int) -> Iterator[tuple[np.ndarray, int]]:
        """(rows, shard) for every shard that points of a split `shard` belong to."""
        todo = [(self.roots.get(shard, -shard - 1), np.arange(len(points)))]
        while todo:
            at, rows = todo.pop()
            if at < 0:
                yield rows, -at - 1
            elif len(rows):
                threshold, near, rest = self.links[3 * at:3 * at + 3]
                far = _distance(points[rows], np.uint64(self.vantages[at]))
                todo += [(near, rows[far <= threshold]), (rest, rows[far > threshold - self.max_bits])]


def _block_roots(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For every point of a block, the first point that it reaches; all pairs are compared, a strip at a time."""
    roots, seen = np.arange(len(points)), np.zeros(len(points), bool)
    for start in range(len(points)):
        if seen[start]:
            continue
        front = np.array([start])
        seen[start] = True
        while len(front):
            open_rows = np.flatnonzero(~seen)
            hit = np.zeros(len(open_rows), bool)
            for low in range(0, len(front), 256):
                hit |= (_distance(points[front[low:low + 256], None], points[None, open_rows]) <= max_bits).any(axis=0)
            front = open_rows[hit]
            seen[front] = True
            roots[front] = start
    return roots


def near_links(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct points within `max_bits` of each other, through a tree of vantage points."""
    cut = _cut(points, rng, max_bits) if len(points) > BLOCK else None
    if cut:
        return near_links(cut[2], max_bits, rng) + near_links(cut[3], max_bits, rng)
    roots = _block_roots(points, max_bits)
    linked = roots != np.arange(len(points))
    return [(points[linked], points[roots[linked]])]


def _links_by_midpoint(points: DataFrame, max_bits: int) -> DataFrame:
    """The same links for crowded shards: points within 2k bits share a value within k bits of both.

    Each point lists those values; all that share one hang on the smallest.
    """
    masks = [sum(1 << bit for bit in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    signed = np.array(masks, "u8").astype("i8").tolist()
    around = F.transform(F.lit(signed).cast("array<bigint>"), lambda mask: mask.bitwiseXOR(F.col("fp")))
    spread = points.select("fp", F.explode(around).alias("middle"))
    lowest = spread.groupBy("middle").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    return spread.join(lowest, "middle").where("fp > low").select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct()


def _split_shards(dealt: DataFrame, crowded: DataFrame, tree: ShardTree) -> DataFrame:
    """Points (shard, fp) of `crowded` shards (shard, count), dealt to smaller shards where vantage points part them.

    Each shard's tree is planned by its own task, from a fixed number of points drawn by hash.
    """
    max_bits, task_rows = tree.max_bits, TASK_ROWS
    lot = F.pmod(F.xxhash64(F.lit("split"), "fp"), F.lit(1 << 30)) / (1 << 30)
    drawn = dealt.join(crowded, "shard").where(lot * F.col("count") < SPLIT_SAMPLE)

    def plan(sample: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(sample["fp"].to_numpy("i8")).view("u8")
        nodes = plan_shards(points, int(sample["count"].iloc[0]), task_rows // 2, max_bits)
        return pd.DataFrame({"shard": sample["shard"].iloc[0], "nodes": [[[v - (1 << 63), *rest] for v, *rest in nodes]]})

    for shard, nodes in drawn.groupBy("shard").applyInPandas(plan, "shard int, nodes array<array<bigint>>").orderBy("shard").collect():
        tree.split(shard, [(v + (1 << 63), *rest) for v, *rest in nodes])  # a node for every half task of points

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, part in batch.groupby("shard"):
                fp = part["fp"].to_numpy("i8")
                for at, target in tree.route(fp.view("u8"), shard):
                    yield pd.DataFrame({"shard": np.full(len(at), target, "i4"), "fp": fp[at]})

    return materialize(dealt.join(crowded, "shard", "left_semi").mapInPandas(deal, "shard int, fp long"), "shards")


def fingerprint_components(points: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fp, component) for all fingerprints that reach another within `max_bits` bits.

    `points` has one distinct long column `fp`.  Shards too crowded for one task are
    split by further trees until they fit.  Only points that no vantage point parts
    are linked by shared midpoints instead, so `max_bits` is even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    tree = ShardTree(max_bits)
    rows = points.orderBy(F.xxhash64("fp"), "fp").limit(TREE_SAMPLE).collect()
    tree.split(0, plan_shards(np.array([r.fp for r in rows], "i8").view("u8"), points.count(), SHARD_ROWS, max_bits))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy("i8")
            for at, shard in tree.route(fp.view("u8"), 0):
                yield pd.DataFrame({"shard": np.full(len(at), shard, "i4"), "fp": fp[at]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        found = near_links(shard["fp"].to_numpy("i8").view("u8"), max_bits, np.random.default_rng(0))
        a, b = (np.concatenate(x).view("i8") for x in zip(*found))
        return pd.DataFrame({"a": a, "b": b})

    dealt, links = materialize(points.mapInPandas(deal, "shard int, fp long"), "shards"), []
    while True:
        crowded = materialize(dealt.groupBy("shard").count().where(F.col("count") > TASK_ROWS), "crowded")
        links.append(dealt.join(crowded, "shard", "left_anti").groupBy("shard").applyInPandas(search, "a long, b long"))
        if crowded.isEmpty():
            break
        dealt = _split_shards(dealt, crowded, tree)
        whole = dealt.join(crowded, "shard", "left_semi")  # no vantage point parts these
        links.append(_links_by_midpoint(whole.select("fp").distinct(), max_bits))
        dealt = dealt.join(crowded, "shard", "left_anti")
    return component_labels(reduce(DataFrame.unionByName, links)).withColumnRenamed("node", "fp")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fp and component_id (the smallest doc_id reachable over near fingerprints) for every row of `docs`.

    Reads `doc_id` and `text` only.  Rows with a null doc_id take part and get the
    component's smallest id, null if there is none; repeated rows stay repeated.
    """
    rows = materialize(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fp")), "fingerprints")
    return rows.join(_components(rows, max_bits), "fp").select("doc_id", "fp", "component_id")


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fp, component, component_id) once for each fingerprint of `rows` (doc_id, fp)."""
    points = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "points")
    labels = materialize(fingerprint_components(points.select("fp"), max_bits), "labels")
    joined = points.join(labels, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return materialize(joined.join(lowest, "component").select("fp", "component", "component_id"), "components")


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` with one row left of every group of near copies: one with the smallest doc_id.

    All columns pass through, whatever their names; among repeated rows one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), fingerprint(F.col("text"), words_per_shingle).alias("fp"))
    rows = materialize(rows.withColumn("at", F.monotonically_increasing_id()), "documents")
    ids = rows.select(F.col("row.doc_id").alias("doc_id"), "fp", "at")
    first = ids.join(_components(ids, max_bits), "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("component").agg(F.min("at").alias("at"))
    return rows.join(kept, "at", "left_semi").select("row.*")
