"""Document fingerprints that tell how much of a text changed: invertible Bloom lookup tables.

A text's paragraphs are hashed into a few cells, each holding a count, the sum of
its digests and the sum of their checks.  Subtracting the cells of two texts cancels
what they share.  Cells with a single digest left are peeled off one by one until the
differing paragraphs are all recovered; if cells run out first, both tables are built
again at four times the size.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

#: Cells of the stored fingerprint and hash functions a digest goes through.
CELLS, HASHES = 24, 3
#: Cells that are peeled together, over all pairs of a lot.
LOT_CELLS = 1 << 18
#: Documents between two cut points of the doc_id order.
RUN_ROWS, MOST_RUNS = 2_000, 10_000


def paragraph_digests(text: Column) -> Column:
    """Hashes of a text's distinct paragraphs, ascending.

    Paragraphs end at line breaks, and running prose is divided further at sentence
    ends and after every sixth word, counted from the paragraph's start, so that a long
    unbroken text still has parts to compare.  Null and blank texts have none.
    """
    pieces = F.regexp_extract_all(text, F.lit(r"[^\s.!?]+(?:[ \t]+[^\s.!?]+){0,5}"), F.lit(0))
    return F.coalesce(F.sort_array(F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))), F.array().cast("array<bigint>"))


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = x ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(digests: np.ndarray, owner: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The cell of each digest in its owner's table under each hash; every hash has its own third of the table."""
    part = cells // HASHES
    for k in range(HASHES):
        yield owner * cells + k * part + (_mix(digests, k + 1) % np.uint64(part)).astype(np.int64)


def build_tables(digests: np.ndarray, owner: np.ndarray, n: int, cells: int, sign: int = 1) -> np.ndarray:
    """Tables of `n` owners as rows (count, digest sum, check sum); sums wrap at 64 bits."""
    table = np.zeros((3, n * cells), np.uint64)
    values = np.ones(len(digests), np.uint64), digests, _mix(digests, 9)
    for at in _places(digests, owner, cells):
        for row, value in zip(table, values):
            np.add.at(row, at, value)
    return table if sign > 0 else np.uint64(0) - table


def _peel(left: list[np.ndarray], right: list[np.ndarray], cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests recovered from each pair's subtracted tables of `cells` cells, and whether that was all of them."""
    n = len(left)
    sides = [(np.concatenate([*texts, np.zeros(0, "i8")]).astype("i8").view("u8"), np.repeat(np.arange(n), [len(t) for t in texts]))
             for texts in (left, right)]
    table = build_tables(*sides[0], n, cells)
    table -= build_tables(*sides[1], n, cells)
    peeled, at = np.zeros(n, np.int64), np.arange(n * cells)
    while len(at):
        count, digest, check = table[:, at]
        minus = count == np.uint64(2**64 - 1)
        digest, check = np.where(minus, np.uint64(0) - digest, digest), np.where(minus, np.uint64(0) - check, check)
        pure = ((count == 1) | minus) & (check == _mix(digest, 9))
        # One digest may stand alone in several cells; it is peeled once.
        _, first = np.unique(digest[pure] ^ _mix((at[pure] // cells).astype(np.uint64), 7), return_index=True)
        owner, digest, minus = (at[pure] // cells)[first], digest[pure][first], minus[pure][first]
        if not len(owner):
            break
        np.add.at(peeled, owner, 1)
        ones = np.where(minus, np.uint64(2**64 - 1), np.uint64(1))
        touched = []
        for places in _places(digest, owner, cells):
            for row, value in zip(table, (np.uint64(1), digest, _mix(digest, 9))):
                np.subtract.at(row, places, value * ones)
            touched.append(places)
        at = np.unique(np.concatenate(touched))
    return peeled, ~table.reshape(3, n, cells).any(axis=(0, 2))


def count_differences(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of digests that only one text of each pair has, recovered by peeling the subtracted tables.

    Pairs that need larger tables are taken in smaller lots, so memory does not grow with the tables.
    """
    result, open_pairs, cells = np.zeros(len(left), np.int64), np.arange(len(left)), CELLS
    while len(open_pairs):
        lot, still_open = max(1, LOT_CELLS // cells), []
        for low in range(0, len(open_pairs), lot):
            pairs = open_pairs[low:low + lot]
            peeled, done = _peel([left[i] for i in pairs], [right[i] for i in pairs], cells)
            result[pairs[done]] = peeled[done]
            still_open.append(pairs[~done])
        open_pairs, cells = np.concatenate(still_open), cells * 4
    return result


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared share of all paragraphs of each pair, 0 to 1; two texts without paragraphs are alike."""
    both = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    differ = count_differences(left, right)
    return np.where(both > 0, (both - differ) / np.maximum(both + differ, 1), 1.0)


def encode_tables(texts: list[np.ndarray]) -> list[str]:
    """Each text's table of `CELLS` cells as base64 text."""
    sizes = [len(t) for t in texts]
    table = build_tables(np.concatenate([*texts, np.zeros(0, "i8")]).astype("i8").view("u8"), np.repeat(np.arange(len(texts)), sizes), len(texts), CELLS)
    rows = np.ascontiguousarray(table.reshape(3, len(texts), CELLS).transpose(1, 0, 2)).astype("<u8")
    return [base64.b64encode(row.tobytes()).decode() for row in rows]


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text: the text of the next row by doc_id, and for the last row that of the first.

    Null texts count as empty, null ids come first, and rows of one id go by text.
    The order is cut into runs at ids found in the data; a run's last row gets the
    first text of the next run, so no task sees the whole order.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total, least = rows.agg(F.count("*"), F.min("doc_id")).first()
    parts = min(MOST_RUNS, total // RUN_ROWS)
    ranks = [i / parts for i in range(1, parts)]
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", ranks, 10 * MOST_RUNS)).first()[0] or [])) if ranks else []

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        run = np.searchsorted(np.array(cuts, "i8"), ids.fillna(0).astype("i8"), side="right")
        return pd.Series(np.where(ids.isna(), 0, run), dtype="int32")

    # A cut is the id of its run's first row, so the first texts are found without moving the others.
    heads = rows.where(F.col("doc_id").isNull() | F.col("doc_id").isin([*cuts, *([] if least is None else [least])]))
    heads = materialize(heads.groupBy("doc_id").agg(F.min("text").alias("ahead")), "run_heads")
    opening = heads.orderBy(F.col("doc_id").asc_nulls_first()).limit(1).select(F.lit(len(cuts)).alias("run"), "ahead")
    ahead = heads.where(F.col("doc_id").isin(cuts)).select((run_of("doc_id") - 1).alias("run"), "ahead").unionByName(opening)
    in_order = Window.partitionBy("run").orderBy(F.col("doc_id").asc_nulls_first(), "text")
    linked = rows.withColumn("run", run_of("doc_id")).withColumn("following", F.lead("text").over(in_order))
    return linked.join(materialize(ahead, "next_heads"), "run").select("doc_id", "text", F.coalesce("following", "ahead").alias("next_text"))


def compare_texts(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and how alike they are to others.

    `texts` (row, text, others: array of texts) becomes row, fingerprint,
    other_fingerprints and likeness (0 to 1), both in the order of `others`.  Null
    texts count as empty; equal texts have equal fingerprints.
    """
    @F.pandas_udf("fingerprint string, other_fingerprints array<string>, likeness array<double>")
    def compare(own: pd.Series, others: pd.Series) -> pd.DataFrame:
        own, others = list(own), [[np.asarray(o) for o in row] for row in others]
        flat = [o for row in others for o in row]
        prints = encode_tables([*own, *flat])
        alike = likeness([t for t, row in zip(own, others) for _ in row], flat).tolist()
        ends = np.cumsum([0, *map(len, others)]).tolist()
        cut = lambda values: [values[a:b] for a, b in zip(ends, ends[1:])]
        return pd.DataFrame({"fingerprint": prints[:len(own)], "other_fingerprints": cut(prints[len(own):]), "likeness": cut(alike)})

    digests = F.transform("others", lambda t: paragraph_digests(t))
    return texts.select("row", compare(paragraph_digests(F.col("text")), digests).alias("c")).select("row", "c.*")
