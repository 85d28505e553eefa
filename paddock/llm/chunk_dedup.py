"""Removing passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the last bytes decides at which blanks a text is cut, so
the same passage is cut alike wherever it stands and an insertion only disturbs the
chunks around it.  Chunks are compared by digest.  Where enough words in a row were
seen in an earlier document, they are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize

#: One blank in so many ends a chunk.
CHUNK_WORDS = 5
#: Words in a row that must be repeated. The ends of a repeated passage lie in chunks
#: that also hold other words, so a passage is longer than what is matched of it.
LEAST_WORDS = 20
#: One 16-bit number for each byte; in 16 bits the rolling hash forgets all but the last 16 bytes.
GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of the chunks of a text, each after a blank or at the end of the text."""
    raw = np.frombuffer(data, np.uint8)
    gear = GEAR[raw]
    for step in (1, 2, 4, 8):  # sums of 2, 4, 8 and 16 bytes, each byte shifted by its distance
        gear[step:] = gear[step:] + (gear[:-step] << np.uint16(step))
    blank = (raw == 32) | (raw == 10)
    ends = np.flatnonzero(blank[:-1] & ((gear[:-1] >> np.uint16(4)) % CHUNK_WORDS == 0)) + 1
    return np.append(ends, len(raw)) if len(raw) else ends


def _chunks(texts: pd.Series) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """For each text: digests of its chunks, their ends in bytes and their words."""
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        ends = chunk_ends(data).tolist()
        parts = [data[a:b] for a, b in zip([0, *ends], ends)]
        yield [xxhash.xxh3_64_intdigest(p.strip()) - (1 << 63) for p in parts], ends, [len(p.split()) for p in parts]


def _digests(text: Column) -> Column:
    @F.pandas_udf("array<bigint>")
    def digests(texts: pd.Series) -> pd.Series:
        return pd.Series([d for d, _, _ in _chunks(texts)], dtype=object)

    return digests(text)


def _without(text: Column, repeated: Column, least_words: int) -> Column:
    """The text less every stretch of repeated chunks of at least `least_words` words, and how many words went.

    `repeated` lists the places of chunks that an earlier document has.  A chunk
    that the document itself had before counts as repeated too.
    """
    @F.pandas_udf("text string, n_removed int")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, listed, (digests, ends, words) in zip(texts, places, _chunks(texts)):
            marked, seen = set(() if listed is None else listed), set()
            data, kept, gone = (text or "").encode("utf-8", "surrogatepass"), [], 0
            run_start, run_words = None, 0
            for i, digest in enumerate([*digests, None]):
                if i < len(digests) and (i in marked or digest in seen):
                    run_start, run_words = i if run_start is None else run_start, run_words + words[i]
                else:
                    if run_start is not None and run_words >= least_words:
                        kept.append((run_start, i))
                        gone += run_words
                    run_start, run_words = None, 0
                seen.add(digest)
            starts, left, last = [0, *ends], [], 0
            for a, b in kept:
                left.append(data[last:starts[a]])
                last = starts[b]
            out.append((None if text is None else b"".join([*left, data[last:]]).decode("utf-8", "surrogatepass"), gone))
        return pd.DataFrame(out, columns=["text", "n_removed"]).astype({"n_removed": "int32"})

    return cut(text, repeated)


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` as struct `row`, with `clean_text`, `n_removed` (words) and `first_doc_ids`.

    The document with the smallest doc_id keeps a passage; `first_doc_ids` lists all
    such documents for what was found repeated in a row, removed or not, at most one
    for each chunk of the text.  Rows of one doc_id count as one document, and rows
    without an id come last.  A null text stays null.
    """
    last = (1 << 63) - 1
    keyed = docs.select(F.coalesce("doc_id", F.lit(last)).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    places = keyed.select("id", "text_hash", F.posexplode(_digests(F.col("text"))).alias("place", "digest"))
    owners = places.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("latest")).where("owner < latest")
    owners = materialize(owners.select("digest", "owner"), "repeated_chunks")
    repeated = places.join(owners, "digest").where("owner < id")
    by_row = repeated.groupBy("id", "text_hash").agg(F.collect_set("place").alias("places"), F.collect_set("owner").alias("owners"))
    by_row = materialize(by_row.select("id", "text_hash", "places", F.sort_array("owners").alias("owners")), "repeated_places")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(last)).alias("id"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(by_row, ["id", "text_hash"], "left")
    cleaned = joined.select("row", "owners", _without(F.col("row.text"), F.col("places"), least_words).alias("c"))
    return cleaned.select("row", F.col("c.text").alias("clean_text"), F.col("c.n_removed").alias("n_removed"),
                          F.when(F.col("c.n_removed") > 0, F.col("owners")).alias("first_doc_ids"))
