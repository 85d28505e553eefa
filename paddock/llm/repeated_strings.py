"""Removing every long enough string of bytes that an earlier document has, wherever it stands.

Positions are ranked by the string that starts there; the rank of a longer string comes
from the ranks of two shorter ones at an offset.  Ranks are digests, which each task can
form by itself, so Spark sorts only to find who shares a rank, and a position whose rank
is unique is done.

1. Every string of 50 bytes is represented by the lowest rank of a 22-byte string in it.
   A run of neighbours with one representative is a piece.  Pieces are sorted by
   representative; those without a partner drop out.
2. Pieces of up to 78 bytes that an earlier document has as a whole are settled.
3. What is left, mostly the ends of repeated passages, goes as short texts to the others with
   its representative, and is only there taken apart into strings of 50 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

#: Bytes of a string that must be repeated, and of the strings that represent it.
LENGTH, SHORT = 50, 22
#: Strings of SHORT bytes in one of LENGTH bytes; no piece has more neighbours.
WITHIN = LENGTH - SHORT + 1
#: Positions that are ranked at once in a task.
STRETCH = 1 << 17
#: Any odd 64-bit numbers do, for mixing digests.
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]

#: A piece's `span` is its place in the text and the number of its strings in one: place * SPAN + number.
SPAN = 64
PIECE = "anchor long, piece long, doc long, part long, span long"


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The rank of two strings together, from the rank of each."""
    x = a * MIX[0] + (b ^ (b >> np.uint64(32))) * MIX[1]
    x ^= x >> np.uint64(29)
    x *= MIX[2]
    return x ^ (x >> np.uint64(32))


def _short_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all strings of SHORT bytes, from the numbers that 8 bytes from each place on make."""
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)) * MIX[0]
    words ^= words >> np.uint64(29)
    n = len(data) - SHORT + 1
    return _pair(_pair(words[:n], words[8:n + 8]), words[SHORT - 8:])


def _long_ranks(short: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Ranks of the strings of LENGTH bytes from the places `at` on."""
    return _pair(_pair(short[at], short[at + SHORT]), short[at + LENGTH - SHORT])


def _lowest(ranks: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each `width` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        ranks, have = np.minimum(ranks[:-step], ranks[step:]), have + step
    return ranks


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and where each text starts and the last one ends."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def find_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of the texts in `data`: each piece's representative, rank, text, place and number of strings."""
    found = []
    for begin in range(0, len(data) - LENGTH + 1, STRETCH):
        stretch = data[begin:begin + STRETCH + LENGTH - 1]
        short = _short_ranks(stretch)
        anchors = _lowest(short, WITHIN)
        new = np.append(True, anchors[1:] != anchors[:-1])
        new[starts[(starts > begin) & (starts < begin + len(anchors))] - begin] = True
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(anchors)))
        cuts = -(-n // WITHIN)  # texts that repeat themselves have longer runs
        place = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        first, n = np.repeat(first, cuts) + place * WITHIN, np.minimum(np.repeat(n, cuts) - place * WITHIN, WITHIN)
        text = np.searchsorted(starts, first + begin, "right") - 1
        n = np.minimum(n, starts[text + 1] - LENGTH + 1 - begin - first)  # no string crosses the end of a text
        first, n, text = first[n > 0], n[n > 0], text[n > 0]
        # Its first and its last string cover a piece.
        found.append((anchors[first], _pair(_long_ranks(short, first), _long_ranks(short, first + n - 1)) + n.astype(np.uint64), text, first + begin - starts[text], n))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.zeros(0, t) for t in ("u8", "u8", "i8", "i8", "i8"))


def _settled_here(piece: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether the same piece comes with a smaller doc in this batch; so copies never meet all in one task."""
    order = np.lexsort((doc, piece))
    piece, doc = piece[order], doc[order]
    new = np.append(True, piece[1:] != piece[:-1])[:len(order)]
    settled = np.empty(len(order), bool)
    settled[order] = doc > doc[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return settled


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces to sort. Settled ones have no rank and go to any task."""
    for batch in batches:
        anchor, piece, text, at, n = find_pieces(*_bytes_of(batch.column("text")))
        doc, part = _numbers(batch.column("doc"))[text], _numbers(batch.column("part"))[text]
        settled = _settled_here(piece, doc)
        anchor = np.where(settled, ((doc + at).view("u8") * MIX[0]) >> np.uint64(44), anchor)
        columns = [pa.array(anchor.view("i8")), pa.array(piece.view("i8"), mask=settled), *map(pa.array, (doc, part, at * SPAN + n))]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "piece", "doc", "part", "span"])


def _open_strings(undecided: DataFrame) -> DataFrame:
    """Every string of 50 bytes in the pieces listed in `open`, as a piece of its own.

    Only the pieces' own bytes are moved, to where all with one representative meet.
    """
    listed = undecided.select("doc", "part", F.col("text").cast("binary").alias("bytes"), F.explode("open").alias("piece"))
    at, n = F.floor(F.col("piece.span") / SPAN), F.col("piece.span") % SPAN
    around = F.substring("bytes", (at + 1).cast("int"), (n + LENGTH - 1).cast("int"))
    moved = listed.select("piece.anchor", "doc", "part", at.alias("at"), around.alias("around")).repartition("anchor")
    each = moved.select("*", F.explode(F.sequence(F.lit(0), F.length("around") - LENGTH)).alias("i"))
    return each.select("anchor", F.xxhash64(F.substring("around", F.col("i") + 1, F.lit(LENGTH))).alias("piece"), "doc", "part",
                       ((F.col("at") + F.col("i")) * SPAN + 1).alias("span"))


def _sorted_out(pieces: DataFrame) -> DataFrame:
    """Pieces that share their representative; those that an earlier doc has as a whole are `gone` and lose their ranks."""
    same_anchor = Window.partitionBy("anchor").orderBy("piece", "doc")
    same_piece = Window.partitionBy("anchor", "piece").orderBy("doc")
    partner = F.coalesce(F.lag("doc").over(same_anchor), F.lead("doc").over(same_anchor)).isNotNull()
    gone = F.col("piece").isNull() | (F.first("doc").over(same_piece) < F.col("doc"))
    ranked = pieces.select("*", partner.alias("partner"), gone.alias("gone")).where("partner or gone")
    return ranked.select(*[F.when(~F.col("gone"), F.col(c)).alias(c) for c in ("anchor", "piece")], "doc", "part", "span", "gone")


def _cut(text: Column, spans: Column) -> Column:
    """(kept, n_removed, n_spans) of a text less all strings that start in `spans`."""
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data = (text or "").encode("utf-8", "surrogatepass")
            if found is None or not len(found):
                out.append((data, 0, 0))
                continue
            first, n = np.asarray(found) // SPAN, np.asarray(found) % SPAN
            depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + n + LENGTH - 1, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return cut(text, spans)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """`docs` as struct `row`, with `kept`, `n_bytes`, `n_removed` and `n_spans`.

    Reads `doc_id` and `text`, as UTF-8 bytes; a null text is empty.  A byte goes if a
    string of 50 bytes around it also stands in a document with a smaller doc_id,
    judged on the texts as they came.  `kept` holds the other bytes; `n_spans` counts the
    removed runs.  A null doc_id comes after all others; rows of one doc_id do not
    remove anything from each other.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(last)).alias("doc"), "text")
    # Rows of one doc_id with several texts are told apart by `part`.
    by_doc = texts.groupBy("doc").agg(F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    several = materialize(by_doc.where("low < high").select("doc", F.lit(True).alias("several")), "repeated_ids")
    texts = texts.join(several, "doc", "left").withColumn("part", F.when(F.col("several"), F.xxhash64("text")).otherwise(0))

    shared = materialize(_sorted_out(texts.select("doc", "part", "text").mapInArrow(_pieces, PIECE)), "shared_pieces")
    firsts = shared.where("not gone")
    several_pieces = firsts.groupBy("anchor").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).where("low < high").select("anchor")
    undecided = firsts.join(several_pieces, "anchor").groupBy("doc", "part").agg(F.collect_list(F.struct("anchor", "span")).alias("open"))
    strings = _open_strings(texts.select("doc", "part", "text").join(undecided, ["doc", "part"]))
    spans = shared.where("gone").unionByName(_sorted_out(strings).where("gone"))
    by_text = materialize(spans.groupBy("doc", "part").agg(F.collect_list("span").alias("spans")), "repeated_spans")
    found = texts.join(by_text, ["doc", "part"], "left").select("row", _cut(F.col("row.text"), F.col("spans")).alias("c"))
    return found.select("row", "c.kept", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"), "c.n_removed", "c.n_spans")
