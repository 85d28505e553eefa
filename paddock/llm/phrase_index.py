"""Finding benchmark passages in a training corpus with a positional inverted index.

Benchmark items are cut into windows of consecutive words.  A window can only
occur where its rarest word does, so the index stores postings (document,
position) for those words alone.  Moving a posting back by the word's place in the
window gives the one start where the phrase could be; there the other words of
the window are checked against the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Array of a text's words: ASCII letters lower-cased, ASCII signs and blanks apart; empty for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, terms): every run of `length` words of each item; a shorter item is one window, an empty one none."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("at"))
            .select("item_id", F.slice("words", F.col("at"), F.lit(length)).alias("terms")).distinct())


def _anchors(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(window_id, term, ahead): each window's rarest word in the corpus and how many words stand before it."""
    terms = windows.select("window_id", F.posexplode("terms").alias("ahead", "term"))
    counts = docs.select(F.explode(words_of(F.col("text"))).alias("term")).groupBy("term").count()
    known = materialize(counts.join(terms.select("term").distinct(), "term"), "term_counts")
    # A window with a word that the corpus lacks occurs nowhere.
    rated = terms.join(known, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    rarest = rated.groupBy("window_id").agg(F.min(F.struct("count", "term", "ahead")).alias("m")).where("m.count > 0")
    return materialize(rarest.select("window_id", "m.term", "m.ahead"), "anchors")


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10, slop: int = 0) -> DataFrame:
    """Places where windows of `items` occur in `docs`: doc_id, text_hash, start, n_words, item_id, exact.

    `docs` has doc_id and text, `items` item_id and text.  `start` is the window's
    first word in the document, from 1.  With `slop` above 0, near matches come too
    (exact = false): every word of the window stands within `slop` words of its
    place, measured from the window's rarest word.  Documents are told apart by
    doc_id and the text's hash, so repeated rows share their matches.
    """
    item_terms = item_windows(items, length)
    windows = materialize(item_terms.groupBy("terms").agg(F.min("item_id").alias("first_item"))
                          .withColumn("window_id", F.xxhash64(F.concat_ws(" ", "terms"))), "windows")
    anchors = _anchors(docs, windows)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    postings = (keyed.select("doc_id", "text_hash", F.posexplode(words_of(F.col("text"))).alias("pos", "term"))
                .join(anchors.select("term").distinct(), "term", "left_semi"))
    postings = materialize(postings, "postings")
    starts = (postings.join(anchors, "term").select("doc_id", "text_hash", "window_id", (F.col("pos") - F.col("ahead") + 1).alias("start"))
              .where(F.col("start") > -slop).join(windows.select("window_id", "terms"), "window_id"))
    tries = starts.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "window_id", "terms")).alias("tries"))
    texts = keyed.withColumnsRenamed({"doc_id": "d", "text_hash": "h"})
    same = F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("text_hash"))
    read = texts.join(tries, same).select("doc_id", "text_hash", "tries", words_of(F.col("text")).alias("words"))

    def exact(t: Column) -> Column:
        return (t["start"] > 0) & (F.slice(F.col("words"), F.greatest(t["start"], F.lit(1)), F.size(t["terms"])) == t["terms"])

    def near(t: Column) -> Column:
        around = lambda i: F.slice(F.col("words"), F.greatest(t["start"] + i - slop, F.lit(1)),
                                   F.greatest(F.least(t["start"] + i + slop, F.lit(2 * slop + 1) + t["start"] + i - slop - 1)
                                              - F.greatest(t["start"] + i - slop, F.lit(1)) + 1, F.lit(0)))
        return F.forall(F.transform(t["terms"], lambda term, i: F.array_contains(around(i), term)), lambda found: found)

    hits = F.filter("tries", near if slop else exact)
    found = (read.select("doc_id", "text_hash", F.explode(F.transform(hits, lambda t: F.struct(
                t["start"].alias("start"), t["window_id"].alias("window_id"), F.size(t["terms"]).alias("n_words"), exact(t).alias("exact")))).alias("hit"))
             .select("doc_id", "text_hash", "hit.*").distinct())
    by_item = item_terms.select("item_id", F.xxhash64(F.concat_ws(" ", "terms")).alias("window_id"))
    return found.join(by_item, "window_id").drop("window_id")


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """`docs` as struct `row`, with n_words, n_hit (words inside any exact match) and item_ids (array of matched items).

    Every row of `docs` comes back, with 0 and an empty array where nothing matches;
    a null text has no words.
    """
    found = materialize(find_passages(docs.select("doc_id", "text"), items, length), "passages")
    key = ["doc_id", "text_hash"]
    covered = found.select(*key, F.explode(F.sequence("start", F.col("start") + F.col("n_words") - 1)).alias("at")).distinct()
    hit = covered.groupBy(*key).agg(F.count("*").alias("n_hit"))
    matched = found.groupBy(*key).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    # doc_id may be null, so the key is joined as one hash beside the text's.
    pair = lambda t: t.withColumn("id_hash", F.xxhash64("doc_id")).drop("doc_id")
    report = materialize(pair(hit).join(pair(matched), ["id_hash", "text_hash"]), "contamination")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash"),
                       F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (rows.join(report, ["id_hash", "text_hash"], "left")
            .select("row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
