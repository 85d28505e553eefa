"""Removing lines that nearly repeat, within and across documents.

Lines are normalised and equal ones merged.  With each line's words sorted by one order
for all lines, the first words that two lines within the edit limit share stand among the
first few of both; lines are joined on those few.  The order puts frequent words last,
which keeps the join small and changes no result.

Lines that have common words among their first few are joined on pairs of neighbouring
words as well.  An edited word breaks at most two of those, so similar lines still share
pairs, again among the first few of both.  Where very many lines share even a pair, they
must also share one of their rarest words.  Edit similarity settles each pair of lines,
and of every connected group the earliest stays.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import component_labels
from paddock.session import materialize

#: Frequent word pairs that are put last, and the classes of hashes they are looked up by.
FREQUENT, CLASSES = 1 << 13, 1 << 15
#: One line in so many is counted to find them.
COUNTED = 16
#: Lines with one key beyond which they are told apart by their rarest words too.
CROWDED = 200
#: Lines with one word from which on it is common, and lines are told apart by pairs of words too.
COMMON = 512
#: Words in the shortest line of each group of lengths; the groups are joined one after another, which takes less disk.
LENGTHS = (0, 64, 128, 256)


def normal_lines(text: Column) -> Column:
    """The lines of a text in lower case with numbers as 0 and blanks evened out; what is equal then is a repeated line.

    Lines may still begin or end with one blank.  Most blanks are single spaces, which no expression here has to replace.
    """
    spaced = F.regexp_replace(F.regexp_replace(F.lower(text), r"[\t\x0B\f\r]", " "), " {2,}", " ")
    return F.split(F.regexp_replace(spaced, "[0-9]+", "0"), "\n")


def _most_edits(n_words: Column, similarity: float) -> Column:
    """Words that may be edited between two lines of which the longer has `n_words`."""
    return F.floor(n_words * (1 - similarity) + 1e-9).cast("int")


def _shape(hashes: Column) -> Column:
    """The number of words and 128 bits, each telling whether an odd number of words falls on it."""
    def half(which: int) -> Column:
        on = lambda h: F.call_function("shiftleft", F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(which)).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(on(h)))
    return F.struct(F.size(hashes).alias("n"), half(0).alias("low"), half(1).alias("high"))


def _near_shapes(a: Column, b: Column, similarity: float) -> Column:
    """False only for lines beyond the edit limit: an edited word changes the length by one at most, and two bits."""
    most = _most_edits(F.greatest(a["n"], b["n"]), similarity)
    bits = F.bit_count(a["low"].bitwiseXOR(b["low"])) + F.bit_count(a["high"].bitwiseXOR(b["high"]))
    return (F.abs(a["n"] - b["n"]) <= most) & (bits <= 2 * most)


def _rank(count: int) -> int:
    """From 0 to 127, higher for words that more of the counted lines have."""
    return min(127, int(8 * math.log2(count + 1)))


def _word_ranks(words: DataFrame, classes: int) -> Column:
    """Array with the rank of each class of word hashes, which is that of its most frequent word."""
    counted = words.where(F.pmod("line_id", F.lit(COUNTED)) == 0).select(F.explode(F.array_distinct("words")).alias("word"))
    most = counted.groupBy("word").count().groupBy(F.col("word").bitwiseAND(F.lit(classes - 1)).alias("class")).agg(F.max("count").alias("n")).toArrow()
    ranks = np.zeros(classes, int)
    ranks[most["class"].to_numpy()] = [_rank(n) for n in most["n"].to_pylist()]
    return F.split(F.lit(",".join(map(str, ranks.tolist()))), ",").cast("array<int>")


def _rare_words(lines: DataFrame, similarity: float) -> DataFrame:
    """(line_id, shape, more, words, line): the first words of each line, rarest first, without common ones.

    Of two lines within the edit limit, each has at most `most` words that the other lacks.
    So of their first `most + more + 1` words they share `more + 1`, by the smaller `more` of both.
    Where common words are among these, or a line has too few different words, `line` is its text, else null:
    two similar lines share that many of `words`, or both have their text here.
    """
    classes = 1 << min(20, max(15, lines.count().bit_length() - 1))
    hashed = lines.select("line_id", "line", F.transform(F.split("line", " "), lambda word: F.xxhash64(word)).alias("words"))
    ranks = _word_ranks(hashed, classes)
    # A longer partner may allow one edit more, which costs this line no more than one word longer would.
    n_words, most = F.size("words"), _most_edits(F.size("words") + 1, similarity)
    more = F.floor(F.least(most, n_words - most) / 8).cast("int")
    ordered = F.transform("words", lambda w: F.shiftleft(F.get(ranks, w.bitwiseAND(F.lit(classes - 1)).cast("int")).cast("long"), 56).bitwiseOR(w.bitwiseAND(F.lit((1 << 56) - 1))))
    first = hashed.select("line_id", "line", _shape(F.col("words")).alias("shape"), most.alias("most"), more.alias("more"), F.array_distinct(F.sort_array(ordered)).alias("words"))
    first = first.withColumn("words", F.slice("words", F.lit(1), F.col("most") + F.col("more") + 1))
    common = F.lit(_rank(COMMON // COUNTED) << 56)
    unsure = (F.size("words") <= F.col("most") + F.col("more")) | (F.element_at("words", -1) >= common)
    return first.select("line_id", "shape", "more", F.when(unsure, F.filter("words", lambda w: w < common)).otherwise(F.col("words")).alias("words"), F.when(unsure, F.col("line")).alias("line"))


def _sharing_rare_words(rare: DataFrame, similarity: float) -> DataFrame:
    """(a, b, n) of lines with near shapes that share as many of their rare words as similar ones do; n is their number."""
    keyed = rare.select("line_id", "shape.*", "more", F.explode("words").alias("word"))
    a, b = (keyed.withColumnsRenamed({c: f"{c}_{side}" for c in ("line_id", "n", "low", "high", "more")}) for side in "ab")
    shape_a, shape_b = (F.struct(*(F.col(f"{c}_{side}").alias(c) for c in ("n", "low", "high"))) for side in "ab")
    both = a.join(b, "word").where((F.col("line_id_a") < F.col("line_id_b")) & _near_shapes(shape_a, shape_b, similarity))
    shared = both.groupBy(F.col("line_id_a").alias("a"), F.col("line_id_b").alias("b"), F.least("more_a", "more_b").alias("more")).agg(F.count("*").alias("n"))
    return shared.where("n > more").select("a", "b", "n")


def _near_lines(rare: DataFrame, similarity: float) -> DataFrame:
    """What `_sharing_rare_words` returns for all lines, joined by the length of the shorter line of each pair."""
    found = []
    for least, beyond in zip(LENGTHS, (*LENGTHS[1:], None)):
        some = rare.where(F.col("shape.n") >= least)
        if beyond:  # a similar line is longer by the edit limit at most
            some = some.where(F.col("shape.n") * similarity <= beyond)
        found.append(materialize(_sharing_rare_words(some, similarity), "near_lines"))
    # Pairs of two lines that are both long enough for the next group are found there too.
    return reduce(DataFrame.unionByName, found).distinct()


def _frequency_classes(grams: DataFrame) -> Column:
    """Array with a number from 0 to 127 for each class of hashes: higher where a frequent gram falls in it."""
    counts = grams.where(F.pmod("line_id", F.lit(COUNTED)) == 0).select(F.explode("grams").alias("gram")).groupBy("gram").count()
    ranks = [0] * CLASSES
    for r in counts.where("count > 2").orderBy(F.desc("count"), "gram").limit(FREQUENT).collect():
        at = r["gram"] % CLASSES
        ranks[at] = max(ranks[at], min(127, int(4 * math.log2(r["count"]))))
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<int>")


def _line_keys(lines: DataFrame, similarity: float) -> DataFrame:
    """(line_id, shape, keys, words): two lines within the edit limit share one of `keys`, one of `words`, and near shapes.

    Below a similarity of 0.7 edits may break all word pairs, so single words are the keys as well.
    """
    size = 2 if similarity >= 0.7 else 1
    grams = lines.select("line_id", F.transform(F.split("line", " "), lambda word: F.xxhash64(word)).alias("words"))
    grams = grams.select("line_id", "words", F.size("words").alias("n_words"), _shape(F.col("words")).alias("shape"))
    pairs = F.zip_with(F.slice("words", F.lit(1), F.col("n_words") - 1), F.slice("words", F.lit(2), F.col("n_words") - 1), lambda a, b: F.xxhash64(a, b))
    grams = grams.withColumn("pairs", pairs if size == 2 else F.col("words"))
    ranks = _frequency_classes(grams.select("line_id", F.concat("words", "pairs").alias("grams")))

    def rarest(column: str, broken: int) -> Column:
        """The first few grams in one order for all lines, of which an edit breaks `broken` at most."""
        ordered = F.transform(column, lambda g: F.shiftleft(F.get(ranks, F.pmod(g, F.lit(CLASSES)).cast("int")).cast("long"), 56).bitwiseOR(g.bitwiseAND(F.lit((1 << 56) - 1))))
        # A longer partner may allow one edit more, which costs this line no more than one word longer would.
        return F.slice(F.sort_array(F.array_distinct(ordered)), F.lit(1), broken * _most_edits(F.col("n_words") + 1, similarity) + 1)

    return grams.select("line_id", "shape", rarest("pairs", size).alias("keys"), rarest("words", 1).alias("words"))


def _buckets(keys: DataFrame) -> DataFrame:
    """(line_id, bucket): similar lines have a bucket in common. A crowded key is split by the lines' rarest words."""
    keyed = keys.select("line_id", F.explode("keys").alias("key"), "words")
    crowded = keyed.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
    marked = keyed.join(materialize(crowded, "crowded_keys"), "key", "left")
    split = F.when(F.col("crowded"), F.col("words")).otherwise(F.array(F.lit(0).cast("long")))
    return marked.select("line_id", "key", F.explode(split).alias("word")).select("line_id", F.xxhash64("key", "word").alias("bucket"))


def _signs(words: Column, number: Callable[[Column], Column]) -> Column:
    """Words written as one character each."""
    return F.decode(F.unhex(F.array_join(F.transform(words, lambda w: F.lpad(F.hex(number(w) + 0x10000), 8, "0")), "")), "UTF-32")


def _sign(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(1 << 19))


def _within_edits(a: Column, b: Column, similarity: float) -> Column:
    most = _most_edits(F.greatest(F.length(a), F.length(b)), similarity)
    return F.call_function("levenshtein", a, b, most) >= 0


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) of `pairs` whose lines differ by at most the share of edited words that `similarity` leaves.

    Words are first compared by hashed signs, which can only hide an edit, and only where two
    different words have one sign.  For the few pairs where that is so, the different words of
    both lines are numbered together and those numbers compared, so different words never count as equal.
    """
    pairs = materialize(pairs.distinct(), "line_pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    words = F.split("line", " ")
    text = lines.join(paired, "line_id", "left_semi").select("line_id", words.alias("words"), _signs(words, _sign).alias("signs"))
    text = materialize(text, "paired_lines")  # few lines are paired at all
    both = (pairs.join(text.withColumnsRenamed({"line_id": "a", "words": "words_a", "signs": "signs_a"}), "a")
            .join(text.withColumnsRenamed({"line_id": "b", "words": "words_b", "signs": "signs_b"}), "b"))
    near = _within_edits(F.col("signs_a"), F.col("signs_b"), similarity)

    def settled(known: Column) -> Column:
        told_apart = F.size(F.array_distinct(F.transform(known, _sign))) == F.size(known)
        exact = [_signs(F.col(c), lambda w: F.array_position(known, w)) for c in ("words_a", "words_b")]
        return F.when(told_apart, True).otherwise(_within_edits(*exact, similarity))

    # As the element of an array, the list of words is made once for a pair and not once for each word.
    known = F.array(F.array_distinct(F.concat("words_a", "words_b")))
    return both.where(F.when(near, F.exists(known, settled)).otherwise(False)).select("a", "b")


def similar_line_groups(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(node, component) of all distinct lines (line_id, line) that are linked to another.

    Each line is first compared with the one that it shares most rare words with.  Lines
    joined that way need no more comparing among themselves.
    """
    rare = materialize(_rare_words(lines, similarity), "rare_words")
    pairs = _near_lines(rare, similarity)
    links = _groups_by_word_pairs(rare.where("line IS NOT NULL").select("line_id", "line"), similarity).toDF("a", "b")
    nearest = pairs.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")
    links = materialize(links.unionByName(_verified(nearest, lines, similarity)), "line_links")
    known = materialize(component_labels(links), "line_components")
    for end in ("a", "b"):
        pairs = pairs.join(known.toDF(end, f"group_{end}"), end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    rest = pairs.where("group_a != group_b").select("a", "b").join(nearest, ["a", "b"], "left_anti")
    return component_labels(links.unionByName(_verified(rest, lines, similarity)))


def _groups_by_word_pairs(lines: DataFrame, similarity: float) -> DataFrame:
    """What `similar_line_groups` returns, for lines that have common words only.

    Each bucket of lines with one key first compares its lines with its smallest one.  Lines
    joined that way need no more comparing among themselves; only what is left over
    in a bucket meets the whole bucket.  A large group of variants thus costs one
    comparison a line and not one a pair.
    """
    keys = materialize(_line_keys(lines, similarity), "line_keys")
    keyed, shapes = materialize(_buckets(keys), "line_keyed"), keys.select("line_id", "shape")
    shared = keyed.groupBy("bucket").agg(F.min("line_id").alias("head"), F.count("*").alias("n"))
    shared = materialize(shared.where("n > 1"), "shared_buckets")
    members = materialize(keyed.join(shared, "bucket").join(shapes, "line_id"), "line_buckets")
    heads = members.select(F.col("head").alias("a"), F.col("line_id").alias("b"), "shape").where("a < b")
    heads = heads.join(shapes.withColumnsRenamed({"line_id": "a", "shape": "shape_a"}), "a").where(_near_shapes(F.col("shape"), F.col("shape_a"), similarity))
    links = materialize(_verified(heads.select("a", "b"), lines, similarity), "line_links")

    known = materialize(component_labels(links), "line_components")
    group = F.coalesce("component", "line_id")
    placed = members.where("n > 2").join(known.withColumnRenamed("node", "line_id"), "line_id", "left").withColumn("group", group).drop("component")
    head_group = known.select(F.col("node").alias("head"), F.col("component").alias("head_group"))
    placed = materialize(placed.join(head_group, "head", "left").withColumn("head_group", F.coalesce("head_group", "head")), "placed_lines")
    rest = placed.where(F.col("group") != F.col("head_group")).select("bucket", F.col("line_id").alias("a"), F.col("shape").alias("shape_a"), F.col("group").alias("group_a"))
    near = _near_shapes(F.col("shape"), F.col("shape_a"), similarity)
    more = placed.join(rest, "bucket").where((F.col("group") != F.col("group_a")) & near).select(F.least("a", "line_id").alias("a"), F.greatest("a", "line_id").alias("b"))
    return component_labels(links.unionByName(_verified(more, lines, similarity)))


def remove_similar_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 5) -> DataFrame:
    """`docs` as struct `row`, with `clean_text`, `n_lines` and `n_removed`.

    Two lines are near if at most `1 - similarity` of the longer one's words must
    be edited.  The line of the smallest doc_id stays, the first of several there.  Lines of fewer than `least_words` words always stay.
    Rows of one doc_id with one text are cleaned alike; a null text stays null.
    """
    last = (1 << 63) - 1
    ident = [F.coalesce("doc_id", F.lit(last)).alias("id"), F.xxhash64("text").alias("text_hash")]
    lines = docs.select(*ident, F.posexplode(normal_lines(F.col("text"))).alias("at", "line")).withColumn("line", F.trim("line"))
    if least_words > 1:
        lines = lines.where(F.substring_index("line", " ", least_words - 1) != F.col("line"))
    lines = lines.withColumn("line_id", F.xxhash64("line"))
    distinct = materialize(lines.select("line_id", "line").dropDuplicates(["line_id"]), "distinct_lines", compression="zstd")
    groups = materialize(similar_line_groups(distinct, similarity), "line_groups")
    spots = materialize(lines.select("id", "text_hash", "at", "line_id"), "line_spots")
    spots = spots.join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
    spots = spots.select("id", "text_hash", "at", F.coalesce("component", "line_id").alias("group"))
    firsts = spots.groupBy("group").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeated = spots.join(materialize(firsts, "line_owners"), "group")
    # A set, for a repeated row names each of its places once more.
    by_row = repeated.groupBy("id", "text_hash").agg(F.collect_set(F.struct("at", "group", (F.col("first_id") < F.col("id")).alias("seen"))).alias("marks"))
    # Within the owner of a line, all but its first occurrence go.
    marks = F.sort_array("marks")
    by_row = by_row.select("id", "text_hash", marks.alias("marks"), F.transform(marks, lambda m: m["group"]).alias("groups"))
    gone = F.transform(F.filter(F.transform("marks", lambda m, i: F.struct(
        m["at"].alias("at"), (m["seen"] | (F.array_position(F.col("groups"), m["group"]) <= i)).alias("out"))), lambda m: m["out"]), lambda m: m["at"])
    by_row = materialize(by_row.select("id", "text_hash", gone.alias("gone")).where(F.size("gone") > 0), "removed_lines")
    rows = docs.select(F.struct("*").alias("row"), *ident).join(by_row, ["id", "text_hash"], "left")
    numbered = F.transform(F.split("row.text", "\n"), lambda line, i: F.struct(line.alias("line"), F.coalesce(F.array_contains("gone", i), F.lit(False)).alias("out")))
    kept = F.transform(F.filter(numbered, lambda x: ~x["out"]), lambda x: x["line"])
    return rows.select("row", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("clean_text"),
                       F.coalesce(F.size(F.split("row.text", "\n")), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
