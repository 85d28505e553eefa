"""Corpus jobs `(spark, folder) -> DataFrame` over the tables documents, pages, labels, benchmark and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (chunk_dedup, cotraining, fuzzy_lines, host_reputation, mixture,
                         paragraph_sketch, phrase_index, repeated_strings, shards, simhash, whitening)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's reputation.

    A page shows the document whose id ends its url's path (`/en/7817.html`); its
    outcome is that document's label: good quality and not toxic.
    """
    pages, labels = _read(spark, folder, "pages"), _read(spark, folder, "labels")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    shown = F.regexp_extract(host_reputation.url_path(F.col("url")), r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")
    outcomes = pages.select("url", shown.alias("doc_id")).join(labels.select("doc_id", good.alias("good")), "doc_id")
    judged = host_reputation.judge_urls(pages.select("page_id", "url"), outcomes.select("url", "good"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "good_bound")


def documents_without_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with lines removed that nearly repeat an earlier line."""
    cleaned = fuzzy_lines.remove_similar_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", F.col("clean_text").alias("text"), "n_lines", "n_removed")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in how many items."""
    found = phrase_index.contamination(_read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, and whether it stays."""
    judged = cotraining.judge_pages(_read(spark, folder, "documents").select("doc_id", "text", "lang", "source"), _read(spark, folder, "labels"))
    return judged.select("row.doc_id", "score", "keep")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages removed that an earlier document has."""
    cleaned = chunk_dedup.remove_repeated_passages(_read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", F.col("clean_text").alias("text"), "n_removed", "first_doc_ids")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of sources by weight 5, 2, 1 takes from each document."""
    taken = mixture.mix(_read(spark, folder, "documents").select("doc_id", "text", "source"))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose second half comes from the next document, and how alike they are."""
    texts = paragraph_sketch.with_next_text(_read(spark, folder, "documents").select("doc_id", "text"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), n - half), F.left(F.col("next_text"), half))
    row = F.struct("doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"))
    compared = paragraph_sketch.compare_texts(texts.select(row.alias("row"), "text", F.array(edited, "next_text").alias("others")))
    return compared.select("row.*", "fingerprint", F.col("other_fingerprints")[0].alias("edited_fingerprint"),
                           F.col("likeness")[0].alias("near_edited"), F.col("likeness")[1].alias("near_next"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 23 and a slot within it for each document; shards are near equal in bytes."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    dealt = shards.assign_shards(docs)
    return dealt.select("row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id among its near copies."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the four leading components, in standard deviations; one row per component."""
    found = whitening.whiten(_read(spark, folder, "embeddings"), "embedding", 4)
    each = found.select("row.vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the strings of 50 bytes that an earlier one has, by digest."""
    cleaned = repeated_strings.remove_repeated_strings(_read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
