"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import (chunk_dedup, cotraining, fuzzy_lines, host_reputation, mixture,
                         paragraph_sketch, phrase_index, queries, shards, simhash, transcripts)
from paddock.llm.components import component_labels

DOCS = "doc_id long, text string, source string, row string, size string"


def words(n: int, seed: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up for the tests: nulls, empty and repeated rows, a long text, copies, and columns with clashing names."""
    base = words(120, 1)
    texts = [base, base, base + " tail", None, "", " \t\n", words(9_000, 2), words(60, 3), "Ünï çödé\nzwei", words(3, 4), base]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, None, None, None), (None, None, None, None, None)], DOCS)


def everything(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = docs.select(F.col("doc_id").alias("item_id"), F.substring("text", 1, 90).alias("text"))
    return {"quality": cotraining.judge_pages(docs, labels), "lines": fuzzy_lines.remove_similar_lines(docs),
            "passages": chunk_dedup.remove_repeated_passages(docs), "leaks": phrase_index.contamination(docs, items),
            "mixture": mixture.mix(docs), "shards": shards.assign_shards(docs, 3), "near": simhash.near_duplicates(docs)}


def test_every_operator_returns_every_row(spark, odd_docs):
    for name, result in everything(spark, odd_docs).items():
        assert result.count() == 14, name


def test_every_operator_takes_an_empty_table(spark, odd_docs):
    for name, result in everything(spark, odd_docs.limit(0)).items():
        assert result.count() == 0, name
    assert paragraph_sketch.with_next_text(odd_docs.limit(0)).count() == 0
    assert simhash.keep_one_of_each_group(odd_docs.limit(0)).count() == 0


def test_components_of_random_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    found = dict(map(tuple, component_labels(spark.createDataFrame(links, "x long, y long")).collect()))
    reach = {n: n for pair in links for n in pair}
    for _ in range(300):
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    assert found == {n: c for n, c in reach.items() if any(n in p and p[0] != p[1] for p in links)}


def linked_groups(points: list[int], max_bits: int) -> list[list[int]]:
    """Groups of two or more points that links of at most `max_bits` differing bits connect, by comparing all pairs."""
    low = {p: p for p in points}

    def root(p: int) -> int:
        while low[p] != p:
            p = low[p]
        return p

    for a, b in itertools.combinations(points, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
            low[max(root(a), root(b))] = min(root(a), root(b))
    groups: dict[int, list[int]] = {}
    for p in sorted(points):
        groups.setdefault(root(p), []).append(p)
    return sorted(g for g in groups.values() if len(g) > 1)


@pytest.mark.parametrize("task_rows, midpoints", [(100_000, False), (150, False), (40, True)])
def test_vantage_point_shards_link_like_all_pairs(spark, monkeypatch, task_rows, midpoints):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 150, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (150, 12), dtype=np.uint64)
    points = np.unique(np.concatenate([centres, (centres[:, None] ^ np.bitwise_xor.accumulate(flips, axis=1)).ravel()])).view("i8").tolist()
    if midpoints:  # a crowd of points so close to each other that no vantage point parts it
        points = list({*points[:200], *(1 << a | 1 << b for a in range(12) for b in range(a))})
    monkeypatch.setattr(simhash, "SHARD_ROWS", 100 if task_rows > 1_000 else 1_000)
    monkeypatch.setattr(simhash, "TASK_ROWS", task_rows)
    used, by_midpoint = [], simhash._links_by_midpoint
    monkeypatch.setattr(simhash, "_links_by_midpoint", lambda crowd, bits: used.append(crowd.count()) or by_midpoint(crowd, bits))
    groups: dict[int, list[int]] = {}
    for r in simhash.fingerprint_components(spark.createDataFrame([(p,) for p in points], "fp long"), 2).collect():
        groups.setdefault(r.component, []).append(r.fp)
    assert sorted(map(sorted, groups.values())) == linked_groups(points, 2)
    assert any(used) == midpoints and (task_rows > 1_000 or used)


def test_fingerprints_match_a_plain_count_of_bits(spark):
    texts = ["A b\tc  d\ne", "one two", "One", "", None, " \n", "x " * 50, "Ünï É\u00a0z a b", words(300, 9)]
    found = spark.createDataFrame(list(enumerate(texts)), "at int, t string").select("at", simhash.fingerprint(F.col("t")).alias("fp")).collect()
    for at, fp in found:
        parts = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[at] or "")) if w]
        shingles = [" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fp % 2**64 == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_one_row_stays_of_near_copies(odd_docs):
    kept = [r.doc_id for r in simhash.keep_one_of_each_group(odd_docs).collect()]
    assert kept.count(0) == 1 and 1 not in kept and 10 not in kept and len(kept) == len(set(kept))


def test_passages_match_brute_force(spark):
    items = [(1, words(25, 11, 30)), (2, "w1 w2"), (3, ""), (4, None)]
    docs = [(i, words(50, i, 30) + " " + " ".join(items[0][1].split()[3:3 + i]) + " W1, w2 end") for i in range(20)]
    found = phrase_index.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    windows = {tuple(w[i:i + 10]): n for n, t in items for w in [(t or "").split()] if w for i in range(max(1, len(w) - 9))}
    for r in found.collect():
        w, hit, seen = re.findall("[a-z0-9]+", r.row.text.lower()), set(), set()
        for (window, item), i in itertools.product(windows.items(), range(len(w))):
            if tuple(w[i:i + len(window)]) == window:
                hit.update(range(i, i + len(window)))
                seen.add(str(item))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(seen))


def test_proximity_finds_a_phrase_with_a_word_moved(spark):
    docs = spark.createDataFrame([(1, "a b alpha beta gamma delta c"), (2, "alpha gamma beta delta"), (3, "alpha x x x beta gamma delta")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id long, text string")
    found = {(r.doc_id, r.exact) for r in phrase_index.find_passages(docs, items, slop=1).collect()}
    assert found == {(1, True), (2, False)}


def test_mixture_fills_targets(spark):
    docs = spark.createDataFrame([(i, words(20, i), "abc"[min(i // 100, 2)]) for i in range(900)], "doc_id long, text string, source string")
    taken = mixture.mix(docs).groupBy("row.source").agg(F.sum(F.col("size") * F.col("repeats")).alias("n"), F.first("target").alias("t"), F.max("repeats").alias("m")).collect()
    targets = {r.source: r.t for r in taken}
    assert targets == pytest.approx({"a": 6_000, "b": 6_000, "c": 6_000})  # a and b stop at three times their 2,000 words
    assert all(abs(r.n - r.t) <= 10 and r.m <= 3 for r in taken)


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame([(i, words(30 + i % 50, i if i % 3 else 0)) for i in range(3_000)], "doc_id long, text string")
    rows = shards.assign_shards(docs, 6).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(6)]
    assert max(sizes) < 1.03 * min(sizes)
    for s in range(6):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_copies_that_fit_share_a_shard(spark):
    # 20 texts with 60 copies each, an eighth of a shard, and one with 400, most of a shard
    seeds = [i % 20 for i in range(1_200)] + [20] * 400 + [*range(100, 1_500)]
    rows = shards.assign_shards(spark.createDataFrame([(i, words(40, s)) for i, s in enumerate(seeds)], "doc_id long, text string"), 6).collect()
    where = {s: {r.shard for r in rows if seeds[r.row.doc_id] == s} for s in range(21)}
    assert all(len(where[s]) == 1 for s in range(20)) and len(where[20]) > 1
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(6)]
    assert max(sizes) < 1.03 * min(sizes)


def test_sketches_recover_every_difference():
    rng = np.random.default_rng(3)
    left = [np.unique(rng.integers(-2**62, 2**62, n)) for n in (0, 1, 5, 300, 4_000)]
    right = [np.unique(np.concatenate([a[: len(a) // 2], rng.integers(-2**62, 2**62, k)])) for a, k in zip(left, (0, 3, 0, 40, 900))]
    assert paragraph_sketch.count_differences(left, right).tolist() == [len(np.setxor1d(a, b)) for a, b in zip(left, right)]


def test_next_text_follows_the_id_order(spark, monkeypatch):
    monkeypatch.setattr(paragraph_sketch, "RUN_ROWS", 7)
    ids = random.Random(2).sample(range(1_000), 100)
    found = paragraph_sketch.with_next_text(spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")).collect()
    order = sorted(ids)
    assert {r.doc_id: r.next_text for r in found} == {a: f"t{b}" for a, b in zip(order, [*order[1:], order[0]])}


def test_shifted_passage_is_removed_once(spark):
    passage = words(80, 21, 5_000)
    docs = [(1, words(40, 22, 5_000) + " " + passage), (2, "new start " + passage + " " + words(40, 23, 5_000)), (3, words(90, 24, 5_000))]
    found = {r.row.doc_id: r for r in chunk_dedup.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (found[1].clean_text, found[3].clean_text) == (docs[0][1], docs[2][1])
    assert 60 <= found[2].n_removed <= 80 and found[2].first_doc_ids == [1]


def test_near_equal_lines_go_and_others_stay(spark):
    spelt = str.maketrans("0123456789", "abcdefghij")  # numbers are all alike to the operator
    line, other, third = (words(60, seed, 5_000).translate(spelt) for seed in (31, 32, 33))
    docs = [(1, line + "\nshort"), (2, other + "\n" + line.upper() + " 17"), (3, third + "\nshort")]
    found = {r.row.doc_id: r for r in fuzzy_lines.remove_similar_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found[i].n_removed for i in (1, 2, 3)] == [0, 1, 0]
    assert found[2].clean_text == docs[1][1].split("\n")[0]


@pytest.mark.parametrize("similarity, common", [(0.8, 512), (0.6, 512), (0.8, 16)])
def test_similar_lines_match_brute_force(spark, monkeypatch, similarity, common):
    monkeypatch.setattr(fuzzy_lines, "COMMON", common)  # with 16, every word that is counted at all is common

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng, lines = random.Random(8), []
    for n in [*range(5, 31)] * 2:  # each line with a variant that has as many edits as are allowed, or one more
        line = words(n, rng.randrange(10**6), 3_000).split()
        other = list(line)
        for _ in range(int(n * (1 - similarity) + 1e-9) + rng.randrange(2)):
            at = rng.randrange(len(other))
            other[at:at + 1] = rng.choice([["new"], [], [other[at], "more"]])
        lines += [line, other]
    near = {(i, j) for i, j in itertools.combinations(range(len(lines)), 2)
            if edits(lines[i], lines[j]) <= int(max(len(lines[i]), len(lines[j])) * (1 - similarity) + 1e-9)}
    frame = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "line_id long, line string")
    found = {(r.component, r.node) for r in fuzzy_lines.similar_line_groups(frame, similarity).collect() if r.component != r.node}
    assert len(near) > 25 and found == near


def test_lines_of_one_phrase_stay_if_two_words_differ(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "CROWDED", 50)
    spelt = str.maketrans("0123456789", "abcdefghij")
    rng = random.Random(12)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(8_000)]
    rows = [(i, f"posted on may 5 by {names[2 * i]} {names[2 * i + 1]}") for i in range(4_000)]
    rows += [(5_000 + i, f"posted on may 5 by {names[2 * i]} {str(i).translate(spelt)}x") for i in range(0, 4_000, 40)]  # one word differs
    found = fuzzy_lines.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()
    assert {r.row.doc_id for r in found} == {5_000 + i for i in range(0, 4_000, 40)}


def test_lines_are_keyed_by_few_words(spark):
    lines = [(i, words(60, i, 10**6)) for i in range(50)]
    lines += [(50 + i, " ".join([f"x{i}", "so"] * 30)) for i in range(2)]  # too few different words
    rare = {r.line_id: r for r in fuzzy_lines._rare_words(spark.createDataFrame(lines, "line_id long, line string"), 0.8).collect()}
    # 12 words of 60 may be edited: 13 keys find every similar line, one more tells most others apart.
    assert {len(rare[i].words) for i in range(50)} == {14} and not any(rare[i].line for i in range(50))
    assert [rare[i].line for i in (50, 51)] == [line for _, line in lines[50:]]


def test_similar_lines_are_found_across_groups_of_lengths(spark):
    long = [words(n, n, 10**6).split() for n in (63, 64, 128, 150, 300)]
    pairs = [pair for line in long for pair in (line, line[:-(len(line) // 6)])]
    frame = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(pairs)], "line_id long, line string")
    rare = fuzzy_lines._rare_words(frame, 0.8)
    assert sorted((r.a, r.b) for r in fuzzy_lines._near_lines(rare, 0.8).collect()) == [(i, i + 1) for i in range(0, 10, 2)]


def test_similar_lines_of_few_different_words_are_found(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices(["so", "it", "goes"], k=40)) for _ in range(4)]
    lines += [line.replace("so", "thus", 6) for line in lines]
    frame = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    found = {r.node: r.component for r in fuzzy_lines.similar_line_groups(frame).collect()}
    assert all(found[i] == found[i + 4] for i in range(4))


def test_words_of_two_lines_are_listed_once_for_the_pair(spark):
    lines = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e g")], "line_id long, line string")
    checked = fuzzy_lines._verified(spark.createDataFrame([(1, 2)], "a long, b long"), lines, 0.8)
    assert [tuple(r) for r in checked.collect()] == [(1, 2)]
    # Listed again for each word, two long lines would take time by the cube of their length.
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("concat(words_a") == 1


def test_lines_that_differ_in_blanks_are_equal(spark):
    docs = [(1, "one two three four five six"), (2, "one two  three\tfour five six\r\nshort")]
    found = {r.row.doc_id: r.clean_text for r in fuzzy_lines.remove_similar_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: docs[0][1], 2: "short"}


def test_repeated_rows_keep_their_lines(spark):
    text, other = "one two three four five six", "red green blue black white grey"
    docs = [(1, text), (1, text), (None, f"{other}\n{other}"), (None, f"{other}\n{other}")]
    found = fuzzy_lines.remove_similar_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.clean_text, r.n_removed) for r in found) == [(text, 0)] * 2 + [(other, 1)] * 2


def test_classifier_learns_words_and_figures(spark):
    def page(i):  # made up for the test: shouting pages and pages with one bad word are bad
        if i in (7, 8, 14):
            return None if i < 14 else ""
        text = words(60, i)
        return text.upper() + "!!!" if i % 5 == 0 else text + " vile" if i % 5 == 1 else text
    docs = spark.createDataFrame([(i, page(i)) for i in range(1_500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 5 == 1)) for i in range(0, 1_500) if i % 7 < 4], "doc_id long, quality int, toxic int")
    unseen = [r for r in cotraining.judge_pages(docs, labels).collect() if r.row.doc_id % 7 >= 4]
    assert np.mean([r.keep == (r.row.doc_id % 5 > 1) for r in unseen]) > 0.95


def test_unlabelled_pages_and_sources_teach(spark):
    def row(i):  # made up for the test: pages of source s1 shout; only unlabelled ones of them say "vile"
        text = words(60, i)
        bad = i % 2
        return i, (text.upper() + "!!!" + (" vile" if i >= 400 else "")) if bad else text, f"s{bad}"
    docs = spark.createDataFrame([row(i) for i in range(1_200)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    model = cotraining.train(docs.select("doc_id", "text", cotraining.page_facts(docs, ["lang", "source"]).alias("facts")), labels)
    assert model.leans[b"vile"][b"vile"] < 0
    assert len(model.habits) == 1 and model.habits[0]["s0"] > 1 and model.habits[0]["s1"] < -1


def test_page_view_learns_like_one_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3))
    y = (x @ [1.0, -2.0, 0.5] + rng.normal(size=600) > 0).astype(float)
    taught = spark.createDataFrame([(row.tolist(), float(good)) for row, good in zip(x[300:], y[300:])], "figures array<double>, good double").repartition(5)
    found = cotraining._learn_figures(x[:300], y[:300], taught, np.zeros(4))
    assert found == pytest.approx(cotraining.fit_logistic(x, y), abs=1e-3)


def test_terms_are_counted_in_parts(monkeypatch):
    texts, good = [words(20, i, 30) for i in range(40)] + [None, ""], [float(i % 3 == 0) for i in range(42)]
    monkeypatch.setattr(cotraining, "TERMS_HELD", 25)
    counts = cotraining.TermCounts()
    parts = [*counts.add([set(cotraining.text_words(t)) for t in texts], good), counts.take()]
    found: dict[tuple[bytes, float], int] = {}
    for term, verdict, n in (row for part in parts for row in part.itertuples(index=False)):
        found[term, verdict] = found.get((term, verdict), 0) + n
    assert len(parts) > 2
    assert found == {(w.encode(), g): n for w in {w for t in texts for w in (t or "").split()} for g in (0.0, 1.0)
                     if (n := sum(w in (t or "").split() and v == g for t, v in zip(texts, good)))}


def test_text_view_reads_the_same_words_as_the_index(spark):
    texts = ["Ünï çödé A-b_c 12.5 É\n\x7f z", "", None, " \t", "x\u00a0y \u2003 [Q]{r}~`@"]
    found = spark.createDataFrame(list(enumerate(texts)), "at int, t string").select("at", phrase_index.words_of(F.col("t")).alias("w")).collect()
    assert {r.at: r.w for r in found} == {i: [w.decode() for w in cotraining.text_words(t)] for i, t in enumerate(texts)}


def test_a_word_leans_once_by_its_clearest_term():
    leans = {b"spite": {b"spitef-": -3.0, b"spite-": -1.0}, b"kind": {b"kind": 0.5}}
    model = cotraining.PageClassifier(leans, [], np.ones(cotraining.FIGURES + 1))
    pages, = model.reader()(pd.DataFrame({"text": ["Spitefully kind, kind spites", None], "facts": [[], []]}))
    assert pages.margins[:, 0].tolist() == [-3.5, 0] and pages.figures.shape == (2, cotraining.FIGURES)


def test_urls_by_rule_and_reputation(spark):
    urls = [("http://A.Net/x", "a.net", "/x", "net/", "block"), ("http://b.example.net/en/1?q", "b.example.net", "/en/1", "example.net/en/", "allow"),
            ("https://bad.site.com/p", "bad.site.com", "/p", None, "block"), ("https://new.good.com/p#f", "new.good.com", "/p", None, "allow"),
            ("nothing", "", "", None, "allow"), (None, "", "", None, "allow")]
    outcomes = [(f"http://bad.site.com/{i}", 0) for i in range(40)] + [(f"http://h{i % 9}.good.com/{i}", 1) for i in range(90)]
    found = host_reputation.judge_urls(spark.createDataFrame([(u[0],) for u in urls], "url string"), spark.createDataFrame(outcomes, "url string, good int"),
                                       {"net/": "block", "example.net/en/": "allow"})
    assert {(r.row.url, r.host, r.path, r.rule, r.verdict) for r in found.collect()} == set(urls)


def test_host_of_bad_documents_is_blocked(spark, tmp_path):
    ends = ["", "/", ".html", "?page=2", "#top"]
    pages = [(i, f"http://{'bad' if i % 2 else 'fine'}.site{i % 2}.com/en/{1_000 - i}{ends[i % 5]}") for i in range(200)]
    labels = [(1_000 - i, 1 - i % 2, 0) for i in range(160)] + [(i, i % 2, 0) for i in range(200)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.host, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert found == {("bad.site1.com", "block"), ("fine.site0.com", "allow")}


def test_long_transcripts_decode_like_short_ones(spark, monkeypatch):
    # Made up for the test: chats with speaker markers, some missing.
    rng, lines = random.Random(4), []
    for chat in range(60):
        for turn in range(12):
            role = ("user", "assistant")[turn % 2]
            mark = "" if rng.random() < 0.1 else ("User: ", "Bot: ")[turn % 2]
            for k in range(1 + turn % 2 * 2):
                lines.append((chat, turn * 10 + k, (mark if k == 0 else "") + words(4 + 8 * (turn % 2), rng.randrange(999)) + "?."[turn % 2], role, k == 0))
    frame = spark.createDataFrame(lines, "transcript_id long, line_no long, line string, role string, opens boolean")
    model = transcripts.learn_speakers(frame.where("transcript_id < 30"))
    answers = []
    for stretch in (1 << 18, 16):
        monkeypatch.setattr(transcripts, "STRETCH", stretch)
        answers.append({(r.transcript_id, r.line_no): (r.role, r.turn) for r in transcripts.assign_roles(frame.drop("role", "opens"), model).collect()})
    assert answers[0] == answers[1]
    assert np.mean([answers[0][(c, n)][0] == role for c, n, _, role, _ in lines if c >= 30]) > 0.95
    first = transcripts.render_turns(frame.drop("role", "opens"), model).where("transcript_id = 1 and turn = 0").first()
    assert first.rendered == f"<|user|>\n{first.text}\n<|end|>" and not first.text.startswith("User:")


def test_transcripts_without_labels_are_one_turn(spark):
    lines = spark.createDataFrame([(1, 0, "User: hi"), (1, 1, "Bot: well"), (2, 0, None), (None, None, "x")], "transcript_id long, line_no long, line string")
    model = transcripts.learn_speakers(lines.selectExpr("*", "string(null) as role", "false as opens"))
    turns = transcripts.render_turns(lines, model).collect()
    assert {(r.transcript_id, r.turn, r.role) for r in turns} == {(1, 0, "speaker"), (2, 0, "speaker"), (None, 0, "speaker")}
    assert transcripts.render_turns(lines.limit(0), model).count() == 0
