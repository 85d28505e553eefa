"""Whitening, the prefix trie and repeated strings against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import prefix_trie, repeated_strings, whitening


def test_whitening_matches_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((400, 30)) * np.linspace(3, 0.2, 30) + 0.5
    vectors = [*data.tolist(), data[0].tolist(), None, [None] * 30, [float("nan")] * 30, [float("inf")] * 30]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    found = {r.row.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")).collect()}
    assert sorted(found) == list(range(401)) and found[0].whitened == found[400].whitened
    x = np.floor(256 * data).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([found[i].whitened for i in range(400)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(found[0].explained, values[:-5:-1] / values.sum()) and found[0].identity_error < 1e-9
    assert [found[i].deviation for i in range(400)] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_few_and_odd_vectors(spark):
    kind = "embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], kind)).count() == 0
    one = whitening.whiten(spark.createDataFrame([([1.0, 2.0],)], kind)).first()
    assert (one.n, one.deviation, one.whitened, one.identity_error) == (1, 0, [], None)
    flat = whitening.whiten(spark.createDataFrame([([1.0, 2.0],), ([1.0],), ([],)], kind)).collect()
    assert {r.n for r in flat} == {3} and {len(r.whitened) for r in flat} == {2}
    far = whitening.whiten(spark.createDataFrame([([1e30],), ([0.0],)], kind)).collect()
    assert [r.deviation for r in far] == [None, None]  # beyond a long


def _plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members, after = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                after[turns[:d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[s] for s in after[start]) or 1
        own = (len(members[start]) - 1) * len((start[-1][1] or "").encode()) if start else 0
        saved[start] = own + sum(saved[s] for s in after[start])
    return {(min(m), len(s), min(members[s[:-1]]) if s else None, len(m), len(after[s]), leaves[s], saved[s],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if conversations[c] == s).encode()).hexdigest() if s in conversations.values() else None)
            for s, m in members.items()}


@pytest.mark.parametrize("range_turns", [200_000, 40])
def test_trie_matches_plain_counts(spark, monkeypatch, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(prefix_trie, "ID_RUN", 7)
    rng = random.Random(range_turns)
    said = [("user", "hi"), ("user", ""), ("bot", "é" * 9), ("", "user"), ("us", "erhi")]
    conversations = {i: tuple(said[min(rng.randrange(9), 4)] for _ in range(rng.choice([1, 2, 3, 9]))) for i in range(0, 900, 3)}
    conversations |= {i: (said[0], said[2]) for i in range(1, 900, 3)}  # a third are copies of one
    rows = [(c, k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    encoded = prefix_trie.encode_turns(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, path string"))
    turnless = encoded.limit(1).select(F.lit(-5).cast("long").alias("conv_id"), F.slice("path", 1, 0).alias("path"))
    encoded, conversations = encoded.unionByName(turnless), conversations | {-5: ()}
    nodes = prefix_trie.prefix_trie(encoded).join(prefix_trie.ending_digests(encoded), "ending", "left").drop("ending")
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_trie(conversations)


def test_trie_of_nothing_is_empty(spark):
    nothing = prefix_trie.encode_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert prefix_trie.prefix_trie(nothing).count() == prefix_trie.ending_digests(nothing).count() == 0


def _without_repeats(rows: list[tuple]) -> list[tuple]:
    ident, first = (lambda r: (r[0] is None, r[0] or 0)), {}
    texts = [(ident(r), (r[1] or "").encode()) for r in rows]
    for doc, data in texts:
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], doc), doc)
    out = []
    for (doc, data), row in zip(texts, rows):
        gone = [any(first[data[i:i + 50]] < doc for i in range(max(0, at - 49), min(at, len(data) - 50) + 1)) for at in range(len(data))]
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((row[0], bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs))
    return sorted(out, key=str)


def test_repeated_strings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "STRETCH", 300)  # strings reach over its end
    rng = random.Random(2)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [make(n) for n in (49, 50, 51, 80, 120, 400)]
    rows = [(i, make(rng.randrange(90)) + "".join(rng.choice(passages) + make(rng.randrange(3)) for _ in range(rng.randrange(3)))) for i in range(60)]
    rows += [(70, "a" * 300), (71, "a" * 90 + "b"), (72, "ab" * 60), (73, "ba" * 50), (74, None), (75, ""), (20, passages[5]), (None, passages[4]), (None, passages[4] + "x"), rows[5]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, doc string").repartition(3)
    found = sorted(((r.row.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_strings.remove_repeated_strings(docs).collect()), key=str)
    assert found == _without_repeats(rows) and sum(r[3] for r in found) > 5_000
    assert repeated_strings.remove_repeated_strings(docs.limit(0)).count() == 0
