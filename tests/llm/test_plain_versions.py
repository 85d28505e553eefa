"""Corpus operators against plain rewrites of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from paddock.llm import chunk_dedup, host_reputation, mixture, transcripts

DOCS = "doc_id long, text string"


def plain_chunks(text: str) -> list[str]:
    """A text cut after the blanks at which the rolling hash of the 16 bytes before them says so."""
    data, parts, begin = text.encode(), [], 0
    for at in range(len(data) - 1):
        rolled = 0
        for byte in data[max(0, at - 15):at + 1]:
            rolled = (rolled * 2 + int(chunk_dedup.GEAR[byte])) % (1 << 16)
        if data[at] in b" \n" and (rolled >> 4) % chunk_dedup.CHUNK_WORDS == 0:
            parts.append(data[begin:at + 1].decode())
            begin = at + 1
    return [*parts, data[begin:].decode()] if data else []


def test_passages_go_as_in_a_plain_scan(spark):
    rng = random.Random(31)
    passages = [" ".join(f"p{rng.randrange(3_000)}é" for _ in range(60)) for _ in range(30)]
    texts = ["\n".join(rng.sample(passages, rng.randrange(1, 14)) + [f"own{i} " * 3]) for i in range(40)] + ["", passages[0], passages[0]]
    found = chunk_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), DOCS))
    found = {r.row.doc_id: r for r in found.collect()}
    owner: dict[str, int] = {}
    longest = 0
    for doc, text in enumerate(texts):
        parts = plain_chunks(text)
        repeated, here = [], set()
        for part in parts:
            repeated.append(part.strip() in owner or part.strip() in here)
            here.add(part.strip())
        kept, gone = "", 0
        for again, run in itertools.groupby(zip(repeated, parts), key=lambda x: x[0]):
            run = "".join(part for _, part in run)
            if again and len(run.split()) >= chunk_dedup.LEAST_WORDS:
                gone += len(run.split())
            else:
                kept += run
        owners = sorted({owner[p.strip()] for p in parts if p.strip() in owner})
        longest = max(longest, len(owners))
        assert (found[doc].clean_text, found[doc].n_removed) == (kept, gone)
        assert found[doc].first_doc_ids == (owners if gone else None)
        for part in parts:
            owner.setdefault(part.strip(), doc)
    assert longest > 5


def test_decoded_states_are_the_likeliest_of_all_paths():
    rng = np.random.default_rng(6)
    for _ in range(20):
        step, seen = np.log(rng.dirichlet(np.ones(4), 5)), np.log(rng.random((6, 4)))
        model = transcripts.SpeakerModel(["a", "b"], step, {})
        likelihood = lambda path: sum(step[b, s] + row[s] for b, s, row in zip((4, *path), path, seen))
        best = max(itertools.product(range(4), repeat=6), key=likelihood)
        stretches = [seen[:2], seen[2:5], seen[5:]]
        cuts = model.cuts([model.bridge(s) for s in stretches])
        assert tuple(s for part, cut in zip(stretches, cuts) for s in model.path(part, *cut)) == best


def plain_reputation(pages: list[tuple[str, int]]) -> dict[str, dict[str, tuple[float, float]]]:
    """Posterior counts of good and bad pages by suffix, domain and host, each level leaning on the one above."""
    cut = {"suffix": lambda h: h.split(".")[-1], "domain": lambda h: ".".join(h.split(".")[-2:]), "host": lambda h: h}
    overall = (sum(g for _, g in pages) + 1) / (len(pages) + 2)
    above, levels = None, {}
    for level, name in cut.items():
        units: dict[str, list[int]] = {}
        for host, good in pages:
            units.setdefault(name(host), []).append(good)
        parent = {"domain": cut["suffix"], "host": cut["domain"]}.get(level)
        prior = {u: above[parent(u)][0] / sum(above[parent(u)]) if parent else overall for u in units}
        more = [(len(g), sum(g), prior[u]) for u, g in units.items() if len(g) > 1]
        alike = sum((g - n * p) ** 2 - n * p * (1 - p) for n, g, p in more) / sum(n * (n - 1) * p * (1 - p) for n, _, p in more)
        strength = 1 / min(max(alike, 1 / 1_001), 1 / 3) - 1
        above = levels[level] = {u: (sum(g) + strength * prior[u], len(g) - sum(g) + strength * (1 - prior[u])) for u, g in units.items()}
    return levels


def test_reputation_matches_plain_counts(spark):
    rng = random.Random(8)
    hosts = {f"h{i % 3}.site{i % 11}.{('com', 'org')[i % 2]}": rng.random() for i in range(40)}
    pages = [(h, int(rng.random() < hosts[h])) for h in rng.choices(list(hosts), k=500)]
    found = host_reputation.host_reputation(spark.createDataFrame(pages, "host string, good int"))
    for level, expected in plain_reputation(pages).items():
        assert {r[level]: (r.a, r.b) for r in found[level].collect()} == {u: pytest.approx(ab) for u, ab in expected.items()}


def test_bound_follows_the_log_odds_of_a_beta_share(spark):
    shares = [(0.4, 3.0), (1.0, 1.0), (12.5, 2.5), (900.0, 40.0)]
    frame = spark.createDataFrame(shares, "a double, b double")
    found = {(r.a, r.b): r.bound for r in frame.select("a", "b", host_reputation.upper_bound(frame.a, frame.b, 1.645).alias("bound")).collect()}
    for (a, b), value in found.items():
        odds = np.log(np.random.default_rng(1).gamma(a, size=400_000)) - np.log(np.random.default_rng(2).gamma(b, size=400_000))
        assert value == pytest.approx(1 / (1 + math.exp(-(odds.mean() + 1.645 * odds.std()))), abs=0.01)


def test_urls_of_empty_tables(spark):
    pages = spark.createDataFrame([("http://a.com/x", "h"), (None, None), (None, None)], "url string, host string")
    none = spark.createDataFrame([], "url string, good int")
    assert [r.verdict for r in host_reputation.judge_urls(pages, none, {}).collect()] == ["allow"] * 3
    assert host_reputation.judge_urls(pages.limit(0), none, {"com/": "block"}).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_stepwise_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 1, 10, 300, 5_000, 90_000]) for name in ["", "B", "a", "b", "é", "z", None]}
    order = sorted((n for n in sizes if n is not None)) + [None]
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}
    target, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        share = left / sum(weight[n] for n in open_sources)
        full = {n for n in open_sources if 3 * sizes[n] < weight[n] * share}
        for n in full or open_sources:
            target[n] = 3.0 * sizes[n] if full else weight[n] * share
        left -= sum(target[n] for n in full)
        open_sources = open_sources - full if full else set()
    found = mixture.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3)
    assert {r.source: r.target for r in found.collect()} == {n: pytest.approx(t) for n, t in target.items()}
