"""Document quality by co-training: two classifiers that see different sides of a page teach each other.

One classifier reads the words, the other only facts about the page: its language
and source, and its size, lines, letter case, signs and repetition.  Each round reads
every unlabelled page once; what one classifier is sure about there becomes a training
label for the other.  However many such pages there are, together they weigh no more
than the true labels.  At the end both views, calibrated on labels that neither was
trained on, give one score together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import chain, compress
from math import fsum
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.phrase_index import UPPER
from paddock.session import materialize

#: Labelled pages that training uses at most, drawn by hash; all other pages take part as unlabelled ones.
LABELLED_ROWS = 20_000
ROUNDS = 2
#: Passes at most in which the page view learns from what the other view labelled.
STEPS = 12
#: Terms that a task counts before it hands the counts on, and pages whose words it holds.
TERMS_HELD, PAGES_AT_ONCE = 1 << 20, 256
#: Labelled pages that a language or source must show before its own share of good pages outweighs the overall one.
HABIT_PAGES = 20
#: How sure a view must be, after calibration, to label a page for the other view.
CONFIDENCE = 0.97
#: Standard errors by which a term must lean to good or bad pages to count, and pages it must stand on.
LEAN, TERM_PAGES = 4.0, 5


#: Bytes whose shares describe a page: line ends, capitals, digits, signs, blanks.
KINDS = (b"\n", UPPER.encode(), b"0123456789", b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~", b" \t\n\r\f\v")
#: All other bytes, which are dropped before the kinds are counted.
PLAIN = bytes(set(range(256)) - set(b"".join(KINDS)))
#: Number of figures, each with its square.
FIGURES = 2 * (len(KINDS) + 2)
#: Lengths in bytes of the beginnings of words that count beside whole words.
STEMS = (5, 6, 7, 8)
#: Lower-cases A-Z and blanks out all ASCII but letters and digits, so that splitting gives the words.
WORDS_ONLY = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def text_words(text: str | None) -> list[bytes]:
    """The words of `phrase_index.words_of`, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORDS_ONLY).split()


#: Log-odds for good pages by term, grouped by the term's first `STEMS[0]` bytes.
Leans = dict[bytes, dict[bytes, float]]


@lru_cache(1 << 16)
def word_terms(word: bytes) -> tuple[bytes, ...]:
    """A word and its beginnings, which forms of one word share."""
    return (word, *[word[:size] + b"-" for size in STEMS if len(word) > size])


def text_figures(text: str | None, n_words: int, n_distinct: int) -> np.ndarray:
    """Figures about a page's make-up: size, shares of lines, capitals, digits, signs, blanks and repeated words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    size = len(raw) + 1
    marks = raw.translate(None, PLAIN)
    shares = [((len(marks) - len(marks.translate(None, kind))) / size) ** 0.5 for kind in KINDS]
    figures = np.array([np.log(size) / 5, *shares, 1 - n_distinct / (n_words + 1)])
    return np.concatenate([figures, figures ** 2])


class WordLeans(dict[bytes, float]):
    """For each word, the leaning of its clearest term; words are looked up as they come."""

    def __init__(self, leans: Leans) -> None:
        super().__init__()
        self.leans = leans

    def __missing__(self, word: bytes) -> float:
        if len(self) >= TERMS_HELD:
            self.clear()
        near = self.leans.get(word[:STEMS[0]])
        self[word] = lean = max([near.get(term, 0.0) for term in word_terms(word)], key=abs) if near else 0.0
        return lean


def _loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope, curvature and loss of a logistic regression at `weights`, in columns; parts of the rows add up.

    The last column adds up to the loss.
    """
    x = np.column_stack([x, np.ones(len(x))])
    margin = x @ weights
    p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    loss = np.logaddexp(0, (1 - 2 * y) * margin).sum() / len(weights)
    return np.column_stack([x.T @ (p - y), (x * (p * (1 - p) + 1e-9)[:, None]).T @ x, np.full(len(weights), loss)])


def _descend(sums: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, steps: int, penalty: float = 1e-2) -> np.ndarray:
    """Weights of least loss by Newton's method, given `_loss_sums` at any weights; a step that raises the loss is halved."""
    least, step = np.inf, np.zeros(len(weights))
    for _ in range(steps):
        found = sums(weights - step)
        loss = found[:, -1].sum() + penalty / 2 * ((weights - step) ** 2).sum()
        if loss > least:
            step = step / 2
            continue
        weights, least = weights - step, loss
        step = np.linalg.solve(found[:, 1:-1] + penalty * np.eye(len(weights)), found[:, 0] + penalty * weights)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the constant last."""
    return _descend(lambda weights: _loss_sums(x, y, weights), np.zeros(x.shape[1] + 1), 100)


def _line(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_line(x, weights), -700, 700)))


class PagesRead(NamedTuple):
    """What the page view reads, how far the word view and the page view lean to a good page, and the distinct words."""

    figures: np.ndarray
    margins: np.ndarray
    words: list[set[bytes]]


@dataclass(frozen=True)
class PageClassifier:
    """Both views and the weights that join their margins into one calibrated score."""

    leans: Leans
    #: For each fact about a page, such as its source: log-odds for good pages by value.
    habits: list[dict[str, float]]
    figures: np.ndarray
    joint: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def reader(self) -> Callable[[pd.DataFrame], Iterator[PagesRead]]:
        """Reads pages (text, facts) a few at a time."""
        word_leans = WordLeans(self.leans)

        def read(pages: pd.DataFrame) -> Iterator[PagesRead]:
            for low in range(0, max(len(pages), 1), PAGES_AT_ONCE):
                figures, margins, words = [], [], []
                for text, facts in zip(pages["text"][low:low + PAGES_AT_ONCE], pages["facts"][low:low + PAGES_AT_ONCE]):
                    listed = text_words(text)
                    words.append(set(listed))
                    known = [habit.get(fact, 0.0) for habit, fact in zip(self.habits, facts)]
                    figures.append([*text_figures(text, len(listed), len(words[-1])), *known])
                    margins.append(fsum(map(word_leans.__getitem__, words[-1])))  # the same in any order
                table = np.array(figures).reshape(-1, len(self.figures) - 1)
                yield PagesRead(table, np.column_stack([margins, _line(table, self.figures)]), words)

        return read

    def score(self, text: Column, facts: Column) -> Column:
        """Probability that a text is a good page."""
        @F.pandas_udf("double")
        def good(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            read = self.reader()
            for texts, known in batches:
                parts = [_chance(part.margins, self.joint) for part in read(pd.DataFrame({"text": texts, "facts": known}))]
                yield pd.Series(np.concatenate(parts), dtype="float64")

        return good(text, facts)


def page_facts(docs: DataFrame, columns: Sequence[str]) -> Column:
    """The values of those `columns` that `docs` has, as an array of strings."""
    return F.array(*[F.col(name).cast("string") for name in columns if name in docs.columns]).cast("array<string>")


class TermCounts:
    """On how many good and bad pages each term stands, counted in parts that add up."""

    def __init__(self) -> None:
        self.by_verdict = {0.0: Counter(), 1.0: Counter()}

    def add(self, pages: Iterable[set[bytes]], good: Iterable[float]) -> Iterator[pd.DataFrame]:
        """Counts pages, given by their words, and hands on what is held once it grows large."""
        for words, verdict in zip(pages, good):
            self.by_verdict[verdict].update(set(chain.from_iterable(map(word_terms, words))))
            if sum(map(len, self.by_verdict.values())) > TERMS_HELD:
                yield self.take()

    def take(self) -> pd.DataFrame:
        """The counts held, as (term, good, n); counting starts anew."""
        held, self.by_verdict = self.by_verdict, {0.0: Counter(), 1.0: Counter()}
        return pd.concat([pd.DataFrame({"term": pd.Series(list(c), dtype=object), "good": good, "n": list(c.values())}) for good, c in held.items()])


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = TermCounts()
    for batch in batches:
        yield from counts.add((set(text_words(text)) for text in batch["text"]), batch["good"])
    yield counts.take()


def _learn_terms(own: DataFrame, taught: DataFrame | None = None) -> Leans:
    """Log-odds for good pages of every term that clearly leans one way, from counts (term, good, n).

    Counts of `taught` pages are scaled down to the weight of the `own` ones, which also bounds the terms that
    can lean clearly.  Shares are of terms, not of pages, so terms do not lean to good pages just because those are longer.
    """
    counts = own
    if taught is not None:
        sizes = [float(part.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) for part in (own, taught)]
        counts = own.unionByName(taught.withColumn("n", F.col("n") * min(1.0, sizes[0] / max(sizes[1], 1.0))))
    counts = materialize(counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("n_good")), "term_counts")
    n, n_good = map(float, counts.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum("n_good"), F.lit(0.0))).first())
    share = n_good / max(n, 1.0)
    spread = F.sqrt(F.col("n") * share * (1 - share))
    odds = F.log((F.col("n_good") + 0.5) / (n_good + 1)) - F.log((F.col("n") - F.col("n_good") + 0.5) / (n - n_good + 1))
    kept = counts.where((F.col("n") >= TERM_PAGES) & (F.abs(F.col("n_good") - F.col("n") * share) >= LEAN * spread))
    leans: Leans = {}
    for term, lean in kept.select("term", F.round(odds, 9)).collect():  # bounded by the weight of the labelled pages
        leans.setdefault(bytes(term[:STEMS[0]]), {})[bytes(term)] = lean
    return leans


def _learn_habits(facts: pd.Series, good: np.ndarray) -> list[dict[str, float]]:
    """For each fact, how much the labelled pages with a value lean to good ones, drawn towards 0 for rare values."""
    share, habits = good.mean(), []
    for values in zip(*facts):
        seen = pd.Series(good).groupby(np.array(values, object)).agg(["sum", "count"])
        odds = (seen["sum"] + HABIT_PAGES * share) / (seen["count"] - seen["sum"] + HABIT_PAGES * (1 - share))
        habits.append((np.log(odds) - np.log(share / (1 - share))).to_dict())
    return habits


def _learn_figures(x: np.ndarray, y: np.ndarray, taught: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Weights of the page view from labelled pages and those that the word view `taught` (figures, good).

    Spark adds up slope and curvature over the taught pages.
    """
    scale = min(1.0, len(x) / max(taught.count(), 1))

    def sums(at: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(at), len(at) + 2))
            for batch in batches:
                total += _loss_sums(np.array(batch["figures"].tolist()).reshape(len(batch), -1), batch["good"].to_numpy(), at)
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

        own = _loss_sums(x, y, at)
        added = np.zeros(own.size)
        for place, value in taught.mapInPandas(part, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
            added[place] = value  # one row for each entry
        return own + scale * added.reshape(own.shape)

    return np.round(_descend(sums, weights, STEPS), 9)  # sums differ in their last digits from run to run


def _teacher(model: PageClassifier, trust: list[np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Reads unlabelled pages and gives each view what the other is sure about.

    The word view gets rows (term, good, n), the page view rows (figures, good).  `trust` calibrates both views' margins.
    """
    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, counts, columns = model.reader(), TermCounts(), ["term", "good", "n", "figures"]
        for pages in (part for batch in batches for part in read(batch)):
            by_words, by_page = (_chance(pages.margins[:, [view]], trust[view]) for view in (0, 1))
            sure = np.abs(by_words - 0.5) > CONFIDENCE - 0.5
            yield pd.DataFrame({"term": None, "good": np.round(by_words[sure]), "n": None, "figures": pd.Series(list(pages.figures[sure]), dtype=object)})
            sure = np.abs(by_page - 0.5) > CONFIDENCE - 0.5
            for part in counts.add(compress(pages.words, sure), np.round(by_page[sure])):
                yield part.assign(figures=None)[columns]
        yield counts.take().assign(figures=None)[columns]

    return teach


def draw_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, good, held_out) of at most `LABELLED_ROWS` labelled pages, drawn by the hash of doc_id.

    A page is good (1.0, else 0.0) if its label calls it good and not toxic.  Contradicting and null labels count as none.
    """
    fine = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1.0).otherwise(0.0)
    verdicts = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
                .agg(F.min(fine).alias("good"), F.max(fine).alias("best")).where("good = best"))
    held_out = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)) == 0
    return verdicts.orderBy(F.xxhash64(F.lit("train"), "doc_id"), "doc_id").limit(LABELLED_ROWS).select("doc_id", "good", held_out.alias("held_out"))


def train(docs: DataFrame, labels: DataFrame) -> PageClassifier | None:
    """Fit on `docs` (doc_id, text, facts) and `labels` (doc_id, quality, toxic); None if the labels lack good or bad pages."""
    drawn = F.broadcast(materialize(draw_labels(labels), "drawn_labels"))  # at most LABELLED_ROWS short rows
    labelled = docs.join(drawn, "doc_id").groupBy("doc_id", "good", "held_out").agg(F.min(F.struct("text", "facts")).alias("page"))
    labelled = materialize(labelled.select(F.xxhash64("doc_id").alias("at"), "good", "held_out", "page.*"), "labelled_pages")
    unlabelled = docs.join(drawn, "doc_id", "left_anti").select("text", "facts")

    local = labelled.drop("text").toPandas().sort_values("at", ignore_index=True)
    good, held_out = local["good"].to_numpy(float), local["held_out"].to_numpy(bool)
    if any(len(set(good[part])) < 2 for part in (held_out, ~held_out)):
        return None

    def read(model: PageClassifier) -> tuple[np.ndarray, np.ndarray]:
        """Figures and margins of the labelled pages, in the order of `local`."""
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            read_pages = model.reader()
            for batch in batches:
                figures, margins = (np.concatenate(part) for part in list(zip(*read_pages(batch)))[:2])
                yield pd.DataFrame({"at": batch["at"], "figures": list(figures), "margins": list(margins)})

        found = labelled.mapInPandas(rows, "at long, figures array<double>, margins array<double>").toPandas().sort_values("at")
        return np.array(found["figures"].tolist()), np.array(found["margins"].tolist())

    seen = labelled.where(~F.col("held_out")).select("text", "good")
    own = materialize(seen.mapInPandas(_count_terms, "term binary, good double, n long"), "labelled_terms")
    habits = _learn_habits(local["facts"][~held_out], good[~held_out])
    model = PageClassifier(_learn_terms(own), habits, np.zeros(FIGURES + len(habits) + 1))
    figures, _ = read(model)
    x, y = figures[~held_out], good[~held_out]
    model = replace(model, figures=fit_logistic(x, y))
    for _ in range(ROUNDS):
        _, margins = read(model)
        trust = [fit_logistic(margins[held_out][:, [view]], good[held_out]) for view in (0, 1)]
        taught = materialize(unlabelled.mapInPandas(_teacher(model, trust), "term binary, good double, n long, figures array<double>"), "lessons")
        leans = _learn_terms(own, taught.where("term is not null").select("term", "good", "n"))
        lessons = taught.where("figures is not null").select("figures", "good")
        model = replace(model, leans=leans, figures=_learn_figures(x, y, lessons, model.figures))
    _, margins = read(model)
    return replace(model, joint=fit_logistic(margins[held_out], good[held_out]))


def judge_pages(docs: DataFrame, labels: DataFrame, least: float = 0.5, facts: Sequence[str] = ("lang", "source")) -> DataFrame:
    """`docs` as struct `row`, with `score` (probability of a good page) and `keep` (a score of `least` or more).

    `facts` names columns that tell something about a page; those that `docs` lacks, and null or unknown
    values, tell nothing.  Every row comes back.  Without labels of both kinds nothing can be learnt:
    the score is null and every page is kept.
    """
    known = page_facts(docs, facts)
    model = train(docs.select("doc_id", "text", known.alias("facts")), labels)
    score = model.score(F.col("text"), known) if model else F.lit(None).cast("double")
    return docs.select(F.struct("*").alias("row"), score.alias("score")).withColumn("keep", F.coalesce(F.col("score") >= least, F.lit(True)))
