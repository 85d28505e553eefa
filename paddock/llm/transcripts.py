"""Recovering speaker roles in plain transcripts and rendering them as chat turns.

A hidden Markov model reads a transcript line by line.  Its states are the roles, each
as the first line of a turn or a later one; what it sees of a line is the speaker
marker, the last sign and the length.  The Viterbi path gives the roles.  Long
transcripts are cut into stretches: each stretch is first reduced to its best score
between any two states, which fixes the states at the cuts, and then decoded alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

#: Line numbers decoded together. A stretch has so many lines at most.
STRETCH = 1 << 18
#: Marker words that the model tells apart; rarer ones share one entry.
MARKERS = 1_000
MARKER = r"^\s*(?:[\[<*#|]+\s*)?([A-Za-z]{1,20})\s*(?:[\]>*|]+\s*:?|:)(?:\*+)?\s*"


def line_signs(line: Column) -> dict[str, Column]:
    """What the model sees of a line: marker word, last sign and length, as text; a null line is an empty one."""
    line = F.coalesce(line, F.lit(""))
    last = F.substring(F.rtrim(line), -1, 1)
    return {"marker": F.lower(F.regexp_extract(line, MARKER, 1)),
            "ending": F.when(last.isin("?", ".", "!", ":", ","), last).otherwise(""),
            "size": F.least(F.floor(F.log2(F.length(line) + F.lit(1.0))), F.lit(12)).cast("string")}


@dataclass
class SpeakerModel:
    """Log-probabilities of the next state and of each sign in a state.

    State 2i opens a turn of role i, state 2i + 1 goes on with it.  The last row of
    `step` leads from before the first line.
    """

    roles: list[str]
    step: np.ndarray
    signs: dict[str, dict[str, np.ndarray]]

    def scores(self, lines: Iterable[dict]) -> np.ndarray:
        """Log-probability of each line's signs in every state; an unseen sign says nothing."""
        flat = np.zeros(2 * len(self.roles))
        return np.array([sum((table.get(line[sign], flat) for sign, table in self.signs.items()), flat) for line in lines])

    def bridge(self, scores: np.ndarray) -> np.ndarray:
        """Best score of a stretch, up to a constant, by the state before it and its last state."""
        best = self.step + scores[0]
        for seen in scores[1:]:
            best = (best[:, :, None] + self.step[None, :-1]).max(axis=1) + seen
            best -= best.max()
        return best

    def cuts(self, bridges: list[np.ndarray]) -> list[tuple[int, int]]:
        """The states before and at the end of every stretch on the best path through all of them."""
        best, back = bridges[0][-1], []
        for bridge in bridges[1:]:
            through = best[:, None] + bridge[:-1]
            back.append(through.argmax(axis=0))
            best = through.max(axis=0)
        ends = [int(best.argmax())]
        for came_from in reversed(back):
            ends.append(int(came_from[ends[-1]]))
        ends.reverse()
        return list(zip([len(self.step) - 1, *ends], ends))

    def path(self, scores: np.ndarray, before: int, last: int) -> list[int]:
        """Viterbi path of a stretch between the state before it and its last state."""
        best, back = self.step[before] + scores[0], []
        for seen in scores[1:]:
            through = best[:, None] + self.step[:-1]
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + seen
        states = [last]
        for came_from in reversed(back):
            states.append(int(came_from[states[-1]]))
        return states[::-1]

    def speaker_words(self) -> list[str]:
        """Marker words that open turns rather than stand within them."""
        return sorted(w for w, p in self.signs["marker"].items() if w and p[::2].max() > p[1::2].max())


def _observed(lines: DataFrame) -> DataFrame:
    return lines.withColumns({**line_signs(F.col("line")), "stretch": F.floor(F.col("line_no") / STRETCH)})


def learn_speakers(lines: DataFrame) -> SpeakerModel:
    """Fit by counting over labelled lines (transcript_id, line_no, line, role, opens: first line of a turn).

    Every line counts but those with a null role; the tables of the model are bounded
    by the roles and `MARKERS`.  Without any such line a transcript is one turn of the
    role `speaker`.
    """
    seen = _observed(lines.where("role is not null")).withColumn("state", F.struct("role", "opens"))
    order = Window.partitionBy("transcript_id", "stretch").orderBy("line_no", "line")
    steps = seen.withColumn("before", F.lag("state").over(order)).groupBy("before", "state").count().collect()
    roles = sorted({r.state.role for r in steps}) or ["speaker"]
    at = {(role, opens): 2 * i + (not opens) for i, role in enumerate(roles) for opens in (True, False)}
    step, in_state = np.full((len(at) + 1, len(at)), 0.1), np.zeros(len(at))
    for r in steps:
        state = at[tuple(r.state)]
        step[at[tuple(r.before)] if r.before else -1, state] += r["count"]
        in_state[state] += r["count"]
    if not steps:  # the first line opens, all others go on
        step[-1, 0] = step[0, 1] = step[1, 1] = 1.0
    signs: dict[str, dict[str, np.ndarray]] = {}
    for sign in ("marker", "ending", "size"):
        common = seen.groupBy(sign).count().orderBy(F.desc("count"), sign).limit(MARKERS)
        counts = seen.join(common.select(sign), sign, "left_semi").groupBy(sign, "state").count().collect()
        table: dict[str, np.ndarray] = {}
        for r in counts:
            table.setdefault(r[sign], np.full(len(at), 0.1))[at[tuple(r.state)]] += r["count"]
        signs[sign] = {k: np.log(v / (in_state + 0.1 * len(table))) for k, v in table.items()}
    return SpeakerModel(roles, np.log(step / step.sum(axis=1, keepdims=True)), signs)


def assign_roles(lines: DataFrame, model: SpeakerModel) -> DataFrame:
    """(transcript_id, line_no, line, opens, role, turn) for all `lines` (transcript_id, line_no, line); turns count from 0.

    Line numbers give the order and may have gaps; lines with a null number come
    first, and lines of one number go by their text.  Lines with a null
    transcript_id form one transcript.
    """
    shape = (2 * len(model.roles) + 1, 2 * len(model.roles))
    numbered = lines.select("transcript_id", F.coalesce("line_no", F.lit(-1)).cast("long").alias("line_no"), F.coalesce("line", F.lit("")).alias("line"))
    cells = F.sort_array(F.collect_list(F.struct("line_no", "line", "marker", "ending", "size")))
    stretches = materialize(_observed(numbered).groupBy("transcript_id", "stretch").agg(cells.alias("lines")), "stretches")

    @F.pandas_udf("array<double>")
    def bridges(column: pd.Series) -> pd.Series:
        return pd.Series([model.bridge(model.scores(x)).ravel() for x in column], dtype=object)

    @F.pandas_udf("array<array<int>>")
    def cuts(column: pd.Series) -> pd.Series:
        return pd.Series([[list(c) for c in model.cuts([np.reshape(b["bridge"], shape) for b in parts])] for parts in column], dtype=object)

    @F.pandas_udf("array<array<int>>")
    def decode(column: pd.Series, cut: pd.Series) -> pd.Series:
        out = []
        for part, (before, last) in zip(column, cut):
            states = model.path(model.scores(part), before, last)
            opens = [s % 2 == 0 or s // 2 != b // 2 for s, b in zip(states, [before, *states])]
            out.append([[s // 2, int(o), int(n)] for s, o, n in zip(states, opens, np.cumsum(opens))])
        return pd.Series(out, dtype=object)

    # One small table for each stretch is all that a whole transcript is judged by.
    parts = stretches.select("transcript_id", F.struct("stretch", bridges("lines").alias("bridge")).alias("part"))
    whole = parts.groupBy("transcript_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    cut = whole.select("transcript_id", F.explode(F.arrays_zip(F.col("parts.stretch").alias("stretch"), cuts("parts").alias("cut"))).alias("c"))
    cut = cut.select(F.col("transcript_id").alias("of"), F.col("c.stretch").alias("at"), F.col("c.cut").alias("cut"))
    here = F.col("transcript_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at"))
    decoded = stretches.join(cut, here).select("transcript_id", "stretch", "lines", decode("lines", "cut").alias("states"))
    decoded = materialize(decoded, "decoded")
    before = Window.partitionBy("transcript_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = decoded.select(F.col("transcript_id"), "stretch", F.element_at("states", -1)[2].alias("turns"))
    earlier = earlier.select(F.col("transcript_id").alias("of"), F.col("stretch").alias("at"), F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("earlier"))
    rows = decoded.join(earlier, here).select("transcript_id", "earlier", F.explode(F.arrays_zip("lines", "states")).alias("x"))
    roles = F.array(*map(F.lit, model.roles))
    return rows.select("transcript_id", "x.lines.line_no", "x.lines.line", (F.col("x.states")[1] == 1).alias("opens"),
                       roles[F.col("x.states")[0]].alias("role"), (F.col("earlier") + F.col("x.states")[2] - 1).alias("turn"))


def render_turns(lines: DataFrame, model: SpeakerModel) -> DataFrame:
    """Canonical turns of plain transcripts: transcript_id, turn, role, text and `rendered`.

    `rendered` is `<|role|>`, the text without its speaker marker, and `<|end|>`, on
    lines of their own; a transcript is its turns in order.
    """
    judged = assign_roles(lines, model)
    marked = F.col("opens") & F.lower(F.regexp_extract("line", MARKER, 1)).isin(model.speaker_words())
    line = F.when(marked, F.regexp_replace("line", MARKER, "")).otherwise(F.col("line"))
    turns = (judged.withColumn("line", line).groupBy("transcript_id", "turn", "role")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines")))
    text = F.array_join("lines.line", "\n")
    return turns.select("transcript_id", "turn", "role", text.alias("text"), F.concat(F.lit("<|"), "role", F.lit("|>\n"), text, F.lit("\n<|end|>")).alias("rendered"))
