"""Stretches of text that repeat a few words over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are identical)
that is several periods long and that no neighbouring word extends.  Texts that
got stuck in a loop have them; ordinary prose has none.

The runs of a passage come from its suffix automaton.  Each state stands for
strings of words that end at the same places, and its links lead to shorter ones.
As the words are appended one by one, the path from the newest prefix to the root
is coloured with the newest place.  Its old colours tell, for each length, where
that many words last ended before.  Two ends ``q`` apart that share at least ``q``
words make a square, and all the words they share make the run.  Link-cut trees
keep the path in few pieces, so a passage of n words takes about n log n steps.

Only passages in which some words recur nearby are given to the automaton.  A
comparison of word groups finds them, and misses no run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repasse.runtime import ship_package

ADDED = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


@dataclass(frozen=True)
class RunRule:
    """A run has at least ``words`` words and ``periods`` (3 or more) times its period."""

    words: int = 6
    periods: int = 4

    def __post_init__(self) -> None:
        if self.periods < 3 or self.words < self.periods:
            raise ValueError("a run needs at least 3 periods, and as many words")


class SuffixAutomaton:
    """All strings of words of a passage, one state for those that end at the same places."""

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, following = [0], [-1], [{}]
        # The state of each prefix.
        self.prefixes = []
        last = 0
        for word in words:
            state = len(self.length)
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            following.append({})
            self.prefixes.append(state)
            at, last = last, state
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = self.link[at]
            if at < 0:
                continue
            longest = following[at][word]
            if self.length[longest] > self.length[at] + 1:
                # Only its shorter strings end here too; they get a state of their own.
                shorter = len(self.length)
                self.length.append(self.length[at] + 1)
                self.link.append(self.link[longest])
                following.append(dict(following[longest]))
                self.link[longest] = shorter
                while at >= 0 and following[at].get(word) == longest:
                    following[at][word] = shorter
                    at = self.link[at]
                longest = shorter
            self.link[state] = longest


class ColouredPaths:
    """A tree whose paths to the root can be coloured, in pieces of one colour.

    A piece is a splay tree ordered by depth.  ``above`` leads from its top to
    the node that the piece hangs from, ``colour`` is kept at its top.
    """

    def __init__(self, parents: list[int]) -> None:
        self.above = list(parents)
        self.children = ([-1] * len(parents), [-1] * len(parents))
        self.colour = [-1] * len(parents)

    def _is_top(self, node: int) -> bool:
        above = self.above[node]
        return above < 0 or (self.children[0][above] != node and self.children[1][above] != node)

    def _rotate(self, node: int) -> None:
        above = self.above[node]
        side = int(self.children[1][above] == node)
        if not self._is_top(above):
            over = self.above[above]
            self.children[int(self.children[1][over] == above)][over] = node
        else:
            self.colour[node] = self.colour[above]
        self.above[node] = self.above[above]
        inner = self.children[1 - side][node]
        self.children[side][above] = inner
        if inner >= 0:
            self.above[inner] = above
        self.children[1 - side][node] = above
        self.above[above] = node

    def _to_top(self, node: int) -> None:
        while not self._is_top(node):
            above = self.above[node]
            if not self._is_top(above):
                over = self.above[above]
                same_side = (self.children[0][above] == node) == (self.children[0][over] == above)
                self._rotate(above if same_side else node)
            self._rotate(node)

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root; returns its old colours, each with its deepest node."""
        old, below = [], -1
        while node >= 0:
            self._to_top(node)
            old.append((self.colour[node], node))
            deeper = self.children[1][node]
            if deeper >= 0:
                self.colour[deeper] = self.colour[node]
            self.children[1][node] = below
            below, node = node, self.above[node]
        self.colour[below] = colour
        return old


def runs_of_passage(words: list[int], rule: RunRule) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and period."""
    automaton = SuffixAutomaton(words)
    paths = ColouredPaths(automaton.link)
    ends = {}
    for end, prefix in enumerate(automaton.prefixes):
        for before, state in paths.recolour(prefix, end):
            period, shared = end - before, automaton.length[state]
            if before >= 0 and shared + period >= max(rule.words, rule.periods * period):
                # A run is met again with each word it grows by.
                ends[end + 1 - shared - period, period] = end + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def looping_passages(words: np.ndarray, rule: RunRule) -> list[tuple[int, int]]:
    """First word and end of passages that hold all runs of a text, in order and apart.

    In a run of period q, every group of words after the first q + group - 1
    words also ended q words before.  What is left of a run then is at least
    (periods - 1) * q - group + 1 long, so groups that recur only at greater
    distances than that allows are no part of a run.
    """
    group = min(rule.words - 1, 2 * rule.periods - 2)
    if len(words) < rule.words:
        return []
    mixed = np.zeros(len(words) - group + 1, dtype=np.uint64)
    for k in range(group):
        mixed = (mixed ^ words[k : k + len(mixed)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    again = mixed[order[1:]] == mixed[order[:-1]]
    # Distance from the end of each group of words to where it last ended.
    distance = np.full(len(words), np.iinfo(np.int64).max)
    distance[order[1:][again] + group - 1] = (order[1:] - order[:-1])[again]
    inside = distance < len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        starts, ends = edges[::2], edges[1::2]
        longest_period = (ends - starts + group - 1) // (rule.periods - 1)
        allowed = np.zeros(len(words), dtype=np.int64)
        allowed[inside] = np.repeat(longest_period, ends - starts)
        near = inside & (distance <= allowed)
        if near.sum() == inside.sum():
            break
        inside = near
    passages = []
    for start, end, period in zip(starts.tolist(), ends.tolist(), longest_period.tolist()):
        start = max(0, start - period - group + 1)
        while passages and passages[-1][1] >= start:
            start = min(start, passages.pop()[0])
        passages.append((start, end))
    return passages


def runs_of_text(words: list[bytes], rule: RunRule) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a text, by start and period."""
    if len(words) < rule.words:
        return []
    codes = pd.factorize(np.array(words, dtype=object))[0]
    return [
        (start + at, length, period)
        for start, end in looping_passages(codes, rule)
        for at, length, period in runs_of_passage(codes[start:end].tolist(), rule)
    ]


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds beyond its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return [words[at] for at in np.flatnonzero(kept).tolist()]


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Find the runs of every text and keep one period of each.

    Words are parted by ASCII white space.  Adds to ``docs`` (``text`` and any
    other columns), replacing columns of these names: ``runs``, by start and
    period, ``start`` counting words from 0, and ``collapsed``, the remaining words
    joined by one space.  A null text has no words; each row is looked at by itself.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("runs", "collapsed")

    def collapse(batches):
        for batch in batches:
            found, collapsed = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                runs = runs_of_text(words, rule)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                collapsed.append(b" ".join(without_repetitions(words, runs)).decode())
            run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.record_batch(
                [*batch.columns, pa.array(found, pa.list_(run)), pa.array(collapsed, pa.string())],
                [*batch.schema.names, "runs", "collapsed"],
            )

    return docs.mapInArrow(collapse, StructType([*docs.schema, *StructType.fromDDL(ADDED)]))


def runs_digest(runs: str) -> F.Column:
    """SHA-256 of a line ``start,length,period`` for each run."""
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return F.sha2(F.array_join(lines, ""), 256)


def most_repeated(runs: str) -> F.Column:
    """The run with the most periods, null if there is none; of equals the first, then the one of smallest period."""

    def better(best: F.Column, run: F.Column) -> F.Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), better)
