"""Runs of repeated words against a check of every stretch and period.

All texts are made up for the tests.
"""

import random
from fractions import Fraction

import pytest

from repasse.llm import periodic_runs as pr


def every_run(words, rule):
    runs = set()
    for period in range(1, len(words) // rule.periods + 1):
        start = 0
        while start < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(rule.words, rule.periods * period):
                smaller = any(
                    all(words[i] == words[i - q] for i in range(start + q, end)) for q in range(1, period)
                )
                if not smaller:
                    runs.add((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(runs)


def looping_words(rng, letters):
    words = []
    while len(words) < rng.randrange(10, 120):
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 7))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[: rng.randrange(len(part) + 1)]
    return words


@pytest.mark.parametrize("rule", [pr.RunRule(), pr.RunRule(3, 3), pr.RunRule(12, 5)])
def test_runs_equal_a_check_of_every_stretch(rule):
    rng = random.Random(5)
    for k in range(400):
        words = looping_words(rng, [b"a", b"b", b"c", b"d"][: 1 + k % 4])
        assert pr.runs_of_text(words, rule) == every_run(words, rule)


def test_automaton_finds_the_runs_of_long_loops():
    loop = [b"w%d" % k for k in range(300)]
    words = [b"x"] + loop * 40 + loop[:7] + [b"y"] * 5000
    assert pr.runs_of_text(words, pr.RunRule()) == [(1, 12007, 300), (12008, 5000, 1)]


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(6)
    texts = [" ".join(map(bytes.decode, looping_words(rng, [b"a", b"\xc3\xa9", b"c"]))) for _ in range(60)]
    texts += ["a\tb\n" * 9, "la " * 5, "la " * 6, None, "", "  ", "x y " * 7, texts[0]]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = pr.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    best = pr.most_repeated("runs").alias("best")
    for row in found.select("*", best, pr.runs_digest("runs").alias("digest")).collect():
        words = (texts[row.doc_id] or "").encode().split()
        runs = every_run(words, pr.RunRule())
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (tuple(row.best) if row.best else None) == most


def test_an_empty_table_gives_no_rows(spark):
    assert pr.collapse_runs(spark.createDataFrame([], "text string")).count() == 0
