"""Benchmark passages in documents, against a search for every window.

All texts are made up for the tests.
"""

import random
import re

import pytest

from repasse.llm import decontamination as dec

ITEM = "item_id long, text string"
DOC = "doc_id long, text string, items string, hash string"


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, length=10):
    words, hit, met = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(length, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                met.add(item_id)
    return len(words), hit, met - {None}


@pytest.fixture(scope="module")
def items():
    rng = random.Random(7)
    long = [" ".join(rng.choice(["ba", "Ke", "lü", "x7"]) for _ in range(rng.randrange(10, 30))) for _ in range(12)]
    return [*enumerate(long), (50, "one two three"), (51, "solo"), (52, long[0]), (None, "no id here"), (53, None), (54, "..."), (55, long[1] + "!")]


@pytest.fixture(scope="module")
def texts(items):
    rng = random.Random(8)
    noise = lambda n: " ".join(rng.choice(["ba", "ke", "lü", "x7", "um"]) for _ in range(n))
    planted = [f"{noise(9)}, {items[k][1].upper()} -- {noise(30)}\n{items[k + 1][1]}?" for k in range(8)]
    short = ["One, TWO; three", "one two", "a solo b", "so lo", "No id HERE", None, "", " .,", items[2][1], noise(3000)]
    return planted + short + [noise(k) for k in range(20)]


@pytest.mark.parametrize("most_bytes", [dec.MOST_BYTES_SENT, 4000])
def test_hits_equal_a_search_for_every_window(spark, items, texts, monkeypatch, most_bytes):
    monkeypatch.setattr(dec, "MOST_BYTES_SENT", most_bytes)
    rows = [(k, t, "own", "own") for k, t in enumerate(texts)] + [(None, texts[0], None, None), (0, texts[0], "own", "own")]
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    found = dec.find_contamination(docs, spark.createDataFrame(items, ITEM)).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        n_words, hit, met = expected(texts[row.doc_id or 0], items)
        got = {i for span in row.spans for i in range(span.start, span.end)}
        assert (row.n_words, got, set(row["items"])) == (n_words, hit, met)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_documents_and_spans_are_removed(spark, items, texts):
    rows = [(k, t, f"i{k}", None) for k, t in enumerate(texts)] + [(None, "solo", "x", "y"), (0, texts[0], "i0", None)]
    docs = spark.createDataFrame(rows, DOC)
    found = dec.find_contamination(docs, spark.createDataFrame(items, ITEM))
    clean = [r for r in rows if not expected(r[1], items)[1]]
    by_text = lambda r: str(r)
    left = [tuple(r) for r in dec.without_contaminated_documents(docs, found).collect()]
    assert sorted(left, key=by_text) == sorted(clean, key=by_text)
    cut = dec.without_contaminated_spans(docs, found)
    assert cut.columns == docs.columns
    got = cut.collect()
    assert len(got) == len(rows)
    originals = {r[2]: r[1] for r in rows}
    for row in got:
        _, hit, _ = expected(originals[row["items"]], items)
        assert words_of(row.text) == [w for i, w in enumerate(words_of(originals[row["items"]])) if i not in hit]
        assert hit or row.text == originals[row["items"]]


def test_empty_tables(spark, items):
    no_docs, no_items = spark.createDataFrame([], DOC), spark.createDataFrame([], ITEM)
    assert dec.find_contamination(no_docs, spark.createDataFrame(items, ITEM)).count() == 0
    docs = spark.createDataFrame([(1, "one two three", "", ""), (2, None, "", "")], DOC)
    found = dec.find_contamination(docs, no_items)
    assert sorted((r.doc_id, r.n_words, r.spans, r["items"]) for r in found.collect()) == [(1, 3, [], []), (2, 0, [], [])]
    assert dec.without_contaminated_documents(docs, found).count() == 2
