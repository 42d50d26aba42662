"""What the stages of the corpus pipeline keep; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from repasse.llm import mixing

DOC = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, owner string, extra string, blocks string"


def prose(rng, n, letters="lmnrstaeiou"):
    return " ".join("".join(rng.choice(letters) for _ in range(7)) for _ in range(n))


def documents(spark, texts):
    rows = [(k, t, "aa", "s", t and len(t), "own", "own", "own", "own") for k, t in texts]
    return spark.createDataFrame(rows, DOC)


def test_one_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(1)
    base, alone, unnamed = (prose(rng, 120) for _ in range(3))
    texts = [(5, base), (3, base + " end"), (None, base + " once"), (None, base + " twice"), (8, alone), (8, alone)]
    texts += [(None, unnamed), (None, unnamed + " end"), (None, None), (9, None), (10, "...")]
    docs = documents(spark, texts)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all((r.text_hash, r.owner, r.extra, r.blocks) == ("own",) * 4 for r in rows)
    left = [(r.doc_id, r.text) for r in rows]
    of_unnamed = [t for t in left if t[1] and t[1].startswith(unnamed)]
    assert len(of_unnamed) == 1
    others = [t for t in left if t not in of_unnamed]
    assert sorted(others, key=str) == sorted([(3, base + " end"), (8, alone), (None, None), (9, None), (10, "...")], key=str)


def test_cuts_fall_between_characters(spark):
    rng = random.Random(2)
    # Three-byte characters that differ in their last byte only, so repeats begin and end inside them.
    passage = "".join(rng.choice("一丁丂七丄丅") for _ in range(150))
    texts = [(k, f"{a}{passage}{b}") for k, (a, b) in enumerate([("丁", "丂"), ("丈三上", "丄下不"), ("", ""), ("é", "x")])]
    docs = documents(spark, texts)
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows[0].text == texts[0][1]
    assert rows.keys() == {0, 1, 3}
    for k in (1, 3):
        assert "�" not in rows[k].text and set(rows[k].text) <= set(texts[k][1])
        assert len(rows[k].text) < 12 and rows[k].n_chars == len(rows[k].text)
        assert (rows[k].owner, rows[k].text_hash) == ("own", "own")


def test_a_larger_mix_has_more_shards(spark, monkeypatch):
    rng = random.Random(3)
    docs = documents(spark, [(k, prose(rng, 50)) for k in range(200)])
    assert max(s for r in mixing.mix_sources(docs).collect() for s in r.shards) == 15
    monkeypatch.setattr(mixing, "SHARD_WORDS", 300)
    rows = mixing.mix_sources(docs).collect()
    assert max(s for r in rows for s in r.shards) == 49
    assert {(r.extra, r.blocks) for r in rows} == {("own", "own")}
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
