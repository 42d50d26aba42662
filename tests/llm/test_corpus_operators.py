"""Corpus operators against brute force, on small tables the tests build.

All texts, pages and vectors here are made up for the tests.
"""

import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repasse.llm import ball_tree_search, best_fit_packing, bin_slack_packing, jaccard_join
from repasse.llm import language_id, mixing, permutation_index, pitman_yor, suffix_dedup, tokens, warc
from repasse.llm.stored import stored

DOC = "doc_id long, text string, lang string, source string"


def prose(rng, n, words="lo mi ra ten sol bar dun kel".split()):
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, repeated rows, nulls, empty and long texts."""
    rng = random.Random(3)
    passage, base = prose(rng, 50), prose(rng, 120)
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [prose(rng, 40) + " " + passage + " " + prose(rng, 40) for _ in range(8)]
    texts += [base] * 4 + [base.replace(" ", "  ", 1), base + " end", "start " + base]
    texts += [None, "", "   ", "1 2 3 !", "é" * 300, "x", prose(rng, 20_000)]
    rows = [(k, t, ["aa", "bb", None][k % 3], ["s1", "s2", None][k % 3]) for k, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[6], None, "s1"), (None, None, None, None)]
    return spark.createDataFrame(rows, DOC).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.vocabulary_path()


def test_language_profiles_tell_two_alphabets_apart(spark, docs, empty):
    rows = [(k, "aba cab " * 20 if k % 2 else "xyz zyx " * 20, "ab" if k % 2 else "xy", "") for k in range(8)]
    profiles = language_id.language_profiles(spark.createDataFrame(rows, DOC))
    asked = spark.createDataFrame([(1, "Cab aba", 7), (2, "ZYX", 7), (3, "12", 7), (4, None, 7)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in language_id.identify_language(asked, profiles).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4)] == ["ab", "xy", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.language_profiles(empty)
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}


def test_clean_texts_of_any_script_stay(spark):
    # Made-up texts: short ones of many different Chinese characters, and longer ones in Latin letters.
    rng = random.Random(9)
    han, weights = [chr(0x4E00 + k) for k in range(3_000)], [1 / (k + 30) for k in range(3_000)]
    rows = [(k, "".join(rng.choices(han, weights, k=40)), "zh", "") for k in range(300)]
    rows += [(k, prose(rng, 40), "xx", "") for k in range(300, 400)]
    # No language is near to these.
    odd = [(900, "ωψζ" * 13, None, ""), (901, "1 2 3 !", None, ""), (902, None, "zh", "")]
    docs = spark.createDataFrame(rows + odd, DOC)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(k, lang) for k, _, lang, _ in rows]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()
    assert sorted(r.doc_id for r in kept) == [*range(400), 900]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("together", [1_000, 3])
def test_repeated_strings_are_cut(docs, monkeypatch, keep_first, together):
    monkeypatch.setattr(suffix_dedup, "SORTED_TOGETHER", together)
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    seen, places = {}, []
    for doc_id, data in texts:
        for k in range(len(data) - 199):
            place = seen.setdefault(data[k : k + 200], [])
            place.append((doc_id, k))
    gone = {doc_id: np.zeros(len(data), bool) for doc_id, data in texts}
    for places in seen.values():
        for doc_id, k in places[keep_first:] if len(places) > 1 else []:
            gone[doc_id][k : k + 200] = True
    found = suffix_dedup.remove_repeats(docs, suffix_dedup.Repeats(200, keep_first)).collect()
    kept = {r.doc_id: bytes(r.kept) for r in found}
    for doc_id, data in texts:
        assert kept[doc_id] == np.frombuffer(data, np.uint8)[~gone[doc_id]].tobytes()


def test_longest_previous_factors():
    rng = random.Random(11)
    for length in (1, 3, 8):
        for _ in range(60):
            data = bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(length, 60)))
            strings = [data[k : k + length] for k in range(len(data) - length + 1)]
            shared = lambda a, b: next((n for n in range(length) if a[n] != b[n]), length)
            want = [max((shared(strings[j], s) for j in range(k)), default=0) for k, s in enumerate(strings)]
            found = suffix_dedup.longest_previous_factors(*suffix_dedup.suffix_order(suffix_dedup._strings_of(data, length)))
            assert found.tolist() == want


def test_vector_searches(spark):
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in rng.integers(-9, 9, 6)]) for k in range(200)]
    rows += [(k, rows[0][1]) for k in range(200, 240)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [0.0] * 6), (904, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    queries = vectors.where("vec_id % 20 = 0")
    whole = lambda df: df.selectExpr("vec_id", "transform(vector, x -> cast(x as long)) as vector")
    plain = rows + [(903, [0.0] * 6), (904, [0.0] * 6)]
    # Casting makes NaN zero, so that row is left out before.
    usable = vectors.where("vec_id not in (902)")
    exact = ball_tree_search.largest_inner_products(whole(usable), whole(queries), 20).collect()
    for query, vector in plain:
        if query % 20 == 0:
            scores = [(-np.dot(vector, v), k) for k, v in plain if k != query]
            got = sorted((r.rank, r.vec_id, r.score) for r in exact if r.query_id == query)
            assert got == [(n, k, -s) for n, (s, k) in enumerate(sorted(scores)[:20], 1)]
    near = permutation_index.nearest_by_inner_product(vectors, queries, 20).collect()
    best = {(r.query_id, r.vec_id) for r in exact if r.query_id < 900}
    assert len(best & {(r.query_id, r.vec_id) for r in near}) >= 0.9 * len(best)
    assert not {r.vec_id for r in near} & {900, 901, 902, 903, 904}
    none = vectors.limit(0)
    assert permutation_index.nearest_by_inner_product(none, none).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups(spark, docs, empty, words, percent):
    # Made-up texts that only rows without an id hold: near copies of a document, and of each other.
    text = docs.where("doc_id = 48").first().text
    unnamed = [text + " once", text + " twice", text + " twice"] + [prose(random.Random(8), 99) + end for end in ("", " end")]
    docs = stored(docs.union(spark.createDataFrame([(None, t, None, None) for t in unnamed], DOC)), "test_documents")
    rows = docs.collect()
    sets = {}
    for k, r in enumerate(rows):
        split = (r.text or "").lower().split()
        n = min(words, len(split))
        sets[k] = {tuple(split[k : k + n]) for k in range(len(split) - n + 1)} if n else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a, b in ((a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label = {k: min(label[a], label[b]) if v in (label[a], label[b]) else v for k, v in label.items()}
    found = jaccard_join.near_duplicates(docs, jaccard_join.Similarity(words, percent)).collect()
    ids = {}
    for k, r in enumerate(rows):
        ids.setdefault(label[k], []).append(r.doc_id)
    smallest = {k: min((i for i in group if i is not None), default=None) for k, group in ids.items()}
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter(
        (r.doc_id, len(sets[k]), smallest[label[k]]) for k, r in enumerate(rows)
    )
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_packing_loses_no_token(docs, empty, vocabulary):
    expected = sorted(len(tokens.token_ids(vocabulary, r.text, 2)) for r in docs.collect())
    packed = bin_slack_packing.pack_documents(docs, vocabulary, 256).collect()
    assert sum(r.length for r in packed) == sum(expected)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(sequences) <= sum(expected) / 256 + 3
    assert bin_slack_packing.pack_documents(empty, vocabulary).count() == 0


def test_packed_matrices_round_trip(docs, vocabulary):
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = {}
    for r in best_fit_packing.packed_matrices(docs, vocabulary, capacity=128).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(positions) == 128
        for doc_id, at, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            pieces.setdefault(doc_id, []).append((at, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    for r in docs.collect():
        joined = [x for _, part in sorted(pieces[r.doc_id]) for x in part]
        assert joined == tokens.token_ids(vocabulary, r.text, 2).tolist()


def test_token_ids_equal_those_of_the_tokenizers_library(vocabulary):
    library = pytest.importorskip("tokenizers")
    same = library.Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    rng = random.Random(5)
    parts = ["a", " the", "  ", "\n", "é", "1", "'s", ".", "<|endoftext|>", "\0", "日本", "　"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=12))
        assert tokens.token_ids(vocabulary, text, 2).tolist()[:-1] == same.encode(text, add_special_tokens=False).ids


def test_mix_comes_near_its_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert all(0 <= r.taken <= 2 * r.size and len(r.shards) == r.copies for r in own)
        assert all(0 <= s < 16 for r in own for s in r.shards)
        largest = max(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest / 2 + 1
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.source_targets([100, 100, 0, 1000], mixing.MixPlan()) == pytest.approx([200, 200, 0, 1400])


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", None, "<p>a</p>", "", "é" * 500_000, "<p>a</p>"]
    pages = spark.createDataFrame([(k, f"http://x/{k}\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    archives = warc.write_warc(pages.repartition(2), f"file://{tmp_path}")
    records = {r.record_id: r for r in warc.read_warc(archives).collect()}
    first = {}
    for k, h in enumerate(html):
        record, payload = records[warc.PAGE_ID.format(k)], (h or "").encode()
        to = first.setdefault(payload, k)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == warc.sha1_base32(payload)
        assert record.record_type == ("response" if to == k else "revisit")
        assert record.refers_to == (None if to == k else warc.PAGE_ID.format(to))
        assert record.payload == (payload if to == k else None)


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # Made-up records with only the mandatory fields, as other tools write them.
    http = b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\n"
    records = [
        ("warcinfo", "", b"software: x\r\n", b"software: x\r\n"),
        ("request", "Content-Type: application/http; msgtype=request\r\n", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", b""),
        ("response", "Content-Type: application/http\r\nWARC-Block-Digest: md5:0\r\n", http + b"\r\n<p>", b"<p>"),
        ("response", "Content-Type: application/http\r\nWARC-Payload-Digest: sha1:x\r\n", http + b"Transfer-Encoding: chunked\r\n\r\n0\r\n", b"0\r\n"),
        ("revisit", "Content-Type: application/http\r\n", http + b"\r\n", None),
        ("metadata", "WARC-Target-URI: http://x\r\n", b"", b""),
    ]
    with open(tmp_path / "a.warc.gz", "wb") as file:
        for kind, fields, block, _ in records:
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
            file.write(gzip.compress(head.encode() + block + b"\r\n\r\n"))
    archives = spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz",)], "archive string")
    got = [(r.record_type, r.payload) for r in warc.read_warc(archives).collect()]
    assert got == [(kind, payload) for kind, _, _, payload in records]


def test_damaged_archives_are_noticed(tmp_path):
    good = warc.record_bytes(1, "u", b"abc", warc.sha1_base32(b"abc"), None, "2024-01-31T00:00:00Z")
    assert b"WARC-Date: 2024-01-31T00:00:00Z\r\n" in gzip.decompress(good)
    path = tmp_path / "a"
    path.write_bytes(good + good[:-9])
    with path.open("rb") as file, pytest.raises(ValueError):
        list(warc.read_records(file))


def by_text(rows, texts):
    return {texts[r.doc_id]: r for r in rows if r.doc_id in texts}


def test_probabilities_of_all_texts_add_up_to_one(spark):
    # Made-up words; "new" stands for all that the model never saw.
    rng = random.Random(8)
    known = [" ".join(rng.choices("a b c d".split(), [8, 4, 2, 1], k=rng.randrange(9))) for _ in range(60)]
    words = [*"abcd", "new"]
    asked = dict(enumerate(["", *words, *(f"{v} {w}" for v in words for w in words)]))
    rows = [(k, text, False) for k, text in asked.items()] + [(100, text, True) for text in known]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean").repartition(3)
    chance = {text: 10**r.score for text, r in by_text(pitman_yor.score(docs).collect(), asked).items()}
    one = np.array([chance[w] for w in words])
    # How much one more word after the last changes the probability of a text.
    more = np.array([[chance[f"{v} {w}"] for w in words] for v in words]) / one[:, None]
    longer = np.linalg.solve(np.eye(len(words)) - more, np.ones(len(words)))
    assert chance[""] + one @ longer == pytest.approx(1)


def test_language_model_counts_like_brute_force(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 4_000)
    docs = docs.withColumn("learned", F.col("doc_id") % 7 != 2)
    rows = docs.collect()
    split = [(r, [*re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode().lower()), None]) for r in rows]
    seen = Counter(word for r, words in split if r.learned for word in words)
    total = sum(seen.values())
    expected = sorted(
        (
            -1 if r.doc_id is None else r.doc_id,
            len(words),
            sum(word in seen for word in words),
            total,
            round(sum(math.log10((seen[word] + 1) / (total + len(seen) + 1)) for word in words), 6),
        )
        for r, words in split
    )
    scored = pitman_yor.score(docs).collect()
    assert expected == sorted(
        (-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
        for r in scored
    )
    assert all(r.score < 0 for r in scored)
    again = pitman_yor.score(docs.repartition(5)).collect()
    assert sorted(r.score for r in again) == pytest.approx(sorted(r.score for r in scored))
    nothing = pitman_yor.score(docs.withColumn("learned", F.lit(None).cast("boolean")))
    assert nothing.where("n_known > 0 or train_tokens > 0").count() == 0
    assert pitman_yor.score(empty.withColumn("learned", F.lit(True))).count() == 0


def test_tables_are_drawn_like_customer_by_customer():
    keys = np.arange(1, 20_001, dtype=np.uint64)
    count, mass, discount = 200, 1.5, 0.6
    drawn = pitman_yor.seat(np.full(len(keys), count), np.full(len(keys), mass), discount, keys, 1)
    rng, tables = np.random.default_rng(1), np.ones(20_000)
    for seated in range(1, count):
        tables += rng.random(len(tables)) < mass / (seated - discount * tables + mass)
    assert drawn.mean() == pytest.approx(tables.mean(), rel=0.03)
    assert drawn.std() == pytest.approx(tables.std(), rel=0.06)


@pytest.mark.parametrize("contexts", [("de", "la", "un"), ("zwischen", "pourquoi", "потому")])
def test_language_model_predicts_new_text_better_than_counting(spark, contexts):
    # Made-up text in which each context, short or long, allows only two other words after it.
    rng = random.Random(5)
    after = dict(zip(contexts, [["casa", "mesa"], ["luna", "noche"], ["perro", "libro"]]))
    pairs = [[(a, rng.choice(after[a])) for a in rng.choices(list(after), k=200)] for _ in range(40)]
    texts = [(k, " ".join(w for pair in text for w in pair)) for k, text in enumerate(pairs)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("learned", F.col("doc_id") < 30)
    rows = pitman_yor.score(docs).where("doc_id >= 30").collect()
    assert len(rows) == 10
    assert all(r.score > 0.8 * r.base_score for r in rows)


def test_hash_is_of_kept_bytes():
    data = bytes(range(256)) * 4
    kept, cuts = suffix_dedup.kept_bytes(data, [(0, 1), (500, 2), (501, 5)], 200)
    assert cuts == 2
    assert hashlib.sha256(kept).digest() == hashlib.sha256(data[200:500] + data[705:]).digest()
