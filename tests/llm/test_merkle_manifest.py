"""Merkle trees and proofs against plain recursion over lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from repasse.llm import merkle_manifest as mm

ROW = "doc_id long, lang string, text string, root string, block string"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over ``nodes``, and for each of them the digests beside its path."""
    proofs, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            if at ^ 1 < len(nodes):
                proofs[leaf].append(nodes[at ^ 1])
        nodes = [h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        where = [at // 2 for at in where]
    return nodes[0], proofs


def expected(rows):
    """For each row: its leaf, subroot, root and siblings."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = []
    for lang in langs:
        own = sorted(((r[0] is not None, r[0] or 0, record(r[0], lang, r[2])) for r in rows if r[1] == lang))
        groups.append((own, *tree([leaf for *_, leaf in own])))
    root, above = tree([subroot for _, subroot, _ in groups])
    return sorted(
        (leaf, subroot, root, "".join(proof + upper))
        for (own, subroot, proofs), upper in zip(groups, above)
        for (*_, leaf), proof in zip(own, proofs)
    )


@pytest.mark.parametrize("sizes", [[1], [3, 1, 0], [700, 256, 2, 257, 5]])
def test_trees_equal_recursion_and_tell_changed_rows(spark, sizes):
    names = [None, "zz", "é", "aa", ""]
    rows = [(17 * k % 1009, names[g], f"t{k}" if k % 5 else None, "own", None) for g, n in enumerate(sizes) for k in range(n)]
    if len(sizes) > 3:
        rows += [rows[0], rows[0], (None, None, "no id", "own", None), (None, "aa", None, "own", None)]
    docs = spark.createDataFrame(rows, ROW).repartition(3)
    docs = docs.withColumn("digest", mm.record_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    changed = F.when(F.col("doc_id") % 7 == 0, F.lit("changed")).otherwise(F.col("text"))
    docs = docs.withColumn("received", mm.record_digest(F.col("doc_id"), F.col("lang"), changed))
    found = mm.dataset_manifest(docs, "lang", "doc_id").withColumn("led_to", mm.root_from("received")).collect()
    got = sorted((r.digest, r.subroot, r.root, r.siblings + r.group_siblings) for r in found)
    assert got == expected(rows)
    for r in found:
        assert (r.led_to == r.root) == (r.doc_id is None or r.doc_id % 7 != 0)


def test_an_empty_dataset_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], ROW).withColumn("digest", mm.record_digest(F.col("text")))
    assert mm.dataset_manifest(docs, "lang", "doc_id").count() == 0
