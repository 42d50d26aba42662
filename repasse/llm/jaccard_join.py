"""Near-duplicate documents by an exact Jaccard join of word n-grams.

The Jaccard distance is a metric, and documents are joined region by region:

1. Documents that could be linked share one of their rarest n-grams and are of
   similar size, so each of these n-grams opens a region per band of sizes.
   N-grams of passages that many unrelated documents share are never among the
   rarest, and open none.
2. The first document of a region is its pivot.  The distance of every member
   to the pivot is computed; those near enough are linked to it, which also
   connects them with each other.
3. Only members that are not near the pivot are compared further, and by the
   triangle inequality only with members whose distance to the pivot differs
   by no more than the distance of a link.

Most regions hold a few documents that met by chance.  Their members are first
compared by their smallest hashes, a small part of a set, of which linked sets
share a certain number.  Whole sets are fetched only for the others.

Pairs inside a group of near copies are never listed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repasse.llm.components import connected_components
from repasse.llm.stored import Scratch, cogrouped, stored
from repasse.runtime import ship_package

# Members of a region that one task compares with its pivot, or block by block.
BLOCK = 2_000
# Regions of up to this many members are first compared by their smallest hashes.
SMALL_REGION = 64
# Document ids (8 bytes each) that are sent to every executor instead of moving all texts.
BROADCAST_IDS = 2_000_000

# Odd factors that make an n-gram's hash depend on the order of its words.
_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Similarity:
    """Documents link when they share ``percent`` % of their distinct ``words``-grams."""

    words: int = 5
    percent: int = 80

    def others(self, size: int) -> int:
        """How many n-grams of a set of ``size`` a linked set may lack."""
        return size * (100 - self.percent) // 100

    def common(self, size: int) -> int:
        """How many of its smallest hashes a set surely shares with a linked set of that size."""
        return min(size - self.others(size), 1 + self.others(size) // 2)

    def hashes(self, size: int) -> int:
        """How many of the smallest hashes are looked at."""
        return self.others(size) + self.common(size)

    def rarest(self, size: int) -> int:
        """How many of these, rarest first, must be tried to meet every linked set."""
        smallest_partner = size - self.others(size)
        return self.hashes(size) - self.common(smallest_partner) + 1

    def may_link(self, one: Column, other: Column) -> Column:
        """Whether two sets, given by ``n_shingles`` and ``hashes``, share as many hashes as linked ones do."""
        smaller = F.least(one["n_shingles"], other["n_shingles"])
        lacking = F.floor(smaller * (100 - self.percent) / 100)
        common = F.least(smaller - lacking, 1 + F.floor(lacking / 2))
        alike = 100 * smaller >= self.percent * F.greatest(one["n_shingles"], other["n_shingles"])
        return alike & (F.size(F.array_intersect(one["hashes"], other["hashes"])) >= common)

    def size_class(self, size: Column) -> Column:
        """Linked sets are in the same class or in neighbouring ones."""
        return F.floor(F.log(size) / (math.log(100 / self.percent) + 1e-9))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams, A-Z in lower case.

    A text with fewer words than ``words`` has one n-gram of all of them, one
    without words has none.
    """
    split = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), dtype=np.uint64, count=len(split))
    length = min(words, len(split))
    if not length:
        return hashes
    total = np.full(len(split) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(_FACTORS[0]) + hashes[k : k + len(total)]
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(_FACTORS[1]))


def _shingled(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per document: its text's hash, size and key of its n-gram set, its smallest hashes, how many to try."""

    def shingle(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), similarity.words) for text in batch["text"]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "node": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "hashes": pa.array(
                        [s[: similarity.hashes(len(s))].view(np.int64) for s in sets],
                        pa.list_(pa.int64()),
                    ),
                    "rarest": pa.array([similarity.rarest(len(s)) for s in sets], pa.int32()),
                }
            )

    ddl = "doc_id long, text_hash long, n_shingles long, node binary, hashes array<long>, rarest int"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(shingle, ddl)


def _regions(shingled: DataFrame, similarity: Similarity, scratch: Scratch) -> DataFrame:
    """Who is a member of whose region: ``pivot``, ``node`` and ``members``.

    A pivot may lead the regions of several n-grams; ``members`` is the size of
    the largest one that the node is in.
    """
    sets = (
        shingled.where("node is not null")
        .groupBy("node")
        .agg(F.min(F.struct("n_shingles", "rarest", "hashes")).alias("s"))
        .select("node", "s.*")
    )
    sets = scratch.stored(sets, "shingle_sets")
    postings = sets.select("node", F.explode("hashes").alias("hash"))
    frequent = postings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    # A hash that no other set has is the rarest of all, but leads nowhere.
    tried = (
        postings.join(frequent, "hash")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("n", "hash"))).alias("shared"))
        .join(sets.select("node", "n_shingles", "rarest", F.size("hashes").alias("all")), "node")
        .withColumn("left", F.col("rarest") - F.col("all") + F.size("shared"))
        .where("left > 0")
        .select(
            "node",
            similarity.size_class(F.col("n_shingles")).alias("size_class"),
            F.explode(F.expr("slice(shared, 1, left).hash")).alias("hash"),
        )
    )
    tried = scratch.stored(tried, "region_members")
    # A band holds two neighbouring classes, so linked sets meet in one at least.
    banded = tried.select("node", "hash", F.explode(F.expr("array(size_class, size_class + 1)")).alias("band"))
    pivots = banded.groupBy("hash", "band").agg(F.min("node").alias("pivot"), F.count("*").alias("n"))
    regions = banded.join(pivots.where("n > 1"), ["hash", "band"])
    regions = regions.groupBy("pivot", "node").agg(F.max("n").alias("members"))
    return _without_strangers(scratch.stored(regions, "all_regions"), sets, similarity)


def _without_strangers(regions: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """``regions`` less the members of small ones that can't be linked to any other member.

    A region that loses its pivot gets the next one.
    """
    large = regions.groupBy("pivot").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_REGION).select("pivot")
    member = F.struct("node", "n_shingles", "hashes")
    small = (
        regions.join(large, "pivot", "left_anti")
        .join(sets.select("node", "n_shingles", "hashes"), "node")
        .groupBy("pivot")
        .agg(F.collect_list(member).alias("found"))
    )

    def has_partner(one: Column) -> Column:
        return F.exists("found", lambda other: (one["node"] != other["node"]) & similarity.may_link(one, other))

    kept = F.transform(F.filter("found", has_partner), lambda one: one["node"])
    small = small.select(kept.alias("kept")).where(F.size("kept") > 1)
    small = small.select(F.array_min("kept").alias("pivot"), F.explode("kept").alias("node"), F.size("kept").alias("members"))
    return regions.join(large, "pivot", "left_semi").union(small).groupBy("pivot", "node").agg(F.max("members").alias("members"))


def _sets_of(docs: DataFrame, shingled: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The whole n-gram sets of ``nodes``, made again from one text each."""

    def shingle(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).tobytes() for text in batch["text"]]
            yield pa.record_batch({"node": [xxhash.xxh3_128_digest(s) for s in sets], "set": sets})

    owners = (
        shingled.join(nodes, "node", "left_semi")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"))
    )
    # A text that only rows without an id hold is found by its hash.
    by_hash = F.when(F.col("doc_id").isNull(), F.col("text_hash")).alias("text_hash")
    owners = stored(owners.select("doc_id", by_hash).distinct(), "region_owners")
    ids, hashes = owners.select("doc_id"), owners.where("doc_id is null").select("text_hash")
    if owners.count() <= BROADCAST_IDS:
        ids, hashes = F.broadcast(ids), F.broadcast(hashes)
    # Rows equal in id and text give a set twice, which only repeats a comparison.
    named = docs.join(ids, "doc_id", "left_semi").select("text")
    unnamed = docs.where("doc_id is null").select("text", F.xxhash64("text").alias("text_hash"))
    unnamed = unnamed.join(hashes, "text_hash", "left_semi").dropDuplicates(["text_hash"]).select("text")
    texts = named.union(unnamed).where("text is not null")
    return texts.mapInArrow(shingle, "node binary, set binary")


def _common_counts(one: np.ndarray, owners: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many hashes set ``one`` shares with each of ``n`` sets, given as sorted hashes."""
    first, last = np.searchsorted(hashes, one, "left"), np.searchsorted(hashes, one, "right")
    hits = last - first
    at = np.repeat(first - np.concatenate(([0], hits.cumsum()[:-1])), hits) + np.arange(hits.sum())
    return np.bincount(owners[at], minlength=n)


def _similarities(left: list[bytes], right: list[bytes]):
    """For each left set: the sizes of its intersection and union with every right set."""
    sets = [np.frombuffer(s, dtype=np.uint64) for s in right]
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    owners, hashes = np.repeat(np.arange(len(sets)), sizes)[order], hashes[order]
    for raw in left:
        one = np.frombuffer(raw, dtype=np.uint64)
        common = _common_counts(one, owners, hashes, len(sets))
        yield common, sizes + len(one) - common


def _part(parts: int | Column) -> Column:
    return F.pmod(F.xxhash64("node"), parts).cast("int")


def _pivot_distances(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every member's ``distance`` to its pivot, and whether that is a link (``near``)."""
    parts = regions.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    members = (
        regions.join(parts, "pivot")
        .join(sets, "node")
        .select("pivot", "node", "members", "set", _part(F.col("parts")).alias("part"))
    )
    pivots = parts.join(sets.withColumnRenamed("node", "pivot"), "pivot").select(
        "pivot", "set", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )

    def measure(found: pa.Table, pivot: pa.Table) -> pa.Table:
        common, union = np.zeros(0), np.ones(0)
        if found.num_rows:
            common, union = next(_similarities(pivot["set"].to_pylist(), found["set"].to_pylist()))
        return pa.table(
            {
                "pivot": found["pivot"],
                "node": found["node"],
                "members": found["members"],
                "distance": pa.array(1 - common / union, pa.float64()),
                "near": pa.array(100 * common >= percent * union, pa.bool_()),
            }
        )

    return cogrouped(members, pivots, "pivot", "part").applyInArrow(
        measure, "pivot binary, node binary, members long, distance double, near boolean"
    )


def _further_links(measured: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of members that are not near their pivot, within the window of distances."""
    reach = 1 - percent / 100 + 1e-9
    # Next to its pivot, a member of a region of two has nobody to be compared with.
    measured = measured.where("members > 2")
    far = measured.where("not near")
    windows = far.groupBy("pivot").agg(
        F.min("distance").alias("nearest"), F.ceil(F.count("*") / BLOCK).cast("int").alias("far_parts")
    )
    others = measured.join(windows, "pivot").where(F.col("distance") >= F.col("nearest") - reach)
    sizes = others.groupBy("pivot", "far_parts").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")
    )
    def dealt(rows: DataFrame, own: str, every: str) -> DataFrame:
        """Each row in one block of its own side, next to every block of the other."""
        return rows.join(sizes.select("pivot", "parts", "far_parts"), "pivot").join(sets, "node").select(
            "pivot",
            "node",
            "distance",
            "set",
            _part(F.col(f"{own}s")).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{every}s") - 1)).alias(every),
        )

    def link(one: pa.Table, other: pa.Table) -> pa.Table:
        links = []
        if one.num_rows and other.num_rows:
            names, distances = other["node"].to_pylist(), other["distance"].to_numpy()
            group = np.arange(len(names))
            rows = zip(
                one["node"].to_pylist(),
                one["distance"].to_numpy(),
                _similarities(one["set"].to_pylist(), other["set"].to_pylist()),
            )
            for name, distance, (common, union) in rows:
                near = (100 * common >= percent * union) & (np.abs(distances - distance) <= reach)
                # One link to each group that is not connected yet will do.
                groups, first = np.unique(group[near], return_index=True)
                links += [(name, names[k]) for k in np.flatnonzero(near)[first] if names[k] != name]
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
        a, b = zip(*links) if links else ([], [])
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    left = dealt(far.select("pivot", "node", "distance"), "far_part", "part")
    right = dealt(others.select("pivot", "node", "distance"), "part", "far_part")
    return cogrouped(left, right, "pivot", "part", "far_part").applyInArrow(link, "a binary, b binary")


def _grouped(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Each document's ``doc_id``, ``text_hash``, ``n_shingles``, and ``label`` of its group.

    The label is null for documents without words, which are in no group.
    """
    ship_package(docs.sparkSession)
    shingled = stored(_shingled(docs, similarity), "shingled")
    with Scratch() as scratch:
        regions = stored(_regions(shingled, similarity, scratch), "regions")
    with Scratch() as scratch:
        nodes = regions.select("node").distinct()
        sets = scratch.stored(_sets_of(docs, shingled, nodes, similarity.words), "region_sets")
        measured = scratch.stored(_pivot_distances(regions, sets, similarity.percent), "pivot_distances")
        links = (
            measured.where("near and pivot <> node")
            .select(F.col("pivot").alias("a"), F.col("node").alias("b"))
            .union(_further_links(measured, sets, similarity.percent))
        )
        links = stored(links, "near_links")
    labels = connected_components(links)
    labelled = (
        shingled.select("doc_id", "text_hash", "n_shingles", "node")
        .join(labels, "node", "left")
        .select("doc_id", "text_hash", "n_shingles", F.coalesce("label", "node").alias("label"))
    )
    return stored(labelled, "labelled")


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The group of linked documents that each document belongs to.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles`` (size of
    its n-gram set) and ``component_id``, the smallest id that links lead to,
    its own included.  Documents without words link with nothing; a null id
    never names a group of others.  Repeated rows stay.
    """
    grouped = _grouped(docs, similarity)
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest.where("label is not null"), "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays.

    In a group without ids, one text stays.  Of rows equal in id and text one
    stays, and so do documents without words.
    """
    grouped = _grouped(docs, similarity)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    leaders = grouped.where("label is not null").groupBy("label").agg(first).select("first.doc_id", "first.text_hash")
    leaders = leaders.union(grouped.where("label is null").select("doc_id", "text_hash")).distinct()
    leaders = leaders.select(F.col("doc_id").alias("leader"), F.col("text_hash").alias("leader_hash"))
    # The caller's columns travel as one, so that none meets a name used here.
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("leader")) & (F.col("text_hash") == F.col("leader_hash"))
    return keyed.join(leaders, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("doc.*")
