"""Mixing sources to target weights.

Every source is cut into disjoint random blocks.  How many of its blocks each
output shard gets comes from a splitting tree: the blocks of all sources are
dealt to two halves of the shards by a multivariate hypergeometric draw, then
each half is split again.  The shards therefore hold exactly the blocks that
the mix takes, and each of them is a random sample of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repasse.llm.stored import collect_at_most, stored

WORD = r"[^\x20\x09-\x0D]+"
# Sources whose sizes and quotas the driver may hold.
MAX_SOURCES = 100_000
# Blocks that all sources are cut into together, at least, besides one for each source.
BLOCKS = 65_536
# Words in a shard, about 25 MB of text.
SHARD_WORDS = 4_000_000
# A document's place in its source is a number below this.
_PLACES = 1 << 40


@dataclass(frozen=True)
class MixPlan:
    """What to take: ``weights`` repeat over the sources in order (null last).

    ``share`` of all words is taken in total, no source more than ``repeats``
    times its size.  The mix is dealt to ``shards``, unless that is None one for every
    ``SHARD_WORDS`` words and at least 16.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    repeats: int = 2
    shards: int | None = None
    seed: int = 20

    def shards_for(self, words: float) -> int:
        return self.shards or max(16, -int(-words // SHARD_WORDS))


def source_targets(sizes: list[int], plan: MixPlan) -> list[float]:
    """Words to take of each source.

    Shares follow the weights.  A source that would exceed its limit stops
    there, and the rest is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    limits = [float(plan.repeats * size) for size in sizes]
    weights = [plan.weights[k % len(plan.weights)] for k in range(len(sizes))]
    rest, free = plan.share * sum(sizes), [k for k, size in enumerate(sizes) if size]
    while free:
        unit = rest / sum(weights[k] for k in free)
        full = [k for k in free if unit * weights[k] > limits[k]]
        for k in full or free:
            targets[k] = limits[k] if full else unit * weights[k]
        rest -= sum(limits[k] for k in full)
        free = [k for k in free if k not in set(full)] if full else []
    return targets


def split_blocks(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(
        quotas, int(quotas.sum()) * left // shards, method="marginals"
    )
    return np.concatenate(
        [split_blocks(drawn, left, random), split_blocks(quotas - drawn, shards - left, random)]
    )


def _place(seed: int) -> Column:
    """A document's random place in its source; the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_PLACES))


def _block(place: Column, blocks: Column) -> Column:
    return F.shiftright(place * blocks, 40)


# What the mix tells of every document.
MIXED = ["size", "source_size", "target", "copies", "taken", "shards", "place"]


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """How often the mix takes every document, and into which shards.

    Adds to ``docs`` (``doc_id``, ``text``, ``source`` and any others):

    - ``size``: words of the text (null: 0) and ``source_size``: of its source;
    - ``target``: words to take of its source;
    - ``copies``: how often the document is taken, whole each time, and
      ``taken``: its words times that;
    - ``shards``: the output shard of each copy;
    - ``place``: a random number, by which a shard's documents are shuffled.

    A source's taken words come as near to its target as whole documents
    allow, give or take a small one; identical rows are taken or left together.  Columns of these names in
    ``docs`` are replaced.  An empty table gives an empty one.
    """
    return _mixed(docs.drop(*MIXED), plan)[0].select("doc.*", *MIXED)


def _mixed(docs: DataFrame, plan: MixPlan) -> tuple[DataFrame, int]:
    """The rows of ``docs`` in ``doc``, what the mix tells of them, and the number of shards."""
    # The caller's columns travel as one, so that none meets a name used here.
    sized = docs.select(
        F.struct(*docs.columns).alias("doc"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _place(plan.seed).alias("place"),
    )
    small = stored(sized.select("source", "place", "size"), "mix_sizes")
    sources = _planned_sources(small, plan)
    return _taken(sized, _with_cuts(small, sources), plan)


def _planned_sources(small: DataFrame, plan: MixPlan) -> DataFrame:
    """A row for each source: its size, target, blocks, and rounds over all blocks."""
    totals = small.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = collect_at_most(totals, MAX_SOURCES, "sources")
    # UTF-8 sorts by code point.
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["source_size"] for r in rows]
    targets, all_words = source_targets(sizes, plan), max(1, sum(sizes))
    blocks = max(BLOCKS, 16 * plan.shards_for(sum(targets)))
    planned = [
        (
            k,
            row["source"],
            size,
            target,
            1 + blocks * size // all_words,
            int(target // size) if size else 0,
        )
        for k, (row, size, target) in enumerate(zip(rows, sizes, targets))
    ]
    return small.sparkSession.createDataFrame(
        planned,
        "number int, source string, source_size long, target double, blocks long, rounds int",
    )


def _with_cuts(small: DataFrame, sources: DataFrame) -> DataFrame:
    """Add which documents are taken once more than the full rounds.

    ``cut``: all up to this place.  ``extra``: the one place beyond it whose
    size is nearest to the words then still missing.  Block sizes tell in
    which block the missing words run out; only that block's documents are
    added up one by one.
    """
    placed = (
        small.join(F.broadcast(sources), small["source"].eqNullSafe(sources["source"]))
        .withColumn("block", _block(F.col("place"), F.col("blocks")))
        .withColumn("missing", F.col("target") - F.col("rounds") * F.col("source_size"))
        .groupBy("number", "missing", "block", "place")
        .agg(F.sum("size").alias("words"))
    )
    by_block = Window.partitionBy("number").orderBy("block")
    last = (
        placed.groupBy("number", "missing", "block")
        .agg(F.sum("words").alias("words"))
        .withColumn("before", F.sum("words").over(by_block) - F.col("words"))
        .where("before <= missing and missing < before + words")
        .select("number", "block", "before")
    )
    by_place = Window.partitionBy("number").orderBy("place")
    cuts = (
        placed.join(last, ["number", "block"])
        .withColumn("so_far", F.col("before") + F.sum("words").over(by_place))
        .withColumn("fits", F.col("so_far") <= F.col("missing"))
        .groupBy("number")
        .agg(
            F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), F.min("place") - 1).alias("cut"),
            F.coalesce(F.max(F.when(F.col("fits"), F.col("so_far"))), F.first("before")).alias("got"),
        )
    )
    off = F.abs(F.col("missing") - F.col("got") - F.col("words"))
    extras = (
        placed.join(F.broadcast(cuts), "number")
        .where((F.col("place") > F.col("cut")) & (off < F.col("missing") - F.col("got")))
        .groupBy("number")
        .agg(F.min(F.struct(off, "place"))["place"].alias("extra"))
    )
    return sources.join(cuts, "number", "left").join(extras, "number", "left").select(
        *sources.columns, F.coalesce("cut", F.lit(-1)).alias("cut"), F.coalesce("extra", F.lit(-1)).alias("extra")
    )


def _taken(sized: DataFrame, sources: DataFrame, plan: MixPlan) -> tuple[DataFrame, int]:
    rows = collect_at_most(sources, MAX_SOURCES, "sources")
    # Blocks that the mix takes of each source, the last one perhaps in part.
    last = [max(0, r["cut"]) * r["blocks"] >> 40 for r in rows]
    quotas = np.array(
        [
            r["rounds"] * r["blocks"] + (max(r["cut"], r["extra"]) >= 0) * (block + 1)
            for r, block in zip(rows, last)
        ],
        dtype=np.int64,
    )
    shards = plan.shards_for(sum(r["target"] for r in rows))
    ends = split_blocks(quotas, shards, np.random.default_rng(plan.seed)).cumsum(axis=0)
    kept = ["source_size", "target", "blocks", "rounds", "cut", "extra"]
    plans = sized.sparkSession.createDataFrame(
        [
            (r["source"], *(r[c] for c in kept), block, e)
            for r, block, e in zip(rows, last, ends.T.tolist())
        ],
        "mix_source string, source_size long, target double, blocks long, rounds int, cut long, "
        "extra long, last_block long, ends array<long>",
    )
    # Copy n of block b is number n * blocks + b of the blocks taken.  The
    # extra document goes with the last block.
    extra = F.col("place") == F.col("extra")
    block = F.when(extra & (F.col("place") > F.col("cut")), F.col("last_block"))

    def shard_of(copy: Column) -> Column:
        own = F.when(copy == F.col("rounds"), block)
        number = copy * F.col("blocks") + F.coalesce(own, _block(F.col("place"), F.col("blocks")))
        return F.size(F.filter("ends", lambda end: end <= number))

    again = (F.col("place") <= F.col("cut")) | extra
    mixed = (
        sized.join(F.broadcast(plans), sized["source"].eqNullSafe(plans["mix_source"]))
        .withColumn("copies", F.col("rounds") + again.cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .withColumn("shards", F.transform(F.expr("slice(sequence(0, copies), 1, copies)"), shard_of))
    )
    return mixed, shards


def mixed_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix itself: every taken copy of a document, shard by shard in random order.

    Returns the columns of ``docs``.
    """
    mixed, shards = _mixed(docs, plan)
    copies = mixed.select("doc", "place", F.explode("shards").alias("shard"))
    return (
        copies.repartition(shards, "shard")
        .sortWithinPartitions("shard", F.xxhash64("place", "doc.doc_id"))
        .select("doc.*")
    )
