"""A hierarchical Pitman-Yor language model, trained and applied on Spark.

Words are customers of restaurants.  Every word has a restaurant, in which the
words that follow it sit; those that begin a text sit in that of the end token.
The first customer at each table also sits in the parent that all restaurants
share.  The parent's own parent serves every known word, and one unknown word,
alike.

Gibbs sampling seats the customers of one word anew, given the seating of all
others.  Others matter only through the number of tables and customers in each
restaurant, so words are sampled in parallel and these totals are brought up to
date between rounds.  The probabilities that several rounds predict are averaged.

The corpus is cut into blocks of documents.  A pair of words travels once for
each block that has it, to be counted, and its count travels back.  After that
only what is known of single words is exchanged: random numbers are drawn from
the pair itself, so that every block which holds a pair seats it alike, also if
a lost block is sampled again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.llm.packed import (
    SENT_DDL,
    Received,
    answered,
    packed,
    packed_keys,
    sent,
    unpacked,
    unpacked_keys,
)
from repasse.llm.stored import Scratch, cogrouped, stored
from repasse.runtime import ship_package

# Rounds of sampling, and how many of the last are averaged.
ROUNDS, AVERAGED = 4, 3
CONCENTRATION = 1.0
# Ends every text.  No word has the hash of no bytes.
END = xxhash.xxh3_64_intdigest(b"")
# Text in a block; a longer document is a block of its own.
BLOCK_BYTES = 8 << 20
# Tokens for each part of the pairs; words are fewer and need fewer parts.
PART_TOKENS = 1 << 20
WORD_PART_TOKENS = 1 << 22

SCORED_DDL = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the length of each text.

    A-Z are lower-cased, words are separated by ASCII white space, and an end
    token follows every text.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    lengths = np.array([len(words) + 1 for words in split], dtype=np.int64)
    inside = np.ones(lengths.sum(), dtype=bool)
    inside[lengths.cumsum() - 1] = False
    hashes = np.full(len(inside), END, dtype=np.uint64)
    words = [word for words in split for word in words]
    hashes[inside] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return hashes, lengths


def mixed(keys: np.ndarray) -> np.ndarray:
    """Scatter 64-bit keys with the last step of the SplitMix64 generator."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mixed(words ^ mixed(contexts))


def uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    """A random number in [0, 1) for each key, another one for each ``draw``."""
    step = np.uint64(draw * 0x9E3779B97F4A7C15 % 2**64)
    return (mixed(keys + step) >> 11) * 2.0**-53


def successes(count: np.ndarray, chance: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Binomial draws from a uniform number each; those with a large mean by the normal curve."""
    rare = np.minimum(chance, 1 - chance)
    mean = count * rare
    drawn = np.zeros(len(count))
    many, few = np.flatnonzero(mean >= 30), np.flatnonzero(mean < 30)
    # The last bits of a random number serve as another one.
    other = u[many] * 2.0**26 % 1
    normal = np.sqrt(-2 * np.log1p(-u[many])) * np.cos(2 * np.pi * other)
    near = np.rint(mean[many] + normal * np.sqrt(mean[many] * (1 - rare[many])))
    drawn[many] = np.clip(near, 0, count[many])
    # Most draws are 0; the others walk up the distribution.
    none = np.exp(count[few] * np.log1p(-rare[few]))
    some = np.flatnonzero(u[few] >= none)
    few, weight = few[some], none[some]
    n, odds, left, k = count[few], rare[few] / (1 - rare[few]), u[few] - weight, np.zeros(len(few))
    busy = np.arange(len(few))
    while len(busy):
        weight[busy] *= (n[busy] - k[busy]) / (k[busy] + 1) * odds[busy]
        k[busy] += 1
        left[busy] -= weight[busy]
        # With a mean below 30, more than 200 never happen.
        busy = busy[(left[busy] >= 0) & (k[busy] < np.minimum(n[busy], 200))]
    drawn[few] = k
    return np.where(chance > 0.5, count - drawn, drawn)


def seat(customers: np.ndarray, mass: np.ndarray, discount: float, keys: np.ndarray, round_: int) -> np.ndarray:
    """Tables that ``customers`` of one word take, each array element for itself.

    ``mass`` is the weight of a new table.  Customers come one by one at
    first, later in groups of a sixteenth of those seated, among whom the
    chance of a new table hardly changes.  Equal arguments get equal tables.
    """
    # With the most customers first, those still arriving are always at the front.
    order = np.argsort(-customers)
    customers, mass, keys = customers[order], mass[order], keys[order]
    taken = np.minimum(customers, 1).astype(np.float64)
    seated, draw = 1, round_ << 32
    while busy := np.searchsorted(-customers, -seated):
        group = max(1, seated // 16)
        tables = taken[:busy]
        chance = mass[:busy] / (seated - discount * tables + mass[:busy])
        u = uniform(keys[:busy], draw)
        if group == 1:
            tables += u < chance
        else:
            arriving = np.minimum(group, customers[:busy] - seated)
            tables += successes(arriving, chance, u)
        seated += group
        draw += 1
    tables = np.empty(len(order), dtype=np.int64)
    tables[order] = taken
    return tables


def _discount(once: float, twice: float) -> float:
    """The usual estimate from how many kinds were seen once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


@dataclass(frozen=True)
class Totals:
    """Different words and tokens learned from; the parent's tables and customers after a round; discounts."""

    vocabulary: int
    tokens: int
    parent_tables: int
    parent_customers: int
    discount: float
    parent_discount: float

    def base_mass(self) -> float:
        """Weight of a new table in the parent, for each known word and the unknown one."""
        open_tables = CONCENTRATION + self.parent_discount * self.parent_tables
        return open_tables / (self.vocabulary + 1)


@dataclass(frozen=True)
class Words:
    """What a round tells of words: how often each was learned from, its
    ``customers`` and ``parent_tables`` in the parent, and the ``tables`` in its
    own restaurant."""

    n: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    parent_tables: np.ndarray

    def known(self, totals: Totals) -> np.ndarray:
        """The parent's prediction of every word."""
        seats = self.customers - totals.parent_discount * self.parent_tables + totals.base_mass()
        return seats / (CONCENTRATION + totals.parent_customers)

    def open_tables(self, totals: Totals) -> np.ndarray:
        """Weight of all new tables in each word's restaurant."""
        return CONCENTRATION + totals.discount * self.tables

    def seated(self, counts, word, context, keys, totals: Totals, round_: int) -> np.ndarray:
        """Tables of each pair, seated anew given these words."""
        mass = self.open_tables(totals)[context] * self.known(totals)[word]
        return seat(counts, mass, totals.discount, keys, round_)


class Block:
    """The tokens of some documents, and the distinct pairs of words in them, by key."""

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.lengths = row["doc_ids"], unpacked(row["lengths"])
        self.words, self.tokens = unpacked_keys(row["words"]), unpacked(row["tokens"])
        self.learned = np.repeat(unpacked(row["learned"]) > 0, self.lengths)
        # The last token is an end, which also stands before the first.
        context = np.roll(self.tokens, 1)
        keys = pair_keys(self.words[self.tokens], self.words[context])
        self.keys, self.pair_of = np.unique(keys, return_inverse=True)
        # Where each pair stands; any of its places will do.
        place = np.empty(len(self.keys), dtype=np.int64)
        place[self.pair_of] = np.arange(len(keys))
        self.word, self.context = self.tokens[place], context[place]


def _blocks(docs: DataFrame) -> DataFrame:
    def cut(batches):
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            _, starts = np.unique((size.cumsum() - size) // BLOCK_BYTES, return_index=True)
            for start, end in zip(starts, np.append(starts[1:], len(size))):
                rows = batch.slice(start, end - start)
                hashes, lengths = tokens_of(rows["text"].to_pylist())
                words, tokens = np.unique(hashes, return_inverse=True)
                learned = rows["learned"].to_numpy(zero_copy_only=False)
                numbers = {"lengths": lengths, "learned": learned, "tokens": tokens}
                yield pa.record_batch(
                    {
                        "block": [made],
                        "size": [len(tokens)],
                        "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                        "words": [packed_keys(words)],
                        **{name: [packed(column)] for name, column in numbers.items()},
                    }
                )
                made += 1

    ddl = "block long, size long, doc_ids array<long>, words binary, lengths binary, learned binary, tokens binary"
    learned = F.coalesce("learned", F.lit(False)).cast("long").alias("learned")
    return docs.select(F.col("doc_id").cast("long"), "text", learned).mapInArrow(cut, ddl)


def _pair_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """Tell each block how often its pairs were learned from anywhere, and whether it is the first to have one."""

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                counts = np.bincount(block.pair_of, block.learned, len(block.keys)).astype(np.int64)
                yield from sent(row["block"], block.keys, parts, [counts]).to_batches()

    def add(rows: pa.Table) -> pa.Table:
        received = Received(rows)
        learned = np.flatnonzero(received.values[0])
        first = np.zeros(len(received.at), dtype=np.int64)
        first[learned[np.unique(received.at[learned], return_index=True)[1]]] = 1
        return pa.table(received.answers([received.sums(0)[received.at], first]))

    ddl = "block long, part long, values array<binary>"
    return blocks.mapInArrow(send, SENT_DDL).groupBy("part").applyInArrow(add, ddl)


def _own_pairs(blocks: DataFrame, counted: DataFrame) -> DataFrame:
    """The pairs that each block speaks for, being the first to have them.

    A pair seen once has one table in any seating, so these are only added up:
    ``customers`` by word and ``tables`` by context.  Repeated pairs are listed.
    """

    def own(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block, (n, first) = Block(row), answered(counts)
        single, repeated = (np.flatnonzero((first > 0) & some) for some in (n == 1, n > 1))
        size = len(block.words)
        numbers = {
            "n": np.bincount(block.tokens[block.learned], minlength=size),
            "customers": np.bincount(block.word[single], minlength=size),
            "tables": np.bincount(block.context[single], minlength=size),
            "word": block.word[repeated],
            "context": block.context[repeated],
            "counts": n[repeated],
        }
        return pa.table(
            {
                "block": [row["block"]],
                "once": [len(single)],
                "twice": [int((n[repeated] == 2).sum())],
                "words": [row["words"]],
                **{name: [packed(column)] for name, column in numbers.items()},
            }
        )

    binary = ("words", "n", "customers", "tables", "word", "context", "counts")
    ddl = "block long, once long, twice long, " + ", ".join(f"{name} binary" for name in binary)
    return cogrouped(blocks, counted, "block").applyInArrow(own, ddl)


def _round(pairs: DataFrame, before: DataFrame | None, totals: Totals | None, round_: int, parts: int) -> DataFrame:
    """Seat all pairs anew and tell each block the state of its words (:class:`Words`).

    Without a round ``before``, every pair and every word gets one table.
    ``tally`` sums up each part of the words, in one of its rows.
    """

    def seat_pairs(row: dict, words: Words | None) -> pa.Table:
        keys = unpacked_keys(row["words"])
        n, customers, tables, word, context, counts = (
            unpacked(row[name]) for name in ("n", "customers", "tables", "word", "context", "counts")
        )
        taken = np.ones(len(counts), dtype=np.int64)
        if words:
            taken = words.seated(counts, word, context, pair_keys(keys[word], keys[context]), totals, round_)
        customers = customers + np.bincount(word, taken, len(keys))
        tables = tables + np.bincount(context, taken, len(keys))
        return sent(row["block"], keys, parts, [n, customers, tables])

    def first(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield from seat_pairs(row, None).to_batches()

    def again(pairs: pa.Table, words: pa.Table) -> pa.Table:
        return seat_pairs(pairs.to_pylist()[0], Words(*answered(words)))

    def add(rows: pa.Table) -> pa.Table:
        received = Received(rows)
        n, customers, tables = (received.sums(column) for column in range(3))
        parent_tables = np.minimum(customers, 1)
        if totals:
            base = np.full(len(n), totals.base_mass())
            parent_tables = seat(customers, base, totals.parent_discount, received.keys, round_)
        words = [column[received.at] for column in (n, customers, tables, parent_tables)]
        tally = (n > 0, n, parent_tables, customers, customers == 1, customers == 2)
        tallies = [[int(column.sum()) for column in tally]] + [None] * (len(received.blocks) - 1)
        return pa.table({**received.answers(words), "tally": pa.array(tallies, pa.list_(pa.int64()))})

    if before is None:
        seated = pairs.mapInArrow(first, SENT_DDL)
    else:
        seated = cogrouped(pairs, before.drop("tally"), "block").applyInArrow(again, SENT_DDL)
    ddl = "block long, part long, values array<binary>, tally array<long>"
    return seated.groupBy("part").applyInArrow(add, ddl)


def score(docs: DataFrame) -> DataFrame:
    """The log10 probability of every text, under a model of those with ``learned`` set.

    ``docs`` holds ``doc_id``, ``text`` and the boolean ``learned`` (null: not
    learned from).  Returns a row for each of its rows: ``doc_id``, ``n_tokens``
    (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram model) and ``score``.  A null text is empty:
    the end token alone.  With nothing to learn from, every word is unknown.
    """
    ship_package(docs.sparkSession)
    with Scratch() as scratch:
        blocks = scratch.stored(_blocks(docs), "token_blocks")
        size = blocks.agg(F.sum("size")).first()[0] or 0
        counted = scratch.stored(_pair_counts(blocks, 1 + size // PART_TOKENS), "pair_counts")
        rounds: list[tuple[DataFrame, Totals]] = []
        # What only the seating reads is deleted before the texts are scored.
        with Scratch() as seating:
            pairs = seating.stored(_own_pairs(blocks, counted), "own_pairs")
            discount = _discount(*(x or 0 for x in pairs.agg(F.sum("once"), F.sum("twice")).first()))
            for k in range(ROUNDS + 1):
                before, totals = rounds[-1] if rounds else (None, None)
                words = _round(pairs, before, totals, k, 1 + size // WORD_PART_TOKENS)
                words = (scratch if k >= ROUNDS - AVERAGED else seating).stored(words, "words")
                tallies = words.agg(*(F.sum(F.col("tally")[i]) for i in range(6))).first()
                *sums, once, twice = (x or 0 for x in tallies)
                parent_discount = totals.parent_discount if totals else _discount(once, twice)
                rounds.append((words, Totals(*sums, discount, parent_discount)))
        return stored(_judged(blocks, counted, rounds), "text_scores")


def _judged(blocks: DataFrame, counted: DataFrame, rounds: list[tuple[DataFrame, Totals]]) -> DataFrame:
    """Score every document with the mean of what the last rounds predict."""
    totals = [t for _, t in rounds]
    answers = counted.withColumn("round", F.lit(-1))
    for k in range(ROUNDS - AVERAGED, ROUNDS + 1):
        answers = answers.unionByName(rounds[k][0].drop("tally").withColumn("round", F.lit(k)))

    def judge(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(blocks.to_pylist()[0])

        def of_round(k: int) -> list[np.ndarray]:
            return answered(answers.filter(pc.equal(answers["round"], k)))

        counts = of_round(-1)[0]
        many = np.flatnonzero(counts > 1)
        word, context = block.word, block.context
        chance = np.zeros(len(counts))
        before = Words(*of_round(ROUNDS - AVERAGED))
        for k in range(ROUNDS - AVERAGED + 1, ROUNDS + 1):
            words, tables = Words(*of_round(k)), np.minimum(counts, 1)
            tables[many] = before.seated(
                counts[many], word[many], context[many], block.keys[many], totals[k - 1], k
            )
            backoff = words.open_tables(totals[k])[context] * words.known(totals[k])[word]
            chance += (counts - totals[k].discount * tables + backoff) / (CONCENTRATION + words.n[context])
            before = words
        n = before.n[block.tokens]
        base = np.log10((n + 1) / (totals[-1].tokens + totals[-1].vocabulary + 1))
        starts = block.lengths.cumsum() - block.lengths
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, pa.int64()),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat((n > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(starts), totals[-1].tokens),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(chance / AVERAGED)[block.pair_of], starts),
            }
        )

    return cogrouped(blocks, answers, "block").applyInArrow(judge, SCORED_DDL)
