"""Exact search for the largest inner products with ball trees.

Vectors are dealt out to shards.  Each shard keeps its vectors in a ball tree;
a ball's centre and radius bound the inner product of everything inside, so a
query skips the balls that can't beat its k-th best score so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repasse.llm.stored import cogrouped
from repasse.llm.vectors import FOUND_DDL, even_vectors, few_copies, matrix, nearest_first, ranked
from repasse.runtime import ship_package

# Vectors in a shard, queries that visit it together, vectors in a leaf.
SHARD = 8_192
QUERIES = 2_048
LEAF = 256
# Vectors that give every query a first k-th score before it visits a shard.
PILOT = 1_024
# Inner products below this are exact in double precision.
_EXACT = 2**53


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors: left rows by right rows."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), dtype=np.int64)
    largest = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    if largest < _EXACT:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


@dataclass
class Ball:
    """A node of the tree; a leaf holds vectors, any other node two balls."""

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> Ball:
        centre = vectors.mean(axis=0)
        radius = float(np.sqrt(((vectors - centre) ** 2).sum(axis=1).max()))
        halves = None
        if len(ids) > LEAF:
            # Split in the middle of the widest direction.
            order = np.argsort(vectors[:, np.argmax(vectors.var(axis=0))], kind="stable")
            parts = np.array_split(order, 2)
            halves = tuple(Ball.build(ids[part], vectors[part]) for part in parts)
        return Ball(ids, vectors, centre, radius, halves)

    def bound(self, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """No vector in the ball has a larger inner product with the query."""
        bound = queries @ self.centre + lengths * self.radius
        return bound + 1e-9 * (np.abs(bound) + lengths * self.radius) + 1e-6


class Search:
    """The best ``k`` of every query while it visits a tree."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int) -> None:
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.as_float = queries.astype(np.float64)
        self.lengths = np.sqrt((self.as_float**2).sum(axis=1))
        # The k-th best score known, from here or elsewhere.
        self.kth = kth
        none = np.empty(0, dtype=np.int64)
        self.best = [(none, none)] * len(queries)

    def visit(self, ball: Ball, active: np.ndarray, bounds: np.ndarray) -> None:
        """Search a ball for the queries ``active``, the more promising half first."""
        active = active[bounds >= self.kth[active]]
        if not len(active):
            return
        if ball.halves is None:
            self._score(ball, active)
            return
        one, other = ball.halves
        first = one.bound(self.as_float[active], self.lengths[active])
        second = other.bound(self.as_float[active], self.lengths[active])
        ahead = first >= second
        self.visit(one, active[ahead], first[ahead])
        self.visit(other, active[~ahead], second[~ahead])
        self.visit(one, active[~ahead], first[~ahead])
        self.visit(other, active[ahead], second[ahead])

    def _score(self, ball: Ball, active: np.ndarray) -> None:
        scores = exact_products(self.queries[active], ball.vectors)
        good = scores >= self.kth[active][:, None]
        good &= ball.ids != self.query_ids[active][:, None]
        for row in np.flatnonzero(good.any(axis=1)):
            query, new = active[row], good[row]
            ids = np.concatenate((self.best[query][0], ball.ids[new]))
            own = np.concatenate((self.best[query][1], scores[row, new]))
            best = nearest_first(own, ids, self.k)
            self.best[query] = ids[best], own[best]
            if len(best) == self.k:
                self.kth[query] = max(self.kth[query], own[best[-1]])


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest scores: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and an integer ``vector`` (array of long);
    scores are exact integers, ties go to the smaller id, and a query never
    finds its own id.  Vectors that are null or hold null components take no
    part; an empty vector counts as all zero.  With fewer than ``k`` others a
    query gets them all.
    """
    ship_package(vectors.sparkSession)
    everything = even_vectors(vectors.unionByName(queries, allowMissingColumns=True))
    asked = everything.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    shards = -(-everything.count() // SHARD) or 1
    groups = -(-asked.count() // QUERIES) or 1
    held = (
        few_copies(everything, k + 1)
        .withColumn("shard", _part(shards))
        .withColumn("query_group", _every(groups))
    )
    asking = (
        _with_first_kth(asked, everything, k)
        .withColumn("query_group", _part(groups))
        .withColumn("shard", _every(shards))
    )

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if found.num_rows and wanted.num_rows:
            tree = Ball.build(found["vec_id"].to_numpy(), matrix(found["vector"], np.int64))
            kth = wanted["kth"].to_numpy().copy()
            search = Search(wanted["vec_id"].to_numpy(), matrix(wanted["vector"], np.int64), kth, k)
            search.visit(tree, np.arange(len(kth)), np.full(len(kth), np.inf))
            rows = [
                (np.full(len(ids), query), ids, scores)
                for query, (ids, scores) in zip(search.query_ids, search.best)
            ]
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = cogrouped(held, asking, "shard", "query_group")
    return ranked(found.applyInArrow(search, FOUND_DDL.format(score="long")), k)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def _every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _with_first_kth(asked: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Add ``kth``: the query's k-th best score among a few vectors, shared by all shards."""
    pilot = vectors.orderBy(F.xxhash64("vec_id")).limit(PILOT).collect()
    pilot_ids = np.array([r["vec_id"] for r in pilot], dtype=np.int64)
    pilot_vectors = np.array([r["vector"] for r in pilot], dtype=np.int64)

    def score(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            kth = np.full(batch.num_rows, np.iinfo(np.int64).min)
            if len(pilot_ids) > k:
                scores = exact_products(matrix(rows["vector"], np.int64), pilot_vectors)
                scores[rows["vec_id"].to_numpy()[:, None] == pilot_ids] = kth[0]
                kth = np.partition(scores, len(pilot_ids) - k, axis=1)[:, len(pilot_ids) - k]
            yield pa.record_batch([*batch.columns, pa.array(kth)], [*batch.schema.names, "kth"])

    return asked.mapInArrow(score, "vec_id long, vector array<long>, kth long")
