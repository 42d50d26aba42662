"""Approximate nearest neighbours with a permutation index.

A vector is described by the order in which it sees a fixed set of pivots.
Near vectors see them in a similar order.  Every vector is posted in the
inverted files of its nearest pivots; a query reads the files of its own
nearest pivots, ranks what it finds by how far the pivots are out of place
(Spearman's footrule), and scores the best part exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.llm.stored import cogrouped, stored
from repasse.llm.vectors import FOUND_DDL, even_vectors, few_copies, matrix, nearest_first, ranked
from repasse.runtime import ship_package


@dataclass(frozen=True)
class PermutationIndex:
    """Parameters of the index.

    ``pivots`` vectors are drawn at random; this sample is all that the index
    is fitted on.  Every vector is posted under its ``posted`` nearest pivots,
    and a query reads ``probed`` files.  Out of place are counted the ``compared``
    pivots nearest to the query.  ``rerank`` is the share of a file that is
    scored exactly.  ``block`` bounds the vectors and the queries that
    one task compares.
    """

    pivots: int = 128
    posted: int = 6
    probed: int = 24
    compared: int = 40
    rerank: float = 0.12
    block: int = 20_000


def nearest_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int = 20, index: PermutationIndex = PermutationIndex()
) -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``vector``; nearness is the largest inner
    product, in double precision, and a query never finds its own id.  Vectors
    that are null, all zero or hold null or non-finite components take no
    part.  Equal scores rank by smaller id.  With no vectors or no queries the
    result is empty.
    """
    ship_package(vectors.sparkSession)
    not_zero = F.exists("vector", lambda x: x != 0)
    everything = even_vectors(
        vectors.withColumn("asked", F.lit(False))
        .unionByName(queries.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .where(not_zero)
    )
    candidates = few_copies(everything, k + 1)
    pivots, longest = _drawn_pivots(everything, index)
    if not len(pivots):
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    asked = everything.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    posted = stored(_seen(candidates, pivots, longest, index.posted), "postings")
    return ranked(_searched(posted, _seen(asked, pivots, None, index.probed), k, index), k)


def _drawn_pivots(vectors: DataFrame, index: PermutationIndex) -> tuple[np.ndarray, float]:
    """Random distinct pivots, and the longest vector's length."""
    drawn = vectors.orderBy(F.xxhash64("vec_id")).limit(index.pivots).collect()
    pivots = np.unique(np.array([r["vector"] for r in drawn], dtype=np.float64), axis=0)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    return pivots, float(vectors.agg(F.max(square)).first()[0] or 0.0) ** 0.5


def _lacking(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The further coordinate that makes every vector as long as the longest."""
    return np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))


def _seen(
    vectors: DataFrame, pivots: np.ndarray, longest: float | None, files: int
) -> DataFrame:
    """Add the ``place`` of every pivot in the vector's order, and the ``files`` nearest pivots.

    With ``longest`` given, vectors and pivots get one more coordinate that
    makes them all that long: then the largest inner product is the smallest
    distance.  Queries have 0 there.
    """

    def see(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            own = matrix(rows["vector"], np.float64)
            near = own @ pivots.T
            if longest is not None:
                near += np.outer(_lacking(own, longest), _lacking(pivots, longest))
            order = np.argsort(-near, axis=1, kind="stable")
            places = np.argsort(order, axis=1).astype("<i2")
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": [row.tobytes() for row in own],
                    "places": [row.tobytes() for row in places],
                    "files": pa.array(order[:, :files].tolist(), pa.list_(pa.int32())),
                }
            )

    return vectors.mapInArrow(see, "vec_id long, vector binary, places binary, files array<int>")


def _searched(posted: DataFrame, asked: DataFrame, k: int, index: PermutationIndex) -> DataFrame:
    """Compare every query with the posting files it reads, in blocks of bounded size."""
    asked = stored(asked, "asked")
    files = posted.withColumn("file", F.explode("files")).drop("files")
    readers = asked.withColumn("file", F.explode("files")).drop("files")
    # One row for each pivot.
    sizes = F.broadcast(
        _blocks(files, "part", index.block).join(_blocks(readers, "reader_part", index.block), "file")
    )
    files = _dealt(files.join(sizes, "file"), own="part", every="reader_part")
    readers = _dealt(readers.join(sizes, "file"), own="reader_part", every="part")
    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, vectors, places = _arrays(found)
        by_pivot = np.ascontiguousarray(places.T)
        out = []
        for query, vector, own in zip(*_arrays(wanted)):
            nearest = np.argsort(own)[: index.compared]
            off = np.abs(by_pivot[nearest] - own[nearest, None]).sum(axis=0, dtype=np.int32)
            off[ids == query] = np.iinfo(np.int32).max
            take = min(len(ids), max(10 * k, int(index.rerank * len(ids))))
            near = np.argpartition(off, take - 1)[:take]
            near = near[ids[near] != query]
            scores = (vectors[near] * vector).sum(axis=1)
            best = nearest_first(scores, ids[near], k)
            out.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if len(ids) and out else [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"]
        )

    return cogrouped(files, readers, "file", "part", "reader_part").applyInArrow(
        search, FOUND_DDL.format(score="double")
    )


def _blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
    """How many blocks of at most about ``size`` rows each file needs."""
    return rows.groupBy("file").agg(F.ceil(F.count("*") / size).cast("int").alias(f"{name}s"))


def _dealt(rows: DataFrame, own: str, every: str) -> DataFrame:
    """Put each row in one block of its own table, next to every block of the other."""
    return rows.select(
        "vec_id",
        "vector",
        "places",
        "file",
        F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.col(f"{every}s") - 1)).alias(every),
    )


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and pivot places of the rows."""
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), dtype="<f8")
    places = np.frombuffer(b"".join(rows["places"].to_pylist()), dtype="<i2")
    shape = (rows.num_rows, -1) if rows.num_rows else (0, 0)
    return rows["vec_id"].to_numpy(), vectors.reshape(shape), places.reshape(shape)
