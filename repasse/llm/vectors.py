"""What the vector searches share: usable vectors, dealing out work, nearest lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repasse.llm.stored import stored

FOUND_DDL = "query_id long, vec_id long, score {score}"


def is_usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def even_vectors(vectors: DataFrame) -> DataFrame:
    """Store the usable vectors (``vec_id``, ``vector``), all of one length.

    Shorter ones are filled up with zeros, which changes no inner product.
    Rows without an id can't be reported and are left out; repeated rows
    count once.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & is_usable("vector"))
    usable = stored(usable.select("vec_id", "vector").distinct(), "vectors")
    length = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    zero = F.lit(0).cast(usable.schema["vector"].dataType.elementType)
    return usable.select(
        "vec_id", F.concat("vector", F.array_repeat(zero, length - F.size("vector"))).alias("vector")
    )


def few_copies(vectors: DataFrame, copies: int) -> DataFrame:
    """At most ``copies`` rows of each distinct vector, those with the smallest ids.

    Equal vectors score equally and ties go to the smaller id, so a search for
    ``copies - 1`` nearest besides the query itself can't return any other.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    return (
        vectors.withColumn("copy", F.row_number().over(by_id))
        .where(F.col("copy") <= copies)
        .drop("copy")
    )


def matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """List rows of one length as a matrix."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(column), -1), dtype=dtype)


def nearest_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= floor)
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all lists per query, with ``rank`` from 1."""
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
