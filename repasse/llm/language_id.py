"""Language identification by rank-order profiles.

A language's profile is the ranked list of its most frequent letter n-grams.
A document gets the language whose profile is nearest to its own, by summing
how far each of its n-grams is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repasse.llm.stored import collect_at_most
from repasse.runtime import ship_package

# N-grams in a profile, and the distance of one that a profile lacks.
PROFILE_SIZE = 400
# Languages whose profiles the driver may hold.
MAX_LANGUAGES = 10_000
UNDETERMINED = "und"

# An n-gram of up to three symbols is one number: its symbols are digits to
# this base.  Symbol 1 is a word's edge; letters are their code point plus one.
_BASE = 0x110000 + 2
_CHARS_AT_ONCE = 1_000_000


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three symbols of a text's words, in lower case."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _is_letter()[points]
    symbols = np.where(letters, points.astype(np.int64) + 1, 1)
    # One edge symbol between words, however many other characters stand there.
    inside = np.concatenate(([False], letters[:-1])) | letters
    symbols = np.concatenate(([1], symbols[inside], [1]))
    pairs = symbols[:-1] * _BASE + symbols[1:]
    triples = pairs[:-1] * _BASE + symbols[2:]
    return np.concatenate(
        (symbols[symbols > 1], pairs[pairs != _BASE + 1], triples[symbols[1:-1] > 1])
    )


def ranked_ngrams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """A text's most frequent n-grams, ties in the order of their symbols."""
    grams, counts = np.unique(letter_ngrams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _counted(lang: str, texts: list[str]) -> pa.RecordBatch:
    grams, counts = np.unique(
        np.concatenate([letter_ngrams(t) for t in texts]), return_counts=True
    )
    return pa.record_batch(
        {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts}
    )


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Profiles (``lang``, ``gram``, ``rank`` from 0) from all labelled documents.

    Learns from ``text`` and ``lang``; rows without either are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list[str]] = {}
            chars: dict[str, int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held.setdefault(lang, []).append(text.as_py())
                chars[lang] = chars.get(lang, 0) + len(held[lang][-1])
                if chars[lang] >= _CHARS_AT_ONCE:
                    yield _counted(lang, held.pop(lang))
                    chars.pop(lang)
            for lang, texts in held.items():
                yield _counted(lang, texts)

    ship_package(docs.sparkSession)
    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        labelled.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(by_count) - 1)
        .where(F.col("rank") < size)
        .select("lang", "gram", "rank")
    )


class Profiles:
    """The profiles of all languages, as one table of ranks per n-gram."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int) -> None:
        self.size = size
        self.langs = sorted({lang for lang, _, _ in rows})
        column = {lang: k for k, lang in enumerate(self.langs)}
        self.grams = np.array(sorted({gram for _, gram, _ in rows}), dtype=np.int64)
        # ``size`` stands for an n-gram that the profile lacks.
        self.ranks = np.full((len(self.grams), len(self.langs)), size, dtype=np.int32)
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), column[lang]] = rank

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness, from 0 (nothing shared) to 1 (same ranks)."""
        own = ranked_ngrams(text, self.size) if text and self.langs else ()
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.size)
        off = np.abs(ranks - np.arange(len(own))[:, None])
        distance = np.where(ranks == self.size, self.size, off).sum(axis=0)
        best = int(np.argmin(distance))
        return self.langs[best], float(1 - distance[best] / (self.size * len(own)))


def identify_language(
    docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (closeness, 0 to 1) to every document.

    Only ``text`` is looked at.  A text that is null or has no letter, and any
    text when no language was learned, gives ``und`` with score 0.  Languages
    equally near are taken in alphabetical order.  Columns of these two names
    in ``docs`` are replaced; rows are kept as they are, repeated ones too.
    """
    rows = collect_at_most(profiles, MAX_LANGUAGES * size, "profile entries")
    known = Profiles([(r["lang"], r["gram"], r["rank"]) for r in rows], size)
    docs = docs.drop("lang_pred", "score")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.nearest(text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                [
                    *batch.columns,
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                [*batch.schema.names, "lang_pred", "score"],
            )

    ship_package(docs.sparkSession)
    schema = StructType([*docs.schema]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(identify, schema)


def size_class(text: str) -> Column:
    """The class of a text column's length, which doubles from one class to the next."""
    return F.floor(F.log2(F.greatest(F.length(text), F.lit(1))))


def usual_scores(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Per ``lang``, the median scores of its labelled documents.

    ``by_size`` maps each ``size_class`` to its median, ``least`` is the lowest.
    Short texts, and those in scripts of many letters, score low in their own
    language too.  Only documents found to be in the language of their label count.
    """
    labelled = docs.select("lang", "text").where("lang is not null")
    return (
        identify_language(labelled, profiles, size)
        .where("lang = lang_pred")
        .groupBy("lang", size_class("text").alias("size_class"))
        .agg(F.percentile_approx("score", 0.5).alias("usual"))
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("size_class", "usual"))).alias("by_size"),
            F.min("usual").alias("least"),
        )
    )
