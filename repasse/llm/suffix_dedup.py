"""Removing byte strings that repeat across a corpus, by suffix order.

A suffix array and its longest-previous-factor array tell for every position how
long a string from there on also begins at an earlier position.  Where that is at
least ``length``, the string is a later copy and goes; the first one stays.

Sorting every suffix of a corpus together isn't needed for strings of at least
``length`` bytes:

1. Every such string has a signature, the smallest hash of the short grams in
   it.  A text falls into runs of neighbouring strings with one signature.
2. A run whose signature is unique holds no repeated string.  A run that as a
   whole occurs again holds nothing else.  Both are settled by counting.
3. Runs that share a signature but differ, such as those at the edges of a
   copied passage, are brought together and their suffixes sorted.  Where too
   many share one signature, they are split again by longer grams, at last by
   the strings themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repasse.llm.stored import joined_evenly, stored
from repasse.runtime import ship_package

# Bytes in the grams of a signature, and in those that split large groups.
GRAM, FINER_GRAM = 32, 176
# Strings of a text looked at together, and the bits that hold a place among them.
SEGMENT = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
# Neighbours in suffix order whose bytes are compared at once.
COMPARED_TOGETHER = 1 << 16
# Runs whose suffixes one task sorts together.
SORTED_TOGETHER = 1_000

# A piece of a text: the document, the text's hash, and where the piece begins.
PIECE = ["owner", "text_hash", "at"]
RUN_DDL = (
    "owner long, text_hash long, at long, start long, strings int, signature long, content long"
)


@dataclass(frozen=True)
class Repeats:
    """What counts as repeated: strings of ``length`` bytes that occur more than once.

    With ``keep_first`` the first copy (smallest document id, then position)
    stays; otherwise all copies go.  With ``whole_characters`` a UTF-8 character
    that a repeated string holds only in part stays.
    """

    length: int = 200
    keep_first: bool = True
    whole_characters: bool = False


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(1).integers(0, 2**64, size=256, dtype=np.uint64)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position, from sums that roll along."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    inverse = np.uint64(pow(int(factor), -1, 2**64))
    powers = np.ones(len(data), dtype=np.uint64)
    powers[1:] = factor
    undo = np.ones(len(data), dtype=np.uint64)
    undo[1:] = inverse
    sums = np.cumsum(_byte_values()[data] * np.multiply.accumulate(powers))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), sums))
    count = len(data) - gram + 1
    hashes = (sums[gram:] - sums[:count]) * np.multiply.accumulate(undo)[:count]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def text_runs(
    data: bytes, length: int, gram: int = GRAM
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, and signature of each run in a text.

    Strings whose smallest gram is the same one, the leftmost of equals, make
    a run.  Long texts are looked at in segments.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for at in range(0, len(data) - length + 1, SEGMENT):
        segment = np.frombuffer(data[at : at + SEGMENT + length - 1], dtype=np.uint8)
        hashes = _gram_hashes(segment, gram)
        # The place in the low bits tells equal grams apart.
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        smallest = _smallest_in_windows(placed, length - gram + 1)
        changes = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
        edges = np.concatenate(([0], changes, [len(smallest)]))
        signatures = hashes[smallest[edges[:-1]] & _PLACE]
        found.append((edges[:-1] + at, np.diff(edges), signatures))
    starts, strings, signatures = (np.concatenate(part) for part in zip(*found))
    return starts, strings, signatures


def _all_runs(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """The runs of every piece; ``start`` counts from the beginning of the text."""

    def cut(batches):
        for batch in batches:
            own = []
            for owner, text_hash, at, data in zip(*(c.to_pylist() for c in batch.columns)):
                starts, strings, signatures = text_runs(data, length, gram)
                ends = starts + strings + length - 1
                contents = [
                    xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
                ]
                ids = np.full((3, len(starts)), [[owner], [text_hash], [at]], dtype=np.int64)
                own.append((*ids, starts + at, strings, signatures, np.array(contents, np.uint64)))
            *ids, starts, strings, signatures, contents = (np.concatenate(c) for c in zip(*own))
            yield pa.record_batch(
                [*ids, starts, strings.astype(np.int32), signatures.view(np.int64), contents.view(np.int64)],
                [*PIECE, "start", "strings", "signature", "content"],
            )

    return pieces.select(*PIECE, "data").mapInArrow(cut, RUN_DDL)


def suffix_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of ``strings``, and how many first bytes each shares with the one before it.

    ``strings`` are suffixes cut to one length, in the order of their positions.
    """
    order = np.argsort(strings, kind="stable")
    width = strings.dtype.itemsize
    shared = np.zeros(len(order), dtype=np.int64)
    for at in range(1, len(order), COMPARED_TOGETHER):
        rows = strings[order[at - 1 : at + COMPARED_TOGETHER]]
        # Most neighbours are copies, and equal strings are found faster than the first difference.
        shared[at : at + len(rows) - 1] = width
        differ = np.flatnonzero(rows[1:] != rows[:-1])
        one, other = (r.view(np.uint8).reshape(-1, width) for r in (rows[differ], rows[differ + 1]))
        shared[at + differ] = (one != other).argmax(axis=1)
    return order, shared


def longest_previous_factors(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each string, how many of its first bytes an earlier string begins with.

    In suffix order, the earlier string that shares most with one is either the
    nearest before it or the nearest after it that has a smaller position.  What
    two strings share is the least that neighbours between them share.
    """
    # Both ends of the order are closed by a position smaller than all.
    position = np.concatenate(([-1], order, [-1]))
    longest = np.zeros(len(position), dtype=np.int64)
    before, after = np.concatenate(([0], shared, [0])), np.concatenate((shared, [0, 0]))
    for step, common in ((-1, before), (1, after)):
        smaller = np.arange(len(position)) + step
        smaller[[0, -1]] = 0, len(position) - 1
        common[0] = 0
        larger = np.flatnonzero(position[smaller] > position)
        while len(larger):
            # Everything up to the next one's own smaller position is larger too.
            following = smaller[larger]
            common[larger] = np.minimum(common[larger], common[following])
            smaller[larger] = smaller[following]
            larger = larger[position[smaller[larger]] > position[larger]]
        longest = np.maximum(longest, common)
    factors = np.empty(len(order), dtype=np.int64)
    factors[order] = longest[1:-1]
    return factors


def repeated_strings(strings: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which strings occur more than once, or with ``keep_first`` occurred earlier."""
    width = strings.dtype.itemsize
    order, shared = suffix_order(strings)
    repeated = longest_previous_factors(order, shared) == width
    if not keep_first:
        # Counted from the end, the strings that occur again are those that occurred earlier.
        repeated |= longest_previous_factors(len(order) - 1 - order, shared)[::-1] == width
    return repeated


def _strings_of(data: bytes, length: int) -> np.ndarray:
    """All strings of ``length`` bytes in ``data``."""
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), length)
    return np.ascontiguousarray(windows).view(f"S{length}").ravel()


def _fetched(pieces: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Cut ``runs`` out of the pieces they are in: new pieces, with their group."""
    by_piece = runs.groupBy(*PIECE).agg(
        F.collect_list(F.struct("start", "strings", "signature", "group_size")).alias("runs")
    )

    def fetch(batches):
        for batch in batches:
            rows = []
            for owner, text_hash, at, data, runs in zip(*(c.to_pylist() for c in batch.columns)):
                for run in runs:
                    first = run["start"] - at
                    own = data[first : first + run["strings"] + length - 1]
                    rows.append((owner, text_hash, run["start"], run["signature"], run["group_size"], own))
            names = [*PIECE, "signature", "group_size", "data"]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    ddl = "owner long, text_hash long, at long, signature long, group_size long, data binary"
    found = pieces.select(*PIECE, "data").join(by_piece, PIECE).select(*PIECE, "data", "runs")
    # Repeated rows of a table have the same owner and text.
    return found.mapInArrow(fetch, ddl).dropDuplicates(PIECE)


def _sorted_repeats(runs: DataFrame, repeats: Repeats) -> DataFrame:
    """Repeated strings in groups of runs small enough to sort together."""
    groups = max(1, -(-runs.count() // SORTED_TOGETHER))

    def sort(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in PIECE])
        strings = [_strings_of(data, repeats.length) for data in rows["data"].to_pylist()]
        run = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
        offset = np.concatenate([np.arange(len(s)) for s in strings])
        found = repeated_strings(np.concatenate(strings), repeats.keep_first)
        # Neighbouring repeated strings of a run are one span.
        begins = found & ~(np.concatenate(([False], found[:-1])) & (offset > 0))
        ends = found & ~(np.concatenate((found[1:], [False])) & np.append(offset[1:] > 0, False))
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        own = rows.select(PIECE).take(run[first])
        return pa.table(
            {
                "owner": own["owner"],
                "text_hash": own["text_hash"],
                "start": own["at"].to_numpy() + offset[first],
                "strings": last - first + 1,
            }
        )

    return (
        runs.withColumn("group", F.pmod(F.xxhash64("signature"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(sort, "owner long, text_hash long, start long, strings long")
    )


def _repeated_strings(pieces: DataFrame, repeats: Repeats, gram: int = GRAM) -> DataFrame:
    """Spans of neighbouring repeated strings: ``owner``, ``text_hash``, ``start``, ``strings``."""
    runs = stored(_all_runs(pieces, repeats.length, gram), "runs")
    frequent = runs.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(joined_evenly(runs, frequent, ["signature"], "n").drop("n"), "shared_runs")
    place = ["owner", "text_hash", "start"]
    contents = stored(
        shared.groupBy("signature", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct(*place, "at", "strings")).alias("first")
        ),
        "run_contents",
    )
    whole = joined_evenly(shared, contents.where("copies > 1"), ["signature", "content"], "copies")
    if repeats.keep_first:
        whole = whole.where(F.struct(*place) > F.struct(*(F.col(f"first.{c}") for c in place)))
    spans = whole.select(*place, F.col("strings").cast("long"))
    if gram == repeats.length:
        # Runs are single strings here, equal if their signatures are.
        return spans
    # One run of each content is compared with the others of its signature.
    sizes = contents.groupBy("signature").agg(F.count("*").alias("group_size")).where("group_size > 1")
    different = joined_evenly(contents, sizes, ["signature"], "group_size").select(
        "signature", "group_size", "first.*"
    )
    fetched = stored(_fetched(pieces, different, repeats.length), "run_texts")
    small = F.col("group_size") <= SORTED_TOGETHER
    spans = spans.union(_sorted_repeats(fetched.where(small), repeats))
    large = fetched.where(~small)
    if large.isEmpty():
        return spans
    finer = FINER_GRAM if gram < FINER_GRAM < repeats.length else repeats.length
    return spans.union(_repeated_strings(large, repeats, finer))


def _inside_character(data: bytes, at: int) -> bool:
    return at < len(data) and data[at] & 0xC0 == 0x80


def kept_bytes(
    data: bytes, spans: list[tuple[int, int]], length: int, whole_characters: bool = False
) -> tuple[bytes, int]:
    """What is left of a text, and how many separate pieces were cut out.

    ``spans`` are first string and number of strings, in any order.
    """
    pieces = []
    for start, strings in sorted(spans):
        end = start + strings + length - 1
        if pieces and start <= pieces[-1][1]:
            pieces[-1][1] = max(pieces[-1][1], end)
        else:
            pieces.append([start, end])
    kept, at = [], 0
    for start, end in pieces:
        while whole_characters and _inside_character(data, start):
            start += 1
        while whole_characters and _inside_character(data, end):
            end -= 1
        kept.append(data[at:start])
        at = end
    kept.append(data[at:])
    return b"".join(kept), len(pieces)


def remove_repeats(docs: DataFrame, repeats: Repeats = Repeats()) -> DataFrame:
    """Cut repeated byte strings out of every text.

    Adds to ``docs`` (``doc_id``, ``text`` and any others), replacing columns of
    these names:

    - ``kept``: the remaining UTF-8 bytes joined together (null text: empty);
      a cut may fall inside a character unless ``whole_characters`` is set;
    - ``n_bytes``, ``n_removed``, ``n_spans``: size before, bytes removed, and
      separate pieces removed.

    A byte goes if any repeated string covers it, judged on the texts as given.
    Strings never reach over the end of a document, and may repeat within one.
    With ``keep_first``, rows equal in id and text are all first copies.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    # The caller's columns travel as one, so that none meets a name used here.
    keyed = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.coalesce("doc_id", F.lit(-(2**63))).alias("owner"),
        F.xxhash64("text").alias("text_hash"),
    )
    data = F.col("doc.text").cast("binary").alias("data")
    texts = keyed.where("doc.text is not null").select("owner", "text_hash", F.lit(0).cast("long").alias("at"), data)
    spans = (
        _repeated_strings(texts, repeats)
        .groupBy("owner", "text_hash")
        .agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
    )
    found = keyed.join(spans, ["owner", "text_hash"], "left").select("doc.*", F.col("spans").alias("cut_spans"))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch.column(batch.num_columns - 1).to_pylist()):
                data = (text.as_py() or "").encode()
                own = [(s["start"], s["strings"]) for s in spans or ()]
                kept, cuts = kept_bytes(data, own, repeats.length, repeats.whole_characters) if own else (data, 0)
                rows.append((kept, len(data), len(data) - len(kept), cuts))
            types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [*batch.columns[:-1], *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                [*batch.schema.names[:-1], "kept", "n_bytes", "n_removed", "n_spans"],
            )

    schema = StructType([*docs.schema]).add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return found.mapInArrow(cut, schema)
