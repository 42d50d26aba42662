"""Packing documents into sequences by minimum bin slack.

Each sequence is filled with the combination of available piece lengths that
leaves the least room: a subset-sum table, kept as the bits of one integer,
tells which fill levels the lengths can reach.  Which piece of a length goes
where makes no difference, so the search works on counts per length, and a
combination is used again as long as all its lengths last.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from repasse.llm.stored import stored
from repasse.llm.tokens import piece_bounds, token_ids
from repasse.runtime import ship_package

# Pieces that one task packs.  Each task leaves one sequence partly empty at
# most, so the loss is about one sequence in twenty-five thousand.
PIECES_PER_TASK = 50_000

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
    ]
)
PIECES_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids_crc32`` (CRC-32 of its ids as
    little-endian unsigned 32-bit numbers).  Every document ends with
    ``end_id``; a null or empty text is that id alone.  Only the first piece
    of a document may be shorter than ``capacity``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = token_ids(tokenizer_path, text.as_py(), end_id)
                for piece, (start, end) in enumerate(piece_bounds(len(ids), capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            columns = zip(*rows) if rows else [[]] * len(PIECES)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES)], PIECES)

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES_DDL)


def fullest_combination(counts: dict[int, int], capacity: int) -> Counter[int]:
    """The lengths that fill one sequence best, the longest available among them.

    ``counts`` holds how many pieces of each length are left.  Bit ``s`` of
    ``reach`` is set when some pieces add up to ``s``.
    """
    longest = max(counts)
    reach, room = 1 << longest, (1 << (capacity + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((x for x in counts if x <= capacity - longest), reverse=True):
        left = min(counts[length] - (length == longest), (capacity - longest) // length)
        copies = 1
        while left > 0 and not reach >> capacity:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << length * copies) & room
            left -= copies
            copies *= 2
    total, chosen = reach.bit_length() - 1, Counter({longest: 1})
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for every piece."""
    order = np.argsort(-lengths, kind="stable")
    values, first, number = np.unique(-lengths[order], return_index=True, return_counts=True)
    following = dict(zip((-values).tolist(), first.tolist()))
    counts = dict(zip((-values).tolist(), number.tolist()))
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    used = 0
    while counts:
        chosen = fullest_combination(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        at = 0
        for length, n in chosen.items():
            for _ in range(n):
                rows = order[following[length] : following[length] + times]
                sequence[rows] = np.arange(used, used + times)
                offset[rows] = at
                following[length] += times
                at += length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        used += times
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign every piece a ``sequence_id`` and its gapless ``offset`` there.

    ``pieces`` needs a ``length`` between 1 and ``capacity``; other columns
    stay.  Pieces are dealt evenly over tasks, whatever their documents or
    lengths, so no length or repeated row can fill a task.  An empty table
    gives an empty one.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        lengths = rows["length"].to_numpy().astype(np.int64)
        sequence, offset = pack_lengths(lengths, capacity)
        sequence += TaskContext.get().partitionId() << 40
        rows = rows.append_column("sequence_id", pa.array(sequence))
        yield from rows.append_column("offset", pa.array(offset)).to_batches(10_000)

    ship_package(pieces.sparkSession)
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    schema = StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(tasks).mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as possible.

    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``.
    Texts are read and tokenized once; only the short piece rows move.  Null
    ids and repeated documents are packed like any other row.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity), "token_pieces")
    return pack_pieces(pieces, capacity)
