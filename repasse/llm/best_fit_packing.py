"""Packed token matrices by best-fit-decreasing.

Pieces are placed longest first, each into the open sequence with the least
room that still holds it.  A segment tree over the possible amounts of room
finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from repasse.llm.tokens import piece_bounds, token_ids
from repasse.runtime import ship_package

# Tokens that a task holds before it packs them and writes them out.
TOKENS_HELD = 8_000_000

PACKED_DDL = (
    "sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_starts array<long>"
)
PACKED = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
    ]
)


class RoomTree:
    """Open sequences by the room they have left, 0 to ``capacity``."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._by_room[room].append(sequence)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room >= ``length``, and that room."""
        node = length + self._leaves
        if not self._open[node]:
            # Up to the first right-hand neighbour that holds a sequence, then down its left edge.
            while node & 1 or not self._open[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node *= 2
                node += not self._open[node]
        room = node - self._leaves
        self._count(room, -1)
        return self._by_room[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of indexes into ``lengths`` (each at most ``capacity``)."""
    sequences: list[list[int]] = []
    tree = RoomTree(capacity)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = tree.take_tightest(lengths[k])
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(k)
        tree.add(sequence, room - lengths[k])
    return sequences


def packed_matrices(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 2,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize whole documents and write them as rows of a packed id matrix.

    Each row is one sequence of ``capacity`` tokens:

    - ``input_ids``: ids as little-endian unsigned 32-bit numbers, filled up
      with ``pad_id``; the rows of a file together are an id matrix;
    - ``position_ids``: same form, starting again at 0 with every document
      piece and with the padding;
    - ``cu_seqlens``: cumulative segment lengths, from 0 to the tokens used;
    - ``doc_ids`` and ``doc_starts``: the document of each segment, and how
      many of its tokens come before.

    Documents longer than ``capacity`` are cut without losing a token.  A null
    or empty text is ``end_id`` alone.  Packing happens where the texts are
    read: nothing is shuffled, and a task holds a bounded number of tokens
    besides one document.
    """

    def rows_of(held: list[tuple[int, int, np.ndarray]], next_id: int) -> pa.RecordBatch:
        rows = []
        for members in best_fit_decreasing([len(ids) for _, _, ids in held], capacity):
            ids = np.full(capacity, pad_id, dtype="<u4")
            positions = np.zeros(capacity, dtype="<u4")
            ends = [0]
            for k in members:
                own = held[k][2]
                ids[ends[-1] : ends[-1] + len(own)] = own
                positions[ends[-1] : ends[-1] + len(own)] = np.arange(len(own))
                ends.append(ends[-1] + len(own))
            positions[ends[-1] :] = np.arange(capacity - ends[-1])
            doc_ids, starts = [held[k][0] for k in members], [held[k][1] for k in members]
            rows.append((next_id, ids.tobytes(), positions.tobytes(), ends, doc_ids, starts))
            next_id += 1
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PACKED)], PACKED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, held, tokens = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = token_ids(tokenizer_path, text.as_py(), end_id)
                for start, end in piece_bounds(len(ids), capacity):
                    held.append((doc_id, start, ids[start:end]))
                tokens += len(ids)
                if tokens >= TOKENS_HELD:
                    yield (rows := rows_of(held, next_id))
                    next_id, held, tokens = next_id + rows.num_rows, [], 0
        if held:
            yield rows_of(held, next_id)

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(pack, PACKED_DDL)
