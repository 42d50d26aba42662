"""Whole numbers as small binary values, and sums that blocks of rows share.

A block is a part of the corpus that one task handles at a time.  It sends what
it has counted by key, cut into parts of the key space, and gets the sums of all
blocks back in the order of its own keys.  So a key travels once for each block
that has it, however often it occurs there.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

SENT_DDL = "part long, block long, keys binary, values array<binary>"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed; small and similar ones take little room."""
    planes = np.ascontiguousarray(values).astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending unsigned keys, packed by their distances."""
    return packed(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def unpacked_keys(data: bytes) -> np.ndarray:
    return unpacked(data).view(np.uint64).cumsum(dtype=np.uint64)


def sent(block: int, keys: np.ndarray, parts: int, values: Iterable[np.ndarray]) -> pa.Table:
    """A block's ``values`` by ascending ``keys``: one row for each part of the key space it has keys in."""
    part_of = ((keys >> 32) * np.uint64(parts)) >> 32
    starts = np.append(0, np.flatnonzero(part_of[1:] != part_of[:-1]) + 1)
    cuts = [slice(*ends) for ends in zip(starts, np.append(starts[1:], len(keys)))]
    return pa.table(
        {
            "part": part_of[starts].astype(np.int64),
            "block": np.full(len(cuts), block),
            "keys": [packed_keys(keys[cut]) for cut in cuts],
            "values": [[packed(column[cut]) for column in values] for cut in cuts],
        }
    )


class Received:
    """All that blocks have sent about one part of the key space.

    ``keys`` are distinct; ``at`` tells for each value sent which key it is of.
    """

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("block")
        keys = [unpacked_keys(data) for data in rows["keys"].to_pylist()]
        self.part, self.blocks = rows["part"][0].as_py(), rows["block"]
        self.ends = np.cumsum([len(k) for k in keys])
        self.keys, self.at = np.unique(np.concatenate(keys), return_inverse=True)
        self.values = [
            np.concatenate([unpacked(data) for data in column]) for column in zip(*rows["values"].to_pylist())
        ]

    def sums(self, column: int) -> np.ndarray:
        """The sum of a column for each distinct key."""
        return np.bincount(self.at, self.values[column], len(self.keys)).astype(np.int64)

    def answers(self, columns: list[np.ndarray]) -> dict[str, object]:
        """Columns with a number for each value sent, as rows for the blocks that sent them."""
        split = [np.split(column, self.ends[:-1]) for column in columns]
        return {
            "block": self.blocks,
            "part": np.full(len(self.blocks), self.part),
            "values": [[packed(column) for column in row] for row in zip(*split)],
        }


def answered(rows: pa.Table) -> list[np.ndarray]:
    """What a block was answered, each column in the order of the block's keys."""
    values = rows.sort_by("part")["values"].to_pylist()
    return [np.concatenate([unpacked(data) for data in column]) for column in zip(*values)]
