"""Token ids of whole texts, with a byte-level BPE vocabulary.

The vocabulary is a rank file (``token in base64, rank`` per line).  Ids equal
those of the ``tokenizers`` library with the same vocabulary as JSON, where the text
of a special token becomes that token.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Tokens that the vocabulary has besides its ranks.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, read once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


def token_ids(path: str, text: str | None, end_id: int) -> np.ndarray:
    """The ids of a whole text (null: empty), then ``end_id``."""
    ids = encoding(path).encode(text or "", allowed_special="all")
    ids.append(end_id)
    return np.array(ids, dtype=np.uint32)


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """Where to cut a document of ``length`` tokens: only the first piece may be shorter."""
    first = length % capacity or capacity
    return [(max(0, end - capacity), end) for end in range(first, length + 1, capacity)]
