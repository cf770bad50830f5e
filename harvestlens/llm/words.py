"""Words, word hashes and word shingles of UTF-8 texts."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd 64-bit multipliers, one per word position, that mix word hashes into a
# shingle hash (from the golden ratio and the xxHash constants).
MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5],
    np.uint64,
)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class WordHashes(dict):
    """64-bit hash by word; remembers the first ``limit`` words it meets."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` (at most 5) consecutive word hashes."""
    n = len(codes) - width + 1
    out = codes[:n] * MIXERS[0]
    for k in range(1, width):
        out = (out ^ (out >> np.uint64(29))) * MIXERS[0] + codes[k : n + k] * MIXERS[k]
    return out ^ (out >> np.uint64(32))


def shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of a text given its word hashes.

    A text with fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    if len(codes) == 0:
        return codes
    if len(codes) < width:
        return np.array([xxhash.xxh64_intdigest(codes.tobytes())], np.uint64)
    return np.unique(mixed(codes, width))
