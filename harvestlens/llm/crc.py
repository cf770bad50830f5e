"""CRC-32 of many byte spans at once.

A CRC is linear over XOR: each byte contributes a value that depends only on the
byte and its distance from the end of its span, and the span's length adds a
constant.  With both in tables, the sums of all spans are one look-up per byte
and one XOR reduction.
"""

from __future__ import annotations

import zlib

import numpy as np

# Distances from the end that the table covers; longer spans are folded in
# blocks of this size.
BLOCK = 64


def _contributions() -> tuple[np.ndarray, np.ndarray]:
    """``table[d, b]`` for byte ``b`` with ``d`` bytes after it, and the constant of each length."""
    constant = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    table = [[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)]
    return np.array(table, np.uint32) ^ constant[1:, None], constant


TABLE, CONSTANT = _contributions()
# A sum that a whole block follows changes as if its four bytes, lowest first,
# began that block.
_LAST = TABLE[BLOCK - 4 :][::-1]


def _moved(sums: np.ndarray) -> np.ndarray:
    """What the sums become when ``BLOCK`` bytes follow, without those bytes' own part."""
    out = np.zeros_like(sums)
    for k in range(4):
        out ^= _LAST[k][(sums >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def _short_sums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XOR of the contributions of spans of 1 to ``BLOCK`` bytes."""
    first = np.cumsum(lengths) - lengths
    after = np.repeat(first + lengths - 1, lengths) - np.arange(lengths.sum())
    place = np.repeat(starts + lengths - 1, lengths) - after
    return np.bitwise_xor.reduceat(TABLE[after, data[place]], first)


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data`` (unsigned bytes); spans may overlap and hold at least one byte."""
    if len(starts) == 0:
        return np.empty(0, np.uint32)
    blocks = (lengths - 1) // BLOCK
    head = lengths - blocks * BLOCK
    sums = _short_sums(data, starts, head) ^ CONSTANT[head]
    at, left = starts + head, blocks.copy()
    long = np.flatnonzero(left)
    while len(long):
        whole = np.full(len(long), BLOCK)
        sums[long] = _moved(sums[long]) ^ _short_sums(data, at[long], whole) ^ CONSTANT[BLOCK]
        at[long] += BLOCK
        left[long] -= 1
        long = long[left[long] > 0]
    return sums
