"""Minimal perfect hashing of 128-bit keys using cascading bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from smeltery.llm.arrays import sizes_to_offsets, splitmix64

_BITS_PER_UNPLACED_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A one-to-one mapping of n keys to slots 0 to n - 1, using under 4 bits per key.

    Each level hashes the remaining keys to bit positions. A key with no collision sets its bit,
    and colliding keys move to the next level. A key's slot is the rank of its bit: the number of
    set bits before it. ``level_words`` holds each level's size in 64-bit words of ``bits``.
    """

    level_words: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> Self:
        """Build the hash function from distinct keys, given as unsigned 64-bit halves."""
        order = np.lexsort((low, high))
        if np.any((np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels: list[np.ndarray] = []
        while len(high):
            num_words = -(-len(high) * _BITS_PER_UNPLACED_KEY // 64)
            positions = _bit_positions(high, low, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        return cls([len(level) for level in levels], np.concatenate([high, *levels]))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        offset = 0
        for level, num_words in enumerate(self.level_words):
            word, bit = np.divmod(
                _bit_positions(high[pending], low[pending], level, num_words), 64
            )
            word_bits = self.bits[offset + word]
            mask = 1 << bit.astype(np.uint64)
            is_set = word_bits & mask != 0
            rank = self._bits_before[offset + word] + np.bitwise_count(
                word_bits & (mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            offset = offset + num_words
        return slots

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.bits))


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, num_words: int
) -> np.ndarray:
    return (splitmix64(splitmix64(high + level) ^ low) % (64 * num_words)).astype(
        np.int64
    )
