"""Compute shingle sets, MinHash signatures and LSH band keys for batches of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from smeltery.llm.arrays import sizes_to_offsets, splitmix64, split_words

_WHITESPACE = b" \t\n\x0b\x0c\r"
# False negative rate of signature verification for a pair exactly at the similarity threshold.
_VERIFICATION_MISS_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and hashing routines for near-duplicate detection.

    Texts are near-duplicates if their shingle sets (n-grams of ``shingle_words`` words) have a
    Jaccard similarity of at least ``threshold``. A pair with similarity s shares no band with
    probability (1 - s ** band_rows) ** bands: by default 3e-6 at 0.8 and 7e-9 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive and the threshold above 0 and at most 1"
            )

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions required for an exact comparison."""
        n, p = self.hashes, Fraction(str(self.threshold))
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > _VERIFICATION_MISS_RATE
        )

    def is_link[T: (Column, np.ndarray)](self, overlap: T, size: T, other_size: T) -> T:
        """Check the Jaccard threshold in integer arithmetic, given ``overlap`` shared shingles."""
        threshold = Fraction(str(self.threshold))
        return threshold.denominator * overlap >= threshold.numerator * (
            size + other_size - overlap
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle of all its words; a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts), _WHITESPACE)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct), np.uint64
        )
        # Zero-pad each text to stop shingles from crossing text boundaries and to fill short texts.
        padding = self.shingle_words - 1
        padded = np.insert(
            word_hashes[words.codes], np.repeat(words.bounds[1:], padding), 0
        )
        shingles = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for offset in range(self.shingle_words):
            shingles = splitmix64(shingles + padded[offset : offset + len(shingles)])

        lengths = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(lengths))
        ends = starts + np.maximum(lengths - padding, lengths > 0)
        sets = [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]
        return np.concatenate([shingles[:0], *sets]), sizes_to_offsets(
            [len(shingle_set) for shingle_set in sets]
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature row per set, using multiply-add-shift hash functions."""
        rng = np.random.default_rng(self.seed)
        coefficients = rng.integers(2**64, size=(self.hashes, 2), dtype=np.uint64)
        nonempty = np.flatnonzero(np.diff(offsets))
        keys = shingles >> 32
        hashed = np.empty_like(shingles)
        min_hashes = np.zeros((len(offsets) - 1, self.hashes), np.uint32)
        for position, (multiplier, addend) in enumerate(coefficients):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            min_hashes[nonempty, position] = (
                np.minimum.reduceat(hashed, offsets[nonempty]) >> 32
            )
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into an LSH bucket key, with one row per signature."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_rows)
        keys = splitmix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = splitmix64(keys + banded[:, :, row])
        return keys.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
