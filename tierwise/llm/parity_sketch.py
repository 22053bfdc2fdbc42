"""Shingle sets, their parity sketches, and the bounds on both implied by a Jaccard similarity threshold.

Each shingle flips one bit of its set's sketch. Shared shingles flip the same bits in both sketches, so the
Hamming distance and the number of differing blocks are each at most the size of the symmetric difference.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tierwise.llm.hashing import mix64, mark_run_starts, rolling_hashes, word_hashes


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. A text under ``shingle_words`` words is a single shingle."""
    words = text.lower().split()
    hashes = np.sort(
        mix64(rolling_hashes(word_hashes(words), min(shingle_words, len(words))))
    )
    return hashes[mark_run_starts(hashes)]


def _xor_by_block(
    shingles: np.ndarray, values: np.ndarray, n_blocks: int
) -> np.ndarray:
    """XOR ``values`` per block. A shingle's high bits select its block, so blocks are contiguous in sorted input."""
    boundaries = np.searchsorted(
        (shingles >> 32) * n_blocks >> 32, np.arange(n_blocks + 1, dtype=np.uint64)
    )
    prefix_xor = np.zeros(len(values) + 1, np.uint64)
    np.bitwise_xor.accumulate(values, out=prefix_xor[1:])
    return prefix_xor[boundaries[1:]] ^ prefix_xor[boundaries[:-1]]


def parity_sketch(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return the parity sketch of a shingle set as an array of 64-bit blocks."""
    return _xor_by_block(shingles, 1 << (shingles & 63), n_blocks)


def block_keys(shingles: np.ndarray, band: int, n_blocks: int) -> np.ndarray:
    """Return a join key per block, combining its band, index, parity bits and the XOR of its full shingle hashes.

    A block holds few shingles, so the parity bits alone would often collide in a large corpus.
    """
    position_hashes = mix64(np.arange(n_blocks, dtype=np.uint64) + (band << 32))
    return mix64(parity_sketch(shingles, n_blocks) + position_hashes) ^ _xor_by_block(
        shingles, shingles, n_blocks
    )


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold: two sets are similar if their intersection over union is at least ``shared / of``.

    Band ``b`` covers set sizes in ``(2 ** (b - 1), 2 ** b]``. A pair is compared in the band of its smaller set.
    """

    shared: int
    of: int

    @classmethod
    def at(cls, similarity: float) -> "Threshold":
        """Build the threshold as an integer ratio, so comparisons are not affected by floating-point rounding."""
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def bands(self, size: int) -> range:
        """Return the bands covering a set of this size and all smaller sets that could be similar to it."""
        min_size = -(-size * self.shared // self.of)
        return (
            range((min_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else range(0)
        )

    def max_difference(self, smaller_size: int) -> int:
        """Return the maximum size of the symmetric difference between two similar sets."""
        return smaller_size * (self.of - self.shared) // self.shared

    def n_blocks(self, band: int) -> int:
        """Return a block count above the maximum difference.

        One extra block would suffice; the surplus lets a set skip its most frequent blocks.
        """
        return self.max_difference(2**band) * 5 // 4 + 16

    def n_spare(self, size: int, band: int) -> int:
        """Return how many blocks a set can skip and still share one with every similar set compared in the band."""
        return self.n_blocks(band) - self.max_difference(min(size, 2**band)) - 1

    def allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets with this symmetric difference and combined size meet the threshold."""
        return difference * (self.of + self.shared) <= total_size * (
            self.of - self.shared
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        total_size = len(left) + len(right)
        return self.allows(
            total_size - 2 * len(np.intersect1d(left, right, assume_unique=True)),
            total_size,
        )
