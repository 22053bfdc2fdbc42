"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), run on the text of a single task.

Suffixes whose positions modulo the period are in the cover are sampled and ranked first. For any two positions,
some shift smaller than the period maps both to sampled suffixes. Comparing two suffixes therefore needs at most
one period of bytes and two rank lookups, regardless of the length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np

from tierwise.llm.hashing import mark_run_starts

PERIOD = 32
# Difference cover: every residue modulo PERIOD is the difference of two of these values.
COVER = (0, 1, 2, 3, 7, 11, 19)
SUFFIXES_PER_BUCKET = 2**16

_WORD_BYTES = 4
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_IN_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
# For each pair of residues, the smallest shift that maps both into the cover.
_COVER_SHIFT = (_IN_COVER[:, None] & _IN_COVER[None]).argmax(axis=2)


class _PartialOrder:
    """Sorts positions incrementally, one key at a time. Each pass only re-sorts positions that are still tied."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        # A position's rank is the start index of its tie group.
        self.ranks = np.zeros(len(positions), np.int64)
        self._open = np.arange(len(positions))

    @property
    def tied(self) -> np.ndarray:
        return self.positions[self._open]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied position: the middle element of its tie group."""
        ranks = self.ranks[self._open]
        return self.positions[ranks + np.bincount(ranks)[ranks] // 2]

    def refine(self, keys: np.ndarray) -> np.ndarray:
        """Sort each tie group by one unsigned 32-bit key per position and return the previously tied indices."""
        tied_indices = self._open
        sort_keys = self.ranks[tied_indices] << 32 | keys
        order = np.argsort(sort_keys)
        self.positions[tied_indices] = self.positions[tied_indices[order]]
        is_run_start = mark_run_starts(sort_keys[order])
        self.ranks[tied_indices] = np.maximum.accumulate(tied_indices * is_run_start)
        self._open = tied_indices[~(is_run_start & np.roll(is_run_start, -1))]
        return tied_indices


class SuffixSorter:
    """Sorts any subset of a text's suffixes, holding sort keys only for the sample or one bucket at a time."""

    def __init__(self, text: bytes):
        padded = text + bytes(PERIOD + _WORD_BYTES)
        # Copy once, because indexing into overlapping, byte-swapped words is several times slower.
        self._words = np.ndarray(
            len(text) + PERIOD, ">u4", padded, strides=(1,)
        ).astype(np.uint32)
        sample = np.add.outer(np.arange(0, len(text) + PERIOD, PERIOD), COVER).ravel()
        # Ranks decrease from zero past the end of the text, so the shorter of two otherwise equal suffixes sorts first.
        self._ranks = len(text) - sample
        self._rank_sample(sample[sample < len(text)], len(text))

    @staticmethod
    def _slots(sample_positions: np.ndarray) -> np.ndarray:
        periods = sample_positions // PERIOD
        return periods * len(COVER) + _COVER_INDEX[sample_positions - periods * PERIOD]

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words.take(positions).astype(np.int64)

    def _by_first_period(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions)
        for offset in range(0, PERIOD, _WORD_BYTES):
            order.refine(self._word(order.tied + offset))
        return order

    def _rank_sample(self, sample: np.ndarray, text_length: int) -> None:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position plus a multiple of the period is also sampled.
        """
        order = self._by_first_period(sample)
        order.refine(np.minimum(text_length - order.tied, PERIOD))
        self._ranks[self._slots(order.positions)] = order.ranks + 1
        step = PERIOD
        while len(tied := order.tied):
            updated_indices = order.refine(self._ranks[self._slots(tied + step)])
            self._ranks[self._slots(order.positions[updated_indices])] = (
                order.ranks[updated_indices] + 1
            )
            step *= 2

    def _compare_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each."""
        shift = _COVER_SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(
            self._ranks[self._slots(left + shift)]
            - self._ranks[self._slots(right + shift)]
        )

    def compare_prefixes(
        self, left: np.ndarray, right: np.ndarray, n_bytes: int
    ) -> np.ndarray:
        """Compare suffix pairs on their first ``n_bytes`` bytes, returning -1, 0 or 1 for each."""
        signs, tied_indices = np.zeros(len(left), np.int8), np.arange(len(left))
        for offset in range(0, n_bytes, _WORD_BYTES):
            excess_bits = 8 * max(0, offset + _WORD_BYTES - n_bytes)
            left_words, right_words = (
                self._word(side[tied_indices] + offset) >> excess_bits
                for side in (left, right)
            )
            signs[tied_indices] = np.sign(left_words - right_words)
            tied_indices = tied_indices[left_words == right_words]
        return signs

    def _split(self, bucket: np.ndarray) -> list[np.ndarray]:
        """Partition a bucket around a pivot and return the greater suffixes, the pivot and the smaller suffixes."""
        pivot = np.broadcast_to(bucket[len(bucket) // 2], bucket.shape)
        signs = self.compare_prefixes(bucket, pivot, PERIOD)
        is_tied = signs == 0
        signs[is_tied] = self._compare_ranks(bucket[is_tied], pivot[is_tied])
        return [bucket[signs == sign] for sign in (1, 0, -1)]

    def sorted_buckets(
        self, positions: np.ndarray, max_bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct ``positions`` in consecutive buckets of at most ``max_bucket_size``."""
        stack = [positions]
        while stack:
            bucket = stack.pop()
            if len(bucket) > max_bucket_size:
                stack += self._split(bucket)
                continue
            order = self._by_first_period(bucket)
            while len(tied := order.tied):
                order.refine(self._compare_ranks(tied, order.pivots()) + 1)
            yield order.positions
