"""64-bit hashing utilities for the words and sliding windows of a single text."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 that makes any subset of the bits usable as a hash."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes], seed: int = 0) -> np.ndarray:
    """Return one hash per word. Different seeds give independent hashes."""
    return np.fromiter(
        map(xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words)
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Rabin-Karp polynomial hash, modulo 2 ** 64, of each sliding window of ``window_size`` values.

    The computation is vectorised: rather than sliding one window, it doubles the size of all windows at each step.
    """
    if not 0 < window_size <= len(values):
        return values[:0]
    hashes, current_size = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-current_size] * pow(_BASE, current_size, 2**64)
            + hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * _BASE + values[current_size:]
            current_size += 1
    return hashes * _BASE


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
