"""Half-open position ranges within a text, packed into longs as ``start << 32 | end`` for transfer between tasks."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftright


def pack_range(start: Column, end: Column) -> Column:
    """Pack the range ``[start, end)`` into a long."""
    return shiftleft(start.cast("long"), 32) + end


def unpack_range(packed: Column) -> tuple[Column, Column]:
    """Return the start and end of a packed range."""
    return shiftright(packed, 32).cast("int"), packed.bitwiseAND(0xFFFFFFFF).cast("int")


def coverage_mask(packed: Sequence[int] | None, length: int) -> np.ndarray:
    """Return a boolean mask of the positions below ``length`` that fall in any of the packed ranges."""
    length = max(length, 0)
    ranges = np.array(packed or (), np.int64)
    start_counts = np.bincount(np.minimum(ranges >> 32, length), minlength=length + 1)
    end_counts = np.bincount(
        np.minimum(ranges & 0xFFFFFFFF, length), minlength=length + 1
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0


def find_covered_runs(
    mask: np.ndarray, window: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs covered by windows that start where ``mask`` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] + window - 1
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)


def subtract_ranges(
    packed: Sequence[int], excluded: Sequence[int], length: int, window: int
) -> list[tuple[int, int]]:
    """Return the runs of :func:`find_covered_runs` for the :func:`coverage_mask` of ``packed`` minus ``excluded``.

    The cost scales with the number of ranges rather than the text length.
    """
    runs = []
    cursor = 0
    exclusion_stack = sorted(excluded, reverse=True)
    for packed_range in sorted(packed):
        cursor = max(cursor, packed_range >> 32)
        end = min(packed_range & 0xFFFFFFFF, length)
        while cursor < end:
            stop = min(end, exclusion_stack[-1] >> 32) if exclusion_stack else end
            if stop <= cursor:
                cursor = max(cursor, exclusion_stack.pop() & 0xFFFFFFFF)
            else:
                start = runs.pop()[0] if runs and runs[-1][1] >= cursor else cursor
                runs.append((start, stop + window - 1))
                cursor = stop
    return runs


def remove_ranges(text: bytes, starts: Sequence[int], ends: Sequence[int]) -> bytes:
    """Remove the given ranges from ``text``. The ranges must be sorted and disjoint."""
    return b"".join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )
