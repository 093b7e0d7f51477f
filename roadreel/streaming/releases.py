"""Match samples to the frames that consume them, within one slice of a drive's releases.

Because of late frames, this is the only part of the reorder buffer that a window function cannot
express: a sample is assigned to the first frame that is released after the sample arrives and has
a greater timestamp.
"""

from __future__ import annotations

import numpy as np

_NEVER = np.iinfo(np.int64).max


def find_first_above(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index from each start whose value exceeds its threshold, or ``len(values)``.

    The searches are vectorized, using binary lifting over a sparse table of range maxima.
    """
    sparse_table = [np.append(values, _NEVER)]
    while (width := 1 << len(sparse_table) - 1) < len(values):
        maxima = sparse_table[-1]
        sparse_table.append(
            np.concatenate(
                [np.maximum(maxima[:-width], maxima[width:]), maxima[-width:]]
            )
        )
    for level in reversed(range(len(sparse_table))):
        starts = np.where(
            sparse_table[level][starts] <= thresholds, starts + (1 << level), starts
        )
    return starts


def find_first_covering_range(
    starts: np.ndarray, ends: np.ndarray, num_positions: int
) -> np.ndarray:
    """Return the index of the first range [start, end) covering each position, or ``len(starts)``.

    Each range is split into two overlapping blocks whose length is a power of two. Blocks are
    halved level by level until each covers a single position.
    """
    first_range = np.full(num_positions, len(starts))
    lengths = ends - starts
    for level in reversed(range(int(lengths.max(initial=0)).bit_length())):
        width = 1 << level
        first_range[width:] = np.minimum(first_range[width:], first_range[:-width])
        range_idx = np.flatnonzero(lengths >> level == 1)
        np.minimum.at(first_range, starts[range_idx], range_idx)
        np.minimum.at(first_range, ends[range_idx] - width, range_idx)
    return first_range
