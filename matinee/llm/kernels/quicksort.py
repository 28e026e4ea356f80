"""Multikey quicksort (Bentley and Sedgewick), vectorised across all unsorted partitions."""

import numpy as np

from matinee.llm.kernels.ragged import lengths_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and the offsets of its runs of equal rows.

    Each partition is split three ways on the next eight bytes of a random pivot. Only the equal
    partition advances to the following eight, so a common prefix is never compared twice.
    """
    digits = to_uint64_keys(strings)
    num_rows, width = digits.shape
    order = np.empty(num_rows, np.int64)
    is_run_start = np.zeros(num_rows + 1, bool)
    rng = np.random.default_rng(0)
    # ``cursors`` holds the flat index of each active row's next digit, grouped by partition.
    cursors = np.arange(num_rows) * width
    start = np.array([0])
    size = np.array([num_rows])
    depth = np.array([0])
    while len(cursors):
        offsets = lengths_to_offsets(size)[:-1]
        digit = digits.take(cursors)
        pivot = np.repeat(digit[offsets + rng.integers(2**31) % size], size)
        below, above = digit < pivot, digit > pivot
        splits = [np.flatnonzero(mask) for mask in (below, below == above, above)]
        cursors = np.concatenate(
            [cursors[splits[0]], cursors[splits[1]] + 1, cursors[splits[2]]]
        )
        num_lt, num_gt = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (below, above)
        )
        start = np.concatenate([start, start + num_lt, start + size - num_gt])
        size = np.concatenate([num_lt, size - num_lt - num_gt, num_gt])
        depth = np.concatenate([depth, depth + 1, depth])

        is_active = (size > 1) & (depth < width)
        done = np.flatnonzero(~is_active & (size > 0))
        done_indices = concat_ranges(lengths_to_offsets(size)[done], size[done])
        rows = (cursors[done_indices] - np.repeat(depth[done], size[done])) // width
        order[concat_ranges(start[done], size[done])] = rows
        is_run_start[start[done]] = True
        cursors = np.delete(cursors, done_indices)
        remaining = np.flatnonzero(is_active)
        start = start[remaining]
        size = size[remaining]
        depth = depth[remaining]
    is_run_start[num_rows] = True
    return order, np.flatnonzero(is_run_start)


def to_uint64_keys(strings: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into rows of uint64 values, preserving lexicographic order."""
    if strings.shape[1] % 8:
        strings = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    return np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
