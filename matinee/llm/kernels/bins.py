"""Bin packing: best fit decreasing, improved by a local search that exchanges items."""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items largest first in the fullest bin they fit into."""
    assignments = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(index)
            if index < len(open_bins)
            else (capacity, len(open_bins))
        )
        insort(open_bins, (free_space - size, bin_id))
        assignments[item] = bin_id
    return assignments


def exchange_items(
    sizes: np.ndarray, assignments: np.ndarray, capacity: int
) -> np.ndarray:
    """Improve a packing by moves and by one-for-one and two-for-one swaps between underfull bins.

    Each step increases the sum of squared bin loads, which fills heavy bins and empties light ones.
    The search stops at a local optimum, or when the bin count reaches its lower bound.
    """
    assignments, loads = assignments.copy(), np.bincount(assignments, sizes).astype(
        np.int64
    )
    min_bins = -(-sizes.sum() // capacity)
    improved = True
    while improved:
        improved = False
        for source_bin in np.argsort(loads, kind="stable"):
            while (
                0 < loads[source_bin] < capacity
                and np.count_nonzero(loads) > min_bins
                and _make_best_exchange(sizes, assignments, loads, source_bin, capacity)
            ):
                improved = True
    return assignments


def _make_best_exchange(
    sizes: np.ndarray,
    assignments: np.ndarray,
    loads: np.ndarray,
    source_bin: int,
    capacity: int,
) -> bool:
    """Apply the best improving swap, if any, of up to two ``source_bin`` items for up to one other."""
    subsets = _subsets_by_total_size(sizes, np.flatnonzero(assignments == source_bin))
    totals = np.array(sorted(subsets))
    is_target = (loads > 0) & (loads < capacity)
    is_target[source_bin] = False
    target_items = np.flatnonzero(is_target[assignments])
    target_bins = np.concatenate([assignments[target_items], np.flatnonzero(is_target)])
    incoming_sizes = np.pad(
        sizes[target_items], (0, len(target_bins) - len(target_items))
    )

    # The gain is convex in the net transfer, so only the two extreme feasible totals can be optimal.
    target_slack = capacity - loads[target_bins]
    source_slack = capacity - loads[source_bin]
    max_indices = totals.searchsorted(incoming_sizes + target_slack, "right") - 1
    outgoing_sizes = totals.take(
        [max_indices, totals.searchsorted(incoming_sizes - source_slack)], mode="clip"
    )
    delta = outgoing_sizes - incoming_sizes
    gains = (
        delta
        * (delta + source_slack - target_slack)
        * ((-source_slack <= delta) & (delta <= target_slack))
    )
    if gains.max(initial=0) <= 0:
        return False
    extreme, best = np.unravel_index(gains.argmax(), gains.shape)
    assignments[list(subsets[outgoing_sizes[extreme, best]])] = target_bins[best]
    assignments[target_items[best : best + 1]] = source_bin
    loads[target_bins[best]] += delta[extreme, best]
    loads[source_bin] -= delta[extreme, best]
    return True


def _subsets_by_total_size(
    sizes: np.ndarray, items: np.ndarray
) -> dict[int, tuple[int, ...]]:
    """Map each total size reachable with at most two of ``items`` to one subset with that total."""
    by_size: dict[int, tuple[int, ...]] = {}
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        by_size[size] = (*by_size.get(size, ()), item)[:2]
    subsets = {
        a + b: (by_size[a][0], by_size[b][0]) for a, b in combinations(by_size, 2)
    }
    subsets |= {size * len(group): group for size, group in by_size.items()}
    return subsets | {size: group[:1] for size, group in by_size.items()} | {0: ()}
