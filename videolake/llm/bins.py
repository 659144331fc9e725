"""Bin packing for one shard: best-fit decreasing, followed by a local search using moves and swaps."""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations, groupby, islice

import numpy as np


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items, heuristically minimizing the bin count. Each bin is a list of indices into `lengths`."""
    return improve_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit = bisect_left(open_bins, (lengths[item], 0))
        free_space, bin_id = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_id))
    return bins


def improve_packing(
    bins: Sequence[Sequence[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Move and swap items between underfilled bins while the sum of squared fill levels increases.

    This objective favors adding to the fuller of two bins, concentrating free space in a few bins until they
    are empty (Loh, Golden and Wasil, "Solving the one-dimensional bin packing problem with a weight annealing
    heuristic", 2008). The search also stops when the bin count reaches the lower bound implied by total length.
    """
    search = _LocalSearch(bins, lengths, capacity)
    min_bins = -(-sum(lengths) // capacity)
    while np.count_nonzero(search.fills) > min_bins and search.sweep():
        pass
    return [items for items in search.bins if items]


class _LocalSearch:
    def __init__(
        self, bins: Sequence[Sequence[int]], lengths: Sequence[int], capacity: int
    ) -> None:
        self.bins = [list(items) for items in bins]
        self.lengths = lengths
        self.capacity = capacity
        self.fills = np.array(
            [sum(lengths[item] for item in items) for items in bins], np.int64
        )
        self.homes = np.zeros(len(lengths), np.int64)
        for bin_id, items in enumerate(self.bins):
            self.homes[items] = bin_id

    def sweep(self) -> bool:
        """Apply the best swaps for each underfilled bin, emptiest first. Return whether any bin changed."""
        items = np.flatnonzero(self.fills[self.homes] < self.capacity)
        sizes = np.asarray(self.lengths)[items]
        changed = False
        for bin_id in np.argsort(self.fills, kind="stable").tolist():
            while 0 < self.fills[bin_id] < self.capacity and self._exchange(
                bin_id, items, sizes
            ):
                changed = True
        return changed

    def _exchange(self, bin_id: int, items: np.ndarray, sizes: np.ndarray) -> bool:
        """Apply the best improving swap, if any, of up to two of this bin's items for one item from another bin."""
        candidates = self._offers(bin_id)
        totals = np.array(sorted(candidates))
        size_range = np.arange(self.capacity + 1)
        floor_totals = totals[totals.searchsorted(size_range, "right") - 1]
        ceil_totals = totals.take(totals.searchsorted(size_range), mode="clip")

        # The gain is convex in the net size transferred, so the best candidate is the smallest or largest that fits.
        item_bins = self.homes[items]
        fill = self.fills[bin_id]
        other_fills = self.fills[item_bins]
        free_space = self.capacity - fill
        outgoing_sizes = np.array(
            [
                ceil_totals[np.maximum(sizes - free_space, 0)],
                floor_totals[sizes + self.capacity - other_fills],
            ]
        )
        deltas = sizes - outgoing_sizes
        gains = (
            deltas
            * (deltas + fill - other_fills)
            * ((deltas <= free_space) & (item_bins != bin_id))
        )
        gains *= other_fills - deltas <= self.capacity
        bound_idx, best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[bound_idx, best_idx] <= 0:
            return False
        for item in candidates[outgoing_sizes[bound_idx, best_idx]]:
            self._move(item, item_bins[best_idx])
        self._move(int(items[best_idx]), bin_id)
        return True

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Return a bin's swap candidates: combinations of up to two items, keyed by total length."""
        get_length = self.lengths.__getitem__
        length_groups = groupby(sorted(self.bins[bin_id], key=get_length), get_length)
        representatives = [
            item for _, group in length_groups for item in islice(group, 2)
        ]
        return {
            sum(map(get_length, subset)): subset
            for count in range(3)
            for subset in combinations(representatives, count)
        }

    def _move(self, item: int, target: int) -> None:
        source, self.homes[item] = self.homes[item], target
        self.bins[source].remove(item)
        self.bins[target].append(item)
        self.fills[source] -= self.lengths[item]
        self.fills[target] += self.lengths[item]
