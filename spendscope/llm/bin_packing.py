"""Bin packing for one bounded shard: best-fit decreasing, followed by a swap-based local search.

The search swaps up to two items from an underfull bin for zero to two items of smaller total length
from another. It picks the swap that most increases the sum of squared bin loads, which shifts load
from lighter bins to heavier ones until a bin is emptied.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

Bins = list[list[int]]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Pack indices into ``lengths``, longest first, each into the fullest bin where it fits."""
    bins: Bins = []
    free_space_index: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        position = bisect_left(free_space_index, (lengths[item], 0))
        if position < len(free_space_index):
            free_space, bin_idx = free_space_index.pop(position)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(item)
        insort(free_space_index, (free_space - lengths[item], bin_idx))
    return bins


def improve_packing(bins: Bins, lengths: Sequence[int], capacity: int) -> Bins:
    """Repack the items into the same number of bins or fewer using local search.

    Each sweep applies improving swaps to every underfull bin, emptiest first. The search stops when
    no swap improves the packing or the total free space is less than one bin's capacity.
    """
    full, underfull = [], []
    for items in bins:
        (full if sum(lengths[i] for i in items) == capacity else underfull).append(
            list(items)
        )
    search = _LocalSearch(underfull, lengths, capacity)
    while search.free_room() >= capacity and search.sweep():
        pass
    return full + [items for items in search.bins if items]


class _LocalSearch:
    """Local search over underfull bins, with a table of each bin's load gain by incoming length."""

    def __init__(self, bins: Bins, lengths: Sequence[int], capacity: int) -> None:
        self.bins = bins
        self._lengths = lengths
        self._capacity = capacity
        self._fills = np.zeros(len(bins), np.int64)
        self._bundles: list[dict[int, tuple[int, ...]]] = [{} for _ in bins]
        self._growth = np.zeros((capacity + 1, len(bins)), np.min_scalar_type(capacity))
        for bin_idx in range(len(bins)):
            self._describe(bin_idx)

    def free_room(self) -> int:
        return int((self._capacity - self._fills[self._fills > 0]).sum())

    def sweep(self) -> bool:
        """Run one pass over the bins and return whether any swap was made."""
        changed = False
        for source in np.argsort(self._fills, kind="stable").tolist():
            while 0 < self._fills[source] < self._capacity and self._exchange(source):
                changed = True
        return changed

    def _exchange(self, source: int) -> bool:
        bundle_lengths = list(self._bundles[source])
        load_delta = self._growth[bundle_lengths]
        gains = load_delta * (self._fills - self._fills[source] + load_delta)
        gains[:, source] = 0
        bundle_idx, target = divmod(int(gains.argmax()), len(self.bins))
        if gains[bundle_idx, target] <= 0:
            return False
        source_items = self._bundles[source][bundle_lengths[bundle_idx]]
        target_items = self._bundles[target].get(
            bundle_lengths[bundle_idx] - int(load_delta[bundle_idx, target]), ()
        )
        for bin_idx, removed, added in (
            (source, source_items, target_items),
            (target, target_items, source_items),
        ):
            self.bins[bin_idx] = [
                *(i for i in self.bins[bin_idx] if i not in removed),
                *added,
            ]
            self._describe(bin_idx)
        return True

    def _describe(self, bin_idx: int) -> None:
        """Recompute a bin's load, its one- and two-item bundles by length, and its load gains."""
        items, lengths = self.bins[bin_idx], self._lengths
        load = self._fills[bin_idx] = sum(lengths[item] for item in items)
        free_space = self._capacity - load
        load_delta = np.zeros(2 * self._capacity + 1, self._growth.dtype)
        if load and free_space:
            # Items of equal length are interchangeable, so the first and last of each suffice.
            last_by_length = {lengths[item]: item for item in items}
            first_by_length = {lengths[item]: item for item in reversed(items)}
            pairs = combinations(
                sorted({*first_by_length.values(), *last_by_length.values()}), 2
            )
            bundles = {lengths[a] + lengths[b]: (a, b) for a, b in pairs}
            self._bundles[bin_idx] = bundles | {
                length: (item,) for length, item in last_by_length.items()
            }
            increments = np.arange(1, free_space + 1)
            for removed_length in sorted([0, *self._bundles[bin_idx]], reverse=True):
                load_delta[removed_length + 1 : removed_length + free_space + 1] = (
                    increments
                )
        self._growth[:, bin_idx] = load_delta[: self._capacity + 1]
