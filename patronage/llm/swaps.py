"""Bin-packing heuristics that each task runs on a bounded pool of items.

The local search maximises the sum of squared bin fills. This objective is convex, so it increases
whenever tokens move from an emptier bin to a fuller one. Hill climbing on it therefore tends to
eliminate the least-filled bins (Loh, Golden and Wasil, 2008).
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

# Items of equal length are interchangeable, so a bin is represented by its item lengths in ascending order.
Bin = list[int]

# The lengths of the zero, one or two items that leave a bin in a swap.
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending order of length, placing each in the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(bins_by_free_space, (length,))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = bins_by_free_space.pop(position)
        bins[bin_id].insert(0, length)
        insort(bins_by_free_space, (free_space - length, bin_id))
    return bins


def improve_packing(bins: Iterable[Iterable[int]], capacity: int) -> list[Bin]:
    """Apply moves, 1-for-1 and 2-for-1 swaps while the sum of squared fills increases; return the non-empty bins."""
    bins = [sorted(lengths) for lengths in bins]
    bundle_index = _BundleIndex(capacity)
    for bin_id, lengths in enumerate(bins):
        bundle_index.add(bin_id, lengths)

    improved = True
    while improved:
        improved = False
        for bin_id, target_bin in sorted(
            enumerate(bins), key=lambda entry: -sum(entry[1])
        ):
            bundle_index.withdraw(bin_id, target_bin)
            while swap := bundle_index.best_for(target_bin):
                outgoing, other_id, incoming = swap
                bundle_index.withdraw(other_id, bins[other_id])
                _move_bundle(outgoing, target_bin, bins[other_id])
                _move_bundle(incoming, bins[other_id], target_bin)
                bundle_index.add(other_id, bins[other_id])
                improved = True
            bundle_index.add(bin_id, target_bin)
    return [lengths for lengths in bins if lengths]


class _BundleIndex:
    """Index of the bundles in partially filled bins, keyed by (item count, total length) and sorted by bin fill."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.holders: dict[tuple[int, int], list[tuple[int, int, Bundle]]] = (
            defaultdict(list)
        )
        # Keys with no bundle default to the capacity, since taking from a full bin never yields a gain.
        self.lowest_fill = np.full((3, capacity + 1), capacity)

    def add(self, bin_id: int, lengths: Bin) -> None:
        fill = sum(lengths)
        for key, bundle in self._bundles(lengths).items():
            insort(self.holders[key], (fill, bin_id, bundle))
            self.lowest_fill[key] = self.holders[key][0][0]

    def withdraw(self, bin_id: int, lengths: Bin) -> None:
        fill = sum(lengths)
        for key in self._bundles(lengths):
            entries = self.holders[key]
            del entries[bisect_left(entries, (fill, bin_id))]
            self.lowest_fill[key] = entries[0][0] if entries else self.capacity

    def best_for(self, target_bin: Bin) -> tuple[Bundle, int, Bundle] | None:
        """Return the best swap as ``(outgoing, other_id, incoming)``, or ``None`` if no swap improves the packing.

        ``target_bin`` must already have been removed from the index.
        """
        bundles = self._bundles(target_bin).values()
        if not bundles:
            return None
        candidates = [
            ((), 1),
            *((outgoing, 1) for outgoing in bundles),
            *((outgoing, 2) for outgoing in bundles if len(outgoing) == 1),
        ]
        outgoing_length, n_incoming = np.array(
            [(sum(outgoing), n) for outgoing, n in candidates]
        ).T[..., None]
        fill = sum(target_bin)
        fill_deltas = np.arange(1, self.capacity - fill + 1)
        gains = fill_deltas * (
            fill
            + fill_deltas
            - self.lowest_fill[n_incoming, outgoing_length + fill_deltas]
        )
        candidate_idx, delta_idx = divmod(int(gains.argmax()), len(fill_deltas))
        if gains[candidate_idx, delta_idx] <= 0:
            return None
        outgoing, n = candidates[candidate_idx]
        _, other_id, incoming = self.holders[n, sum(outgoing) + delta_idx + 1][0]
        return outgoing, other_id, incoming

    def _bundles(self, lengths: Bin) -> dict[tuple[int, int], Bundle]:
        """Return one bundle per (item count, total length) key. Empty and full bins have no bundles to swap."""
        if not 0 < sum(lengths) < self.capacity:
            return {}
        two_of_each = [
            length
            for i, length in enumerate(lengths)
            if i < 2 or lengths[i - 2] != length
        ]
        return {
            (n, sum(bundle)): bundle
            for n in (1, 2)
            for bundle in combinations(two_of_each, n)
        }


def _move_bundle(bundle: Bundle, source_bin: Bin, target_bin: Bin) -> None:
    for length in bundle:
        source_bin.remove(length)
        insort(target_bin, length)
