"""Sparse integer lists backed by NumPy arrays, with intersections computed in bounded batches."""

from collections.abc import Iterator

import numpy as np

# Approximate number of entries expanded per batch.
_ENTRIES_AT_ONCE = 250_000


class Lists:
    """CSR-style lists of sorted, distinct ``(owner, member)`` entries, each addressed by its position in that order."""

    def __init__(self, owner: np.ndarray, member: np.ndarray, shape: tuple[int, int]):
        self.owner = owner
        self.member = member
        self.shape = shape
        self.lengths = np.bincount(owner, minlength=shape[0])
        self.starts = self.lengths.cumsum() - self.lengths
        self._keys = np.append(encode_pair_keys(owner, member), np.iinfo(np.int64).max)

    @classmethod
    def of(
        cls, owner: np.ndarray, member: np.ndarray, shape: tuple[int, int]
    ) -> "Lists":
        """Build the lists from unsorted entries."""
        return cls(*_decode_pair_keys(np.sort(encode_pair_keys(owner, member))), shape)

    def where(self, mask: np.ndarray) -> "Lists":
        """Return the entries selected by ``mask``."""
        return Lists(self.owner[mask], self.member[mask], self.shape)

    def n_later(self) -> np.ndarray:
        """Return, for each entry, the number of entries after it in the same list."""
        return (self.starts + self.lengths - 1)[self.owner] - np.arange(len(self.owner))

    def inverted(self) -> "Lists":
        """Return the inverted index, which maps each member to its owners."""
        return Lists.of(self.member, self.owner, self.shape[::-1])

    def expand(self, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode the lists of ``owners``, returning each entry's index into ``owners`` and its position."""
        lengths = self.lengths[owners]
        owner_idx = np.repeat(np.arange(len(owners)), lengths)
        return (
            owner_idx,
            np.arange(len(owner_idx))
            + (self.starts[owners] - lengths.cumsum() + lengths)[owner_idx],
        )

    def find(
        self, owners: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``(owner, member)`` pairs, returning the input indices and entry positions of the matches."""
        keys = encode_pair_keys(owners, members)
        positions = np.searchsorted(self._keys, keys)
        match_idx = np.flatnonzero(self._keys[positions] == keys)
        return match_idx, positions[match_idx]


def encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair into a single int64 key that preserves the pairs' sort order."""
    return first.astype(np.int64, copy=False) << 32 | second


def batch_by_cost(work: np.ndarray) -> list[np.ndarray]:
    """Split the indices with nonzero ``work`` into consecutive batches of bounded total cost."""
    nonzero_idx = np.flatnonzero(work)
    split_points = (
        np.flatnonzero(np.diff(work[nonzero_idx].cumsum() // _ENTRIES_AT_ONCE)) + 1
    )
    return np.split(nonzero_idx, split_points) if len(nonzero_idx) else []


def intersect_members(
    left: Lists, a: np.ndarray, right: Lists, b: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``(pair index, left position, right position)`` for members shared by owner pairs ``a, b``.

    The shorter list of each pair is scanned and the longer one is probed by binary search.
    """
    scan_left = left.lengths[a] <= right.lengths[b]
    yield from _probe_members(left, a, right, b, scan_left)
    for pair_idx, right_pos, left_pos in _probe_members(right, b, left, a, ~scan_left):
        yield pair_idx, left_pos, right_pos


def reach(lists: Lists, inverted_index: Lists) -> np.ndarray:
    """Return, for each owner, the total length of its members' posting lists in ``inverted_index``."""
    return np.bincount(
        lists.owner, inverted_index.lengths[lists.member], lists.shape[0]
    ).astype(np.int64)


def count_overlaps(
    lists: Lists, owners: np.ndarray, inverted_index: Lists
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the members that each of ``owners`` shares with each owner listed in ``inverted_index``.

    Returns the index into ``owners``, the other owner and the count for every overlapping pair.
    """
    owner_idx, entry_pos = lists.expand(owners)
    entry_idx, posting_pos = inverted_index.expand(lists.member[entry_pos])
    keys, counts = np.unique(
        encode_pair_keys(owner_idx[entry_idx], inverted_index.member[posting_pos]),
        return_counts=True,
    )
    return *_decode_pair_keys(keys), counts


def _probe_members(
    scanned: Lists, a: np.ndarray, probed: Lists, b: np.ndarray, pair_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    for pair_idx in batch_by_cost(scanned.lengths[a] * pair_mask):
        owner_idx, scanned_pos = scanned.expand(a[pair_idx])
        match_idx, probed_pos = probed.find(
            b[pair_idx][owner_idx], scanned.member[scanned_pos]
        )
        yield pair_idx[owner_idx[match_idx]], scanned_pos[match_idx], probed_pos


def _decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)
