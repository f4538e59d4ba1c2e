"""Jaccard similarity join of two bounded blocks of weighted, ordered sets, using a prefix tree over one block."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Cap on probes times tokens in each batch of probes, which bounds task memory.
_MAX_CELLS_PER_BATCH = 2_000_000


class TokenSets(NamedTuple):
    """Weighted token sets, where token ``t`` represents ``weights[t]`` elements.

    Set ``i`` has the sorted tokens ``paths[i]``. Its total size ``sizes[i]`` also counts elements unique to it.
    """

    paths: list[np.ndarray]
    sizes: np.ndarray
    weights: np.ndarray


class _Node(NamedTuple):
    """A prefix tree node: a run of tokens, the sets that end here, and two pruning bounds for its subtree."""

    run: np.ndarray
    ending: list[int]
    most_remaining: int
    smallest_size: int
    children: list


def join_sets(
    sets: TokenSets, indexed: np.ndarray, probes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return three rows, ``indexed set, probe, overlap``, with one column per pair that meets ``threshold``."""
    matches = [np.empty((3, 0), np.int64)]
    if len(indexed):
        root = _build_tree(sets, indexed)
        batch_size = max(_MAX_CELLS_PER_BATCH // len(sets.weights), 1)
        for start in range(0, len(probes), batch_size):
            matches.extend(
                _probe_tree(root, sets, probes[start : start + batch_size], threshold)
            )
    return np.hstack(matches)


def _build_tree(sets: TokenSets, indexed: np.ndarray) -> _Node:
    """Build a path-compressed prefix tree. Sorting makes the sets in each subtree contiguous."""
    order = sorted(
        indexed.tolist(), key=lambda set_id: sets.paths[set_id].astype(">u4").tobytes()
    )
    paths = [sets.paths[set_id] for set_id in order]
    prefix_lengths = np.array(
        [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
    )
    path_weights = np.array([sets.weights[path].sum() for path in paths])
    sizes = sets.sizes[order]

    roots: list[_Node] = []
    stack = [(roots, 0, len(order), 0, 0)]
    while stack:
        siblings, low, high, depth, prefix_weight = stack.pop()
        end = prefix_lengths[low : high - 1].min(initial=len(paths[low]))
        run = paths[low][depth:end]
        prefix_weight += sets.weights[run].sum()
        node = _Node(
            run,
            [],
            path_weights[low:high].max() - prefix_weight,
            sizes[low:high].min(),
            [],
        )
        siblings.append(node)
        for start, stop in pairwise(
            [
                low,
                *(low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == end)),
                high,
            ]
        ):
            if len(paths[start]) == end:
                node.ending.append(order[start])
            else:
                stack.append((node.children, start, stop, end, prefix_weight))
    return roots[0]


def _probe_tree(
    root: _Node, sets: TokenSets, probes: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield matches by accumulating each probe's overlap down the tree, counting each shared prefix only once.

    A probe is pruned from a subtree when it cannot reach the threshold. Its additional overlap is bounded
    by the remaining weight of the probe and of the longest set in the subtree.
    """
    probe_weights = np.zeros((len(sets.weights), len(probes)), np.int32)
    for column, probe in enumerate(probes):
        probe_weights[sets.paths[probe], column] = sets.weights[sets.paths[probe]]
    cumulative_weights = probe_weights.cumsum(axis=0, dtype=np.int32)
    probe_sizes = sets.sizes[probes]

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    stack = [(root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.run):
            overlap = overlap + probe_weights[node.run[:, None], active].sum(axis=0)
            remaining = np.minimum(
                cumulative_weights[-1, active]
                - cumulative_weights[node.run[-1], active],
                node.most_remaining,
            )
            can_match = meets_threshold(
                overlap + remaining, probe_sizes[active] + node.smallest_size
            )
            active, overlap = active[can_match], overlap[can_match]
        if len(active):
            for set_id in node.ending:
                candidates = np.stack(
                    [np.full(len(active), set_id), probes[active], overlap]
                )
                yield candidates[
                    :,
                    meets_threshold(overlap, probe_sizes[active] + sets.sizes[set_id]),
                ]
            stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    return int(np.append(first[:min_length] != second[:min_length], True).argmax())
