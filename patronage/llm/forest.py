"""Random-projection trees with data-dependent splits (Dasgupta and Freund, 2008), fitted to a sample.

Each node projects its vectors onto a random direction and splits at the median, so the trees stay balanced
for any data distribution. Vectors close to the cut point spill into both children. A node is split while its
expected size exceeds the leaf size. Once its sample is too small to halve, all lower levels split at the
medians of that whole sample, so the forest's size barely grows with the table.
"""

from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from patronage.llm.words import mix64

# Size of the pool of random directions that nodes sample from.
_N_DIRECTIONS = 512

_MIN_SPLIT_SAMPLE_SIZE = 64

# Reject a split if its children receive more than this fraction of the vectors on average.
_MAX_CHILD_SHARE = 0.9

# Number of sampled vectors used to estimate local density and per-tree recall, respectively.
_N_REFERENCE_VECTORS = 2048
_N_PROBES = 1000

# A forest that replicates a vector to more leaves than this must also be cheaper than an all-pairs comparison.
_MAX_COPIES = 500

_LEAF = -1
_SPLIT_DTYPE = np.dtype(
    [("direction", np.int32), ("cut", np.float64), ("children", np.int32, 2)]
)


class Forest(NamedTuple):
    """A fitted forest. ``roots`` and children index into ``splits``; vectors within ``margin`` of a cut go to both children."""

    roots: np.ndarray
    splits: np.ndarray
    margin: float
    seed: int

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and leaf id of every leaf assignment. A leaf id is a hash of the path to the leaf."""
        projections = _project(unit_vectors, self.seed)
        dim = unit_vectors.shape[1]
        root_hashes = np.random.default_rng([self.seed, dim, 1]).integers(
            2**64, size=len(self.roots), dtype=np.uint64
        )
        rows = np.arange(len(unit_vectors)).repeat(len(root_hashes))
        nodes = np.tile(self.roots, len(unit_vectors))
        path_hashes = np.tile(root_hashes, len(unit_vectors))
        assignments = []
        while len(rows):
            is_internal = nodes != _LEAF
            assignments.append(
                [rows[~is_internal], path_hashes[~is_internal].view(np.int64)]
            )
            rows = rows[is_internal]
            splits = self.splits[nodes[is_internal]]
            path_hashes = path_hashes[is_internal]
            signed_distances = projections[rows, splits["direction"]] - splits["cut"]
            child, idx = np.nonzero(
                [signed_distances <= self.margin, signed_distances > -self.margin]
            )
            rows = rows[idx]
            nodes = splits["children"][idx, child]
            path_hashes = mix64(path_hashes[idx] + 1 + child.astype(np.uint64))
        return tuple(np.hstack(assignments))


def fit_forest(
    sample: np.ndarray,
    n_vectors: float,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill: float,
    seed: int,
) -> Forest:
    """Fit enough trees to reach ``recall`` on ``n_vectors`` unit vectors distributed like ``sample``.

    Each tree's recall is measured on sampled probe vectors and synthetic neighbours, made by rotating each
    probe towards another sampled vector by exactly the threshold angle. A cluster whose members have more
    than ``leaf_size`` links cannot be split without losing some, so it is excluded from fitting and ends up
    in oversized leaves. The margin sends a fraction ``spill`` of uniformly distributed vectors to both children.
    """
    rng = np.random.default_rng([seed, sample.shape[1], 2])
    margin = NormalDist().inv_cdf((1 + spill) / 2)
    single_leaf_forest = build_single_leaf_forest(seed)
    low_density = sample[
        _estimate_link_counts(sample, n_vectors, threshold, rng) <= leaf_size
    ]
    if min(low_density.shape) < 2:
        return single_leaf_forest
    probes, targets = low_density[rng.integers(len(low_density), size=(2, _N_PROBES))]
    neighbours = _rotate_towards(
        probes, targets + 1e-3 * rng.standard_normal(targets.shape), threshold
    )
    projections = _project(low_density, seed)

    trees, hit_rates, n_copies = [], [], 0.0
    while not trees or (1 - np.mean(hit_rates)) ** len(trees) > 1 - recall:
        splits = _build_tree(
            projections,
            n_vectors * len(low_density) / len(sample),
            leaf_size,
            margin,
            rng,
        )
        if not len(splits) or n_copies > max(_MAX_COPIES, n_vectors / leaf_size):
            return single_leaf_forest
        tree = Forest(np.zeros(1, int), splits, margin, seed)
        (rows, leaves), (neighbour_rows, neighbour_leaves) = tree.leaves(
            probes
        ), tree.leaves(neighbours)
        hit_rates.append(
            len(
                np.unique(
                    rows[np.isin(leaves + rows, neighbour_leaves + neighbour_rows)]
                )
            )
            / _N_PROBES
        )
        n_copies += len(rows) / _N_PROBES
        trees.append(splits)

    roots = np.cumulative_sum([len(splits) for splits in trees], include_initial=True)[
        :-1
    ]
    for root, splits in zip(roots, trees):
        splits["children"][splits["children"] != _LEAF] += root
    return Forest(roots, np.concatenate(trees), margin, seed)


def build_single_leaf_forest(seed: int) -> Forest:
    """Return a forest that assigns all vectors of the same dimension to one leaf."""
    return Forest(np.array([_LEAF]), np.zeros(0, _SPLIT_DTYPE), 0.0, seed)


def _build_tree(
    projections: np.ndarray,
    n_vectors: float,
    leaf_size: int,
    margin: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Build one tree and return its splits, root first."""
    splits: list[tuple] = []

    def split_node(members: np.ndarray, expected_size: float) -> int:
        if expected_size <= leaf_size:
            return _LEAF
        for direction in rng.integers(_N_DIRECTIONS, size=20):
            projected = projections[members, direction]
            cut = np.median(projected)
            child_share = (
                np.mean(projected <= cut + margin) + np.mean(projected > cut - margin)
            ) / 2
            if child_share <= _MAX_CHILD_SHARE:
                node_idx, children = len(splits), []
                splits.append((direction, cut, children))
                if len(members) < _MIN_SPLIT_SAMPLE_SIZE:
                    children += 2 * [split_node(members, child_share * expected_size)]
                else:
                    halves = np.array_split(members[projected.argsort()], 2)
                    children += [
                        split_node(half, child_share * expected_size) for half in halves
                    ]
                return node_idx
        return _LEAF

    split_node(np.arange(len(projections)), n_vectors)
    return np.array(splits, _SPLIT_DTYPE)


def _project(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    return unit_vectors @ np.random.default_rng(
        [seed, unit_vectors.shape[1]]
    ).standard_normal((unit_vectors.shape[1], _N_DIRECTIONS))


def _estimate_link_counts(
    sample: np.ndarray, n_vectors: float, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    reference_idx = rng.permutation(len(sample))[:_N_REFERENCE_VECTORS]
    blocks = np.array_split(sample, len(sample) // 512 + 1)
    n_neighbours = np.concatenate(
        [(block @ sample[reference_idx].T >= threshold).sum(axis=1) for block in blocks]
    )
    n_neighbours[reference_idx] -= 1
    return n_neighbours * n_vectors / len(reference_idx)


def _rotate_towards(
    unit_vectors: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = (
        targets - (targets * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
