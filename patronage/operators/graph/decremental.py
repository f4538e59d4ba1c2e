"""Update a component's edge betweenness after edge removals, without running BFS from every vertex.

An edge defines two *sides*: the vertices closer to one endpoint and those closer to the other. Shortest
paths through the edge run between these sides, so removing it affects no other pairs. Each affected pair
needs a BFS from only one of its vertices. Path length is bounded by the diameter, so one of the two is
close to the edge and a few BFS levels around it supply all the roots. BFS runs with and without the edge.

Incremental updates accumulate floating-point error. An error bound (``drift``) is tracked per edge, and
the component is recomputed before the error could change which edge ranks first. If it only affects the
last decimal of an unambiguous top edge, just that edge is recomputed, using the same reduced set of roots.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from patronage.functions.numeric import TIE_DECIMALS
from patronage.operators.graph.arrays import (
    bfs_distances,
    unweighted_edge_credits,
    min_reachable_vertex,
)

# Below this value of vertices * edges, a full recomputation is faster than planning an incremental update.
MIN_UPDATE_WORK = 20_000

# Relative rounding error of an edge credit.
_ROUNDING_TOLERANCE = 2 * np.finfo(float).eps


class PathSearch(NamedTuple):
    """A shortest-path search from ``roots`` to the vertices selected by the ``targets`` mask."""

    roots: np.ndarray
    targets: np.ndarray | bool


@dataclass
class Piece:
    """A connected subgraph of ``n`` vertices, with all its original edges stored in tie-breaking order.

    ``rows`` holds the caller's edge identifiers, and ``ends`` holds the zero-based endpoints in two rows.
    ``diameter`` is an upper bound on shortest-path length, or 0 until scores are computed. The ``share``
    argument selects one task's slice of the roots; ``score`` and ``drift`` must then be summed across tasks.
    """

    rows: np.ndarray
    ends: np.ndarray
    n: int
    alive: np.ndarray
    score: np.ndarray
    drift: np.ndarray
    diameter: int

    @property
    def n_edges(self) -> int:
        return int(np.count_nonzero(self.alive))

    def top(self) -> int | None:
        """Return the next edge to remove, or ``None`` if scores must be computed first."""
        if not self.diameter:
            return None
        if not np.count_nonzero(self.drift):
            return int((self.score * self.alive).round(TIE_DECIMALS).argmax())
        candidates, are_exact = self._contenders()
        return int(candidates[0]) if are_exact else None

    def leader(self) -> int | None:
        """Return the edge that strictly outranks all others regardless of rounding error, if there is one."""
        candidates = self._contenders()[0] if self.diameter else ()
        return int(candidates[0]) if len(candidates) == 1 else None

    def rescore_edge(self, edge: int, searches: list[PathSearch]) -> None:
        """Recompute one edge's score from its :meth:`searches_for` result and reset its error bound."""
        credit, _ = self._credits(searches, slice(None))
        self.score[edge], self.drift[edge] = 2 * credit[edge], 0

    def rescore(self, share: slice) -> None:
        """Recompute all scores with a BFS from every vertex in ``share``."""
        self.score, self.diameter = self._credits(
            [PathSearch(np.arange(self.n), True)], share
        )
        self.drift = np.zeros(len(self.rows))

    def searches_for(self, edge: int) -> list[PathSearch]:
        """Plan searches covering each pair with a shortest path through ``edge`` once; empty if rescoring is cheaper."""
        if self.n * self.n_edges < MIN_UPDATE_WORK:
            return []
        dist = bfs_distances(*self.ends[:, self.alive], self.n, self.ends[:, edge])
        sides = dist < dist[::-1]
        level_sizes = (
            np.bincount(end_dist[side], minlength=self.diameter)
            for end_dist, side in zip(dist, sides)
        )
        src_counts, dst_counts = (
            np.cumulative_sum(sizes, include_initial=True) for sizes in level_sizes
        )
        # A path that starts `radius` or more hops before the edge ends less than `diameter - radius` hops after it.
        radius = (src_counts + dst_counts[::-1]).argmin()
        near_src, near_dst = sides & (dist < [[radius], [self.diameter - radius]])
        if 2 * np.count_nonzero(near_src | near_dst) >= self.n:
            return []
        return [
            PathSearch(np.flatnonzero(near_src), sides[1]),
            PathSearch(np.flatnonzero(near_dst), sides[0] & ~near_src),
        ]

    def remove(
        self, edge: int, searches: list[PathSearch], share: slice
    ) -> list["Piece"]:
        """Remove ``edge`` and return this subgraph or, if it splits, both components with the source's first."""
        if searches:
            self._update_without(edge, searches, share)
        else:
            self.alive[edge], self.diameter = False, 0
        remaining, (src, dst) = (
            self.ends.compress(self.alive, axis=1),
            self.ends[:, edge].tolist(),
        )
        # The endpoints usually have a common neighbour, which avoids a full connectivity check.
        neighbours = remaining[::-1][(remaining == src) | (remaining == dst)].tolist()
        if len(set(neighbours)) < len(neighbours):
            return [self]
        labels = min_reachable_vertex(*remaining, self.n)
        src_label, dst_label = labels[src], labels[dst]
        return (
            [self]
            if src_label == dst_label
            else [self._part(labels == src_label), self._part(labels == dst_label)]
        )

    def _contenders(self) -> tuple[np.ndarray, bool]:
        """Return the candidates for the highest rounded score, and whether all their rounded scores are exact."""
        lower, upper = (
            ((self.score + sign * self.drift) * self.alive).round(TIE_DECIMALS)
            for sign in (-1, 1)
        )
        candidates = np.flatnonzero(upper >= lower.max())
        return candidates, np.array_equal(lower[candidates], upper[candidates])

    def _update_without(
        self, edge: int, searches: list[PathSearch], share: slice
    ) -> None:
        before, _ = self._credits(searches, share)
        self.alive[edge] = False
        after, depth = self._credits(searches, share)
        # A path searched from only one endpoint contributes half its credit, so double the difference.
        delta = 2 * (after - before)
        self.score += delta
        self.drift += 2 * _ROUNDING_TOLERANCE * (before + after) + np.minimum(
            np.abs(delta), np.spacing(np.abs(self.score)) / 2
        )
        self.diameter = max(self.diameter, depth)

    def _credits(
        self, searches: list[PathSearch], share: slice
    ) -> tuple[np.ndarray, int]:
        """Return each edge's credit from the roots selected by ``share``, and the maximum BFS depth."""
        credit = np.zeros(len(self.rows), np.longdouble)
        max_depth = 0
        for roots, targets in searches:
            if roots[share].size:
                contribution, depth = unweighted_edge_credits(
                    *self.ends.compress(self.alive, axis=1),
                    self.n,
                    roots[share],
                    targets,
                )
                credit[self.alive] += contribution
                max_depth = max(max_depth, depth)
        return credit.astype(float), max_depth

    def _part(self, vertex_mask: np.ndarray) -> "Piece":
        edge_mask = vertex_mask[self.ends].all(axis=0)
        n = int(np.count_nonzero(vertex_mask))
        rows, alive, score, drift = (
            values[edge_mask]
            for values in (self.rows, self.alive, self.score, self.drift)
        )
        endpoints = vertex_mask.cumsum()[self.ends[:, edge_mask]] - 1
        return Piece(rows, endpoints, n, alive, score, drift, min(self.diameter, n - 1))
