"""NumPy graph routines that run inside a Spark task on a bounded set of edges."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit on roots times edges per batch, which bounds a task's memory usage.
_MAX_BATCH_CELLS = 250_000

# Up to this many vertices, dense matrix multiplication is faster than traversing adjacency lists.
_MAX_DENSE_VERTICES = 64


class BfsBatch(NamedTuple):
    """BFS results for a batch of roots. Matrices have one row per root and one column per vertex."""

    roots: np.ndarray
    dist: np.ndarray
    paths: np.ndarray
    vertex_credit: np.ndarray
    edge_credit: np.ndarray


def encode_edges(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids and each edge's ``src`` and ``dst`` as indices into them."""
    ids = pc.unique(
        pa.chunked_array([*edges["src"].chunks, *edges["dst"].chunks])
    ).sort()
    src, dst = (
        pc.index_in(edges[column], ids).to_numpy().astype(np.int64)
        for column in ("src", "dst")
    )
    return ids, src, dst


def min_reachable_vertex(src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
    """Return the smallest vertex in the connected component of each of the ``n`` vertices."""
    root = np.arange(n)
    while not np.array_equal(src_root := root[src], dst_root := root[dst]):
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def credit_weights(depth: int, sampled: bool) -> tuple[float, float]:
    """Return the initial credit of a vertex at ``depth`` and the factor applied to the flow on its edges.

    Each path is found from both endpoints, so exact scores weight each by one half. Sampled scores use
    linear scaling (based on Geisberger, Sanders and Schultes, 2008): the weight is 0 on the edge next
    to the root and 1 on the farthest edge, since flow near a root is not representative of other roots.
    This excludes single-edge paths, which contribute exactly 1 to every score.
    """
    return (1 / max(depth - 1, 1), depth - 1.0) if sampled else (1.0, 0.5)


def run_brandes_batches(
    src: np.ndarray,
    dst: np.ndarray,
    n: int,
    roots: np.ndarray,
    sampled: bool = False,
    weights: np.ndarray | None = None,
    copies: np.ndarray | None = None,
) -> Iterator[BfsBatch]:
    """Count shortest paths from ``roots`` in batches and accumulate credit backwards along them (Brandes, 2001).

    ``weights`` gives the number of vertices that each vertex represents as a path endpoint. ``copies`` gives
    its multiplicity as an intermediate vertex, which multiplies the number of paths through it.
    """
    degree, neighbours, arc_to_edge = _build_csr_adjacency(src, dst, n)
    weights = np.ones(n) if weights is None else weights

    batch_size = max(_MAX_BATCH_CELLS // len(src), 1)
    for offset in range(0, len(roots), batch_size):
        batch = roots[offset : offset + batch_size]
        dist, paths, levels = _search(batch, degree, neighbours, copies)
        n_pairs = np.outer(weights[batch], weights).ravel()
        credit, edge_credit = np.zeros(len(dist)), np.zeros(len(src), np.longdouble)
        for depth, (parent, child, arc, n_paths) in reversed(
            list(enumerate(levels, start=1))
        ):
            base_credit, edge_factor = credit_weights(depth, sampled)
            flow = (
                n_paths * (base_credit * n_pairs[child] + credit[child]) / paths[child]
            )
            np.add.at(credit, parent, flow)
            np.add.at(
                edge_credit,
                arc_to_edge[arc],
                (edge_factor * flow).astype(np.longdouble),
            )
        yield BfsBatch(
            batch,
            *(matrix.reshape(-1, n) for matrix in (dist, paths, credit)),
            edge_credit,
        )


def edge_credits(
    src: np.ndarray, dst: np.ndarray, n: int, roots: np.ndarray, **options
) -> np.ndarray:
    """Return each edge's credit summed over ``roots``. ``options`` are passed to :func:`run_brandes_batches`."""
    return sum(
        batch.edge_credit
        for batch in run_brandes_batches(src, dst, n, roots, **options)
    ).astype(np.float64)


def unweighted_edge_credits(
    src: np.ndarray,
    dst: np.ndarray,
    n: int,
    roots: np.ndarray,
    targets: np.ndarray | bool = True,
) -> tuple[np.ndarray, int]:
    """Return the :func:`edge_credits` of a graph without weights or copies, and the maximum distance from any root.

    No per-root results are returned, so each traversal step can be shared by many roots.
    """
    if n <= _MAX_DENSE_VERTICES:
        return _dense_edge_credits(src, dst, n, roots, targets)
    degree, neighbours, arc_to_edge = _build_csr_adjacency(src, dst, n)
    credit = np.zeros(len(src), np.longdouble)
    max_depth = 0
    batch_size = min(max(8 * _MAX_BATCH_CELLS // len(src), 1), 64)
    for offset in range(0, len(roots), batch_size):
        paths, levels = _bit_parallel_bfs(
            roots[offset : offset + batch_size], degree, neighbours
        )
        # Credit per shortest path to each vertex. Credit from its descendants is accumulated below.
        path_credit = (np.reshape(targets, (-1, 1)) / np.maximum(paths, 1)).ravel()
        for parent, child, n_paths, arc, group_offsets in reversed(levels):
            flow = path_credit[child]
            np.add.at(path_credit, parent, flow)
            np.add.at(
                credit,
                arc_to_edge[arc],
                np.add.reduceat(n_paths * flow, group_offsets).astype(np.longdouble),
            )
        max_depth = max(max_depth, len(levels))
    return credit / 2, max_depth


def _dense_edge_credits(
    src: np.ndarray,
    dst: np.ndarray,
    n: int,
    roots: np.ndarray,
    targets: np.ndarray | bool,
) -> tuple[np.ndarray, int]:
    """Compute edge credits by matrix multiplication, with one root-by-vertex matrix of path counts per BFS level."""
    adjacency = np.zeros((n, n))
    paths = np.eye(n)[roots]
    adjacency[src, dst] = adjacency[dst, src] = 1
    levels = [paths]
    while np.count_nonzero(level := levels[-1].dot(adjacency) * (paths == 0)):
        levels.append(level)
        paths = paths + level
    base_credit = targets / np.maximum(paths, 1)
    descendant_credit = 0
    flows = np.zeros((n, n))
    for depth in range(len(levels) - 1, 0, -1):
        path_credit = (base_credit + descendant_credit) * (levels[depth] > 0)
        flows += levels[depth - 1].T.dot(path_credit)
        descendant_credit = path_credit.dot(adjacency)
    return (flows + flows.T)[src, dst] / 2, len(levels) - 1


def _bit_parallel_bfs(
    roots: np.ndarray, degree: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return a vertex-by-root matrix of path counts and each level's ``parent, child, n_paths, arc, group_offsets``.

    Each of up to 64 roots is one bit of a word (Then et al., 2014), so an arc is visited once for all roots that
    reach it at the same level. ``parent`` and ``child`` are flat indices into the matrix. A level's entries are
    grouped by ``arc``, and ``group_offsets`` holds the start of each group.
    """
    n = len(degree)
    batch_size = len(roots)
    row_ends = degree.cumsum()
    paths = np.zeros(n * batch_size)
    frontier_mask = np.zeros(n, "<u8")
    paths[roots * batch_size + np.arange(batch_size)], frontier_mask[roots] = (
        1,
        1 << np.arange(batch_size, dtype=np.uint64),
    )
    unvisited_mask, levels = ~frontier_mask, []
    while True:
        frontier = frontier_mask.nonzero()[0]
        fan_out = degree[frontier]
        arc_src = frontier.repeat(fan_out)
        arc = (row_ends[frontier] - fan_out.cumsum()).repeat(fan_out) + np.arange(
            len(arc_src)
        )
        root_mask = frontier_mask[arc_src] & unvisited_mask[neighbours[arc]]
        active = (root_mask != 0).nonzero()[0]
        if not active.size:
            return paths.reshape(n, batch_size), levels
        arc_src, arc, root_mask = (
            arc_src[active],
            arc[active],
            root_mask[active].astype("<u8", copy=False),
        )
        arc_dst, n_roots, bit_offset = (
            neighbours[arc],
            np.bitwise_count(root_mask).astype(np.int64),
            64 * np.arange(len(arc)),
        )
        set_bits = (
            np.unpackbits(root_mask.view(np.uint8), bitorder="little")
            .view(bool)
            .nonzero()[0]
        )
        parent, child = (
            (vertex * batch_size - bit_offset).repeat(n_roots) + set_bits
            for vertex in (arc_src, arc_dst)
        )
        n_paths = paths[parent]
        np.add.at(paths, child, n_paths)
        levels.append((parent, child, n_paths, arc, n_roots.cumsum() - n_roots))
        frontier_mask = np.zeros_like(frontier_mask)
        np.bitwise_or.at(frontier_mask, arc_dst, root_mask)
        unvisited_mask ^= frontier_mask


def bfs_distances(
    src: np.ndarray, dst: np.ndarray, n: int, roots: np.ndarray
) -> np.ndarray:
    """Return the hop count from each of a small set of ``roots`` to every vertex, or -1 if unreachable."""
    degree, neighbours, _ = _build_csr_adjacency(src, dst, n)
    return _search(roots, degree, neighbours)[0].reshape(-1, n)


def _build_csr_adjacency(
    src: np.ndarray, dst: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vertex degrees and each arc's destination and edge index, with arcs sorted by source vertex."""
    arc_src = np.concatenate([src, dst])
    sort_order = np.argsort(arc_src, kind="stable")
    return (
        np.bincount(arc_src, minlength=n),
        np.concatenate([dst, src])[sort_order],
        sort_order % len(src),
    )


def _search(
    roots: np.ndarray,
    degree: np.ndarray,
    neighbours: np.ndarray,
    copies: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, list]:
    """Run BFS from all ``roots`` and return distances, path counts and each level's ``parent, child, arc, n_paths``.

    Vertex ``v`` in the search from the ``r``-th root has flat index ``r * n + v``.
    """
    n, row_ends = len(degree), degree.cumsum()
    dist = np.full(len(roots) * n, -1, np.int32)
    paths = np.zeros(len(roots) * n)
    frontier = np.arange(len(roots)) * n + roots
    dist[frontier], paths[frontier] = 0, 1.0

    levels = []
    while True:
        vertex = frontier % n
        fan_out = degree[vertex]
        parent = frontier.repeat(fan_out)
        arc = (row_ends[vertex] - fan_out.cumsum()).repeat(fan_out) + np.arange(
            len(parent)
        )
        child = (frontier - vertex).repeat(fan_out) + neighbours[arc]
        unvisited = np.flatnonzero(dist[child] < 0)
        if not unvisited.size:
            return dist, paths, levels
        parent = parent[unvisited]
        child = child[unvisited]
        n_paths = (
            paths[parent] * copies[parent % n]
            if levels and copies is not None
            else paths[parent]
        )
        levels.append((parent, child, arc[unvisited], n_paths))
        np.add.at(paths, child, n_paths)
        # Deduplicate the frontier using dist as scratch space: if several arcs reach a child, the last write wins.
        dist[child] = unvisited
        frontier = child[dist[child] == unvisited]
        dist[frontier] = len(levels)
