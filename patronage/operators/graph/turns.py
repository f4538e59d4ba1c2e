"""Per-task edge removal: remove a subgraph's highest-betweenness edges until the work budget is exhausted.

Input and output rows follow the working table schema described in :mod:`patronage.operators.graph.removals`.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patronage.functions.numeric import TIE_DECIMALS
from patronage.operators.graph.arrays import encode_edges
from patronage.operators.graph.decremental import Piece
from patronage.plans.groups import Columns

# Estimated overhead per step, excluding its searches: the cost of searching from this many roots, plus a constant.
_STEP_ROOTS = 6
_STEP_WORK = 10_000


class StopRule(NamedTuple):
    """Early stopping criteria for a sequence of edge removals."""

    max_steps: int | None = None
    min_score: float = 0.0
    after_best_split: bool = (
        False  # Stop once no later partition of the component can match the best modularity
    )


def take_turn(
    stop: StopRule, task_work: int, schema: pa.Schema, key: dict, edges: pa.Table
) -> Iterator[Columns]:
    """Yield the removals that fit the ``task_work`` budget, followed by the edges of unfinished subgraphs.

    A subgraph may be replicated across ``n_shares`` tasks. Each runs the same steps up to the first search,
    processes its share of the roots and stops, so the partial scores sum to the subgraph's scores.
    """
    n_shares = key["n_shares"]
    is_first_share = key["share"] == 0
    state = _RemovalState(edges, holds_scores=is_first_share)
    root_slice = slice(key["share"], None, n_shares)
    budget, cost = task_work * n_shares, 0
    while state.waiting:
        priority, _, top_edge, subgraph = state.waiting[0]
        if (
            state.step == stop.max_steps
            or -priority < stop.min_score
            or (stop.after_best_split and state.headroom < 0)
        ):
            state.waiting.clear()
            break
        edge = subgraph.leader() if top_edge is None and n_shares == 1 else top_edge
        searches, n_edges = (
            [] if edge is None else subgraph.searches_for(edge)
        ), subgraph.n_edges
        n_roots = sum(len(search.roots) for search in searches)
        cost = n_edges * ((n_roots or subgraph.n) if top_edge is None else 2 * n_roots)
        if cost > budget:
            break
        budget -= cost + _STEP_ROOTS * n_edges + _STEP_WORK
        heapq.heappop(state.waiting)
        if top_edge is None and searches:
            subgraph.rescore_edge(edge, searches)
            state.enqueue(subgraph)
        elif top_edge is None:
            subgraph.rescore(root_slice)
            state.enqueue(subgraph)
        else:
            state.record(
                subgraph,
                top_edge,
                priority,
                subgraph.score[top_edge],
                subgraph.remove(top_edge, searches, root_slice),
            )
        if cost and n_shares > 1:
            break

    if is_first_share and state.removals:
        yield pa.RecordBatch.from_pylist(state.removals, schema).columns
    for *_, subgraph in state.waiting:
        columns = state.describe(subgraph, cost)
        yield [
            columns.get(field.name, pa.nulls(len(subgraph.rows), field.type))
            for field in schema
        ]


class _RemovalState:
    """Task-local state: a priority queue of the subgraphs split from the input, and the removals so far."""

    def __init__(self, edges: pa.Table, holds_scores: bool):
        self.edges = edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
        self.ids, *endpoints = encode_edges(edges)
        self.names = self.ids.to_pylist()
        self.ends, self.degree = np.stack(endpoints), np.zeros(len(self.ids), np.int64)
        self.degree[self.ends] = (
            edges["src_degree"].to_numpy(),
            edges["dst_degree"].to_numpy(),
        )
        [first_row] = edges.slice(0, 1).to_pylist()
        self.m = first_row["m"]
        self.step = first_row["step"]
        self.headroom = first_row["headroom"]
        [sort_keys] = edges["turn"].drop_null().slice(0, 1).to_pylist() or [[]]
        self.waits = [tuple(sort_key.values()) for sort_key in sort_keys]
        self.weakest = (-math.inf,)

        # The maximum contribution of the uncut edges bounds the modularity of any finer partition, in units of
        # 4 m^2 Q. The current partition's gap to that bound is known only if the task began with the whole component.
        self.worth = np.maximum(4 * self.m - 2 * self.degree[self.ends].prod(axis=0), 0)
        self.below_ceiling = (
            math.inf if self.step else int(self.worth.sum() - (self.degree**2).sum())
        )

        self.removals: list[dict] = []
        self.waiting: list[tuple[float, int, int | None, Piece]] = []
        edge_state = (
            edges[name].to_numpy().copy() for name in ("alive", "betweenness", "drift")
        )
        subgraph = Piece(
            np.arange(len(edges)),
            self.ends,
            len(self.ids),
            *edge_state,
            first_row["diameter"],
        )
        self.enqueue(subgraph)
        if not holds_scores:
            subgraph.score[:] = subgraph.drift[:] = 0

    def enqueue(self, subgraph: Piece) -> None:
        """Queue a subgraph. Those that need rescoring come first, then the rest by descending top betweenness."""
        if subgraph.n > 1:
            top_edge = subgraph.top()
            priority = (
                -math.inf
                if top_edge is None
                else -float(subgraph.score[top_edge].round(TIE_DECIMALS))
            )
            heapq.heappush(
                self.waiting,
                (priority, subgraph.rows[top_edge or 0], top_edge, subgraph),
            )

    def record(
        self,
        subgraph: Piece,
        edge: int,
        priority: float,
        score: float,
        components: list[Piece],
    ) -> None:
        """Record the removal of ``edge`` from ``subgraph`` and queue the resulting ``components``."""
        endpoints = self.ends[:, subgraph.rows[edge]].tolist()
        src, dst = (self.names[endpoint] for endpoint in endpoints)
        self.step += 1
        self.weakest = max(self.weakest, (priority, src, dst))
        self.waits = [
            *(sort_key for sort_key in self.waits if sort_key > self.weakest),
            self.weakest,
        ]
        removal = {
            "src": src,
            "dst": dst,
            "betweenness": score,
            "step": self.step,
            "turn": self.waits,
        }
        n_cut, degree_sums = 0, (0, 0)
        if len(components) > 1:
            n_cut = len(subgraph.rows) - sum(
                len(component.rows) for component in components
            )
            degree_sums = [
                self._degree_total(component, endpoint)
                for component, endpoint in zip(components, endpoints)
            ]
            parent_bound, *child_bounds = (
                int(self.worth[graph.rows].sum()) for graph in (subgraph, *components)
            )
            bound_drop = parent_bound - sum(child_bounds)
            gain = 2 * math.prod(degree_sums) - 4 * self.m * n_cut
            self.headroom, self.below_ceiling = (
                self.headroom - bound_drop,
                self.below_ceiling - bound_drop - gain,
            )
        self.headroom = min(self.headroom, self.below_ceiling)
        self.removals.append(
            {
                **removal,
                "n_cut": n_cut,
                "src_side": degree_sums[0],
                "dst_side": degree_sums[1],
            }
        )
        for component in components:
            self.enqueue(component)

    def _degree_total(self, subgraph: Piece, vertex: int) -> int:
        """Sum the original degrees of a subgraph's vertices. A subgraph without edges contains only ``vertex``."""
        vertices = np.full(subgraph.n, vertex)
        vertices[subgraph.ends] = self.ends.take(subgraph.rows, axis=1)
        return int(self.degree[vertices].sum())

    def describe(self, subgraph: Piece, cost: int) -> dict:
        """Return the output columns of an unfinished subgraph, given the estimated ``cost`` of its next step."""
        n_rows = len(subgraph.rows)
        edges = self.edges.select(["src", "dst", "src_degree", "dst_degree"]).take(
            subgraph.rows
        )
        stats = {
            "m": self.m,
            "n_vertices": subgraph.n,
            "n_edges": subgraph.n_edges,
            "diameter": subgraph.diameter,
        }
        stats |= {
            "step": self.step,
            "headroom": self.headroom,
            "work": min(cost, subgraph.n * subgraph.n_edges),
        }
        return {
            **{name: edges[name].combine_chunks() for name in edges.column_names},
            **{name: np.full(n_rows, value) for name, value in stats.items()},
            "piece": pa.repeat(self.ids[self.ends[:, subgraph.rows].min()], n_rows),
            "alive": subgraph.alive,
            "betweenness": subgraph.score,
            "drift": subgraph.drift,
            "turn": [self.waits, *[None] * (n_rows - 1)],
        }
