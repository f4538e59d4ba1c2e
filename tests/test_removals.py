"""Tests for decremental betweenness and for distributing an expensive component's edge removals across tasks."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.operators.graph import (
    arrays,
    centrality,
    decremental,
    removals,
    splitting,
    turns,
)
from patronage.operators.graph.arrays import edge_credits
from patronage.operators.graph.components import with_components
from patronage.operators.graph.decremental import Piece
from patronage.operators.graph.search import search_levels
from patronage.plans.groups import map_groups
from tests import brute_force
from tests.support import EDGES_SCHEMA, assert_rows_equal, create_df

FULL_SLICE = slice(None)


def make_scored_subgraph(edges) -> Piece:
    endpoints = np.array(sorted(edges)).T
    n_edges = len(edges)
    subgraph = Piece(
        np.arange(n_edges),
        endpoints,
        endpoints.max() + 1,
        np.ones(n_edges, bool),
        np.zeros(n_edges),
        np.zeros(n_edges),
        diameter=0,
    )
    subgraph.rescore(FULL_SLICE)
    return subgraph


@pytest.fixture
def tasks_by_pass(monkeypatch):
    """Record (subgraph count, task count) for each edge removal pass that a test runs."""
    pass_stats = []

    def spy_map_groups(replicated_df, key, *args, **kwargs):
        partitioned = (
            replicated_df.select(key)
            .repartition(8, *key)
            .withColumn("task", F.spark_partition_id())
        )
        _, subgraph_ids, *_, task_ids = zip(*partitioned.distinct().collect())
        pass_stats.append((len(set(subgraph_ids)), len(set(task_ids))))
        return map_groups(replicated_df, key, *args, **kwargs)

    monkeypatch.setattr(removals, "map_groups", spy_map_groups)
    return pass_stats


@pytest.mark.parametrize("n_extra_edges", [0, 20, 80, 400])
def test_decremental_scores_match_full_recompute_for_random_removals(
    n_extra_edges, monkeypatch
):
    """The graph is a random tree around a hub, with short cycles added until few cut vertices remain."""
    monkeypatch.setattr(decremental, "MIN_UPDATE_WORK", 0)
    rng, n = random.Random(n_extra_edges), 120
    edges = {
        (rng.choice([0, vertex - 1, vertex - 1, rng.randrange(vertex)]), vertex)
        for vertex in range(1, n)
    }
    edges |= {
        (vertex, vertex + rng.randint(1, 3))
        for vertex in rng.choices(range(n - 3), k=n_extra_edges)
    }
    subgraphs = [make_scored_subgraph(edges)]
    n_updates = 0
    while subgraphs:
        subgraph = subgraphs.pop()
        if not subgraph.diameter:
            subgraph.rescore(FULL_SLICE)
        expected = edge_credits(
            *subgraph.ends[:, subgraph.alive], subgraph.n, np.arange(subgraph.n)
        )
        assert subgraph.score[subgraph.alive] == pytest.approx(expected, abs=1e-10)
        edge = rng.choice(np.flatnonzero(subgraph.alive).tolist())
        searches = subgraph.searches_for(edge)
        n_updates += bool(searches)
        subgraphs += [
            component
            for component in subgraph.remove(edge, searches, FULL_SLICE)
            if component.n > 1
        ]
    assert n_updates > len(edges) / 2


def test_removal_in_dense_subgraph_searches_from_few_roots():
    rng = random.Random(0)
    subgraph = make_scored_subgraph(
        [edge for edge in combinations(range(500), 2) if rng.random() < 0.04]
    )
    assert (
        0
        < sum(len(search.roots) for search in subgraph.searches_for(subgraph.top()))
        < subgraph.n / 8
    )


def test_rescore_is_required_when_rounding_error_could_break_tie():
    ring = make_scored_subgraph([(0, 1), (0, 3), (1, 2), (2, 3)])
    ring.drift[2] = 1e-12
    assert ring.top() == 0
    ring.drift[2] = 1e-9
    assert ring.top() is None


def test_join_based_update_searches_only_smaller_side_of_removed_edge(
    spark, monkeypatch
):
    edges = [*combinations("abcde", 2), ("a", "z"), ("b", "z")]
    searched_roots = []

    def spy_search_levels(graph, roots):
        searched_roots.append(sorted(row.id for row in roots.collect()))
        return search_levels(graph, roots)

    monkeypatch.setattr(centrality, "search_levels", spy_search_levels)
    changes = centrality.betweenness_changes(
        create_df(spark, EDGES_SCHEMA, edges),
        create_df(spark, EDGES_SCHEMA, edges[-1:]),
    )
    before, after = map(brute_force.edge_betweenness, (edges, edges[:-1]))
    expected = [
        (*edge, float(after.get(edge, 0) - before[edge]))
        for edge in edges
        if after.get(edge) != before[edge]
    ]
    assert_rows_equal(changes.where("abs(change) > 1e-12"), expected)
    assert searched_roots == [["b", "z"], ["z"], ["z"]]


def test_expensive_search_is_distributed_across_tasks(spark, tasks_by_pass):
    leaf_counts = {"a": 3300, "b": 300, "c": 200}
    edges = [
        ("a", "b"),
        ("a", "c"),
        *(
            (hub, f"{hub}{n}")
            for hub, n_leaves in leaf_counts.items()
            for n in range(n_leaves)
        ),
    ]
    trace = splitting.removal_trace(
        create_df(spark, EDGES_SCHEMA, edges), 3, task_work=400_000
    )
    expected = [
        (1, "a", "b", 301 * 3502.0),
        (2, "a", "c", 201 * 3301.0),
        (3, "a", "a0", 3300.0),
    ]
    assert_rows_equal(trace.select("step", "src", "dst", "betweenness"), expected)
    assert tasks_by_pass[0][0] == 1 and tasks_by_pass[0][1] > 3


def test_component_uses_more_tasks_as_removal_cost_accumulates(
    spark, tasks_by_pass, monkeypatch
):
    monkeypatch.setattr(decremental, "MIN_UPDATE_WORK", 0)
    rng = random.Random(1)
    edge_probs = {
        (a, b): 0.51 if a // 6 == b // 6 else 0.01
        for a, b in combinations(range(36), 2)
    }
    edges = [
        (f"{a:02d}", f"{b:02d}")
        for (a, b), prob in edge_probs.items()
        if b == a + 1 or rng.random() < prob
    ]
    assert 36 * len(edges) < 5_000
    hierarchy = splitting.split_hierarchy(
        create_df(spark, EDGES_SCHEMA, edges), task_work=60_000
    )
    assert_rows_equal(hierarchy, brute_force.split_hierarchy(edges))
    assert (
        tasks_by_pass[0] == (1, 1) and max(n_tasks for _, n_tasks in tasks_by_pass) > 2
    )


def test_component_with_5000_edges_is_split_using_multiple_tasks(spark, tasks_by_pass):
    rng = random.Random(0)
    pairs = [
        (a, b)
        for a, b in combinations(range(500), 2)
        if rng.random() < (0.8 if a // 25 == b // 25 else 0.002)
    ]
    graph = with_components(
        create_df(spark, EDGES_SCHEMA, [(f"{a:03d}", f"{b:03d}") for a, b in pairs])
    )
    assert graph.first().n_edges == len(pairs) >= 5_000
    communities = splitting.best_component_splits(graph).select("id", "community")
    assert_rows_equal(
        communities,
        [(f"{vertex:03d}", f"{vertex // 25 * 25:03d}") for vertex in range(500)],
    )
    assert max(n_tasks for _, n_tasks in tasks_by_pass) > 3


@pytest.mark.parametrize("n", [2, 9, 64, 65, 150])
def test_subgraph_is_scored_without_per_root_edge_traversal(n, monkeypatch):
    rng = random.Random(n)
    edges = sorted(
        {
            (rng.randrange(vertex), vertex)
            for vertex in range(1, n)
            for _ in range(rng.randint(1, 3))
        }
    )
    monkeypatch.setattr(
        arrays, "_search", lambda *_: pytest.fail("Every root tried every arc.")
    )
    expected = brute_force.edge_betweenness(edges)
    assert make_scored_subgraph(edges).score == pytest.approx(
        [float(expected[edge]) for edge in edges], abs=1e-11, rel=0
    )


def test_rounding_error_does_not_trigger_rescore_when_top_edge_is_unambiguous(
    monkeypatch,
):
    """The edge joining the hubs of two stars, of 50 and 150 vertices, has far higher betweenness than any other."""
    star_edges = [(int(vertex > 50), vertex) for vertex in range(1, 200)]
    degrees = [50, 150, *[1] * 198]
    common_fields = {
        "alive": True,
        "drift": 1e-6,
        "m": 199,
        "step": 1,
        "headroom": 0,
        "diameter": 3,
        "turn": [],
    }
    rows = [
        {
            "src": a,
            "dst": b,
            "src_degree": degrees[a],
            "dst_degree": degrees[b],
            **common_fields,
        }
        for a, b in star_edges
    ]
    edges = pa.Table.from_pylist(rows).append_column(
        "betweenness", pa.array(make_scored_subgraph(star_edges).score + 1e-7)
    )
    schema = edges.select(["src", "dst", "betweenness"]).schema
    monkeypatch.setattr(
        Piece, "rescore", lambda *_: pytest.fail("The whole piece was searched.")
    )
    [removed] = turns.take_turn(
        turns.StopRule(max_steps=2), 10**6, schema, {"n_shares": 1, "share": 0}, edges
    )
    assert [column.to_pylist() for column in removed] == [[0], [1], [50.0 * 150]]
