"""Test graph metrics computed after contracting twin vertices against reference results on the full graph."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.operators.graph import arrays, centrality, communities
from patronage.operators.graph.components import with_components
from patronage.operators.graph.peeling import with_unit_weights
from patronage.operators.graph.twins import N_EDGES_EXPR, contract_twins
from tests import brute_force
from tests.support import EDGES_SCHEMA, assert_rows_equal, create_df

EXECUTION_STRATEGIES = pytest.mark.parametrize(
    "task_edges", [1000, 0], ids=["in tasks", "by joins"]
)


def expand_to_cliques(cell_edges, sizes: dict) -> list[tuple[str, str]]:
    """Return the edges formed by expanding each cell into a clique of its size and fully connecting adjacent cells."""
    vertices = [
        (cell, f"{cell}{i}")
        for cell, size in sorted(sizes.items())
        for i in range(size)
    ]
    return [
        (u, v)
        for (a, u), (b, v) in combinations(vertices, 2)
        if a == b or (a, b) in cell_edges
    ]


# A cycle of cells with different sizes, so that shortest paths split unevenly, plus a disconnected clique.
GRAPH = expand_to_cliques(
    [tuple(edge) for edge in "ab bc cd ad".split()],
    {"a": 3, "b": 2, "c": 1, "d": 4, "x": 3},
)


@pytest.fixture(scope="module")
def contraction(spark):
    return contract_twins(
        with_unit_weights(with_components(create_df(spark, EDGES_SCHEMA, GRAPH)))
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(
    st.sets(st.sampled_from(list(combinations(range(6), 2))), min_size=1).map(sorted),
    st.lists(st.integers(1, 3), min_size=6, max_size=6).map(np.array),
)
def test_contracted_edge_credit_equals_total_betweenness_of_original_edges(
    edges, sizes
):
    scores = brute_force.edge_betweenness(
        expand_to_cliques(edges, dict(enumerate(sizes)))
    )
    expected = [
        sum(score for (u, v), score in scores.items() if (int(u[0]), int(v[0])) == edge)
        for edge in edges
    ]
    credits = arrays.edge_credits(
        *np.array(edges).T, 6, np.arange(6), weights=sizes, copies=sizes
    )
    assert credits == pytest.approx(list(map(float, expected)))


def test_contraction_accounts_for_all_original_edges(contraction):
    totals_df = contraction.edges.selectExpr(
        "count(*)", f"sum({N_EDGES_EXPR})", "max(n_vertices)", "max(n_edges)"
    )
    assert_rows_equal(totals_df, [(8, len(GRAPH), 4, 7)])
    assert_rows_equal(
        contraction.members.select("cell", "size").distinct(),
        [("a0", 3), ("b0", 2), ("d0", 4), ("x0", 3)],
    )


@EXECUTION_STRATEGIES
def test_vertex_centrality_on_contracted_graph_matches_brute_force(
    contraction, task_edges
):
    result_df = contraction.to_vertices(
        centrality.vertex_centrality(contraction.edges, task_edges)
    )
    assert_rows_equal(result_df, brute_force.vertex_centrality(GRAPH))


def test_label_propagation_on_contracted_graph_matches_full_graph(spark, contraction):
    result_df = contraction.to_vertices(
        communities.propagate_labels(contraction.edges, 2)
    )
    assert_rows_equal(
        result_df,
        communities.propagate_labels(create_df(spark, EDGES_SCHEMA, GRAPH), 2),
    )


@EXECUTION_STRATEGIES
def test_edge_betweenness_of_twins_with_equal_and_unequal_pendant_trees(
    spark, task_edges, monkeypatch
):
    monkeypatch.setattr(centrality, "MIN_PEELING_WORK", 0)
    edges = [*GRAPH, ("d0", "leaf0"), ("d1", "leaf1"), ("a2", "leaf2")]
    expected = [
        (*edge, float(score))
        for edge, score in brute_force.edge_betweenness(edges).items()
    ]
    assert_rows_equal(
        centrality.edge_betweenness(
            create_df(spark, EDGES_SCHEMA, edges), task_edges
        ).drop("component"),
        expected,
    )
