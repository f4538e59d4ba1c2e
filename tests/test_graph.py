"""Compare graph operators with brute-force references, using both task-local and join-based execution."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.operators.graph import (
    arrays,
    build,
    centrality,
    communities,
    peeling,
    splitting,
)
from patronage.operators.graph.components import with_components, connected_components
from patronage.operators.graph.louvain import _move_vertices_distributed, louvain
from patronage.operators.graph.search import credit_flows
from patronage.plans.lineage import scratch_scope
from patronage.queries import graph as queries
from patronage.queries import graph_sql
from tests import brute_force
from tests.support import (
    EDGES_SCHEMA,
    VISITS_SCHEMA,
    assert_rows_equal,
    create_df,
    get_scratch_folder,
    fetch_sql_rows,
    list_materialized_tables,
)

TWO_CLUSTER_EDGES = [tuple(edge) for edge in "AB AC BC BD DE DF DG EF FG".split()]
SQUARE_EDGES = [tuple(edge) for edge in "pq qr rs ps".split()]
MIXED_EDGES = [
    *TWO_CLUSTER_EDGES,
    *SQUARE_EDGES,
    ("", "10"),
    ("10", "2"),
    ("～", "\U0001f35c"),
]

EXECUTION_STRATEGIES = pytest.mark.parametrize(
    "task_edges", [1000, 3], ids=["in tasks", "large components by joins"]
)


def make_planted_partition_graph(
    n_groups: int, group_size: int, density: float
) -> list[tuple[str, str]]:
    """Return the edges of dense random groups, each connected to the next by a single edge."""
    rng = random.Random(4)
    groups = [
        [f"g{group:02d}v{member:02d}" for member in range(group_size)]
        for group in range(n_groups)
    ]
    intra_group_edges = [
        edge
        for group in groups
        for edge in combinations(group, 2)
        if rng.random() < density
    ]
    return intra_group_edges + [
        (group[0], next_group[1]) for group, next_group in zip(groups, groups[1:])
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    return with_components(create_df(spark, EDGES_SCHEMA, MIXED_EDGES))


@pytest.fixture(scope="module")
def user_edges(odd_dir):
    return [row[:2] for row in fetch_sql_rows(graph_sql.EDGES, odd_dir)]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.sampled_from(list(combinations(range(9), 2))), min_size=1).map(sorted)
)
def test_array_kernels_match_brute_force_on_small_graphs(edges):
    src, dst = np.array(edges).T
    expected = [float(score) for score in brute_force.edge_betweenness(edges).values()]
    assert arrays.edge_credits(src, dst, 9, np.arange(9)) == pytest.approx(expected)
    assert arrays.edge_credits(
        src, dst, 9, np.arange(9), sampled=True
    ) + 1 == pytest.approx(expected)
    assert dict(
        enumerate(arrays.min_reachable_vertex(src, dst, 9))
    ) == brute_force.components(edges, range(9))


def test_duplicate_visits_do_not_add_weight_or_self_loops(spark):
    baskets = {"u1": "abc", "u2": "abc", "u3": "aab", "u5": "bbd", None: "abc"}
    visits = create_df(
        spark,
        VISITS_SCHEMA,
        [
            (user, business)
            for user, businesses in baskets.items()
            for business in businesses
        ],
    )
    assert_rows_equal(
        build.cooccurrence_edges(visits, 2),
        [("u1", "u2", 3), ("u1", "u3", 2), ("u2", "u3", 2)],
    )


def test_connected_components_of_long_path_and_star_across_partitions(spark):
    path_edges = [(f"p{n:04d}", f"p{n + 1:04d}") for n in range(1500)]
    star_edges = [("hub", f"leaf{n}") for n in range(800)]
    edges = create_df(
        spark, EDGES_SCHEMA, path_edges + star_edges + star_edges[:9]
    ).repartition(8)
    components_df = connected_components(
        edges, create_df(spark, "id string", [("alone",), ("hub",)]), chunk_edges=100
    )
    expected = [("p0000", 1501, 1501), ("hub", 801, 801), ("alone", 1, 1)]
    assert_rows_equal(components_df.groupBy("component", "size").count(), expected)


@EXECUTION_STRATEGIES
def test_shortest_paths(mixed, task_edges):
    paths = brute_force.shortest_paths(MIXED_EDGES)
    expected = [
        (root, vertex, dist, float(n_paths))
        for root in paths
        for vertex, (dist, n_paths) in paths[root].items()
    ]
    assert_rows_equal(centrality.shortest_paths(mixed, task_edges=task_edges), expected)


def test_shortest_paths_from_given_roots(spark, mixed):
    actual = centrality.shortest_paths(
        mixed, create_df(spark, "id string", [("p",), ("p",), ("unknown",)])
    )
    assert_rows_equal(
        actual,
        [
            ("p", "p", 0, 1.0),
            ("p", "q", 1, 1.0),
            ("p", "s", 1, 1.0),
            ("p", "r", 2, 2.0),
        ],
    )


@EXECUTION_STRATEGIES
def test_edge_betweenness(mixed, task_edges, monkeypatch):
    monkeypatch.setattr(centrality, "ROOTS_PER_TASK", 2)
    monkeypatch.setattr(centrality, "WAVE_ROWS", 40)
    expected = [
        (*edge, float(score))
        for edge, score in brute_force.edge_betweenness(MIXED_EDGES).items()
    ]
    assert_rows_equal(
        centrality.edge_betweenness(mixed, task_edges).drop("component"), expected
    )


@EXECUTION_STRATEGIES
def test_pendant_trees_are_scored_without_bfs(spark, task_edges, monkeypatch):
    monkeypatch.setattr(centrality, "MIN_PEELING_WORK", 0)
    edges = [*SQUARE_EDGES, *map(tuple, "ap ab ac cd eq qz tu uv".split())]
    graph = with_components(create_df(spark, EDGES_SCHEMA, edges))
    core_rows = []

    def spy_peel_trees(edges_df):
        core, tree_scores = peeling.peel_trees(edges_df)
        core_rows.extend(
            core.select(
                "src", "dst", "src_weight", "dst_weight", "n_vertices", "n_edges"
            ).collect()
        )
        return core, tree_scores

    monkeypatch.setattr(centrality, "peel_trees", spy_peel_trees)
    expected = [
        (*edge, float(score))
        for edge, score in brute_force.edge_betweenness(edges).items()
    ]
    assert_rows_equal(
        centrality.edge_betweenness(graph, task_edges).drop("component"), expected
    )
    weights = {"p": 5, "q": 3, "r": 1, "s": 1}
    assert_rows_equal(
        core_rows,
        [(src, dst, weights[src], weights[dst], 4, 4) for src, dst in SQUARE_EDGES],
    )


@pytest.mark.parametrize(
    "has_twins", [True, False], ids=["uncontracted clique", "clique without a matching"]
)
def test_scratch_storage_does_not_grow_across_batches(spark, monkeypatch, has_twins):
    vertices = "abcdefghijklmnopqrstuvwx"
    clique, score, stored_bytes = list(combinations(vertices, 2)), 1.0, []
    if has_twins:
        # Disable twin contraction, which would collapse the clique to one vertex and leave no batches to run.
        monkeypatch.setattr(centrality, "contract_twins", lambda core: None)
    else:
        clique, score = sorted(
            set(clique) - set(zip(vertices[::2], vertices[1::2]))
        ), 1 + 2 / (len(vertices) - 2)

    def spy_credit_flows(*args):
        flows = credit_flows(*args)
        files = (
            file
            for folder in [outer_scratch_dir, *list_materialized_tables(spark)]
            for file in folder.rglob("*.parquet")
        )
        stored_bytes.append(sum(file.stat().st_size for file in files))
        return flows

    monkeypatch.setattr(centrality, "WAVE_ROWS", 5 * len(clique))
    monkeypatch.setattr(centrality, "credit_flows", spy_credit_flows)
    graph = with_components(create_df(spark, EDGES_SCHEMA, clique))
    with scratch_scope(spark):
        outer_scratch_dir = get_scratch_folder(spark)
        assert_rows_equal(
            centrality.edge_betweenness(graph, 3).drop("component"),
            [(*edge, score) for edge in clique],
        )
        assert len(list_materialized_tables(spark)) == 4
    assert len(stored_bytes) == 5 and max(stored_bytes[2:]) < 1.25 * stored_bytes[1]


@EXECUTION_STRATEGIES
def test_vertex_centrality(mixed, task_edges):
    assert_rows_equal(
        centrality.vertex_centrality(mixed, task_edges),
        brute_force.vertex_centrality(MIXED_EDGES),
    )


@pytest.mark.parametrize(
    ("edges", "task_edges"),
    [
        (make_planted_partition_graph(30, 20, 0.4), 10_000),
        ([("hub", f"leaf{n}") for n in range(3000)], 10_000),
        (make_planted_partition_graph(2, 90, 0.5), 100),
    ],
    ids=["chain of groups", "hub", "by joins"],
)
def test_sampled_betweenness_is_within_tolerance(spark, edges, task_edges):
    graph = with_components(create_df(spark, EDGES_SCHEMA, edges))
    exact = {row[1:3]: row[3] for row in centrality.edge_betweenness(graph).collect()}
    estimates = centrality.estimate_edge_betweenness(
        graph, task_edges=task_edges
    ).collect()
    errors = [abs(row[3] - exact[row[1:3]]) for row in estimates]
    assert len(errors) == len(edges)
    assert 0 < sum(errors) < 0.25 * sum(exact.values())


def test_execution_strategies_sample_the_same_roots(mixed):
    task_local_df, join_based_df = (
        centrality.estimate_edge_betweenness(mixed, 3, 1.0, task_edges)
        for task_edges in (1000, 3)
    )
    assert_rows_equal(join_based_df, task_local_df)
    assert sorted(task_local_df.collect()) != sorted(
        centrality.edge_betweenness(mixed).collect()
    )


def test_girvan_newman_breaks_modularity_ties_by_latest_step(spark):
    result = splitting.girvan_newman(create_df(spark, EDGES_SCHEMA, TWO_CLUSTER_EDGES))
    trace = result.trace.orderBy("step").collect()
    assert [row.src + row.dst for row in trace] == "BD DE EF AB AC BC DF DG FG".split()
    assert [row.modularity * 162 for row in trace] == pytest.approx(
        [59, 59, 41, 41, 15, 3, 3, -13, -25]
    )
    expected = [("A", 59 / 162, list("ABC"), 3), ("D", 59 / 162, list("DEFG"), 4)]
    assert_rows_equal(communities.list_communities(result.membership), expected)


@pytest.mark.parametrize(
    ("limit", "task_work", "task_edges"),
    [
        (None, 10**6, 1000),
        (3, 10**6, 1000),
        (None, 15, 1000),
        (1, 16, 8),
        (3, 10**6, 3),
    ],
    ids=[
        "to the end",
        "fewer steps than components",
        "shared among tasks",
        "by joins only",
        "rivals by joins",
    ],
)
def test_per_component_edge_removals_merge_in_global_order(
    mixed, configure, limit, task_work, task_edges
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": str(
                min(task_work, task_edges) < 1000
            )
        }
    )
    steps = brute_force.removals(MIXED_EDGES, limit)
    result = splitting.girvan_newman(
        mixed, limit, task_work=task_work, task_edges=task_edges
    )
    assert_rows_equal(result.trace, brute_force.to_trace_rows(steps))
    assert_rows_equal(result.membership, brute_force.best_partition(steps))


@pytest.mark.parametrize(
    ("task_work", "task_edges"),
    [(10**6, 1000), (25_000, 8)],
    ids=["in one turn", "handed over"],
)
def test_best_component_splits_match_brute_force(mixed, task_work, task_edges):
    actual = splitting.best_component_splits(mixed, task_work, task_edges)
    assert_rows_equal(actual, brute_force.best_component_splits(MIXED_EDGES))


def test_early_stopping_preserves_best_split(spark):
    rng = random.Random(6)
    edges = [
        (f"c{graph_id}v{a}", f"c{graph_id}v{b}")
        for graph_id in range(60)
        for a, b in combinations(range(3 + graph_id % 7), 2)
        if rng.random() < 0.25 + graph_id / 80
    ]
    assert_rows_equal(
        splitting.best_component_splits(create_df(spark, EDGES_SCHEMA, edges)),
        brute_force.best_component_splits(edges),
    )


def test_empty_graph_has_no_communities(spark):
    graph = with_components(create_df(spark, EDGES_SCHEMA, []))
    assert splitting.girvan_newman(graph).membership.collect() == []
    assert louvain(graph).collect() == []


def test_join_based_louvain_matches_task_local(spark):
    graph = with_components(
        create_df(
            spark,
            EDGES_SCHEMA,
            [*make_planted_partition_graph(3, 12, 0.3), *MIXED_EDGES],
        )
    )
    assert_rows_equal(louvain(graph, task_edges=8), louvain(graph))


def test_louvain_level_keeps_only_final_labels_materialized(spark):
    weighted_edges = create_df(spark, EDGES_SCHEMA, TWO_CLUSTER_EDGES).selectExpr(
        "*", "1L AS weight"
    )
    with scratch_scope(spark):
        assert (
            1
            < _move_vertices_distributed(weighted_edges, 2 * len(TWO_CLUSTER_EDGES))
            .select("cluster")
            .distinct()
            .count()
            < 4
        )
        assert len(list_materialized_tables(spark)) == 1


def test_louvain_recovers_planted_partition(spark):
    rows = louvain(
        create_df(
            spark, EDGES_SCHEMA, [*make_planted_partition_graph(8, 10, 0.8), ("x", "y")]
        )
    ).collect()
    assert {(row.id[:3], row.community, row.size) for row in rows} == {
        *((f"g{group:02d}", f"g{group:02d}v00", 10) for group in range(8)),
        ("x", "x", 2),
        ("y", "x", 2),
    }


def test_edge_removal_trace_query_matches_brute_force(spark, odd_dir, user_edges):
    expected = brute_force.to_trace_rows(brute_force.removals(user_edges, 50))
    assert_rows_equal(queries.edge_removal_trace(spark, odd_dir), expected)


def test_best_split_communities_query_matches_brute_force(spark, odd_dir, user_edges):
    assert_rows_equal(
        queries.best_split_communities(spark, odd_dir),
        brute_force.best_component_splits(user_edges),
    )


def test_community_hierarchy_query_matches_brute_force(spark, odd_dir, user_edges):
    assert_rows_equal(
        queries.community_hierarchy(spark, odd_dir),
        brute_force.split_hierarchy(user_edges),
    )


def test_communities_job_matches_brute_force(spark, odd_dir):
    edges = [
        row[:2] for row in fetch_sql_rows(graph_sql.DELIVERED_EDGE_BETWEENNESS, odd_dir)
    ]
    actual = queries.communities_job(spark, odd_dir).selectExpr(
        "explode(members)", "community", "modularity"
    )
    assert_rows_equal(
        actual, brute_force.best_partition(brute_force.removals(edges, 50))
    )


def test_approx_betweenness_is_exact_for_small_components(spark, odd_dir, user_edges):
    expected = [
        (*edge, float(score))
        for edge, score in brute_force.edge_betweenness(user_edges).items()
    ]
    assert_rows_equal(queries.approx_edge_betweenness(spark, odd_dir), expected)


def test_reported_modularity_is_correct_and_no_worse_than_label_propagation(
    spark, medium_dir
):
    edges = [row[:2] for row in fetch_sql_rows(graph_sql.EDGES, medium_dir)]
    rows = queries.modularity_communities(spark, medium_dir).collect()
    partition = {row.user_id: row.community for row in rows}
    modularity = float(brute_force.modularity(edges, partition))
    sizes = Counter(partition.values())
    assert_rows_equal(
        rows,
        [
            (user, community, sizes[community], modularity)
            for user, community in partition.items()
        ],
    )
    propagated_labels = {
        row[0]: row[1]
        for row in fetch_sql_rows(graph_sql.PROPAGATED_LABELS, medium_dir)
    }
    assert modularity >= brute_force.modularity(edges, propagated_labels)
