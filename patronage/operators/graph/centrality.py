"""Shortest paths, edge betweenness and vertex centrality.

All three run a BFS from every vertex and are parallelized over the roots. A component with up to
``task_edges`` edges is replicated to one task per batch of roots. A larger one is never collected into a
task: it uses join-based BFS (:mod:`patronage.operators.graph.search`), one batch of roots at a time. Each
batch is aggregated and released before the next starts, so only one batch is on disk at a time.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import desc_rounded
from patronage.operators.graph.arrays import (
    edge_credits,
    encode_edges,
    run_brandes_batches,
)
from patronage.operators.graph.build import to_directed_edges, vertices
from patronage.operators.graph.components import with_components
from patronage.operators.graph.peeling import peel_trees, with_unit_weights
from patronage.operators.graph.search import credit_flows, search_levels
from patronage.operators.graph.twins import (
    MULTIPLICITY_COLUMNS,
    contract_twins,
    with_multiplicities,
)
from patronage.plans.groups import Columns, map_groups, get_column_type
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import (
    materialize,
    materialize_measured,
    materialize_and_clean_up,
    release,
    union_all,
)
from patronage.plans.ranking import with_global_row_number

MAX_TASK_EDGES = 1_000_000
ROOTS_PER_TASK = 256

# When vertices times edges is below this, searching a component directly is faster than reducing it first.
MIN_PEELING_WORK = 20_000_000

# Approximate number of (root, edge) rows per batch of join-based searches.
WAVE_ROWS = 10_000_000_000


class _SearchTask(NamedTuple):
    """Input to one task: a component with indexed, weighted vertices, and the roots to search from."""

    ids: pa.Array
    src: np.ndarray
    dst: np.ndarray
    weights: np.ndarray
    copies: np.ndarray
    roots: np.ndarray


def shortest_paths(
    edges: DataFrame, roots: DataFrame | None = None, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``root, id, dist, paths`` for each root's reachable vertices. ``roots`` (``id``) defaults to all vertices."""
    if roots is not None:
        edges = materialize(edges.select("src", "dst"))
        return union_all(
            search_levels(edges, vertices(edges).join(roots, "id", "left_semi"))
        )

    def compute_paths(task: _SearchTask) -> Iterator[Columns]:
        for batch in run_brandes_batches(task.src, task.dst, len(task.ids), task.roots):
            root, vertex = np.indices(batch.dist.shape).reshape(2, -1)
            yield task.ids.take(batch.roots[root]), task.ids.take(
                vertex
            ), batch.dist.ravel(), batch.paths.ravel()

    graph = with_unit_weights(with_components(edges))
    results = [
        _map_root_batches(
            graph,
            task_edges,
            compute_paths,
            "root {id}, id {id}, dist int, paths double",
        )
    ]
    large_components = graph.where(f"n_edges > {task_edges}")
    for root_batch in _split_root_batches(
        large_components, _select_roots(large_components)
    ):
        results += search_levels(large_components, root_batch)
    return union_all(results)


def edge_betweenness(edges: DataFrame, task_edges: int = MAX_TASK_EDGES) -> DataFrame:
    """Return ``component, src, dst, betweenness``, summing each vertex pair's fraction of shortest paths on the edge.

    Components that are expensive to search first have their pendant trees removed, as these need no BFS.
    Twin vertices are then contracted, so a clique is searched as one vertex regardless of its edge count.
    """
    graph = with_unit_weights(with_components(edges))
    is_expensive = F.expr(
        f"double(n_vertices) * n_edges >= {MIN_PEELING_WORK} OR n_edges > {task_edges}"
    )
    if graph.where(is_expensive).isEmpty():
        return _compute_edge_scores(graph, task_edges)
    core, tree_scores = peel_trees(graph.where(is_expensive))
    contraction = contract_twins(core)
    if contraction is None:
        return _compute_edge_scores(
            graph.where(~is_expensive).unionByName(core), task_edges
        ).unionByName(tree_scores)
    # An edge between twins only carries shortest paths between those twins and their pendant trees.
    score_expr = "if(src = dst, double(src_weight) * dst_weight, betweenness) / src_copies / dst_copies AS betweenness"
    contracted_scores = (
        _compute_edge_scores(contraction.edges, task_edges)
        .drop("component")
        .join(contraction.edges, ["src", "dst"])
    )
    core_scores = contraction.to_edges(
        core.select("component", "src", "dst"),
        contracted_scores.selectExpr("src", "dst", score_expr),
    )
    return union_all(
        [
            _compute_edge_scores(graph.where(~is_expensive), task_edges),
            core_scores,
            tree_scores,
        ]
    )


def betweenness_changes(edges: DataFrame, removed_edges: DataFrame) -> DataFrame:
    """Return the :func:`edge_betweenness` deltas ``src, dst, change`` for ``removed_edges``, one per component.

    A shortest path through an edge connects a vertex closer to one endpoint with a vertex closer to the
    other. Join-based BFS runs only from the smaller of these two sides, with and without the edge.
    """
    graph = with_unit_weights(with_components(edges))
    endpoints = materialize(
        to_directed_edges(
            graph.join(removed_edges, ["src", "dst"], "left_semi"),
            "component",
            "n_edges",
        ).drop("neighbour")
    )
    side_aggs = F.expr("min_by(root, dist) AS side"), F.expr(
        "min(dist) < max(dist) AS is_nearer"
    )
    sides = materialize(
        union_all(search_levels(graph, endpoints))
        .groupBy("id")
        .agg(*side_aggs)
        .where("is_nearer")
    )
    side_sizes = (
        sides.groupBy("side")
        .count()
        .join(endpoints.withColumnRenamed("id", "side"), "side")
    )
    smaller_sides = side_sizes.groupBy("component", "n_edges").agg(
        F.expr("min(struct(count, side)).side AS side")
    )
    roots = lookup_join(sides, smaller_sides, "side").selectExpr(
        "id", "n_edges", "1L AS weight"
    )
    remaining_edges = materialize(
        graph.join(removed_edges, ["src", "dst"], "left_anti")
    )

    def compute_credit_deltas(root_batch: DataFrame) -> DataFrame:
        negated_credits = _compute_edge_credits(graph, False, root_batch).withColumn(
            "credit", -F.col("credit")
        )
        return negated_credits.union(
            _compute_edge_credits(remaining_edges, False, root_batch)
        )

    empty_df = graph.selectExpr("src", "dst", "0D AS credit").limit(0)
    half_deltas = _aggregate_root_batches(
        _split_root_batches(graph, roots), compute_credit_deltas, _sum_by_edge
    )
    return union_all([empty_df, *half_deltas]).selectExpr(
        "src", "dst", "2 * credit AS change"
    )


def estimate_edge_betweenness(
    edges: DataFrame,
    min_roots: int = 128,
    growth: float = 8.0,
    task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Compute an unbiased estimate of :func:`edge_betweenness` from a sample of roots.

    A component with ``n`` vertices uses about ``max(min_roots, growth * sqrt(n))`` roots, so scores
    for small components are exact. Roots are sampled by hashing their id.
    """
    n_roots_expr = (
        f"least(n_vertices, greatest({min_roots}, ceil({growth} * sqrt(n_vertices))))"
    )
    multi_hop_scores = _compute_edge_scores(
        with_unit_weights(with_components(edges)),
        task_edges,
        n_roots_expr,
        sampled=True,
    )
    return multi_hop_scores.withColumn("betweenness", F.col("betweenness") + 1)


def edge_order() -> list[Column | str]:
    """Return the sort order for edges: descending betweenness, with ties broken by ``src`` and ``dst``."""
    return [desc_rounded("betweenness"), "src", "dst"]


def rank_edges(scores: DataFrame) -> DataFrame:
    """Add a 1-based ``rank`` column ordered by :func:`edge_order`."""
    return with_global_row_number(scores, edge_order(), "rank", start=1)


def vertex_centrality(edges: DataFrame, task_edges: int = MAX_TASK_EDGES) -> DataFrame:
    """Return ``id, betweenness, closeness, eccentricity``, all computed exactly from the same BFS runs.

    In a contracted graph (:mod:`patronage.operators.graph.twins`), a twin class's row applies to all its vertices.
    """

    def compute_metrics_locally(task: _SearchTask) -> Iterator[Columns]:
        for batch in run_brandes_batches(
            task.src,
            task.dst,
            len(task.ids),
            task.roots,
            weights=task.weights,
            copies=task.copies,
        ):
            is_non_root = batch.dist > 0
            root_copies = task.copies[batch.roots]
            credit = batch.vertex_credit.sum(axis=0, where=is_non_root) / 2
            yield task.ids, credit, root_copies @ is_non_root, root_copies @ batch.dist, batch.dist.max(
                axis=0
            )

    def compute_metrics_with_joins(root_batch: DataFrame) -> DataFrame:
        levels = search_levels(large_components, root_batch)
        distance_exprs = (
            "bigint(dist > 0) AS n_others",
            "dist AS total",
            "dist AS farthest",
        )
        distances = union_all(levels).selectExpr("root", "id", *distance_exprs)
        credits = (
            credit_flows(large_components, levels)
            .where("parent <> root")
            .selectExpr("root", "parent AS id", "credit")
        )
        metrics = lookup_join(
            union_all([distances, credits], pad=True),
            root_batch.selectExpr("id AS root", "weight"),
            "root",
        )
        weighted_exprs = (
            f"weight * {column} AS {column}"
            for column in ("credit", "n_others", "total")
        )
        return metrics.selectExpr("id", *weighted_exprs, "farthest")

    def aggregate_by_vertex(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column) for column in ("credit", "n_others", "total")
        )
        return df.groupBy("id").agg(*sums, F.expr("max(farthest) AS farthest"))

    graph = with_components(with_multiplicities(edges), *MULTIPLICITY_COLUMNS)
    graph = graph.withColumns(
        {"src_weight": F.col("src_copies"), "dst_weight": F.col("dst_copies")}
    )
    large_components = graph.where(f"n_edges > {task_edges}")
    results = [
        _map_root_batches(
            graph,
            task_edges,
            compute_metrics_locally,
            "id {id}, credit double, n_others long, total long, farthest int",
        )
    ]
    results += _aggregate_root_batches(
        _split_root_batches(large_components, _select_roots(large_components)),
        compute_metrics_with_joins,
        aggregate_by_vertex,
    )
    twin_counts = graph.where("src = dst").selectExpr(
        "src AS id", "src_copies - 1 AS n_twins"
    )
    return (
        aggregate_by_vertex(union_all(results))
        .join(twin_counts, "id", "left")
        .fillna(0, ["credit", "n_twins"])
        .selectExpr(
            "id",
            "credit / (n_twins + 1) AS betweenness",
            "(n_others + n_twins) / (total + n_twins) AS closeness",
            "greatest(farthest, 1) AS eccentricity",
        )
    )


def _compute_edge_scores(
    graph: DataFrame,
    task_edges: int,
    n_roots_expr: str = "n_vertices",
    sampled: bool = False,
) -> DataFrame:
    def compute_credits_locally(task: _SearchTask) -> Iterator[Columns]:
        options = {"sampled": sampled, "weights": task.weights, "copies": task.copies}
        credit = edge_credits(task.src, task.dst, len(task.ids), task.roots, **options)
        yield task.ids.take(task.src), task.ids.take(task.dst), credit

    large_components = graph.where(f"n_edges > {task_edges}")
    results = [
        _map_root_batches(
            graph,
            task_edges,
            compute_credits_locally,
            "src {id}, dst {id}, credit double",
            n_roots_expr,
        )
    ]
    results += _aggregate_root_batches(
        _split_root_batches(
            large_components, _select_roots(large_components, n_roots_expr)
        ),
        partial(_compute_edge_credits, large_components, sampled),
        _sum_by_edge,
    )
    credits = _sum_by_edge(union_all(results))
    scored = graph.join(credits, ["src", "dst"], "left").fillna(0, "credit")
    if sampled:
        sample_sizes = (
            _select_roots(graph, n_roots_expr)
            .groupBy("component")
            .agg(F.expr("count(*) AS n_drawn"))
        )
        scored = lookup_join(scored, sample_sizes, "component", "left")
        scored = scored.withColumn(
            "credit", F.expr("credit * nvl(n_vertices / n_drawn, 0)")
        )
    return scored.selectExpr("component", "src", "dst", "credit AS betweenness")


def _is_root_expr(vertex_column: str, n_roots_expr: str) -> str:
    return f"pmod(xxhash64({vertex_column}), n_vertices) < {n_roots_expr}"


def _select_roots(graph: DataFrame, n_roots_expr: str = "n_vertices") -> DataFrame:
    endpoints = graph.selectExpr(
        "*", "stack(2, src, src_weight, dst, dst_weight) AS (id, weight)"
    )
    return (
        endpoints.where(_is_root_expr("id", n_roots_expr))
        .select("component", "n_edges", "id", "weight")
        .distinct()
    )


def _map_root_batches(
    graph: DataFrame,
    task_edges: int,
    step: Callable[[_SearchTask], Iterator[Columns]],
    schema: str,
    n_roots_expr: str = "n_vertices",
) -> DataFrame:
    """Run ``step`` on each root batch of the components that fit in a task. ``{id}`` in ``schema`` is the id type."""

    def process_batch(key: dict, edges: pa.Table) -> Iterator[Columns]:
        ids, src, dst = encode_edges(edges)
        roots = np.union1d(
            src[edges["from_root"].to_numpy()], dst[edges["to_root"].to_numpy()]
        )
        batch_roots = roots[key["batch"] :: key["n_batches"]]
        weights = np.empty(len(ids))
        copies = np.empty(len(ids), np.int64)
        weights[src], weights[dst] = (
            edges["src_weight"].to_numpy(),
            edges["dst_weight"].to_numpy(),
        )
        copies[src], copies[dst] = (
            edges["src_copies"].to_numpy(),
            edges["dst_copies"].to_numpy(),
        )
        return (
            step(_SearchTask(ids, src, dst, weights, copies, batch_roots))
            if batch_roots.size
            else iter(())
        )

    root_flag_exprs = (
        f"{_is_root_expr('src', n_roots_expr)} AS from_root",
        f"{_is_root_expr('dst', n_roots_expr)} AS to_root",
    )
    # Cap batches at the core count. More would only replicate edges, growing quadratically with component size.
    n_batches_expr = f"least(ceil({n_roots_expr} / {ROOTS_PER_TASK}), {graph.sparkSession.sparkContext.defaultParallelism})"
    batches = (
        with_multiplicities(graph.where(f"n_edges <= {task_edges}"))
        .selectExpr("*", *root_flag_exprs, f"{n_batches_expr} AS n_batches")
        .drop("n_vertices", "n_edges")
        .selectExpr("*", "explode(sequence(0, n_batches - 1)) AS batch")
    )
    return map_groups(
        batches,
        ["component", "n_batches", "batch"],
        process_batch,
        schema.format(id=get_column_type(graph, "src")),
    )


def _split_root_batches(edges: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Split ``roots`` into batches whose searches over ``edges`` produce about :data:`WAVE_ROWS` rows each."""
    if edges.isEmpty():
        return []
    roots, n_rows = materialize_measured(roots, "nvl(sum(double(n_edges)), 0)")
    n_batches = math.ceil(n_rows / WAVE_ROWS)
    return [
        roots.where(f"pmod(xxhash64(1, id), {n_batches}) = {batch_id}")
        for batch_id in range(n_batches)
    ]


def _aggregate_root_batches(
    root_batches: list[DataFrame],
    compute: Callable[[DataFrame], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Aggregate ``compute`` over the batches. Return a list holding the materialized total, or ``[]`` if no batches."""
    totals: list[DataFrame] = []

    def accumulate(root_batch: DataFrame) -> DataFrame:
        return aggregate(union_all([*totals, compute(root_batch)]))

    for root_batch in root_batches:
        updated_total = materialize_and_clean_up(
            root_batch.sparkSession, partial(accumulate, root_batch)
        )
        release(*totals)
        totals = [updated_total]
    return totals


def _compute_edge_credits(
    edges: DataFrame, sampled: bool, roots: DataFrame
) -> DataFrame:
    flows = credit_flows(edges, search_levels(edges, roots), sampled)
    weighted_flows = flows.join(roots.selectExpr("id AS root", "weight"), "root")
    endpoint_exprs = "least(parent, child) AS src", "greatest(parent, child) AS dst"
    return weighted_flows.selectExpr(*endpoint_exprs, "weight * credit AS credit")


def _sum_by_edge(credits: DataFrame) -> DataFrame:
    return credits.groupBy("src", "dst").agg(F.expr("sum(credit) AS credit"))
