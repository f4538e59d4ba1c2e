"""Louvain community detection by multilevel modularity optimisation (Blondel et al., 2008).

At each level, vertices move to the neighbouring community with the highest modularity gain, and the
communities become the next level's vertices. No community spans two components, so components are
optimised in parallel. A component too large for one task is coarsened with distributed joins until it fits.

The distributed and local implementations repeat the same steps until no move improves modularity:

1. Every vertex proposes its best move. Proposals are ranked by ``slack``, their gain per unit of degree.
2. Each community is either a source or a target for the iteration, set by the best proposal involving it.
3. A move from a source to a target is applied if its slack exceeds the total degree of higher-ranked
   eligible moves leaving its source or entering its target. This ensures a gain whether or not those apply.

The best move is always applied, so modularity increases every iteration. Ties are broken by id hash.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.graph.arrays import encode_edges
from patronage.operators.graph.build import to_directed_edges
from patronage.operators.graph.components import (
    with_components,
    compose_clusterings,
    label_by_min_id,
)
from patronage.operators.graph.twins import (
    MULTIPLICITY_COLUMNS,
    N_EDGES_EXPR,
    with_multiplicities,
)
from patronage.plans.groups import Columns, map_groups, get_column_type
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import (
    materialize,
    materialize_measured,
    materialize_and_clean_up,
    release,
)
from patronage.plans.ranking import with_running_sums

MAX_TASK_EDGES = 200_000


def louvain(edges: DataFrame, task_edges: int = MAX_TASK_EDGES) -> DataFrame:
    """Return ``id, community, size``, labelling each community with its smallest id.

    A contracted graph (:mod:`patronage.operators.graph.twins`) is treated as a completed first level. Its
    supernodes are never split, and ``size`` counts supernodes.
    """
    # Edges inside a supernode are kept as a self-loop, so degrees can always be derived from the edge list.
    graph = with_components(with_multiplicities(edges), *MULTIPLICITY_COLUMNS)
    graph = graph.selectExpr(
        "component", "n_edges", "src", "dst", f"{N_EDGES_EXPR} AS weight"
    )
    oversized_count_expr = f"count_if(n_edges > {task_edges})"
    total_degree, n_oversized = graph.selectExpr(
        "2 * nvl(sum(weight), 0)", oversized_count_expr
    ).first()
    levels = []
    while True:
        local_clusters = _optimise_locally(
            graph.where(f"n_edges <= {task_edges}"), total_degree
        )
        if not n_oversized:
            levels.append(local_clusters)
            break
        oversized = graph.where(f"n_edges > {task_edges}")
        distributed_clusters = _move_vertices_distributed(oversized, total_degree)
        levels.append(local_clusters.unionByName(distributed_clusters))
        if distributed_clusters.selectExpr(
            "count(DISTINCT cluster) = count(*)"
        ).first()[0]:
            break
        graph, n_oversized = materialize_measured(
            _aggregate_graph(oversized, distributed_clusters), oversized_count_expr
        )
    return label_by_min_id(materialize(compose_clusterings(levels)), "community")


def _move_vertices_distributed(edges: DataFrame, total_degree: int) -> DataFrame:
    """Run one level to convergence using joins and return ``id, cluster``."""
    adjacency = to_directed_edges(edges, "weight")
    labels = materialize(
        adjacency.groupBy("id")
        .agg(F.expr("sum(weight) AS degree"))
        .withColumn("cluster", F.col("id"))
    )
    while True:
        proposals, n_proposals = materialize_measured(
            _propose_moves(adjacency, labels, total_degree)
        )
        if not n_proposals:
            release(proposals)
            return labels.select("id", "cluster")
        prev_labels = labels
        labels = materialize_and_clean_up(
            edges.sparkSession, partial(_apply_moves, labels, proposals)
        )
        release(prev_labels, proposals)


def _apply_moves(labels: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return ``labels`` updated with the safe moves from source communities to target communities."""
    endpoints = proposals.selectExpr(
        "rank", "stack(2, cluster, true, target, false) AS (cluster, gives)"
    )
    roles = endpoints.groupBy("cluster").agg(F.expr("min_by(gives, rank) AS gives"))
    eligible = lookup_join(proposals, roles.where("gives"), "cluster", "left_semi")
    eligible = lookup_join(
        eligible,
        roles.where("NOT gives").selectExpr("cluster AS target"),
        "target",
        "left_semi",
    )
    with_targets = labels.join(_select_safe_moves(eligible), "id", "left")
    return with_targets.selectExpr("id", "degree", "nvl(target, cluster) AS cluster")


def _select_safe_moves(moves: DataFrame) -> DataFrame:
    """Return ``id, target`` for moves with a gain regardless of higher-ranked ones. ``target`` may be heavily skewed."""
    endpoints = moves.selectExpr(
        "id",
        "degree",
        "target",
        "slack",
        "rank",
        "explode(array(cluster, target)) AS touched",
    )
    running_degrees = with_running_sums(
        endpoints, ["rank"], {"so_far": F.col("degree")}, group=["touched"]
    )
    preceding_degrees = running_degrees.groupBy("id", "target", "slack").agg(
        F.expr("sum(so_far - degree) AS ahead")
    )
    return preceding_degrees.where("slack > ahead").select("id", "target")


def _propose_moves(
    adjacency: DataFrame, labels: DataFrame, total_degree: int
) -> DataFrame:
    """Return ``id, degree, cluster, target, slack, rank`` for each vertex whose best move increases modularity."""
    volumes = labels.groupBy("cluster").agg(F.expr("sum(degree) AS volume"))
    weights = adjacency.where("id <> neighbour").join(
        labels.selectExpr("id AS neighbour", "cluster AS target"), "neighbour"
    )
    weights = (
        weights.groupBy("id", "target")
        .agg(F.expr("sum(weight) AS pull"))
        .join(labels, "id")
    )
    gain_expr = f"double(pull) * {total_degree} - double(degree) * volume"
    candidates = lookup_join(
        weights, volumes.toDF("target", "volume"), "target"
    ).groupBy("id", "degree", "cluster")
    candidates = candidates.agg(
        F.expr(
            f"max(struct({gain_expr} AS appeal, xxhash64(target), target)) FILTER (WHERE target <> cluster) AS best"
        ),
        F.expr("sum(if(target = cluster, pull, 0)) AS pull"),
    )
    with_current_volume = lookup_join(candidates, volumes, "cluster").withColumn(
        "volume", F.expr("volume - degree")
    )
    slack_expr = f"(best.appeal - ({gain_expr})) / degree AS slack"
    moves = with_current_volume.selectExpr(
        "id", "degree", "cluster", "best.target", slack_expr
    )
    return moves.where("slack > 0").withColumn(
        "rank", F.expr("struct(-slack, xxhash64(id), id)")
    )


def _aggregate_graph(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    cluster_edges = (
        edges.join(clusters.toDF("src", "of_src"), "src")
        .join(clusters.toDF("dst", "of_dst"), "dst")
        .groupBy(
            "component",
            F.least("of_src", "of_dst").alias("src"),
            F.greatest("of_src", "of_dst").alias("dst"),
        )
        .agg(F.expr("sum(weight) AS weight"))
    )
    return lookup_join(
        cluster_edges,
        cluster_edges.groupBy("component").agg(F.expr("count(*) AS n_edges")),
        "component",
    )


def _optimise_locally(edges: DataFrame, total_degree: int) -> DataFrame:
    """Run each component's remaining levels within a single task and return ``id, cluster``."""

    def optimise_component(_: dict, component: pa.Table) -> list[Columns]:
        ids, src, dst = encode_edges(component)
        hashes = np.empty(len(ids), np.int64)
        hashes[src], hashes[dst] = (
            component["src_hash"].to_numpy(),
            component["dst_hash"].to_numpy(),
        )
        hash_order = np.argsort(hashes, kind="stable")
        cluster = np.argsort(hash_order)
        endpoints = np.hstack([[src, dst], [dst, src]])
        while True:
            updated = _move_vertices_locally(
                *cluster[endpoints],
                np.tile(component["weight"], 2),
                len(ids),
                total_degree,
            )[cluster]
            if np.array_equal(updated, cluster):
                return [(ids, ids.take(hash_order[cluster]))]
            cluster = updated

    id_type = get_column_type(edges, "src")
    hashed = edges.selectExpr(
        "*", "xxhash64(src) AS src_hash", "xxhash64(dst) AS dst_hash"
    )
    return map_groups(
        hashed, ["component"], optimise_component, f"id {id_type}, cluster {id_type}"
    )


def _move_vertices_locally(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray, n: int, total_degree: int
) -> np.ndarray:
    """Run one level to convergence and return each vertex's cluster. Vertices are numbered in tie-breaking order."""
    degree = np.bincount(src, weights, n)
    cluster = np.arange(n)
    non_loop = src != dst
    while True:
        volume = np.bincount(cluster, degree, n)
        pair_keys, pair_index = np.unique(
            src[non_loop] * n + cluster[dst[non_loop]], return_inverse=True
        )
        (vertex, target), pair_weight = np.divmod(pair_keys, n), np.bincount(
            pair_index, weights[non_loop]
        )
        is_current = target == cluster[vertex]
        current_gain = np.bincount(
            vertex, pair_weight * is_current, n
        ) * total_degree - degree * (volume[cluster] - degree)
        gain = np.where(
            is_current,
            -np.inf,
            pair_weight * total_degree - degree[vertex] * volume[target],
        )
        best = np.lexsort([target, gain, vertex])[np.diff(vertex, append=n) > 0]
        slack = (gain[best] - current_gain[vertex[best]]) / degree[vertex[best]]
        ranked = np.argsort(-slack, kind="stable")[: np.count_nonzero(slack > 0)]
        if not ranked.size:
            return cluster

        vertex = vertex[best[ranked]]
        target = target[best[ranked]]
        slack = slack[ranked]
        affected_clusters, first_index = np.unique(
            np.column_stack([cluster[vertex], target]), return_index=True
        )
        source_clusters = affected_clusters[first_index % 2 == 0]
        eligible = np.isin(cluster[vertex], source_clusters) & ~np.isin(
            target, source_clusters
        )
        vertex = vertex[eligible]
        target = target[eligible]
        slack = slack[eligible]
        is_safe = slack > _exclusive_cumsum_by_group(
            cluster[vertex], degree[vertex]
        ) + _exclusive_cumsum_by_group(target, degree[vertex])
        cluster[vertex[is_safe]] = target[is_safe]


def _exclusive_cumsum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each position, the sum of the preceding values in its group."""
    return pd.Series(values).groupby(groups).cumsum().to_numpy() - values
