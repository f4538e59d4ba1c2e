"""Prune pendant trees from a graph before computing betweenness (Baglioni et al., 2012).

Every path between a pendant tree and the rest of its component crosses the bridge that connects them, so
the bridge's betweenness is the product of their sizes. The tree can then be collapsed into a weight on its
attachment vertex, which reduces both the number of BFS roots and the number of edges to traverse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.graph.components import with_component_sizes
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured, release

# Stop once a pass prunes less than this fraction of the edges. Stopping early does not affect the scores.
MIN_PRUNED_FRACTION = 0.01


def with_unit_weights(graph: DataFrame) -> DataFrame:
    """Set ``src_weight`` and ``dst_weight`` to 1 on edges labelled by ``with_components``."""
    return graph.selectExpr(
        "component",
        "n_vertices",
        "n_edges",
        "src",
        "dst",
        "1L AS src_weight",
        "1L AS dst_weight",
    )


def peel_trees(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`with_unit_weights` output into its core and the pruned ``component, src, dst, betweenness`` edges.

    In the core, a vertex's weight counts itself and all vertices collapsed into it, and ``n_vertices`` and
    ``n_edges`` describe the remaining component. A component that is a tree has no core.
    """
    edges = graph.drop("n_edges").withColumn("betweenness", F.lit(None).cast("double"))
    n_remaining = graph.count()
    while True:
        prev_edges, n_prev = edges, n_remaining
        edges, n_remaining = materialize_measured(
            _prune_leaves(edges), "count_if(betweenness IS NULL)"
        )
        release(prev_edges)
        if not 0 < n_remaining < (1 - MIN_PRUNED_FRACTION) * n_prev:
            break
    core = materialize(
        with_component_sizes(edges.where("betweenness IS NULL").drop("betweenness"))
    )
    return core, edges.where("betweenness IS NOT NULL").select(
        "component", "src", "dst", "betweenness"
    )


def _prune_leaves(edges: DataFrame) -> DataFrame:
    """Compute betweenness for leaf edges and add each leaf's weight to its neighbour."""
    endpoints_expr = "stack(2, src, src_weight, dst, dst, dst_weight, src) AS (id, weight, neighbour)"
    by_vertex = (
        edges.where("betweenness IS NULL")
        .selectExpr(endpoints_expr)
        .groupBy("id", "weight")
    )
    leaves = by_vertex.agg(
        F.expr("count(*) AS degree"), F.expr("min(neighbour) AS anchor")
    ).where("degree = 1")
    updates = leaves.selectExpr(
        "stack(2, id, true, 0L, anchor, false, weight) AS (id, is_leaf, gain)"
    )
    updates = updates.groupBy("id").agg(F.bool_or("is_leaf"), F.sum("gain"))
    for end in ("src", "dst"):
        edges = lookup_join(
            edges, updates.toDF(end, f"{end}_is_leaf", f"{end}_gain"), end, "left"
        )
    leaf_weight_expr = "double(CASE WHEN src_is_leaf THEN src_weight WHEN dst_is_leaf THEN dst_weight END)"
    weight_exprs = (
        f"{end}_weight + nvl({end}_gain, 0) AS {end}_weight" for end in ("src", "dst")
    )
    betweenness_expr = f"nvl(betweenness, {leaf_weight_expr} * (n_vertices - {leaf_weight_expr})) AS betweenness"
    return edges.selectExpr(
        "component", "n_vertices", "src", "dst", *weight_exprs, betweenness_expr
    )
