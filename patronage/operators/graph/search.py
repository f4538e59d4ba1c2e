"""Distributed breadth-first search with one join per level, for components of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.graph.arrays import credit_weights
from patronage.operators.graph.twins import with_multiplicities
from patronage.plans.joins import lookup_join, spread_join
from patronage.plans.lineage import materialize, materialize_measured, union_all


def search_levels(edges: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Return one ``root, id, dist, paths`` DataFrame per BFS level from ``roots`` (``id``); the last is empty.

    In a contracted graph, ``paths`` counts shortest paths from one vertex of the root supernode to one of ``id``.
    """
    adjacency_expr = "stack(2, src, src_copies, dst, dst, dst_copies, src) AS (id, copies, neighbour)"
    adjacency = with_multiplicities(edges).selectExpr(adjacency_expr)
    levels = [
        materialize(roots.selectExpr("id AS root", "id", "0 AS dist", "1D AS paths"))
    ]
    while True:
        neighbours = (
            spread_join(levels[-1], adjacency, ["id"])
            .groupBy("root", F.col("neighbour").alias("id"))
            .agg(
                F.lit(len(levels)).alias("dist"),
                F.expr(f"sum({_outgoing_paths_expr(len(levels))}) AS paths"),
            )
        )
        # In an undirected graph, already visited neighbours can only be in the last two levels.
        frontier, frontier_size = materialize_measured(
            neighbours.join(union_all(levels[-2:]), ["root", "id"], "left_anti")
        )
        levels.append(frontier)
        if not frontier_size:
            return levels


def credit_flows(
    edges: DataFrame, levels: list[DataFrame], sampled: bool = False
) -> DataFrame:
    """Return ``root, parent, child, credit`` for every shortest-path edge, accumulating from the deepest level up.

    Each path's target vertex is weighted by its ``src_weight`` or ``dst_weight``.
    """
    adjacency_expr = (
        "stack(2, src, src_weight, dst, dst_copies, dst, dst_weight, src, src_copies)"
    )
    adjacency = with_multiplicities(edges).selectExpr(
        f"{adjacency_expr} AS (child, weight, parent, copies)"
    )
    flows = []
    dependencies = levels[-1].selectExpr("root", "id", "0D AS received")
    for depth in range(max(len(levels) - 2, 1), 0, -1):
        vertex_credit, edge_factor = credit_weights(depth, sampled)
        children = lookup_join(levels[depth], dependencies, ["root", "id"], "left")
        children = children.selectExpr(
            "root",
            "id AS child",
            "paths AS child_paths",
            "nvl(received, 0) AS received",
        )
        flow_expr = f"{_outgoing_paths_expr(depth)} * (double({vertex_credit}) * weight + received) / child_paths"
        flow = materialize(
            spread_join(children, adjacency, ["child"])
            .join(
                levels[depth - 1].withColumnRenamed("id", "parent"), ["root", "parent"]
            )
            .selectExpr("root", "parent", "child", f"{flow_expr} AS flow")
        )
        dependencies = flow.groupBy("root", F.col("parent").alias("id")).agg(
            F.expr("sum(flow) AS received")
        )
        flows.append(
            flow.selectExpr(
                "root", "parent", "child", f"double({edge_factor}) * flow AS credit"
            )
        )
    return union_all(flows)


def _outgoing_paths_expr(depth: int) -> str:
    """Return SQL for the path count from a supernode to a vertex at ``depth``; only non-roots multiply by ``copies``."""
    return "paths" if depth == 1 else "paths * copies"
