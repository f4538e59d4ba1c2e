"""Communities by removing the most central edge again and again (Newman and Girvan, 2004).

Modularity ``Q`` is always taken on the uncut graph of ``m`` edges. It is tracked as the exact integer
``4 m^2 Q``, so ties between partitions are real ties.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.graph.build import to_directed_edges
from patronage.operators.graph.centrality import (
    MAX_TASK_EDGES,
    edge_betweenness,
    edge_order,
)
from patronage.operators.graph.components import with_components, connected_components
from patronage.operators.graph.removals import compute_edge_removals
from patronage.operators.graph.turns import StopRule
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured
from patronage.plans.ranking import with_running_sums

# A task hands its piece back after searches of this many roots times edges, which take a few seconds.
MAX_TASK_WORK = 60_000_000

_REMOVAL_ORDER = ["turn", "step"]


class SplitResult(NamedTuple):
    """The best partition as ``id, community, modularity``, and the removals that were tried."""

    membership: DataFrame
    trace: DataFrame


def remove_top_edge(edges: DataFrame) -> DataFrame:
    """``src, dst`` without the one edge that comes first by betweenness."""
    graph = with_components(edges)
    top = edge_betweenness(graph).orderBy(edge_order()).limit(1)
    return graph.select("src", "dst").join(
        F.broadcast(top), ["src", "dst"], "left_anti"
    )


def removal_trace(
    edges: DataFrame,
    max_removals: int | None = 50,
    scores: DataFrame | None = None,
    task_work: int = MAX_TASK_WORK,
    task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """The whole graph's first removals, or all of them for ``None``.

    Columns are ``step, src, dst, betweenness, n_communities``, the exact ``gain`` over the uncut graph,
    and ``modularity``. ``scores`` may supply the uncut graph's :func:`edge_betweenness`.
    """
    graph = with_components(edges)
    m, n_components, squared_sizes = graph.selectExpr(
        "count(*)",
        "count(DISTINCT component)",
        "nvl(sum(cast(n_edges AS decimal(28))), 0)",
    ).first()
    stop = StopRule(
        max_steps=None if max_removals is None or max_removals >= m else max_removals
    )
    if stop.max_steps and n_components > stop.max_steps:
        graph, stop = _contenders(
            graph, edge_betweenness(graph) if scores is None else scores, stop
        )

    removals = compute_edge_removals(graph, stop, task_work, task_edges)
    terms = {
        "n_removed": F.lit(1),
        "n_splits": F.expr("int(n_cut > 0)"),
        "gain": _modularity_gain(str(m)),
    }
    if stop.max_steps is not None:
        first = removals.orderBy(_REMOVAL_ORDER).limit(stop.max_steps)
        so_far = Window.orderBy(_REMOVAL_ORDER)
        trace = first.withColumns(
            {name: F.sum(term).over(so_far) for name, term in terms.items()}
        )
    else:
        trace = with_running_sums(removals, _REMOVAL_ORDER, terms)
    uncut = 4 * (m * m - int(squared_sizes))
    return trace.selectExpr(
        "int(n_removed) AS step",
        "src",
        "dst",
        "betweenness",
        f"{n_components} + n_splits AS n_communities",
        "gain",
        f"try_divide(double({uncut}BD + gain), {4 * m * m}D) AS modularity",
    )


def girvan_newman(
    edges: DataFrame,
    max_removals: int | None = 50,
    scores: DataFrame | None = None,
    task_work: int = MAX_TASK_WORK,
    task_edges: int = MAX_TASK_EDGES,
) -> SplitResult:
    """The best partition along :func:`removal_trace`: the latest on ties, and never the uncut graph."""
    graph = with_components(edges)
    trace = removal_trace(graph, max_removals, scores, task_work, task_edges)
    trace, best = materialize_measured(trace, "max(struct(gain, step, modularity))")
    _, last_step, modularity = best or (0, 0, None)
    membership = _components_after_removals(graph, trace.where(f"step <= {last_step}"))
    return SplitResult(
        membership.withColumn("modularity", F.lit(modularity).cast("double")),
        trace.drop("gain"),
    )


def best_component_splits(
    edges: DataFrame, task_work: int = MAX_TASK_WORK, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """``id, component, community, modularity``: each component split to the end as a graph of its own."""
    graph = with_components(edges)
    removals = compute_edge_removals(
        graph, StopRule(after_best_split=True), task_work, task_edges
    )
    # Modularity moves only when a piece splits. The first removal stands for the partition before that.
    partitions = _with_component_modularity(
        graph, removals.where("n_cut > 0 OR step = 1")
    )
    latest_best = F.expr(
        "max(struct(gain, struct(turn, step) AS last, modularity)) AS best"
    )
    best = materialize(
        partitions.groupBy("component").agg(latest_best).select("component", "best.*")
    )
    membership = _components_after_removals(
        graph, removals.join(best, "component").where("struct(turn, step) <= last")
    )
    members = to_directed_edges(graph, "component").drop("neighbour").distinct()
    return (
        members.join(best, "component")
        .join(membership, "id")
        .select("id", "component", "community", "modularity")
    )


def split_hierarchy(
    edges: DataFrame, task_work: int = MAX_TASK_WORK, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Every component's dendrogram: one row for each time that a removal cuts one of its pieces in two.

    Columns are ``component``, its ``n_communities`` afterwards, the removed ``src, dst`` with its
    ``betweenness``, the ``n_cut`` original edges between the halves, and the component's own ``modularity``.
    """
    graph = with_components(edges)
    splits = compute_edge_removals(graph, StopRule(), task_work, task_edges).where(
        "n_cut > 0"
    )
    return _with_component_modularity(graph, splits).selectExpr(
        "component",
        "n_splits + 1 AS n_communities",
        "src",
        "dst",
        "betweenness",
        "n_cut",
        "modularity",
    )


def _with_component_modularity(graph: DataFrame, removals: DataFrame) -> DataFrame:
    """Add the component's ``n_splits``, ``gain`` and ``modularity`` after each removal, as a graph of its own."""
    sized = lookup_join(
        removals, graph.select("component", "n_edges").distinct(), "component"
    )
    terms = {"n_splits": F.expr("int(n_cut > 0)"), "gain": _modularity_gain("n_edges")}
    summed = with_running_sums(sized, _REMOVAL_ORDER, terms, group=["component"])
    return summed.withColumn(
        "modularity", F.expr("double(gain) / (4D * n_edges * n_edges)")
    )


def _contenders(
    graph: DataFrame, scores: DataFrame, stop: StopRule
) -> tuple[DataFrame, StopRule]:
    """The components that can take part in the first ``max_steps`` removals, and how far each must go.

    That many components start with a score of ``floor`` or more, so no lower score gets its turn.
    """
    tops = materialize(
        scores.groupBy("component").agg(F.expr("max(betweenness) AS top"))
    )
    floor = tops.orderBy(F.desc("top")).limit(stop.max_steps).agg(F.min("top")).first()[
        0
    ] * (1 - 1e-6)
    return graph.join(
        tops.where(F.col("top") >= floor), "component", "left_semi"
    ), stop._replace(min_score=floor)


def _modularity_gain(m: str) -> Column:
    """What a removal adds to ``4 m^2 Q``."""
    return F.expr(
        f"2 * cast(src_side AS decimal(16)) * dst_side - 4 * cast(n_cut AS decimal(16)) * {m}"
    )


def _components_after_removals(graph: DataFrame, removed: DataFrame) -> DataFrame:
    kept = materialize(
        graph.select("src", "dst").join(removed, ["src", "dst"], "left_anti")
    )
    return connected_components(kept, to_directed_edges(removed)).selectExpr(
        "id", "component AS community"
    )
