"""Compute the edge removal order that results from repeatedly removing the highest-betweenness edge.

A removal only affects scores in its own connected subgraph (``piece``), so subgraphs run in parallel passes:

- A task removes edges from a subgraph until its total BFS cost reaches ``task_work``. The remainder is
  returned to Spark, so a component is distributed across more tasks as it splits.
- A subgraph whose next search alone exceeds that budget is replicated to several tasks, which divide its roots.
- A subgraph with more than ``task_edges`` edges is never loaded into one task and is processed with joins.

All three strategies rerun BFS only from roots whose shortest paths used the removed edge.

The state table has one row per original edge in an unfinished ``piece``, with its ``alive`` flag, its
``betweenness`` and error bound (``drift``), and the original degrees of its endpoints. Every row also holds
the component's edge count ``m`` and the subgraph's ``n_vertices``, ``n_edges``, ``diameter``, estimated
``work`` for the next step, the ``step`` and ``turn`` of the removal that produced it (``turn`` is set on
some rows only), and ``headroom``: how much more can be cut before the best split has been passed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.operators.graph.build import degrees
from patronage.operators.graph.centrality import (
    betweenness_changes,
    edge_betweenness,
    edge_order,
)
from patronage.operators.graph.components import connected_components
from patronage.operators.graph.turns import StopRule, take_turn
from patronage.plans.groups import map_groups, get_column_type
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import (
    materialize,
    materialize_and_clean_up,
    release,
    union_all,
)

_REMOVAL_COLUMNS = (
    "component",
    "turn",
    "step",
    "src",
    "dst",
    "betweenness",
    "n_cut",
    "src_side",
    "dst_side",
)

# Output schema of a pass, after the component column. Covers state rows and removal rows (null piece).
_PASS_SCHEMA = """
    piece {id}, src {id}, dst {id}, alive boolean, betweenness double, drift double, src_degree long, dst_degree long,
    m long, n_vertices long, n_edges long, diameter long, work long, headroom long, step long,
    turn array<struct<rank: double, src: {id}, dst: {id}>>, n_cut long, src_side long, dst_side long"""

_UNBOUNDED_HEADROOM = 2**62

# After this many passes, compact their removals into one table and release the per-pass tables.
_PASSES_PER_COMPACTION = 8


def compute_edge_removals(
    graph: DataFrame, stop: StopRule, task_work: int, task_edges: int
) -> DataFrame:
    """Return the removals for edges labelled by ``with_components``, with ``component, src, dst, betweenness``.

    If a removal splits a subgraph, ``n_cut`` counts the original edges between the two sides, and ``src_side``
    and ``dst_side`` are their degree sums; otherwise all three are 0.

    Sorting by ``turn, step`` reproduces the order of a sequential run, both within and across components.
    ``step`` counts the removals leading up to this one. ``turn`` lists the removals that block it: the
    lowest-ranked of those, then the lowest-ranked after that one, and so on.
    """
    state = _initial_state(graph)
    first_pass = []
    later_passes = []
    while True:
        fits_task = f"n_edges <= {task_edges}"
        max_work, n_oversized = state.selectExpr(
            f"max(work) FILTER (WHERE {fits_task})", f"count_if(NOT {fits_task})"
        ).first()
        if first_pass and max_work is None and not n_oversized:
            return _extract_removals(first_pass + later_passes)
        if first_pass and stop.max_steps:
            stop = _tighten_stop_rule(
                stop, _extract_removals(first_pass + later_passes)
            )

        parts = [
            _remove_edges_locally(
                state.where(fits_task),
                stop,
                task_work,
                is_shared=(max_work or 0) > task_work,
            )
        ]
        if n_oversized:
            run_distributed = partial(
                _remove_edges_distributed,
                state.where(f"NOT {fits_task}"),
                stop,
                task_edges,
            )
            parts.append(materialize_and_clean_up(graph.sparkSession, run_distributed))
        result = materialize(union_all(parts, pad=True))
        release(*parts)
        if len(later_passes) == _PASSES_PER_COMPACTION:
            compacted = materialize(union_all(later_passes).where("piece IS NULL"))
            release(*later_passes)
            later_passes = [compacted]
        # The first pass finishes most components, so its output is too large to rewrite in every compaction.
        (later_passes if first_pass else first_pass).append(result)
        state = result.where("piece IS NOT NULL").drop("n_cut", "src_side", "dst_side")
        if stop.max_steps is not None:
            state = state.where(f"step < {stop.max_steps}")


def _initial_state(graph: DataFrame) -> DataFrame:
    turn_type = StructType.fromDDL(
        _PASS_SCHEMA.format(id=get_column_type(graph, "src"))
    )["turn"].dataType
    state = graph.selectExpr(
        "component",
        "component AS piece",
        "src",
        "dst",
        "n_edges AS m",
        "n_vertices",
        "n_edges",
    )
    state = state.selectExpr(
        "*",
        "true AS alive",
        "0D AS betweenness",
        "0D AS drift",
        "0L AS diameter",
        "0L AS step",
    )
    state = state.selectExpr(
        "*",
        "try_multiply(n_vertices, n_edges) AS work",
        f"{_UNBOUNDED_HEADROOM} AS headroom",
    )
    for end in ("src", "dst"):
        state = lookup_join(
            state, degrees(graph).toDF(end, f"{end}_degree"), end, "left"
        )
    return state.withColumn("turn", F.lit(None).cast(turn_type))


def _extract_removals(pass_results: list[DataFrame]) -> DataFrame:
    return union_all(pass_results).where("piece IS NULL").select(*_REMOVAL_COLUMNS)


def _tighten_stop_rule(stop: StopRule, removals: DataFrame) -> StopRule:
    """Raise ``min_score`` once ``max_steps`` removals are known, as an edge scoring below all of them cannot qualify."""
    first_removals = removals.orderBy("turn", "step").limit(stop.max_steps)
    n_known, min_score = first_removals.selectExpr(
        "count(*)", "min(betweenness)"
    ).first()
    return (
        stop._replace(min_score=max(stop.min_score, min_score * (1 - 1e-6)))
        if n_known == stop.max_steps
        else stop
    )


def _remove_edges_locally(
    state: DataFrame, stop: StopRule, task_work: int, is_shared: bool
) -> DataFrame:
    schema = _PASS_SCHEMA.format(id=get_column_type(state, "src"))
    with_shard_counts = state.withColumn(
        "n_shares", F.expr(f"greatest(ceil(work / {task_work}), 1)")
    )
    replicated = with_shard_counts.selectExpr(
        "*", "explode(sequence(0, n_shares - 1)) AS share"
    )
    process_group = partial(
        take_turn, stop, task_work, to_arrow_schema(StructType.fromDDL(schema))
    )
    result = map_groups(
        replicated,
        ["component", "piece", "n_shares", "share"],
        process_group,
        schema,
        keep=["component"],
    )
    if not is_shared:
        return result
    aggs = {"betweenness": F.sum, "drift": F.sum, "diameter": F.max}
    return result.groupBy(result.drop(*aggs).columns).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )


def _remove_edges_distributed(
    state: DataFrame, stop: StopRule, task_edges: int
) -> DataFrame:
    """Run one join-based pass that removes the top edge from each subgraph."""
    state = _with_betweenness(state, task_edges)
    rank, src, dst = edge_order()
    candidate = F.when(
        F.col("alive"),
        F.struct(F.struct(rank.alias("rank"), src, dst).alias("key"), "betweenness"),
    )
    top_edges = state.groupBy("component", "piece", "step").agg(
        F.min(candidate).alias("top"), F.expr("max(turn) AS waits")
    )
    top_edges = materialize(
        top_edges.where(F.col("top.betweenness") >= stop.min_score).selectExpr(
            "component",
            "piece AS origin",
            "step + 1 AS step",
            "top.key.src",
            "top.key.dst",
            "top.betweenness",
            "nvl(array_append(filter(waits, wait -> wait > top.key), top.key), array(top.key)) AS turn",
        )
    )

    removed = top_edges.selectExpr(
        "origin",
        "step",
        "turn",
        "src AS lost_src",
        "dst AS lost_dst",
        "betweenness AS highest",
    )
    edges = (
        state.drop("step", "turn")
        .withColumnRenamed("piece", "origin")
        .join(removed, "origin")
    )
    updates = {
        "alive": "alive AND NOT (src = lost_src AND dst = lost_dst)",
        "betweenness": "betweenness + nvl(change, 0)",
        "drift": "drift + nvl2(change, 1e-15 * (highest + abs(change)), 0)",
    }
    edges = edges.join(
        betweenness_changes(_state_to_graph(state), top_edges), ["src", "dst"], "left"
    )
    edges = edges.withColumns({name: F.expr(value) for name, value in updates.items()})
    return _split_components_distributed(
        materialize(edges.drop("lost_src", "lost_dst", "highest", "change")), top_edges
    )


def _split_components_distributed(edges: DataFrame, top_edges: DataFrame) -> DataFrame:
    """Return state rows for each ``origin``'s new subgraphs, plus its removal from ``top_edges`` with cut statistics."""
    vertices = edges.selectExpr(
        "stack(2, src, src_degree, dst, dst_degree) AS (id, degree)"
    ).distinct()
    labels = materialize(
        connected_components(edges.where("alive"), vertices).toDF(
            "id", "piece", "n_vertices"
        )
    )
    edges = edges.drop("n_vertices", "n_edges").join(
        labels.withColumnRenamed("id", "src"), "src"
    )
    edges = edges.join(labels.selectExpr("id AS dst", "piece AS other"), "dst")
    edges = materialize(
        lookup_join(
            edges,
            edges.groupBy("piece").agg(F.expr("count_if(alive) AS n_edges")),
            "piece",
        )
    )

    degree_sums = vertices.join(labels, "id").groupBy("piece").agg(F.sum("degree"))
    removals = (
        top_edges.join(edges.select("src", "dst", "piece", "other"), ["src", "dst"])
        .join(
            edges.groupBy("origin").agg(F.expr("count_if(piece <> other) AS n_cut")),
            "origin",
        )
        .join(degree_sums.toDF("piece", "src_side"), "piece")
        .join(degree_sums.toDF("other", "dst_side"), "other")
        .withColumns(
            {
                side: F.expr(f"if(n_cut > 0, {side}, 0)")
                for side in ("src_side", "dst_side")
            }
        )
    )
    updates = {
        "diameter": "n_vertices - 1",
        "work": "0L",
        "turn": "if(piece IN (src, dst), turn, NULL)",
    }
    inner_edges = edges.where("piece = other").withColumns(
        {name: F.expr(value) for name, value in updates.items()}
    )
    return union_all(
        [inner_edges.drop("origin", "other"), removals.select(*_REMOVAL_COLUMNS)],
        pad=True,
    )


def _with_betweenness(state: DataFrame, task_edges: int) -> DataFrame:
    unscored = state.where("diameter = 0")
    if unscored.isEmpty():
        return state
    scores = edge_betweenness(_state_to_graph(unscored), task_edges).selectExpr(
        "src", "dst", "betweenness AS fresh"
    )
    scored = state.join(scores, ["src", "dst"], "left").withColumn(
        "betweenness", F.nvl("fresh", "betweenness")
    )
    return materialize(scored.drop("fresh"))


def _state_to_graph(state: DataFrame) -> DataFrame:
    return state.where("alive").selectExpr(
        "piece AS component", "n_vertices", "n_edges", "src", "dst"
    )
