"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.graph.arrays import encode_edges, min_reachable_vertex
from patronage.operators.graph.build import to_directed_edges
from patronage.plans.groups import get_column_type
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured, release

# Approximate number of edges that a task processes at a time.
CHUNK_EDGES = 500_000


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return ``id, component, size``, labelling each component with its smallest id.

    ``edges`` is scanned twice, and ``vertices`` (``id``) can add isolated vertices. Each task clusters
    the vertices connected within its partition, and the graph is then contracted to those clusters.
    Cluster leaders are chosen at random, so the number of iterations is logarithmic in component
    size, regardless of topology.
    """
    edges = edges.select("src", "dst")
    if vertices is not None:
        edges = edges.union(vertices.select("id", "id"))
    clusterings, n_edges = [], 1
    while n_edges:
        clusters = materialize(_cluster_locally(edges, len(clusterings), chunk_edges))
        clusterings.append(clusters)
        edges, n_edges = materialize_measured(
            edges.join(clusters.toDF("src", "of_src"), "src")
            .join(clusters.toDF("dst", "of_dst"), "dst")
            .where("of_src <> of_dst")
            .selectExpr(
                "least(of_src, of_dst) AS src", "greatest(of_src, of_dst) AS dst"
            )
            .distinct()
        )
    return label_by_min_id(compose_clusterings(clusterings), "component")


def with_components(edges: DataFrame, *columns: str) -> DataFrame:
    """Materialize the edges and ``columns``, adding ``component`` and its ``n_vertices`` and ``n_edges``.

    Edges that already have these three columns are returned unchanged, so operators can share one labelling.
    """
    if {"component", "n_vertices", "n_edges"} <= set(edges.columns):
        return edges
    edges = materialize(edges.select("src", "dst", *columns))
    # Join the sizes to the vertices first, so the much larger edge table is joined only once.
    labels = connected_components(edges).toDF("src", "component", "n_vertices")
    src_vertices = materialize(labels.join(edges.groupBy("src").count(), "src"))
    sizes = src_vertices.groupBy("component").agg(F.expr("sum(count) AS n_edges"))
    labelled_edges = edges.join(
        lookup_join(src_vertices.drop("count"), sizes, "component"), "src"
    )
    labelled_edges = materialize(
        labelled_edges.select("component", *edges.columns, "n_vertices", "n_edges")
    )
    release(edges, src_vertices)
    return labelled_edges


def with_component_sizes(edges: DataFrame) -> DataFrame:
    """Recompute ``n_vertices`` and ``n_edges`` for edges that already have a ``component`` column."""
    size_aggs = F.expr("count(DISTINCT id) AS n_vertices"), F.expr(
        "count(*) DIV 2 AS n_edges"
    )
    sizes = to_directed_edges(edges, "component").groupBy("component").agg(*size_aggs)
    return lookup_join(edges.drop("n_vertices", "n_edges"), sizes, "component")


def compose_clusterings(levels: Sequence[DataFrame]) -> DataFrame:
    """Compose ``id, cluster`` mappings into one. Each level may merge clusters from the previous level."""
    composed = levels[-1]
    for level in reversed(levels[:-1]):
        joined = level.join(composed.toDF("cluster", "final"), "cluster", "left")
        composed = joined.selectExpr("id", "nvl(final, cluster) AS cluster")
    return composed


def label_by_min_id(clusters: DataFrame, label_column: str) -> DataFrame:
    """Convert ``id, cluster`` to ``id, <label_column>, size``, labelling each cluster with its smallest id."""
    labels = clusters.groupBy("cluster").agg(
        F.expr(f"min(id) AS {label_column}"), F.expr("count(*) AS size")
    )
    return lookup_join(clusters, labels, "cluster").select("id", label_column, "size")


def _cluster_locally(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Return ``id, cluster``, mapping each id to the vertex of lowest random priority connected to it in any chunk."""

    def find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_edges):
            ids, src, dst = encode_edges(chunk)
            priority = np.empty(len(ids), np.int64)
            priority[src], priority[dst] = (
                chunk["src_priority"].to_numpy(),
                chunk["dst_priority"].to_numpy(),
            )
            priority_order = np.argsort(priority, kind="stable")
            rank = np.argsort(priority_order)
            leader = priority_order[
                min_reachable_vertex(rank[src], rank[dst], len(ids))[rank]
            ]
            yield pa.record_batch(
                {"id": ids, "leader": ids.take(leader), "priority": priority[leader]}
            )

    id_type = get_column_type(edges, "src")
    with_priorities = edges.selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {column}) AS {column}_priority"
            for column in ("src", "dst")
        ),
    )
    leaders = with_priorities.mapInArrow(
        find_leaders, f"id {id_type}, leader {id_type}, priority bigint"
    )
    return leaders.groupBy("id").agg(
        F.expr("min(struct(priority, leader)).leader AS cluster")
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(offset, chunk_size))
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
