"""Build the user graph and its basic views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.overlap import to_memberships, overlapping_pairs
from patronage.plans.lineage import materialize, release


def cooccurrence_edges(
    visits: DataFrame, min_shared: int, focus_users: DataFrame | None = None
) -> DataFrame:
    """Return ``src, dst, shared`` for user pairs with at least ``min_shared`` distinct businesses in common.

    If ``focus_users``, a single-column table of user ids, is given, only their edges are returned. For metrics
    that do not need the full edge list, see :mod:`patronage.operators.graph.quotient`.
    """
    memberships = materialize(to_memberships(visits, "user_id", "business_id"))
    pairs = overlapping_pairs(memberships, min_shared, focus_users)
    release(memberships)
    return pairs.toDF("src", "dst", "shared")


def to_directed_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Return every edge in both directions as ``id, neighbour, columns...``."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (id, neighbour)", *columns)


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return to_directed_edges(edges).select("id").distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, degree`` for each vertex."""
    return to_directed_edges(edges).groupBy("id").agg(F.expr("count(*) AS degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Return ``id, neighbours, degree``. Intended for export, as it collects a vertex's neighbours into one row."""
    neighbours = F.expr("sort_array(collect_list(neighbour)) AS neighbours")
    return (
        to_directed_edges(edges)
        .groupBy("id")
        .agg(neighbours, F.expr("int(count(*)) AS degree"))
    )
