"""Contract twin vertices, which have identical closed neighbourhoods (Sariyüce et al., 2013).

Twins are structurally equivalent, so each group is merged into one *supernode* (the ``cell`` column). A contracted
edge represents all edges between two supernodes, whose sizes are ``src_copies`` and ``dst_copies``. A supernode
with several vertices has a self-loop that represents its internal clique. Graph searches, label propagation
and modularity optimisation all accept contracted edges and process each supernode once.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.graph.build import to_directed_edges
from patronage.operators.graph.components import label_by_min_id, with_component_sizes
from patronage.operators.jaccard import group_duplicate_sets
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured, release

MULTIPLICITY_COLUMNS = ("src_copies", "dst_copies")

# Number of original edges that a contracted edge represents.
N_EDGES_EXPR = (
    "if(src = dst, src_copies * (src_copies - 1) DIV 2, src_copies * dst_copies)"
)


class ContractedGraph(NamedTuple):
    """Contracted ``edges`` (``src <= dst``) and the ``members`` (``id, cell, size``) of multi-vertex supernodes.

    A supernode's id is its smallest vertex id. A vertex without twins is a singleton supernode.
    """

    edges: DataFrame
    members: DataFrame

    def to_vertices(self, supernode_rows: DataFrame) -> DataFrame:
        """Expand rows keyed by supernode ``id`` to every vertex of that supernode."""
        if self.members.isEmpty():
            return supernode_rows
        supernode_rows = materialize(supernode_rows)
        member_rows = lookup_join(
            self.members.selectExpr("cell AS id", "id AS _member"), supernode_rows, "id"
        )
        twin_rows = (
            member_rows.where("id <> _member")
            .withColumn("id", F.col("_member"))
            .drop("_member")
        )
        return supernode_rows.unionByName(twin_rows)

    def to_edges(self, edges: DataFrame, contracted_edges: DataFrame) -> DataFrame:
        """Join each of the original ``edges`` to the columns of its contracted edge."""
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges,
                self.members.selectExpr(
                    f"id AS {endpoint}", f"cell AS {endpoint}_cell"
                ),
                endpoint,
                "left",
            )
        supernode_exprs = "nvl(src_cell, src), nvl(dst_cell, dst)"
        keyed = edges.selectExpr(
            "*",
            f"least({supernode_exprs}) AS _low",
            f"greatest({supernode_exprs}) AS _high",
        )
        joined = lookup_join(
            keyed,
            contracted_edges.withColumnsRenamed({"src": "_low", "dst": "_high"}),
            ["_low", "_high"],
        )
        return joined.drop("_low", "_high", "src_cell", "dst_cell")


def with_multiplicities(edges: DataFrame) -> DataFrame:
    """Add multiplicity columns of 1, treating each vertex as a supernode, unless ``edges`` is already contracted."""
    return (
        edges
        if set(MULTIPLICITY_COLUMNS) <= set(edges.columns)
        else edges.selectExpr("*", *(f"1L AS {name}" for name in MULTIPLICITY_COLUMNS))
    )


def with_supernode_sizes(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add multiplicity columns to supernode ``edges``, using the ``members`` of a :class:`ContractedGraph`."""
    sizes = members.where("id = cell").select("cell", "size")
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, sizes.toDF(endpoint, f"{endpoint}_copies"), endpoint, "left"
        )
    return edges.fillna(1, list(MULTIPLICITY_COLUMNS))


def contract_twins(graph: DataFrame) -> ContractedGraph | None:
    """Contract equal-weight twins in a weighted graph from ``peel_trees``, or return ``None`` if there are no twins.

    A supernode's weight is the sum of its vertex weights; ``n_vertices`` and ``n_edges`` describe the contracted graph.
    Neighbourhoods are compared by fingerprint, so no adjacency list has to fit in a single row.
    """
    vertices = graph.selectExpr(
        "component", "stack(2, src, src_weight, dst, dst_weight) AS (id, weight)"
    ).distinct()
    twins = group_duplicate_sets(
        to_directed_edges(graph)
        .union(vertices.select("id", "id"))
        .toDF("set_id", "element")
    ).where("n_copies > 1")
    clusters = twins.withColumnRenamed("set_id", "id").join(vertices, "id")
    clusters, n_twins = materialize_measured(
        clusters.selectExpr("id", "struct(original, weight) AS cluster")
    )
    if not n_twins:
        release(clusters)
        return None
    members = materialize(label_by_min_id(clusters, "cell").where("size > 1"))
    release(clusters)

    retained_edges = graph.select("component", "src", "dst", "src_weight", "dst_weight")
    for endpoint in ("src", "dst"):
        retained_edges = lookup_join(
            retained_edges,
            members.where("id <> cell").selectExpr(f"id AS {endpoint}"),
            endpoint,
            "left_anti",
        )
    representatives = vertices.join(members.where("id = cell"), "id", "left_semi")
    self_loops = representatives.selectExpr(
        "component",
        "id AS src",
        "id AS dst",
        "weight AS src_weight",
        "weight AS dst_weight",
    )
    weights = {
        f"{endpoint}_weight": F.expr(f"{endpoint}_weight * {endpoint}_copies")
        for endpoint in ("src", "dst")
    }
    weighted_edges = materialize(
        with_supernode_sizes(
            retained_edges.unionByName(self_loops), members
        ).withColumns(weights)
    )
    edges = materialize(with_component_sizes(weighted_edges))
    release(weighted_edges)
    return ContractedGraph(edges, members)
