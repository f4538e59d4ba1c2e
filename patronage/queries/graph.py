"""Queries for the user co-occurrence graph, its centrality metrics and community detection."""

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.graph import find_communities, score_edges
from patronage.jobs.refresh import betweenness_table, expire_edges
from patronage.operators.graph import (
    build,
    centrality,
    communities,
    components,
    splitting,
)
from patronage.operators.graph.louvain import louvain
from patronage.operators.graph.quotient import QuotientGraph
from patronage.plans.lineage import new_scratch_path
from patronage.queries.inputs import get_visits_dir
from patronage.sources.tables import read_table

# Minimum number of shared businesses for an edge between two users.
MIN_SHARED = 7

# A refresh expires visits before this date; visits with a null date are retained.
_IS_RETAINED_VISIT = "nvl(seen_on >= DATE '2021-01-15', true)"


def edge_betweenness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph from the raw visit files and write each edge's betweenness."""
    return score_edges(
        spark,
        MIN_SHARED,
        get_visits_dir(spark, data_dir),
        new_scratch_path(spark, "betweenness"),
    )


def communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph from the raw visit files and write the best communities found within 50 edge removals."""
    output_paths = new_scratch_path(spark, "betweenness"), new_scratch_path(
        spark, "communities"
    )
    return find_communities(
        spark, MIN_SHARED, get_visits_dir(spark, data_dir), *output_paths
    )


def user_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the user graph with their shared business counts."""
    return build.cooccurrence_edges(
        read_table(spark, data_dir, "interactions"), MIN_SHARED
    )


def user_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with at least one edge."""
    return build.vertices(_load_quotient_graph(spark, data_dir).skeleton()).toDF(
        "user_id"
    )


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of each user in the graph without enumerating all edges."""
    return _load_quotient_graph(spark, data_dir).degrees().toDF("user_id", "degree")


def user_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list and degree of each user in the graph."""
    return build.adjacency(user_graph_edges(spark, data_dir)).withColumnRenamed(
        "id", "user_id"
    )


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance and shortest path count for each pair of connected users."""
    return centrality.shortest_paths(
        user_graph_edges(spark, data_dir)
    ).withColumnRenamed("id", "user_id")


def user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component and component size of each user in the graph."""
    component_labels = components.connected_components(
        _load_quotient_graph(spark, data_dir).skeleton()
    )
    return component_labels.toDF("user_id", "component", "component_size")


def home_state_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of grouping users by their most visited state."""
    graph = _load_quotient_graph(spark, data_dir)
    visits = read_table(spark, data_dir, "interactions")
    businesses = read_table(spark, data_dir, "businesses")
    scores = graph.modularity(
        communities.assign_home_states(
            build.vertices(graph.skeleton()), visits, businesses
        )
    )
    return scores.withColumnsRenamed(
        {"community": "home_state", "n_members": "n_users"}
    )


def user_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the betweenness, closeness and eccentricity of each user in the graph."""
    graph = _load_quotient_graph(spark, data_dir).contracted()
    return graph.to_vertices(
        centrality.vertex_centrality(graph.edges)
    ).withColumnRenamed("id", "user_id")


def approx_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edge betweenness from a sample of source vertices."""
    estimates = centrality.estimate_edge_betweenness(user_graph_edges(spark, data_dir))
    return estimates.selectExpr("src", "dst", "betweenness AS estimate")


def refresh_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store edge betweenness, expire the oldest visits and return each edge's old score, new score and outcome."""
    path = new_scratch_path(spark, "betweenness")
    table = betweenness_table(spark, path)
    table.replace(centrality.edge_betweenness(user_graph_edges(spark, data_dir)))
    old_scores = table.read().selectExpr("src", "dst", "betweenness AS old_betweenness")
    outcomes = expire_edges(
        read_table(spark, data_dir, "interactions").where(_IS_RETAINED_VISIT),
        path,
        MIN_SHARED,
    )
    comparison = old_scores.join(table.read().drop("component"), table.key, "left")
    return comparison.join(outcomes, table.key, "left").fillna("kept", "outcome")


def graph_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report graph size and connectivity for each ``min_shared`` threshold from 5 to 10."""
    thresholds = range(5, 11)
    return _load_quotient_graph(spark, data_dir, min(thresholds)).threshold_sweep(
        thresholds
    )


def component_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five businesses per connected component, ranked by distinct visitors from that component."""
    membership = user_components(spark, data_dir).selectExpr(
        "user_id AS id", "component AS community"
    )
    top_businesses = communities.top_businesses_by_community(
        membership, read_table(spark, data_dir, "interactions")
    )
    return top_businesses.withColumnRenamed("community", "component")


def remove_top_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the edge with the highest betweenness and return the remaining edges."""
    return splitting.remove_top_edge(user_graph_edges(spark, data_dir))


def edge_removal_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 Girvan-Newman edge removals with the modularity after each."""
    return splitting.removal_trace(user_graph_edges(spark, data_dir)).drop("gain")


def best_split_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Girvan-Newman to completion and return the best split of each component."""
    return splitting.best_component_splits(
        user_graph_edges(spark, data_dir)
    ).withColumnRenamed("id", "user_id")


def community_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's splits in order with their modularity, for choosing a community granularity."""
    return splitting.split_hierarchy(user_graph_edges(spark, data_dir))


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with ten iterations of label propagation."""
    graph = _load_quotient_graph(spark, data_dir).contracted()
    return graph.to_vertices(communities.propagate_labels(graph.edges)).toDF(
        "user_id", "community", "community_size"
    )


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with the Louvain method and report the resulting modularity."""
    graph = _load_quotient_graph(spark, data_dir)
    contraction = graph.contracted()
    membership = contraction.to_vertices(louvain(contraction.edges))
    return membership.join(graph.modularity(membership), "community").selectExpr(
        "id AS user_id", "community", "n_members AS community_size", "modularity"
    )


def _load_quotient_graph(
    spark: SparkSession, data_dir: str, min_shared: int = MIN_SHARED
) -> QuotientGraph:
    return QuotientGraph.of(read_table(spark, data_dir, "interactions"), min_shared)
