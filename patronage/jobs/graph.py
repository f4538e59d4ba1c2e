"""Jobs that read CSV visits and write betweenness and community reports for the user graph.

Two users share an edge when they have at least ``min_shared`` businesses in common. Each job returns
its final report as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.graph.build import cooccurrence_edges
from patronage.operators.graph.centrality import edge_betweenness, rank_edges
from patronage.operators.graph.communities import list_communities
from patronage.operators.graph.components import with_components
from patronage.operators.graph.splitting import girvan_newman
from patronage.plans.lineage import materialize
from patronage.sources.csv_lines import read_interactions_csv
from patronage.sources.reports import write_betweenness, write_communities


def score_edges(
    spark: SparkSession, min_shared: int, input_path: str, output_path: str
) -> DataFrame:
    """Report the betweenness of every edge in descending order."""
    ranked_edges = _write_scores(
        _build_user_graph(spark, min_shared, input_path), output_path
    )
    return ranked_edges.select("src", "dst", "betweenness", "rank")


def find_communities(
    spark: SparkSession,
    min_shared: int,
    input_path: str,
    betweenness_path: str,
    communities_path: str,
    max_removals: int | None = 50,
) -> DataFrame:
    """Report the full graph's betweenness and the best communities found within ``max_removals`` edge removals."""
    graph = _build_user_graph(spark, min_shared, input_path)
    split = girvan_newman(graph, max_removals, _write_scores(graph, betweenness_path))
    communities = materialize(
        list_communities(split.membership).select(
            "community", "members", "size", "modularity"
        )
    )
    write_communities(communities, communities_path)
    return communities


def _build_user_graph(
    spark: SparkSession, min_shared: int, input_path: str
) -> DataFrame:
    return with_components(
        cooccurrence_edges(read_interactions_csv(spark, input_path), min_shared)
    )


def _write_scores(graph: DataFrame, path: str) -> DataFrame:
    ranked_edges = rank_edges(edge_betweenness(graph))
    write_betweenness(ranked_edges, path)
    return ranked_edges
