"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.queries import (
    graph,
    graph_sql,
    ingest,
    ingest_sql,
    itemsets,
    itemsets_sql,
    ratings,
    ratings_sql,
    reviews,
    reviews_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

CASES = [
    (reviews.review_profile_job, reviews_sql.RAW_REVIEW_PROFILE),
    (reviews.state_stars_job, reviews_sql.RAW_STATE_RANKING),
    (reviews.review_totals, reviews_sql.REVIEW_TOTALS),
    (reviews.top_users, reviews_sql.TOP_USERS),
    (reviews.top_businesses, reviews_sql.TOP_BUSINESSES),
    (reviews.top_states, reviews_sql.TOP_STATES),
    (reviews.reviews_with_state, reviews_sql.REVIEWS_WITH_STATE),
    (reviews.review_counts, reviews_sql.REVIEW_COUNTS),
    (reviews.text_length_counts, reviews_sql.TEXT_LENGTH_COUNTS),
    (reviews.top_businesses_per_state, reviews_sql.TOP_BUSINESSES_PER_STATE),
    (ingest.load_reviews, ingest_sql.LOADED_REVIEWS),
    (ingest.load_ratings, ingest_sql.LOADED_RATINGS),
    (ingest.upsert_businesses, ingest_sql.MERGED_LISTINGS),
    (ingest.upsert_ratings, ingest_sql.MERGED_RATINGS),
    (ingest.input_quality_audit, ingest_sql.INPUT_DEFECTS),
    (ingest.id_dictionary, ingest_sql.ID_CODES),
    (ingest.extend_id_dictionary, ingest_sql.EXTENDED_ID_CODES),
    (ingest.encoded_rating_matrix, ingest_sql.CODED_RATINGS),
    (ingest.collapse_ratings, ingest_sql.COLLAPSED_RATINGS),
    (ingest.active_user_pairs, ingest_sql.ACTIVE_USER_PAIRS),
    (itemsets.frequent_business_sets_job, itemsets_sql.DELIVERED_BUSINESS_SETS),
    (itemsets.frequent_user_sets_job, itemsets_sql.DELIVERED_USER_SETS),
    (itemsets.active_user_sets_job, itemsets_sql.DELIVERED_ACTIVE_USER_SETS),
    (itemsets.baskets, itemsets_sql.BASKETS),
    (itemsets.frequent_items, itemsets_sql.FREQUENT_ITEMS),
    (itemsets.frequent_pairs, itemsets_sql.FREQUENT_PAIRS),
    (itemsets.watched_set_support, itemsets_sql.WATCHED_SET_SUPPORT),
    (itemsets.candidate_triples, itemsets_sql.CANDIDATE_TRIPLES),
    (itemsets.chunk_candidate_sets, itemsets_sql.CHUNK_CANDIDATE_SETS),
    (itemsets.association_rules, itemsets_sql.ASSOCIATION_RULES),
    (itemsets.closed_and_maximal_sets, itemsets_sql.CLOSED_AND_MAXIMAL_SETS),
    (itemsets.frequent_sets_by_year, itemsets_sql.FREQUENT_SETS_BY_YEAR),
    (itemsets.rule_recommendations, itemsets_sql.RULE_RECOMMENDATIONS),
    (itemsets.refresh_frequent_sets, itemsets_sql.REFRESHED_FREQUENT_SETS),
    (similarity.similar_businesses_job, similarity_sql.RAW_SIMILAR_BUSINESSES),
    (similarity.similar_items, similarity_sql.SIMILAR_BUSINESSES),
    (similarity.minhash_signatures, similarity_sql.AFFINE_SIGNATURES),
    (similarity.band_buckets, similarity_sql.BAND_BUCKETS),
    (similarity.band_candidate_pairs, similarity_sql.BAND_CANDIDATE_PAIRS),
    (similarity.banding_recall, similarity_sql.BANDING_RECALL),
    (similarity.watched_pair_jaccard, similarity_sql.WATCHED_PAIR_JACCARD),
    (similarity.nearest_businesses, similarity_sql.NEAREST_BUSINESSES),
    (similarity.similar_active_users, similarity_sql.SIMILAR_ACTIVE_USERS),
    (similarity.similar_business_groups, similarity_sql.SIMILAR_BUSINESS_GROUPS),
    (similarity.neighbour_recommendations, similarity_sql.NEIGHBOUR_RECOMMENDATIONS),
    (
        similarity.refresh_similar_businesses,
        similarity_sql.REFRESHED_SIMILAR_BUSINESSES,
    ),
    (ratings.rating_dataset_job, ratings_sql.SPLIT_CORE_RATINGS),
    (ratings.user_mean_predictions_job, ratings_sql.DELIVERED_USER_MEAN_PREDICTIONS),
    (ratings.user_based_predictions_job, ratings_sql.DELIVERED_USER_BASED_PREDICTIONS),
    (ratings.item_based_predictions_job, ratings_sql.DELIVERED_ITEM_BASED_PREDICTIONS),
    (ratings.rating_means, ratings_sql.RATING_MEANS),
    (ratings.user_similarity, ratings_sql.USER_CORRELATIONS),
    (ratings.business_similarity, ratings_sql.BUSINESS_CORRELATIONS),
    (ratings.prediction_neighbours, ratings_sql.PREDICTION_NEIGHBOURS),
    (ratings.baseline_predictions, ratings_sql.BASELINE_PREDICTIONS),
    (ratings.baseline_errors, ratings_sql.BASELINE_ERRORS),
    (ratings.top_neighbour_predictions, ratings_sql.TOP_NEIGHBOUR_PREDICTIONS),
    (ratings.overlap_weighted_predictions, ratings_sql.OVERLAP_WEIGHTED_PREDICTIONS),
    (graph.edge_betweenness_job, graph_sql.DELIVERED_EDGE_BETWEENNESS),
    (graph.user_graph_edges, graph_sql.EDGES),
    (graph.user_graph_vertices, graph_sql.VERTICES),
    (graph.user_degrees, graph_sql.DEGREES),
    (graph.user_adjacency, graph_sql.ADJACENCY),
    (graph.shortest_path_counts, graph_sql.SHORTEST_PATH_COUNTS),
    (graph.user_components, graph_sql.COMPONENTS),
    (graph.home_state_modularity, graph_sql.HOME_STATE_MODULARITY),
    (graph.user_centrality, graph_sql.VERTEX_CENTRALITY),
    (graph.graph_threshold_sweep, graph_sql.THRESHOLD_SWEEP),
    (graph.component_favourites, graph_sql.COMPONENT_FAVOURITES),
    (graph.remove_top_edge, graph_sql.EDGES_WITHOUT_THE_TOP_ONE),
    (graph.label_propagation_communities, graph_sql.PROPAGATED_LABELS),
    (streams.stream_review_profile, streams_sql.DISTINCT_REVIEW_PROFILE),
    (streams.stream_state_stars, streams_sql.STATE_STARS),
    (streams.stream_monthly_business_stars, streams_sql.MONTHLY_BUSINESS_STARS),
    (streams.stream_user_means, streams_sql.CURRENT_USER_MEANS),
    (streams.stream_watched_set_support, streams_sql.COMPLETED_WATCHED_SETS),
    (streams.stream_user_graph_edges, graph_sql.EDGES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Yield a future for each selected query. Comparisons run concurrently because one small query leaves most cores idle."""

    def compare(query, sql):
        assert_matches_sql(query(spark, odd_dir), sql, odd_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case["query"]: pool.submit(compare, **case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(comparisons, query, sql):
    comparisons[query].result()
