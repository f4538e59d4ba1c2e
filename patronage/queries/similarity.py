"""Jaccard similarity and MinHash LSH queries for businesses and users."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs import mining, refresh
from patronage.operators import jaccard, minhash
from patronage.operators.backtest import backtest
from patronage.operators.overlap import to_memberships
from patronage.operators.prepare import filter_active
from patronage.operators.recommend import (
    recommend_by_audience,
    recommend_by_rules,
    recommend_popular,
)
from patronage.operators.support import normalise_watched_sets
from patronage.plans.lineage import materialize, new_scratch_path
from patronage.queries.inputs import read_old_and_new_visits, get_visits_dir
from patronage.queries.itemsets import BUSINESS_SET_SUPPORT
from patronage.sources.tables import read_table

SIMILARITY_THRESHOLD = 0.5

_BUSINESS_PAIR_RENAMES = {"a": "business_id_1", "b": "business_id_2"}


def similar_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business pairs with a Jaccard similarity of at least 0.5 in the raw visit files."""
    visits_dir = get_visits_dir(spark, data_dir)
    return mining.find_similar_businesses(
        spark,
        visits_dir,
        new_scratch_path(spark, "similar-pairs"),
        SIMILARITY_THRESHOLD,
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar business pairs found by MinHash LSH, with their exact Jaccard similarity."""
    return minhash.similar_items(
        _load_business_user_sets(spark, data_dir), SIMILARITY_THRESHOLD
    ).withColumnsRenamed(_BUSINESS_PAIR_RENAMES)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MinHash signature of each business's user set, using 119 affine hash functions."""
    return minhash.affine_signatures(_load_business_user_sets(spark, data_dir)).toDF(
        "business_id", "signature"
    )


def band_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets that contain multiple businesses, using two signature values per band."""
    buckets = minhash.shared_buckets(
        minhash.lsh_bands(
            minhash.affine_signatures(_load_business_user_sets(spark, data_dir))
        )
    )
    return buckets.selectExpr(
        "band", "bucket[0] AS hash_1", "bucket[1] AS hash_2", "set_ids AS business_ids"
    )


def band_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business pairs that match in at least one LSH band, with the number of matching bands."""
    signatures = minhash.affine_signatures(_load_business_user_sets(spark, data_dir))
    return minhash.lsh_candidates(minhash.lsh_bands(signatures)).withColumnsRenamed(
        _BUSINESS_PAIR_RENAMES
    )


def banding_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate counts and recall for LSH band widths of 2, 3 and 4."""
    return minhash.compare_band_widths(
        _load_business_user_sets(spark, data_dir), (2, 3, 4), SIMILARITY_THRESHOLD
    )


def watched_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity for each watched set of two businesses."""
    similarities = jaccard.with_jaccard(
        _read_watched_pairs(spark, data_dir), _load_business_user_sets(spark, data_dir)
    )
    return similarities.withColumnsRenamed(_BUSINESS_PAIR_RENAMES)


def estimated_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each watched pair from 118 MinHash values per business."""
    pairs = _read_watched_pairs(spark, data_dir)
    signatures = minhash.minhash_signatures(
        jaccard.filter_sets_in_pairs(_load_business_user_sets(spark, data_dir), pairs)
    )
    return minhash.estimate_jaccard(pairs, signatures).select("set_id", "estimate")


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each business, for "people also visited" lists."""
    neighbours = jaccard.nearest_sets(_load_business_user_sets(spark, data_dir), 5)
    return neighbours.withColumnsRenamed({"a": "business_id", "b": "neighbour_id"})


def similar_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs with a Jaccard similarity of at least 0.5, among users with seven or more businesses."""
    user_business_sets = to_memberships(
        read_table(spark, data_dir, "interactions"), "user_id", "business_id"
    )
    active_user_sets = materialize(
        filter_active(user_business_sets, "set_id", more_than=6).drop("n_rows")
    )
    return jaccard.similar_sets(
        active_user_sets, SIMILARITY_THRESHOLD
    ).withColumnsRenamed({"a": "user_id_1", "b": "user_id_2"})


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into the connected components of the similarity graph."""
    return jaccard.similarity_groups(
        _load_business_user_sets(spark, data_dir), SIMILARITY_THRESHOLD
    ).toDF("business_id", "group_id", "group_size")


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unvisited businesses per user, by similarity to the businesses they have visited."""
    return recommend_by_audience(
        read_table(spark, data_dir, "interactions"), SIMILARITY_THRESHOLD, 10
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest top-5 association rule, item similarity and popularity recommendations against later visits."""
    recommenders = {
        "rules": partial(
            recommend_by_rules, support=BUSINESS_SET_SUPPORT, min_confidence=0.5
        ),
        "neighbours": partial(recommend_by_audience, threshold=SIMILARITY_THRESHOLD),
        "popular": recommend_popular,
    }
    return backtest(
        *read_old_and_new_visits(spark, data_dir), recommenders, k=5, as_numbers=True
    )


def refresh_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the similar-pairs table from the old visits, refresh it with the new visits, and return the diff."""
    old_visits, new_visits = read_old_and_new_visits(spark, data_dir)
    path = new_scratch_path(spark, "similar-pairs")
    table = refresh.similar_pair_table(spark, path)
    refresh.update_similar_businesses(old_visits, path, SIMILARITY_THRESHOLD)
    old_pairs = table.read().withColumnRenamed("similarity", "old_similarity")
    refresh.update_similar_businesses(new_visits, path, SIMILARITY_THRESHOLD)
    outcome_expr = """
        CASE WHEN old_similarity IS NULL THEN 'inserted'
             WHEN similarity IS NULL THEN 'deleted'
             WHEN similarity <> old_similarity THEN 'updated'
             ELSE 'unchanged' END AS outcome"""
    return old_pairs.join(table.read(), table.key, "full").selectExpr("*", outcome_expr)


def _load_business_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        to_memberships(
            read_table(spark, data_dir, "interactions"), "business_id", "user_id"
        )
    )


def _read_watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    watched_sets = normalise_watched_sets(read_table(spark, data_dir, "watched_sets"))
    return watched_sets.where("size(items) = 2").selectExpr(
        "set_id", "get(items, 0) AS a", "get(items, 1) AS b"
    )
