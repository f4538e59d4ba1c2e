"""Shuffle volume tests: pairwise operators must not shuffle one row per element that a pair has in common."""

import pytest
from pyspark.sql import functions as F

from patronage.jobs import refresh
from patronage.jobs.predictions import Predictor, compare_predictors, predict_ratings
from patronage.operators import (
    correlation,
    itemsets,
    jaccard,
    minhash,
    predictors,
    support,
)
from patronage.operators.graph import centrality
from patronage.operators.graph.build import cooccurrence_edges
from patronage.plans import tiles
from patronage.plans.lineage import materialize, scratch_scope
from patronage.sources import buckets
from tests import brute_force
from tests.support import measure_shuffle_mb, list_materialized_tables, write_files


@pytest.fixture(autouse=True)
def eight_cores_without_broadcasts(spark, configure, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.leafNodeDefaultParallelism": "8",
        }
    )


@pytest.fixture(scope="module")
def town(spark):
    """Return (ratings, requests): each of 120 users rates 80 of 120 businesses and needs predictions for the other 40."""
    id_exprs = (
        "md5(string(id div 120)) AS user_id",
        "md5(string(-1 - id % 120)) AS business_id",
    )
    is_rated = "(id div 120 + id) % 3 > 0 AS is_rated"
    pairs = materialize(
        spark.range(120 * 120).selectExpr(
            *id_exprs, "pmod(hash(id), 5) + 1D AS stars", is_rated
        )
    )
    return pairs.where("is_rated").drop("is_rated"), pairs.where("NOT is_rated").drop(
        "is_rated", "stars"
    )


def test_top_neighbour_predictions_do_not_shuffle_common_raters(spark, town):
    predictions, shuffle_mb = measure_shuffle_mb(
        spark, lambda: predictors.predict_from_top_neighbours(*town)
    )
    assert predictions.where("n_neighbours = 10").count() == 120 * 40
    assert shuffle_mb < 15


def test_item_based_predictions_do_not_shuffle_neighbours(spark, town):
    predictions, shuffle_mb = measure_shuffle_mb(
        spark, lambda: predictors.predict_item_based(*town)
    )
    assert predictions.count() == 120 * 40
    assert shuffle_mb < 8


def test_overlap_predictions_do_not_shuffle_neighbours(spark, town):
    predictions, shuffle_mb = measure_shuffle_mb(
        spark, lambda: predictors.predict_by_overlap(*town)
    )
    assert predictions.where("n_neighbours = 80").count() == 120 * 40
    assert shuffle_mb < 6


def test_item_neighbours_output_is_not_shuffled(spark, town):
    neighbours, shuffle_mb = measure_shuffle_mb(
        spark, lambda: predictors.item_neighbours(*town)
    )
    assert neighbours.where("n_common = 40").count() == 120 * 40 * 80
    assert shuffle_mb < 6


def test_compare_predictors_does_not_shuffle_neighbours(spark, town, tmp_path):
    ratings, requests = (df.collect() for df in town)
    train = write_files(
        tmp_path / "train", (",".join(map(str, rating)) for rating in ratings)
    )
    validation = write_files(
        tmp_path / "validation", (f"{user},{business},3" for user, business in requests)
    )
    errors, shuffle_mb = measure_shuffle_mb(
        spark, lambda: compare_predictors(spark, train, validation)
    )
    assert [row.n_scored for row in errors.collect()] == [120 * 40] * 4
    assert shuffle_mb < 25


def test_correlate_with_raters_output_is_not_shuffled(spark, town):
    correlations, shuffle_mb = measure_shuffle_mb(
        spark, lambda: correlation.correlate_with_raters(*town)
    )
    assert correlations.where("n_common = 40").count() == 120 * 40 * 80
    assert shuffle_mb < 6


def test_user_based_predictions_do_not_shuffle_neighbours(spark, town):
    predictions, shuffle_mb = measure_shuffle_mb(
        spark, lambda: predictors.predict_user_based(*town)
    )
    assert predictions.count() == 120 * 40
    assert shuffle_mb < 6


def test_updated_itemset_is_generated_once_regardless_of_new_item_count(spark):
    """In each of 40 groups, eight users visit the same 12 businesses, and one of the users is new."""
    id_exprs = (
        "md5(string(id div 12)) AS basket",
        "md5(concat(id div 96, ' ', id % 12)) AS item",
    )
    baskets = materialize(
        spark.range(40 * 96).selectExpr(*id_exprs, "id % 96 < 12 AS is_new")
    )
    new_items, baskets = baskets.where("is_new").drop("is_new"), baskets.drop("is_new")
    updated_itemsets, shuffle_mb = measure_shuffle_mb(
        spark, lambda: itemsets.itemsets_raised_by(new_items, baskets, 6)
    )
    assert (
        updated_itemsets.count()
        == updated_itemsets.where("support = 8").distinct().count()
        == 40 * (2**12 - 1)
    )
    assert shuffle_mb < 6


@pytest.fixture(scope="module")
def clubs(spark):
    """Return 30 groups of 20 sets, each set missing a different one of its group's 20 elements (5,700 similar pairs)."""
    id_exprs = (
        "md5(string(id div 20)) AS set_id",
        "md5(concat(id div 400, ' ', id % 20)) AS element",
    )
    return materialize(
        spark.range(30 * 400).where("id div 20 % 20 <> id % 20").selectExpr(*id_exprs)
    )


def test_compare_band_widths_shuffles_bands_once(spark, clubs):
    width_stats, shuffle_mb = measure_shuffle_mb(
        spark, lambda: minhash.compare_band_widths(clubs, [2, 3])
    )
    signatures = dict(minhash.affine_signatures(clubs).collect())
    signature_pairs = [
        (signatures[a], signatures[b])
        for a, b, *_ in brute_force.pairwise_jaccard(clubs.collect())
    ]
    for width, row in zip([2, 3], sorted(width_stats.collect()), strict=True):
        bands = [slice(start, start + width) for start in range(0, 120 - width, width)]
        assert row.n_similar == 5700
        assert row.n_found == sum(
            any(a[band] == b[band] for band in bands) for a, b in signature_pairs
        )
    assert shuffle_mb < 8


def test_lsh_candidates_are_verified_using_integer_ids(spark, clubs):
    pairs, shuffle_mb = measure_shuffle_mb(spark, lambda: minhash.similar_items(clubs))
    assert pairs.where("a < b AND similarity = 0.9").count() == 5700
    assert shuffle_mb < 8


def test_nearest_sets_shuffles_only_top_k(spark):
    """Each of 2,000 sets overlaps about 200 others."""
    element_expr = "explode(array(id div 100, -1 - id % 20)) AS element"
    members = materialize(
        spark.range(2000).selectExpr("md5(string(id)) AS set_id", element_expr)
    )
    nearest, shuffle_mb = measure_shuffle_mb(
        spark, lambda: jaccard.nearest_sets(members, 5)
    )
    assert nearest.where("n_shared = if(rank < 5, 2, 1)").count() == 2000 * 5
    assert shuffle_mb < 6


def test_update_similar_businesses_does_not_shuffle_common_users(
    spark, clubs, tmp_path
):
    def update_and_read():
        refresh.update_similar_businesses(
            clubs.toDF("business_id", "user_id"), str(tmp_path)
        )
        return refresh.similar_pair_table(spark, str(tmp_path)).read()

    pairs, shuffle_mb = measure_shuffle_mb(spark, update_and_read)
    assert pairs.where("similarity = 0.9").count() == 5700
    assert shuffle_mb < 4


def test_business_correlations_are_aggregated_within_partitions(spark, town):
    pairs, shuffle_mb = measure_shuffle_mb(
        spark, lambda: correlation.item_similarity(town[0], 3)
    )
    assert pairs.count() == 120 * 119 // 2
    assert shuffle_mb < 0.9


def test_large_batches_update_user_graph_without_neighbourhood_search(
    spark, clubs, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10_000)

    def update_and_read():
        for batch_id in range(2):
            visits = clubs.where(f"pmod(hash(set_id, element), 2) = {batch_id}").toDF(
                "user_id", "business_id"
            )
            refresh.update_user_graph(visits, str(tmp_path), 7)
        return refresh.edge_table(spark, str(tmp_path)).read()

    edges, shuffle_mb = measure_shuffle_mb(spark, update_and_read)
    assert edges.count() == edges.where("shared = 18").count() == 5700
    assert shuffle_mb < 5


def test_candidate_triples_are_counted_using_integer_ids(spark, clubs):
    baskets = clubs.toDF("item", "basket")
    triples = materialize(
        itemsets.generate_candidates(materialize(itemsets.frequent_pairs(baskets, 6)))
    )
    support_counts, shuffle_mb = measure_shuffle_mb(
        spark, lambda: support.count_support(baskets, triples)
    )
    assert support_counts.where("support = 17").count() == 30 * 1140
    assert shuffle_mb < 15


def test_user_correlations_are_aggregated_within_partitions(spark, town):
    pairs, shuffle_mb = measure_shuffle_mb(
        spark, lambda: correlation.user_similarity(town[0], 3)
    )
    assert pairs.count() == 120 * 119 // 2
    assert shuffle_mb < 0.9


@pytest.fixture(scope="module")
def twin_bands(spark):
    """Return LSH bands for 2,000 sets, each of which matches one other set on all 20 bands."""
    signature_expr = "transform(sequence(1, 40), at -> id div 2 * at) AS signature"
    return minhash.lsh_bands(
        materialize(
            spark.range(2000).selectExpr("md5(string(id)) AS set_id", signature_expr)
        )
    )


def test_small_lsh_buckets_generate_pairs_without_join(spark, twin_bands):
    pairs, shuffle_mb = measure_shuffle_mb(
        spark, lambda: minhash.lsh_candidates(twin_bands)
    )
    assert pairs.count() == pairs.where("n_bands = 20").count() == 1000
    assert shuffle_mb < 3.5


def test_cooccurrence_edges_do_not_shuffle_common_businesses(spark, clubs):
    edges, shuffle_mb = measure_shuffle_mb(
        spark, lambda: cooccurrence_edges(clubs.toDF("user_id", "business_id"), 7)
    )
    assert edges.count() == edges.where("shared = 18").count() == 5700
    assert shuffle_mb < 2


def test_watched_sets_are_counted_using_integer_ids(spark, clubs, tmp_path):
    pairs = itemsets.frequent_pairs(clubs.toDF("item", "basket"), 6)
    watched_sets = materialize(
        pairs.selectExpr(
            "monotonically_increasing_id() AS set_id", "items AS business_ids"
        )
    )

    def update_and_read():
        refresh.update_watched_support(
            clubs.toDF("business_id", "user_id"), str(tmp_path), watched_sets
        )
        return refresh.support_table(spark, str(tmp_path)).read()

    support_counts, shuffle_mb = measure_shuffle_mb(spark, update_and_read)
    assert support_counts.where("support = 18").count() == 5700
    assert shuffle_mb < 7


def test_son_candidates_do_not_shuffle_infrequent_pairs(spark):
    """Each of 400 baskets contains about 40 of 300 items, so nearly all pairs occur and none is frequent."""
    id_exprs = "id div 40 AS basket", "md5(string(pmod(hash(id), 300))) AS item"
    baskets = materialize(spark.range(400 * 40).selectExpr(*id_exprs).distinct())
    candidates, shuffle_mb = measure_shuffle_mb(
        spark, lambda: itemsets.son_candidates(baskets, 40, F.expr("basket % 2"))
    )
    assert candidates.count() == candidates.where("size = 1").count() > 250
    assert shuffle_mb < 3


def test_shared_buckets_use_single_shuffle(spark, twin_bands):
    shared_buckets, shuffle_mb = measure_shuffle_mb(
        spark, lambda: minhash.shared_buckets(twin_bands)
    )
    assert (
        shared_buckets.count()
        == shared_buckets.where("size(set_ids) = 2").count()
        == 1000 * 20
    )
    assert shuffle_mb < 2


def test_ratings_are_replicated_across_blocks_in_compact_form(spark, monkeypatch):
    """Each of 2,000 users rates 50 of 500 businesses, so every rating is needed in all eight tiles of its block."""
    monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 13_000)
    id_exprs = (
        "md5(string(id div 50)) AS user_id",
        "md5(string(id % 50 * 10 + pmod(hash(id), 10))) AS business_id",
    )
    ratings = materialize(
        spark.range(2000 * 50).selectExpr(
            "id", *id_exprs, "pmod(hash(-id), 5) + 1D AS stars"
        )
    )
    correlations = correlation.correlate_with_raters(
        ratings, ratings.where("id % 1000 = 0")
    )
    correlations, shuffle_mb = measure_shuffle_mb(spark, lambda: correlations)
    assert correlations.where("neighbour_id = user_id AND n_common = 50").count() == 100
    assert shuffle_mb < 3.5


@pytest.fixture
def town_files(town, tmp_path):
    ratings, requests = (df.collect() for df in town)
    train = write_files(
        tmp_path / "train", (",".join(map(str, rating)) for rating in ratings)
    )
    return train, write_files(
        tmp_path / "validation", (f"{user},{business},3" for user, business in requests)
    )


def test_predict_ratings_does_not_retain_training_data(spark, town_files, tmp_path):
    with scratch_scope(spark):
        report = predict_ratings(
            spark, *town_files, Predictor.USER_BASED, str(tmp_path / "predictions")
        )
        assert report.predictions.count() == report.n_scored == 120 * 40
        # Only the predictions, the validation lines and their line number offsets remain.
        assert len(list_materialized_tables(spark)) == 3


def test_compare_predictors_retains_only_predictions(spark, town_files):
    with scratch_scope(spark):
        assert [
            row.n_scored for row in compare_predictors(spark, *town_files).collect()
        ] == [120 * 40] * 4
        assert len(list_materialized_tables(spark)) == 1


@pytest.fixture(scope="module")
def couples(spark):
    """Return 20,000 sets, each sharing three elements with one other set and a fourth, hot element with all sets."""
    id_exprs = (
        "md5(string(id div 4)) AS set_id",
        "if(id % 4 = 0, 'hot', concat(id div 8, ' ', id % 4)) AS element",
    )
    return materialize(
        spark.range(20_000 * 4).selectExpr(*id_exprs, "double(id % 4) AS value")
    )


def test_user_similarity_prunes_blocks_with_too_few_common_businesses(
    spark, couples, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 10_000)
    pairs = correlation.user_similarity(
        couples.toDF("user_id", "business_id", "stars"), 3
    )
    pairs, shuffle_mb = measure_shuffle_mb(spark, lambda: pairs)
    assert (
        pairs.count() == pairs.where("n_common = 4 AND pearson = 1").count() == 10_000
    )
    assert shuffle_mb < 2


def test_single_hot_user_does_not_replicate_updated_business_to_every_block(
    spark, couples, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 10_000)

    def update_and_read():
        for batch_filter in "value < 2", "value >= 2":
            visits = couples.where(batch_filter).selectExpr(
                "set_id AS business_id", "element AS user_id"
            )
            refresh.update_similar_businesses(visits, str(tmp_path), 0.75)
        return refresh.similar_pair_table(spark, str(tmp_path)).read()

    pairs, shuffle_mb = measure_shuffle_mb(spark, update_and_read)
    assert pairs.count() == pairs.where("similarity = 1").count() == 10_000
    assert shuffle_mb < 28


def test_son_itemsets_are_mined_and_verified_using_integer_ids(spark):
    """Each of 200 groups has 40 baskets with the same five items."""
    id_exprs = (
        "sha2(string(id div 5), 512) AS basket",
        "sha2(concat(id div 200, ' ', id % 5), 512) AS item",
    )
    baskets = materialize(spark.range(200 * 200).selectExpr(*id_exprs))
    chunk_expr = F.expr("ascii(basket) % 2")
    frequent_sets, shuffle_mb = measure_shuffle_mb(
        spark, lambda: itemsets.son_itemsets(baskets, 10, chunk_expr)
    )
    assert (
        frequent_sets.count()
        == frequent_sets.where("support = 40 AND items = sort_array(items)")
        .distinct()
        .count()
        == 200 * 31
    )
    assert shuffle_mb < 22


def test_component_is_replicated_at_most_once_per_core(spark, monkeypatch):
    """Without the cap, a ring of 600 vertices would produce 300 batches of two roots."""
    monkeypatch.setattr(centrality, "ROOTS_PER_TASK", 2)
    ring = spark.range(600).selectExpr(
        "md5(string(id)) AS src", "md5(string((id + 1) % 600)) AS dst"
    )
    scores, shuffle_mb = measure_shuffle_mb(
        spark, lambda: centrality.edge_betweenness(ring)
    )
    assert scores.where(f"abs(betweenness - {600**2 / 8}) < 1e-6").count() == 600
    assert shuffle_mb < 1.5
