"""Test review statistics against hand-computed examples and sketches against exact counts."""

from bisect import bisect_left, bisect_right

import pytest

from patronage.operators import dictionary, prepare, sketches, statistics
from patronage.queries import reviews as queries
from patronage.queries.reviews_sql import REVIEW_COUNTS
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    fetch_sql_rows,
)

# Synthetic reviews: user, business, stars, useful votes, text.
REVIEWS = [
    ("u1", "b1", 5.0, 1, "great"),
    ("u1", "b2", 2.0, 0, "meh"),
    ("u2", "b1", 5.0, 2, "très bon"),
    ("u2", "b3", 4.0, 0, "ok"),
    ("u10", "b4", 1.0, -1, ""),
    ("u10", "b9", 3.0, 3, "orphan"),
    (None, None, None, None, None),
]
BUSINESS_STATES = [
    ("b1", "NV"),
    ("b2", "NV"),
    ("b3", "AZ"),
    ("b4", "CA"),
    ("b5", "TX"),
    (None, "TX"),
]


@pytest.fixture
def reviews(spark):
    return create_df(
        spark,
        "user_id string, business_id string, stars double, useful bigint, text string",
        REVIEWS,
    )


def test_review_profile_counts_code_points_and_breaks_ties_by_id(reviews):
    expected = (7, 3, 2, 8, 3, [("u1", 2), ("u10", 2)], 5, [("b1", 2), ("b2", 1)])
    assert_rows_equal(statistics.review_profile(reviews, k=2), [expected])
    assert_rows_equal(statistics.review_totals(reviews), [(7, 3, 2, 8, 3, 5)])


def test_review_profile_returns_one_row_for_empty_input(reviews):
    assert_rows_equal(
        statistics.review_profile(reviews.limit(0)), [(0, 0, 0, None, 0, [], 0, [])]
    )


def test_state_means_average_over_reviews_not_businesses(spark, reviews):
    means_df = statistics.mean_stars_by(
        reviews, create_df(spark, "business_id string, state string", BUSINESS_STATES)
    )
    assert_rows_equal(
        statistics.rank_states(means_df),
        [("AZ", 4.0, 1), ("NV", 4.0, 2), ("CA", 1.0, 3)],
    )


def test_review_counts_prunes_scan_to_id_columns(spark, odd_dir):
    assert "ReadSchema: struct<user_id:string,business_id:string>" in get_executed_plan(
        queries.review_counts(spark, odd_dir)
    )


def test_to_interactions_maps_and_casts_arbitrary_columns(spark):
    orders_df = create_df(
        spark,
        "product int, customer string, score string",
        [(7, "c", "4.5"), (8, None, "n/a")],
    )
    assert_rows_equal(
        prepare.to_interactions(orders_df, "customer", "product", "score"),
        [("c", "7", 4.5), (None, "8", None)],
    )


def test_extend_dictionary_preserves_existing_codes(spark, reviews):
    incoming_df = create_df(
        spark, "name string", [("u2",), ("a",), ("z",), ("a",), (None,)]
    )
    extended_df = dictionary.extend_dictionary(
        dictionary.build_dictionary(reviews, "user_id"), incoming_df, "name"
    )
    assert_rows_equal(
        extended_df, [("u1", 0), ("u10", 1), ("u2", 2), ("a", 3), ("z", 4)]
    )


def test_audience_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    reviews_df = spark.range(150_000).selectExpr(
        "string(id) AS user_id", "string(id % 500) AS business_id"
    )
    businesses_df = spark.range(500).selectExpr(
        "string(id) AS business_id", "'XA' AS state"
    )
    estimate = sketches.estimate_audience(reviews_df, businesses_df).first()
    assert estimate.n_users == pytest.approx(150_000, rel=0.03)
    assert estimate.n_businesses == 500
    assert (
        sketches.estimate_audience(
            reviews_df.union(reviews_df).repartition(3), businesses_df
        ).first()
        == estimate
    )


def test_state_audience_estimates_approximate_exact_counts(spark, odd_dir):
    exact_sql = """SELECT state, count(DISTINCT user_id), count(DISTINCT business_id)
               FROM reviews JOIN businesses USING (business_id) WHERE state IS NOT NULL GROUP BY state"""
    expected = {
        state: pytest.approx(counts, rel=0.05, abs=3)
        for state, *counts in fetch_sql_rows(exact_sql, odd_dir)
    }
    assert {
        state: counts
        for state, *counts in queries.approx_state_audience(spark, odd_dir).collect()
    } == expected


def test_heavy_hitters_are_found_when_cardinality_far_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 498 = 1 THEN 'just in' WHEN id % 1011 = 2 THEN 'just out' END"
    reviews_df = spark.range(300_000).selectExpr(
        f"nvl({user_expr}, string(id)) AS user_id", "string(NULL) AS business_id"
    )
    estimates = {
        row.id: row.n_estimate for row in sketches.heavy_hitters(reviews_df).collect()
    }
    assert estimates == pytest.approx({"hot": 100_000, "just in": 603}, abs=300)


def test_top_reviewed_estimates_are_within_error_bounds(spark, medium_dir):
    estimates = {
        (kind, entity_id): n
        for kind, entity_id, n in queries.approx_top_reviewed(
            spark, medium_dir
        ).collect()
    }
    exact_sql = f"SELECT *, sum(n) OVER (PARTITION BY kind) FROM ({REVIEW_COUNTS})"
    for kind, entity_id, n, total in fetch_sql_rows(exact_sql, medium_dir):
        if (kind, entity_id) in estimates:
            assert (
                n >= 0.001 * total
                and abs(estimates[kind, entity_id] - n) <= 0.001 * total
            )
        else:
            assert n < 0.002 * total


def test_text_length_quantiles_are_within_rank_error_bound(spark, odd_dir):
    exact_sql = "SELECT stars, list_sort(list(length(text))) FROM reviews WHERE isfinite(stars) AND text NOTNULL GROUP BY 1"
    lengths = dict(fetch_sql_rows(exact_sql, odd_dir))
    rows = queries.approx_text_length_quantiles(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(stars, percentile) for stars in lengths for percentile in (50, 90, 99)],
    )
    for stars, percentile, n, length in rows:
        ranks = range(
            bisect_left(lengths[stars], length) + 1,
            bisect_right(lengths[stars], length) + 1,
        )
        assert n == len(lengths[stars])
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1
