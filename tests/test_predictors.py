"""Tests for correlations and neighbourhood predictors against worked examples and brute-force results."""

import random
import statistics
from itertools import combinations, product

import pytest

from patronage.operators import correlation, evaluation, predictors
from patronage.plans import joins
from tests import brute_force
from tests.support import RATINGS_SCHEMA, VISITS_SCHEMA, assert_rows_equal, create_df

TRAINING = {
    "u1": {"a": 5, "b": 3, "c": 4},
    "u2": {"a": 4, "b": 2, "c": 3, "d": 5},
    "u3": {"a": 1, "b": 5, "d": 2},
    "u4": {"a": 3, "b": 3, "d": 4, "e": 4},
}

# Columns: user, business, actual stars, then the user-mean, user-based and item-based predictions.
EXPECTED_PREDICTIONS = [
    ("u1", "d", 5, 4.0, 5.0, 2.666667),
    ("u3", "c", 2, 2.666667, 2.970744, 2.444444),
    ("u1", "e", 4, 4.0, 4.0, 4.0),
    ("u1", "z", 3, 4.0, 4.0, 4.0),
    ("u9", "a", 4, 2.7, 2.7, 3.25),
    ("u9", "z", 3, 2.7, 2.7, 2.5),
]


def create_ratings_df(spark, ratings):
    return create_df(
        spark,
        RATINGS_SCHEMA,
        [
            (user, *rating)
            for user, user_ratings in ratings.items()
            for rating in user_ratings.items()
        ],
    )


def make_skewed_ratings() -> dict:
    """Generate ratings skewed by both user and business, including stars with no exact floating-point representation."""
    rng, stars = random.Random(2), [0, 1.1, 3.7, 5]
    return {
        f"u{user}": {
            f"b{rank}": rng.choice(stars)
            for rank in range(1, 25)
            if rng.random() < 14 / (user * rank)
        }
        for user in range(1, 25)
    }


@pytest.mark.parametrize(
    ("predict", "column", "error"),
    [
        (predictors.predict_user_mean, 3, 0.839091),
        (predictors.predict_user_based, 4, 0.787649),
        (predictors.predict_item_based, 5, 1.114636),
    ],
)
def test_predictions_match_worked_examples_for_every_fallback(
    spark, predict, column, error
):
    ground_truth = create_df(
        spark, RATINGS_SCHEMA, [row[:3] for row in EXPECTED_PREDICTIONS]
    )
    predictions = predict(
        create_ratings_df(spark, TRAINING), ground_truth.drop("stars")
    ).collect()
    assert {row[:2]: row[2] for row in predictions} == pytest.approx(
        {row[:2]: row[column] for row in EXPECTED_PREDICTIONS}, abs=1e-6
    )
    duplicated = create_df(
        spark, f"{VISITS_SCHEMA}, prediction double", predictions * 2
    )
    assert evaluation.rmse(ground_truth, duplicated).first()[:2] == pytest.approx(
        (6, error), abs=1e-6
    )


def test_zero_covariance_uses_default_weight(spark):
    ratings = {
        "u1": {"a": 1, "b": 1},
        "u2": {"a": 2, "b": 4},
        "u3": {"a": 3, "b": 1},
        "u4": {"b": 0, "c": 2},
    }
    neighbours = predictors.item_neighbours(
        create_ratings_df(spark, ratings),
        create_df(spark, VISITS_SCHEMA, [("u4", "a"), ("u4", "z")]),
    )
    assert_rows_equal(
        neighbours, [("u4", "a", "b", 0.0, 3, 2.5), ("u4", "a", "c", 2.0, 0, 2.5)]
    )


def test_negative_weighted_sum_is_negated_and_default_weight_can_be_disabled(spark):
    ratings = {"u1": {"a": 1, "b": 5}, "u2": {"a": 5, "b": 1}, "u3": {"b": 4, "c": 1}}
    predictions = predictors.predict_item_based(
        create_ratings_df(spark, ratings),
        create_df(spark, VISITS_SCHEMA, [("u3", "a")]),
        0,
    )
    assert_rows_equal(predictions, [("u3", "a", 4.0)])


@pytest.mark.parametrize("min_common", [1, 3, 7])
def test_user_similarity_uses_all_co_rated_businesses(spark, min_common):
    ratings, expected = make_skewed_ratings(), []
    for a, b in combinations(sorted(ratings), 2):
        co_rated = sorted(ratings[a].keys() & ratings[b].keys())
        x, y = ([ratings[user][business] for business in co_rated] for user in (a, b))
        if len(co_rated) >= min_common:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(co_rated),
                    statistics.correlation(x, y) if has_variance else None,
                )
            )
    pairs = correlation.user_similarity(create_ratings_df(spark, ratings), min_common)
    assert_rows_equal(
        pairs.selectExpr("least(a, b)", "greatest(a, b)", "n_common", "pearson"),
        expected,
    )


def make_many_user_ratings() -> dict:
    rng = random.Random(9)
    return {
        f"u{user}": {f"b{n}": rng.randint(1, 5) for n in rng.sample(range(30), 4)}
        for user in range(200)
    }


@pytest.mark.parametrize(
    ("table", "crowded"),
    [
        (make_skewed_ratings(), 0),
        (make_skewed_ratings(), 8),
        (make_many_user_ratings(), 3),
    ],
    ids=["all hot", "some hot", "two hundred hot"],
)
def test_overlap_weights_are_exact_with_hot_users(spark, table, crowded):
    raters = brute_force.group_by_key(
        (business, user)
        for user, user_ratings in table.items()
        for business in user_ratings
    )
    expected = []
    for user, user_ratings in table.items():
        for business, business_raters in raters.items():
            weights = {
                other: len(business_raters & raters[other])
                / len(business_raters | raters[other])
                for other in user_ratings
            }
            weights = {
                other: weight
                for other, weight in weights.items()
                if weight and other != business
            }
            if weights:
                prediction = statistics.fmean(
                    [user_ratings[other] for other in weights], list(weights.values())
                )
            else:
                prediction = statistics.fmean(
                    table[rater][business] for rater in business_raters
                )
            expected.append((user, business, len(weights), prediction))
    requests = create_df(spark, VISITS_SCHEMA, [row[:2] for row in expected])
    assert_rows_equal(
        predictors.predict_by_overlap(
            create_ratings_df(spark, table), requests, crowded
        ),
        expected,
    )


def test_user_based_prediction_avoids_all_pairs_comparison_for_hot_business(spark):
    """30,000 users rate the hot business and need a prediction for it; each shares a second business with only one other user."""
    users = spark.range(30_000).selectExpr("string(id) AS user_id", "id")
    ratings = users.selectExpr(
        "user_id", "stack(2, 'hot', 5D, string(id div 2), 1D) AS (business_id, stars)"
    )
    predictions = predictors.predict_user_based(
        ratings, users.selectExpr("user_id", "'hot' AS business_id")
    )
    assert_rows_equal(predictions.groupBy("prediction").count(), [(5.0, 30_000)])


def test_correlate_with_raters_is_complete_on_both_code_paths(spark):
    ratings, expected = make_skewed_ratings(), []
    requests = [
        (user, f"b{rank}") for user in [*ratings, "unknown"] for rank in range(25)
    ]
    for (user, business), (rater, rater_ratings) in product(requests, ratings.items()):
        co_rated = sorted(ratings.get(user, {}).keys() & rater_ratings.keys())
        x = [ratings[user][item] for item in co_rated]
        y = [rater_ratings[item] for item in co_rated]
        if business in rater_ratings and len(set(x)) > 1 and len(set(y)) > 1:
            deviation = rater_ratings[business] - statistics.fmean(y)
            expected.append(
                (
                    user,
                    business,
                    rater,
                    len(co_rated),
                    statistics.correlation(x, y),
                    deviation,
                )
            )
    assert_rows_equal(
        correlation.correlate_with_raters(
            create_ratings_df(spark, ratings), create_df(spark, VISITS_SCHEMA, requests)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("predict", "many", "hot"),
    [
        (predictors.predict_user_based, "user_id", "business_id"),
        (predictors.predict_item_based, "business_id", "user_id"),
    ],
)
def test_join_output_stays_linear_with_two_hot_keys(
    spark, monkeypatch, predict, many, hot
):
    """4,000 IDs share two hot keys, so a naive self-join would produce 32 million rows. Each request targets a key shared by only two IDs."""
    spread_join = joins.spread_join
    join_row_counts = []

    def spy_spread_join(*args):
        join_row_counts.append(spread_join(*args).count())
        return spread_join(*args)

    for module in joins, correlation:
        monkeypatch.setattr(module, "spread_join", spy_spread_join)
    ids = spark.range(4000).selectExpr(f"string(id) AS {many}", "id")
    ratings = ids.selectExpr(
        many,
        f"stack(3, 'hot', 5D, 'hot2', id % 4D, string(id div 2), 1D) AS ({hot}, stars)",
    )
    assert (
        predict(
            ratings, ids.selectExpr(many, f"string((id div 2 + 1) % 2000) AS {hot}")
        ).count()
        == 4000
    )
    assert sum(join_row_counts) == 4000 * (2 + 2 * 3)
