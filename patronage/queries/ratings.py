"""Queries for rating means, Pearson similarity and collaborative filtering predictions."""

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.predictions import (
    Predictor,
    compare_predictors,
    make_rating_files,
    predict_ratings,
)
from patronage.operators import correlation, evaluation, predictors, statistics
from patronage.operators.prepare import (
    PAIR_KEY,
    unpivot_ids,
    current_ratings,
    distinct_keys,
)
from patronage.plans.lineage import materialize, new_scratch_path
from patronage.queries.inputs import (
    read_rating_requests,
    read_training_ratings,
    validation_ratings,
)
from patronage.sources.lines import unpack_archive, restore_archived_line_numbers
from patronage.sources.tables import read_table

# Minimum number of ratings for a user or business to provide useful training data.
MIN_RATINGS = 5


def rating_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training and validation files from the reviews of users and businesses that meet ``MIN_RATINGS``."""
    output_paths = new_scratch_path(spark, "train"), new_scratch_path(
        spark, "validation"
    )
    return make_rating_files(
        spark, MIN_RATINGS, f"{data_dir}/reviews.parquet", *output_paths
    )


def factor_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matrix factorisation predictions for the raw validation lines."""
    return _predict_lines(spark, data_dir, Predictor.FACTORS)


def user_mean_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user-mean predictions for the raw validation lines."""
    return _predict_lines(spark, data_dir, Predictor.USER_MEAN).drop("stars")


def user_based_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user-based collaborative filtering predictions for the raw validation lines."""
    return _predict_lines(spark, data_dir, Predictor.USER_BASED).drop("stars")


def item_based_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write item-based collaborative filtering predictions for the pairs in the raw validation files."""
    output_path = new_scratch_path(spark, "predictions")
    return predict_ratings(
        spark, *_unpack_rating_files(spark, data_dir), Predictor.ITEM_BASED, output_path
    ).predictions


def predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coverage and error of all four predictors on the raw validation lines."""
    return compare_predictors(spark, *_unpack_rating_files(spark, data_dir))


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating per user and per business."""
    return statistics.rating_means(
        unpivot_ids(read_training_ratings(spark, data_dir), "stars"), "kind", "id"
    )


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of users with at least three co-rated businesses."""
    return _canonicalise_pairs(
        correlation.user_similarity(
            _read_latest_ratings(spark, data_dir), min_common=3
        ),
        "user_id",
    )


def business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of businesses with at least three raters in common."""
    return _canonicalise_pairs(
        correlation.item_similarity(
            _read_latest_ratings(spark, data_dir), min_common=3
        ),
        "business_id",
    )


def requested_user_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raters, weights and deviations used in the user-based prediction for each requested pair."""
    requested_pairs = distinct_keys(read_rating_requests(spark, data_dir), *PAIR_KEY)
    return correlation.correlate_with_raters(
        materialize(_read_latest_ratings(spark, data_dir)), requested_pairs
    )


def prediction_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbour businesses and weights used in the item-based prediction for each requested pair."""
    return predictors.item_neighbours(
        _read_latest_ratings(spark, data_dir), read_rating_requests(spark, data_dir)
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating as the business mean, falling back to the user mean and then a constant."""
    return predictors.predict_baseline(
        read_training_ratings(spark, data_dir), read_rating_requests(spark, data_dir)
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the two mean predictors, overall and split by known and cold-start ids."""
    return evaluation.evaluate_mean_predictors(
        read_training_ratings(spark, data_dir), validation_ratings(spark, data_dir)
    )


def top_neighbour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating from the ten most positively correlated businesses the user has rated."""
    return predictors.predict_from_top_neighbours(
        _read_latest_ratings(spark, data_dir), read_rating_requests(spark, data_dir)
    )


def overlap_weighted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested rating from the businesses the user has rated, weighted by rater overlap."""
    return predictors.predict_by_overlap(
        _read_latest_ratings(spark, data_dir), read_rating_requests(spark, data_dir)
    )


def _read_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "train_ratings"))


def _unpack_rating_files(spark: SparkSession, data_dir: str) -> list[str]:
    archives = (
        read_table(spark, data_dir, name)
        for name in ("train_lines", "validation_lines")
    )
    return [unpack_archive(archive, keep_order=True) for archive in archives]


def _predict_lines(
    spark: SparkSession, data_dir: str, predictor: Predictor
) -> DataFrame:
    report = predict_ratings(
        spark,
        *_unpack_rating_files(spark, data_dir),
        predictor,
        new_scratch_path(spark, "predictions"),
    )
    return restore_archived_line_numbers(
        report.predictions, read_table(spark, data_dir, "validation_lines")
    )


def _canonicalise_pairs(pairs: DataFrame, id_col: str) -> DataFrame:
    return pairs.selectExpr(
        f"least(a, b) AS {id_col}_1",
        f"greatest(a, b) AS {id_col}_2",
        "n_common",
        "pearson",
    )
