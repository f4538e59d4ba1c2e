"""Evaluate predictions against held-out ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import is_finite
from patronage.operators.predictors import UNKNOWN_USER_STARS, with_baseline
from patronage.operators.prepare import PAIR_KEY
from patronage.plans.joins import lookup_join


def join_predictions(ground_truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join ``ground_truth`` to each pair's ``prediction``, averaging duplicate predictions first."""
    return lookup_join(
        ground_truth,
        predictions.groupBy(PAIR_KEY).agg(F.expr("avg(prediction) AS prediction")),
        PAIR_KEY,
    )


def summarize_errors(scored: DataFrame, *group_columns: str) -> DataFrame:
    """Return ``group_columns..., n_scored, rmse, mae`` over the rows with finite ``stars`` and ``prediction``."""
    return (
        scored.where(is_finite("stars - prediction"))
        .groupBy(*group_columns)
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("sqrt(avg((stars - prediction) * (stars - prediction))) AS rmse"),
            F.expr("avg(abs(stars - prediction)) AS mae"),
        )
    )


def rmse(ground_truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return a single row of ``n_scored, rmse, mae``. Ratings without a prediction are excluded."""
    return summarize_errors(join_predictions(ground_truth, predictions))


def evaluate_mean_predictors(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Compute error metrics for the user-mean and business-mean predictors, overall and by cold-start segment."""
    segment_expr = """
        CASE WHEN user_mean IS NULL AND business_mean IS NULL THEN 'cold_both'
             WHEN user_mean IS NULL THEN 'cold_user'
             WHEN business_mean IS NULL THEN 'cold_business'
             ELSE 'warm' END"""
    predictors_expr = f"stack(2, 'user_mean', nvl(user_mean, double({UNKNOWN_USER_STARS})), 'business_mean', baseline)"
    scored = (
        with_baseline(train, validation)
        .selectExpr("*", f"explode(array({segment_expr}, 'all')) AS segment")
        .selectExpr("segment", "stars", f"{predictors_expr} AS (predictor, prediction)")
    )
    return summarize_errors(scored, "predictor", "segment")
