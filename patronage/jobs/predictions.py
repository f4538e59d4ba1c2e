"""Build training and validation CSV files from reviews, and predict validation ratings from the training set."""

import logging
from enum import IntEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numeric import is_finite
from patronage.operators import predictors
from patronage.operators.datasets import (
    extract_k_core,
    hold_out_latest,
    get_latest_ratings,
)
from patronage.operators.evaluation import rmse
from patronage.operators.factors import als_fit, als_predict
from patronage.operators.prepare import (
    PAIR_KEY,
    current_ratings,
    distinct_keys,
    filter_valid_ratings,
)
from patronage.plans.lineage import materialize, materialize_and_clean_up, union_all
from patronage.sources.csv_lines import read_interactions_csv, read_numbered_ratings_csv
from patronage.sources.reports import write_predictions, write_ratings_csv
from patronage.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


class Predictor(IntEnum):
    """Prediction methods, keyed by case number."""

    FACTORS = 1
    USER_MEAN = 2
    ITEM_BASED = 3
    USER_BASED = 4


# These predictors train on deduplicated ratings, keeping the last line for each user-business pair.
_LATEST_RATING_PREDICTORS = (Predictor.USER_MEAN, Predictor.USER_BASED)


class PredictionReport(NamedTuple):
    predictions: DataFrame
    n_scored: int
    rmse: float | None


def make_rating_files(
    spark: SparkSession,
    min_count: int,
    reviews_path: str,
    train_path: str,
    validation_path: str,
) -> DataFrame:
    """Build the predictors' training and validation files from a Parquet table of raw reviews.

    Keeps the latest rating for each user-business pair, drops users and businesses with fewer than
    ``min_count`` pairs (k-core filtering), and holds out the latest fifth of each user's pairs.
    """
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(reviews_path)
    ratings = hold_out_latest(extract_k_core(get_latest_ratings(reviews), min_count))
    ratings = materialize(ratings.select(*PAIR_KEY, "review_id", "stars", "split"))
    for split, path in ("train", train_path), ("validation", validation_path):
        write_ratings_csv(ratings.where(F.col("split") == split), path)
    return ratings


def predict_ratings(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    case: int,
    output_path: str,
) -> PredictionReport:
    """Write predictions and report their RMSE on the validation rows that have a rating.

    Case 1 (ALS matrix factorization) scores the rows whose user and business both appear in training.
    Case 2 (user mean) and case 4 (user-based collaborative filtering) score every row. Case 3
    (item-based collaborative filtering) scores each distinct pair once.
    """
    predictor = Predictor(case)
    validation = read_numbered_ratings_csv(spark, validation_path)
    requests = (
        distinct_keys(validation, *PAIR_KEY)
        if predictor is Predictor.ITEM_BASED
        else validation
    )

    def predict() -> DataFrame:
        if predictor in _LATEST_RATING_PREDICTORS:
            return _predict(
                predictor,
                current_ratings(read_numbered_ratings_csv(spark, train_path)),
                requests,
            )
        return _predict(
            predictor, read_interactions_csv(spark, train_path, rated=True), requests
        )

    predictions = materialize_and_clean_up(spark, predict)
    write_predictions(predictions, output_path)
    metrics = rmse(validation, predictions).first()
    log.info("Root mean squared error %s over %d rows.", metrics.rmse, metrics.n_scored)
    return PredictionReport(predictions, metrics.n_scored, metrics.rmse)


def compare_predictors(
    spark: SparkSession, train_path: str, validation_path: str
) -> DataFrame:
    """Return one row per :class:`Predictor` with its coverage and RMSE on the rated validation rows.

    ``rmse_common`` uses only the rows scored by every predictor, so it is directly comparable across them.
    """
    predictions = materialize_and_clean_up(
        spark, partial(_run_all_predictors, spark, train_path, validation_path)
    )
    predictions = predictions.withColumn(
        "common", F.expr(" AND ".join(f"{p.name} IS NOT NULL" for p in Predictor))
    )
    return union_all(
        predictions.selectExpr(
            "common", f"{predictor.name} - stars AS error"
        ).selectExpr(
            f"'{predictor.name.lower()}' AS predictor",
            "count(*) AS n_rated",
            "count(error) AS n_scored",
            "try_divide(count(error), count(*)) AS coverage",
            "sqrt(avg(error * error)) AS rmse",
            "sqrt(avg(error * error) FILTER (WHERE common)) AS rmse_common",
        )
        for predictor in Predictor
    )


def _run_all_predictors(
    spark: SparkSession, train_path: str, validation_path: str
) -> DataFrame:
    """Return ``stars`` and one prediction column per predictor for each rated validation row.

    Each predictor's intermediate tables are released before the next one runs.
    """
    train, validation = (
        read_numbered_ratings_csv(spark, path) for path in (train_path, validation_path)
    )
    latest_train = materialize(current_ratings(train))
    labelled = materialize(validation.where(is_finite("stars")))

    def run_predictor(predictor: Predictor) -> DataFrame:
        scored = _predict(
            predictor,
            latest_train if predictor in _LATEST_RATING_PREDICTORS else train,
            labelled,
        )
        return scored.selectExpr("line_no", f"prediction AS {predictor.name}")

    predictions = labelled.select("line_no", "stars")
    for predictor in Predictor:
        predictions = predictions.join(
            materialize_and_clean_up(spark, partial(run_predictor, predictor)),
            "line_no",
            "left",
        )
    return predictions.drop("line_no")


def _predict(predictor: Predictor, train: DataFrame, requests: DataFrame) -> DataFrame:
    match predictor:
        case Predictor.FACTORS:
            return als_predict(als_fit(filter_valid_ratings(train)), requests)
        case Predictor.USER_MEAN:
            return predictors.predict_user_mean(train, requests)
        case Predictor.ITEM_BASED:
            return predictors.predict_item_based(filter_valid_ratings(train), requests)
        case Predictor.USER_BASED:
            return predictors.predict_user_based(train, requests)
