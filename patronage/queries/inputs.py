"""Input helpers shared across the query modules."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.factors import als_fit
from patronage.operators.prepare import PAIR_KEY, filter_valid_ratings, drop_null_ids
from patronage.plans.lineage import new_scratch_path
from patronage.sources.lines import unpack_archive
from patronage.sources.tables import read_table

# A refresh treats visits on or after this date as new; visits with a null date count as old.
_IS_NEW_VISIT = "nvl(seen_on >= DATE '2023-07-01', false)"


def get_visits_dir(spark: SparkSession, data_dir: str) -> str:
    """Unpack the raw CSV visit files and return their directory."""
    return unpack_archive(read_table(spark, data_dir, "interaction_lines"))


def read_old_and_new_visits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the visits and split them into an initial load and an incremental batch."""
    visits = read_table(spark, data_dir, "interactions")
    return visits.where(f"NOT {_IS_NEW_VISIT}"), visits.where(_IS_NEW_VISIT)


def read_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training ratings without deduplicating user-business pairs."""
    return filter_valid_ratings(read_table(spark, data_dir, "train_ratings"))


def validation_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid validation ratings without deduplicating user-business pairs."""
    return filter_valid_ratings(read_table(spark, data_dir, "validation_ratings"))


def read_rating_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validation rows with non-null ids, omitting the ``stars`` column."""
    return drop_null_ids(read_table(spark, data_dir, "validation_ratings")).select(
        "line_no", *PAIR_KEY
    )


def save_trained_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the default ALS model to the training ratings, save it and return its path."""
    path = new_scratch_path(spark, "model")
    als_fit(read_training_ratings(spark, data_dir)).save(path)
    return path
