"""Review statistics queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs.reviews import profile_reviews, rank_states_by_stars
from patronage.operators import sketches, statistics
from patronage.operators.prepare import unpivot_ids
from patronage.plans.lineage import materialize, new_scratch_path
from patronage.sources.lines import unpack_archive
from patronage.sources.tables import read_table


def review_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw review files and write the JSON report."""
    reviews_dir = unpack_archive(read_table(spark, data_dir, "review_lines"))
    return profile_reviews(
        spark, reviews_dir, new_scratch_path(spark, "profile")
    ).profile


def state_stars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by mean stars from the raw review and business files, and write the CSV report."""
    reviews_dir = unpack_archive(read_table(spark, data_dir, "review_lines"))
    businesses_dir = unpack_archive(read_table(spark, data_dir, "business_lines"))
    report = rank_states_by_stars(
        spark, reviews_dir, businesses_dir, new_scratch_path(spark, "states")
    )
    return report.ranked.selectExpr("state", "stars", "rank", "rank <= 5 AS top_five")


def review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review profile counts from the typed reviews table."""
    return statistics.review_totals(read_table(spark, data_dir, "reviews"))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 users with the most reviews."""
    return statistics.top_users(read_table(spark, data_dir, "reviews"))


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 businesses with the most reviews."""
    return statistics.top_businesses(read_table(spark, data_dir, "reviews"))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five states with the highest mean star rating."""
    return statistics.top_states(
        statistics.mean_stars_by(*_read_reviews_and_businesses(spark, data_dir))
    )


def reviews_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize reviews joined to the state of each matching business row, for regional analysis."""
    reviews, businesses = _read_reviews_and_businesses(spark, data_dir)
    joined = statistics.join_reviews(
        reviews.select("review_id", "user_id", "business_id", "stars"),
        businesses.select("business_id", "state"),
    )
    return materialize(
        joined.select("review_id", "user_id", "business_id", "state", "stars")
    )


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per user and per business."""
    return (
        unpivot_ids(read_table(spark, data_dir, "reviews"))
        .groupBy("kind", "id")
        .agg(F.expr("count(*) AS n"))
    )


def text_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by text length, measured in code points."""
    lengths = read_table(spark, data_dir, "reviews").selectExpr(
        "length(text) AS n_characters"
    )
    return statistics.count_by(lengths, "n_characters")


def top_businesses_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most reviewed businesses in each state, with their mean stars."""
    return statistics.top_businesses_by_state(
        *_read_reviews_and_businesses(spark, data_dir)
    )


def approx_state_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and businesses in each state's reviews."""
    return sketches.estimate_audience(*_read_reviews_and_businesses(spark, data_dir))


def approx_top_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and businesses with at least 0.2% of the reviews (heavy hitters) without counting every id."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "reviews"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of text length for each star rating."""
    return sketches.text_length_quantiles(read_table(spark, data_dir, "reviews"))


def _read_reviews_and_businesses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reviews"), read_table(
        spark, data_dir, "businesses"
    )
