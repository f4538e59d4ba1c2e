"""Queries that replay stored tables through the streaming jobs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.prepare import PAIR_KEY
from patronage.plans.lineage import new_scratch_path
from patronage.queries.graph import MIN_SHARED
from patronage.queries.inputs import save_trained_model
from patronage.queries.itemsets import BUSINESS_SET_SUPPORT
from patronage.sources.tables import read_table
from patronage.streaming import ratings, reviews, visits
from patronage.streaming.replay import replay_as_stream


def stream_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the final review profile, deduplicating redelivered reviews."""
    stream = _read_table_as_stream(
        spark, data_dir, "reviews", "review_id", *PAIR_KEY, "stars", "useful", "text"
    )
    return reviews.maintain_review_profile(
        stream, new_scratch_path(spark, "profile")
    ).result()


def stream_state_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the mean stars per state."""
    stream = _read_table_as_stream(spark, data_dir, "reviews", "business_id", "stars")
    businesses = read_table(spark, data_dir, "businesses")
    return reviews.maintain_state_stars(
        stream, businesses, new_scratch_path(spark, "states")
    ).result()


def stream_monthly_business_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return monthly review counts and mean stars per business."""
    stream = _read_table_as_stream(
        spark,
        data_dir,
        "reviews",
        "review_id",
        "business_id",
        "stars",
        "useful",
        "posted_at",
    )
    return reviews.maintain_monthly_stars(
        stream, new_scratch_path(spark, "months")
    ).result()


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all training ratings and return each user's mean, using their latest rating per business."""
    stream = _read_table_as_stream(
        spark, data_dir, "train_ratings", "line_no", *PAIR_KEY, "stars"
    )
    return ratings.maintain_user_means(
        stream, new_scratch_path(spark, "user-means")
    ).result()


def stream_watched_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all visits and return the support of each watched set."""
    stream = _read_table_as_stream(spark, data_dir, "interactions", *PAIR_KEY)
    watched_sets = read_table(spark, data_dir, "watched_sets")
    supports = visits.maintain_watched_support(
        stream, watched_sets, new_scratch_path(spark, "supports")
    ).result()
    return supports.selectExpr("*", f"support >= {BUSINESS_SET_SUPPORT} AS is_frequent")


def stream_user_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all visits and return the edges of the user graph."""
    stream = _read_table_as_stream(spark, data_dir, "interactions", *PAIR_KEY)
    return visits.maintain_user_graph(
        stream, MIN_SHARED, new_scratch_path(spark, "edges")
    ).result()


def stream_rating_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the validation rows as requests and return the predictions of a saved factor model."""
    stream = _read_table_as_stream(
        spark, data_dir, "validation_ratings", "line_no", *PAIR_KEY
    )
    return ratings.serve_predictions(
        stream, save_trained_model(spark, data_dir), new_scratch_path(spark, "answers")
    ).result()


def _read_table_as_stream(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return replay_as_stream(read_table(spark, data_dir, table).select(*columns))
