"""Schemas and a reader for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_RATINGS_SCHEMA = "line_no bigint, user_id string, business_id string, stars double"
_ARCHIVED_LINES_SCHEMA = "line_no bigint, file_name string, raw_line string"

SCHEMAS = {
    "reviews": (
        "review_id bigint, user_id string, business_id string, stars double, useful bigint, text string, "
        "posted_at timestamp_ntz"
    ),
    "businesses": "business_id string, state string, business_name string, city string",
    "interactions": "user_id string, business_id string, seen_on date",
    "train_ratings": _RATINGS_SCHEMA,
    "validation_ratings": _RATINGS_SCHEMA,
    "watched_sets": "set_id bigint, business_ids array<string>",
    "review_lines": _ARCHIVED_LINES_SCHEMA,
    "business_lines": _ARCHIVED_LINES_SCHEMA,
    "interaction_lines": _ARCHIVED_LINES_SCHEMA,
    "train_lines": _ARCHIVED_LINES_SCHEMA,
    "validation_lines": _ARCHIVED_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a single file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
