"""Queries for ingestion, upserts, data quality checks and id encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs import loads
from patronage.operators import prepare
from patronage.operators.dictionary import build_dictionary
from patronage.operators.prepare import PAIR_KEY
from patronage.operators.quality import audit_inputs
from patronage.plans.lineage import new_scratch_path, union_all
from patronage.sources.lines import unpack_archive_with_file_names
from patronage.sources.tables import read_table

# A user is active if their visit count exceeds this threshold.
ACTIVE_USER_THRESHOLD = 12


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review files and return the load status and stored fields for each line."""
    files = unpack_archive_with_file_names(read_table(spark, data_dir, "review_lines"))
    table_path = new_scratch_path(spark, "reviews")
    quarantine_path = new_scratch_path(spark, "quarantine")
    loads.load_review_files(
        spark, files.folder, table_path, quarantine_path, files.line_numbers
    )
    loaded = (
        loads.review_table(spark, table_path).read().withColumn("loaded", F.lit(True))
    )
    rejected = (
        loads.quarantine_table(spark, quarantine_path)
        .read()
        .selectExpr("line_no", "false AS loaded")
    )
    return union_all(
        [rejected, loaded.drop("delivery", "file_name", "file_digest")], pad=True
    )


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw training files and return the load status and stored fields for each line."""
    files = unpack_archive_with_file_names(read_table(spark, data_dir, "train_lines"))
    table_path = new_scratch_path(spark, "ratings")
    quarantine_path = new_scratch_path(spark, "quarantine")
    headers = loads.load_rating_files(
        spark, files.folder, table_path, quarantine_path, files.line_numbers
    )
    rejected = (
        loads.quarantine_table(spark, quarantine_path)
        .read()
        .select("line_no", "status")
    )
    loaded = (
        loads.rating_table(spark, table_path)
        .read()
        .selectExpr("line_no", "'loaded' AS status", *PAIR_KEY, "stars")
    )
    return union_all([loaded, rejected, headers.select("line_no", "status")], pad=True)


def upsert_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the listing table, upsert the raw business files and return each row with its merge outcome."""
    table = loads.listing_table(spark, new_scratch_path(spark, "listings"))
    table.replace(read_table(spark, data_dir, "businesses"))
    files = unpack_archive_with_file_names(
        read_table(spark, data_dir, "business_lines")
    )
    quarantine_path = new_scratch_path(spark, "quarantine")
    outcomes = loads.merge_listing_files(
        spark, files.folder, table.path, quarantine_path, files.line_numbers
    )
    return table.read().join(outcomes, "business_id", "left").fillna("kept", "outcome")


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current rating table, upsert the raw training files and return each row with its merge outcome."""
    table = loads.current_rating_table(spark, new_scratch_path(spark, "ratings"))
    table.replace(prepare.current_ratings(read_table(spark, data_dir, "train_ratings")))
    files = unpack_archive_with_file_names(read_table(spark, data_dir, "train_lines"))
    quarantine_path = new_scratch_path(spark, "quarantine")
    outcomes = loads.merge_rating_files(
        spark, files.folder, table.path, quarantine_path, files.line_numbers
    )
    return table.read().join(outcomes, PAIR_KEY, "left").fillna("unchanged", "outcome")


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the four user-business tables."""
    table_names = ("reviews", "interactions", "train_ratings", "validation_ratings")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return audit_inputs(tables, read_table(spark, data_dir, "businesses"))


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense integer codes, in id order, to the users and businesses in the training ratings."""
    ratings = read_table(spark, data_dir, "train_ratings")
    return union_all(
        build_dictionary(ratings, f"{kind}_id").select(F.lit(kind).alias("kind"), "*")
        for kind in loads.ID_KINDS
    )


def extend_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the id dictionary from the training ratings, then append unseen ids from the validation ratings."""
    path = new_scratch_path(spark, "dictionary")
    loads.extend_dictionaries(read_table(spark, data_dir, "train_ratings"), path)
    added_entries = loads.extend_dictionaries(
        read_table(spark, data_dir, "validation_ratings"), path
    )
    new_ids = added_entries.selectExpr("kind", "id", "true AS is_new")
    return (
        loads.dictionary_table(spark, path)
        .read()
        .join(new_ids, ["kind", "id"], "left")
        .fillna(False, "is_new")
    )


def encoded_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training ratings as an integer-encoded matrix and read it back with decoded ids."""
    path = new_scratch_path(spark, "matrix")
    loads.store_rating_matrix(
        prepare.filter_valid_ratings(read_table(spark, data_dir, "train_ratings")), path
    )
    return loads.read_rating_matrix(spark, path).select(
        "line_no", "user_code", "business_code", "stars", *PAIR_KEY
    )


def collapse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, latest value and sum of the training ratings for each user-business pair."""
    return prepare.aggregate_ratings(
        prepare.filter_valid_ratings(read_table(spark, data_dir, "train_ratings"))
    )


def active_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-business pairs of active users, with each user's visit count."""
    return prepare.active_pairs(
        read_table(spark, data_dir, "interactions"), ACTIVE_USER_THRESHOLD
    )
