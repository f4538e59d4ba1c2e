"""Reports on JSON-lines dumps of reviews and businesses."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import statistics
from patronage.plans.lineage import materialize, materialize_measured
from patronage.sources.json_lines import REVIEW_SCHEMA, read_json_lines
from patronage.sources.reports import write_means_csv, write_profile_json

log = logging.getLogger(__name__)

# Skipped lines are null in every field, so they can be counted in the main pass instead of filtered out first.
_SKIPPED_COUNT_EXPR = "count_if(NOT loaded) AS n_skipped"


class ProfileReport(NamedTuple):
    profile: DataFrame
    n_skipped: int


class StateReport(NamedTuple):
    ranked: DataFrame
    top_states: list[str | None]
    n_skipped_reviews: int
    n_skipped_businesses: int


def profile_reviews(
    spark: SparkSession, input_path: str, output_path: str
) -> ProfileReport:
    """Profile a review dump in a single scan and write the result as one JSON object."""
    reviews = statistics.replace_text_with_length(
        read_json_lines(spark, input_path, REVIEW_SCHEMA)
    )
    aggregates = statistics.aggregate_reviews(reviews, F.expr(_SKIPPED_COUNT_EXPR))
    aggregates, n_skipped = materialize_measured(aggregates, "nvl(sum(n_skipped), 0)")
    profile = materialize(
        statistics.profile_from_aggregates(aggregates).drop("n_reviews")
    )
    write_profile_json(profile, output_path)
    log.info("Skipped %d review lines.", n_skipped)
    return ProfileReport(profile, n_skipped)


def rank_states_by_stars(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    k: int = 5,
) -> StateReport:
    """Write each state's mean star rating to CSV in descending order and report the top ``k`` states.

    Both malformed lines and reviews with null ``stars`` are counted as skipped.
    """
    reviews = read_json_lines(spark, review_path, "business_id string, stars double")
    totals = statistics.star_totals(
        reviews, F.expr("count_if(stars IS NULL) AS n_skipped")
    )
    totals, n_skipped_reviews = materialize_measured(totals, "nvl(sum(n_skipped), 0)")
    businesses = read_json_lines(
        spark, business_path, "business_id string, state string"
    )
    businesses, n_skipped_businesses = materialize_measured(
        businesses, _SKIPPED_COUNT_EXPR
    )

    ranked = statistics.rank_states(
        statistics.means_by_listing(totals, businesses).drop("n")
    )
    write_means_csv(ranked, output_path)
    top_states = [row.state for row in statistics.top_states(ranked, k).collect()]
    log.info(
        "Skipped %d review lines and %d business lines.",
        n_skipped_reviews,
        n_skipped_businesses,
    )
    log.info("Top states: %s", top_states)
    return StateReport(ranked, top_states, n_skipped_reviews, n_skipped_businesses)
