"""DuckDB SQL for the expected final results of the streaming queries, computed over the full tables."""

from patronage.queries.ingest_sql import COLLAPSED_RATINGS
from patronage.queries.itemsets_sql import WATCHED_SET_SUPPORT
from patronage.queries.reviews_sql import profile

_DISTINCT_REVIEWS = "(SELECT DISTINCT ON (review_id) * FROM reviews)"

DISTINCT_REVIEW_PROFILE = profile(_DISTINCT_REVIEWS)

STATE_STARS = """
    SELECT state, count(*) AS n, avg(stars) AS stars FROM reviews JOIN businesses USING (business_id)
    WHERE isfinite(stars) AND state IS NOT NULL GROUP BY state"""

MONTHLY_BUSINESS_STARS = f"""
    SELECT business_id, date_trunc('month', posted_at)::DATE AS posted_month, count(*) AS n_reviews,
           count(*) FILTER (useful > 0) AS n_useful, avg(stars) FILTER (isfinite(stars)) AS mean_stars
    FROM {_DISTINCT_REVIEWS} WHERE business_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL"""

CURRENT_USER_MEANS = f"""
    SELECT user_id, count(*) AS n_businesses, avg(last_stars) AS mean_stars, sum(n_ratings - 1)::BIGINT AS n_replaced
    FROM ({COLLAPSED_RATINGS}) GROUP BY user_id"""

COMPLETED_WATCHED_SETS = (
    f"SELECT set_id, support, support >= 6 AS is_frequent FROM ({WATCHED_SET_SUPPORT})"
)
