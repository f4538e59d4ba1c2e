"""DuckDB SQL for the review statistics queries."""

from patronage.queries.inputs_sql import unpivot_ids, json_lines

REVIEW_LINES = json_lines(
    "review_lines",
    user_id="VARCHAR",
    business_id="VARCHAR",
    stars="DOUBLE",
    useful="BIGINT",
    text="VARCHAR",
)


def _most_reviewed_sql(source: str, key: str) -> str:
    return f"""
        SELECT {key}, count(*) AS n FROM {source} WHERE {key} IS NOT NULL
        GROUP BY ALL ORDER BY n DESC, {key} LIMIT 20"""


def profile(source: str) -> str:
    """Build SQL for a single-row profile of the reviews in ``source``."""

    def top20_list_sql(key: str) -> str:
        list_expr = f"list(struct_pack(id := {key}, n := n) ORDER BY n DESC, {key})"
        return f"(SELECT coalesce({list_expr}, []) FROM ({_most_reviewed_sql('counted', key)}))"

    return f"""
        WITH counted AS (SELECT * FROM {source})
        SELECT count(*) AS n_reviews,
               count(*) FILTER (useful > 0) AS n_review_useful,
               count(*) FILTER (stars = 5) AS n_review_5_star,
               max(length(text))::INTEGER AS n_characters,
               count(DISTINCT user_id) AS n_user, {top20_list_sql("user_id")} AS top20_user,
               count(DISTINCT business_id) AS n_business, {top20_list_sql("business_id")} AS top20_business
        FROM counted"""


RAW_REVIEW_PROFILE = f"SELECT * EXCLUDE (n_reviews) FROM ({profile(REVIEW_LINES)})"

REVIEW_TOTALS = (
    f"SELECT * EXCLUDE (top20_user, top20_business) FROM ({profile('reviews')})"
)

TOP_USERS = _most_reviewed_sql("reviews", "user_id")

TOP_BUSINESSES = _most_reviewed_sql("reviews", "business_id")

RAW_STATE_RANKING = f"""
    SELECT *, rank <= 5 AS top_five
    FROM (SELECT *, (row_number() OVER (ORDER BY round(stars, 9) DESC, state NULLS LAST))::INTEGER AS rank
          FROM (SELECT state, avg(stars) AS stars
                FROM {json_lines("review_lines", business_id="VARCHAR", stars="DOUBLE")}
                JOIN {json_lines("business_lines", business_id="VARCHAR", state="VARCHAR")} USING (business_id)
                WHERE stars IS NOT NULL GROUP BY state))"""

TOP_STATES = """
    SELECT * FROM (SELECT state, avg(stars) AS stars FROM reviews JOIN businesses USING (business_id)
                   WHERE isfinite(stars) GROUP BY state)
    ORDER BY round(stars, 9) DESC, state NULLS LAST LIMIT 5"""

REVIEWS_WITH_STATE = """
    SELECT review_id, user_id, business_id, state, stars FROM reviews JOIN businesses USING (business_id)"""

REVIEW_COUNTS = (
    f"SELECT kind, id, count(*) AS n FROM {unpivot_ids('reviews')} GROUP BY ALL"
)

TEXT_LENGTH_COUNTS = """
    SELECT length(text)::INTEGER AS n_characters, count(*) AS n FROM reviews WHERE text IS NOT NULL GROUP BY ALL"""

TOP_BUSINESSES_PER_STATE = """
    SELECT state, (row_number() OVER (PARTITION BY state ORDER BY n_reviews DESC, business_id))::INTEGER AS rank,
           business_id, n_reviews, mean_stars
    FROM (SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL)
    JOIN (SELECT business_id, count(*) AS n_reviews, avg(stars) FILTER (isfinite(stars)) AS mean_stars
          FROM reviews GROUP BY ALL) USING (business_id)
    QUALIFY rank <= 20"""
