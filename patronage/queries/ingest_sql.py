"""DuckDB reference queries for ingestion, upserts, data quality checks and id encoding."""

from patronage.queries.inputs_sql import (
    unpivot_ids,
    csv_lines,
    csv_records,
    json_lines,
    latest_ratings,
    valid_ratings,
    drop_null_ids,
)
from patronage.queries.reviews_sql import REVIEW_LINES

LOADED_REVIEWS = f"SELECT * FROM {REVIEW_LINES}"

LOADED_RATINGS = f"""
    SELECT line_no, status,
           CASE WHEN status = 'loaded' THEN user_id END AS user_id,
           CASE WHEN status = 'loaded' THEN business_id END AS business_id,
           CASE WHEN status = 'loaded' THEN stars END AS stars
    FROM (SELECT *, CASE WHEN user_id = 'user_id' THEN 'header'
                         WHEN user_id = '' OR business_id = '' THEN 'missing_id'
                         WHEN stars IS NULL THEN 'bad_stars'
                         ELSE 'loaded' END AS status
          FROM {csv_lines("train_lines")})"""

_LISTING_LINES = json_lines(
    "business_lines",
    business_id="VARCHAR",
    state="VARCHAR",
    business_name="VARCHAR",
    city="VARCHAR",
)

MERGED_LISTINGS = f"""
    WITH delivered AS (
        SELECT business_id, state, business_name, city
        FROM {_LISTING_LINES}
        WHERE business_id IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id))
    SELECT *,
           CASE WHEN business_id IN (SELECT business_id FROM businesses) THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM delivered
    UNION ALL
    SELECT business_id, state, business_name, city, 'kept' FROM businesses ANTI JOIN delivered USING (business_id)"""

MERGED_RATINGS = f"""
    SELECT user_id, business_id, coalesce(delivered.stars, kept.stars) AS stars,
           CASE WHEN kept.stars IS NULL THEN 'inserted'
                WHEN delivered.stars <> kept.stars THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM {latest_ratings("train_ratings")} AS kept
    FULL JOIN {latest_ratings(csv_records("train_lines"))} AS delivered USING (user_id, business_id)"""

_BAD_STARS_COUNT = (
    "count(*) FILTER (stars IS NULL OR isnan(stars) OR stars < 0 OR stars > 5)"
)

INPUT_DEFECTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           count(*) FILTER (user_id IS NULL OR business_id IS NULL) AS n_null_id,
           (SELECT count(*) - count(DISTINCT (user_id, business_id)) FROM {drop_null_ids(table)}) AS n_repeated,
           (SELECT count(business_id) FROM {table} ANTI JOIN businesses USING (business_id)) AS n_unlisted,
           {"NULL::BIGINT" if table == "interactions" else _BAD_STARS_COUNT} AS n_bad_stars
    FROM {table}"""
    for table in ("reviews", "interactions", "train_ratings", "validation_ratings")
)

ID_CODES = f"""
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS code
    FROM (SELECT DISTINCT kind, id FROM {unpivot_ids("train_ratings")})"""

EXTENDED_ID_CODES = f"""
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY is_new, id) - 1 AS code, is_new
    FROM (SELECT kind, id, bool_and(later) AS is_new
          FROM (SELECT kind, id, false AS later FROM {unpivot_ids("train_ratings")}
                UNION ALL SELECT kind, id, true FROM {unpivot_ids("validation_ratings")})
          GROUP BY ALL)"""

CODED_RATINGS = f"""
    SELECT line_no, dense_rank() OVER (ORDER BY user_id) - 1 AS user_code,
           dense_rank() OVER (ORDER BY business_id) - 1 AS business_code, stars, user_id, business_id
    FROM {valid_ratings("train_ratings")}"""

COLLAPSED_RATINGS = f"""
    SELECT user_id, business_id, count(*) AS n_ratings, arg_max(stars, line_no) AS last_stars, sum(stars) AS sum_stars
    FROM {valid_ratings("train_ratings")} GROUP BY ALL"""

ACTIVE_USER_PAIRS = f"""
    SELECT DISTINCT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS user_rows
    FROM {drop_null_ids("interactions")} QUALIFY user_rows > 12"""
