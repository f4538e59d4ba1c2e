"""DuckDB SQL for rating means, Pearson correlations and neighbourhood-based predictions."""

from patronage.queries.inputs_sql import (
    unpivot_ids,
    csv_records,
    distinct_pairs,
    latest_ratings,
    valid_ratings,
    drop_null_ids,
)
from patronage.queries.similarity_sql import pairwise_jaccard_sql

_TRAINING = valid_ratings("train_ratings")
_LATEST_RATINGS = latest_ratings("train_ratings")
_REQUESTS = (
    f"(SELECT line_no, user_id, business_id FROM {drop_null_ids('validation_ratings')})"
)
_DELIVERED_TRAINING = csv_records("train_lines")
_DELIVERED_REQUESTS = (
    f"(SELECT line_no, user_id, business_id FROM {csv_records('validation_lines')})"
)

# These fragments require a table or CTE named `ratings`.
_JOIN_MEANS = """
    LEFT JOIN (SELECT user_id, avg(stars) AS user_mean FROM ratings GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT business_id, avg(stars) AS business_mean FROM ratings GROUP BY ALL) USING (business_id)"""
_JOIN_USER_RATINGS = (
    "JOIN (SELECT user_id, business_id AS b, stars FROM ratings) USING (user_id)"
)
_BASELINE = "coalesce(business_mean, user_mean, 2.5)"


def _correlations_sql(source: str, key: str, join_key: str) -> str:
    """Build SQL for ``key, b, n_common, mean_b, pearson`` per id pair, in both orders and including self-pairs."""
    return f"""(
        SELECT a AS {key}, b, count(*) AS n_common, avg(y) AS mean_b,
               CASE WHEN min(x) < max(x) AND min(y) < max(y)
                    THEN CASE WHEN abs(covar_pop(x, y)) < 1e-12 THEN 0 ELSE corr(x, y) END END AS pearson
        FROM (SELECT {key} AS a, {join_key}, stars AS x FROM {source})
        JOIN (SELECT {key} AS b, {join_key}, stars AS y FROM {source}) USING ({join_key})
        GROUP BY a, b)"""


RATING_MEANS = f"""
    SELECT kind, id, count(*) AS n_ratings, avg(stars) AS mean_stars FROM {unpivot_ids(_TRAINING)} GROUP BY ALL"""

USER_CORRELATIONS = f"""
    SELECT user_id AS user_id_1, b AS user_id_2, n_common, pearson
    FROM {_correlations_sql(_LATEST_RATINGS, "user_id", "business_id")} WHERE user_id < b AND n_common >= 3"""

BUSINESS_CORRELATIONS = f"""
    SELECT business_id AS business_id_1, b AS business_id_2, n_common, pearson
    FROM {_correlations_sql(_LATEST_RATINGS, "business_id", "user_id")} WHERE business_id < b AND n_common >= 3"""

DELIVERED_USER_MEAN_PREDICTIONS = f"""
    WITH ratings AS {latest_ratings(_DELIVERED_TRAINING)}
    SELECT line_no, user_id, business_id, coalesce(user_mean, 2.7) AS prediction
    FROM {_DELIVERED_REQUESTS} {_JOIN_MEANS}"""

DELIVERED_USER_BASED_PREDICTIONS = f"""
    WITH ratings AS {latest_ratings(_DELIVERED_TRAINING)},
         sums AS (
            SELECT line_no, sum(pearson * (stars - mean_b)) AS weighted, sum(abs(pearson)) AS weights
            FROM {_DELIVERED_REQUESTS}
            JOIN (SELECT user_id AS b, business_id, stars FROM ratings) USING (business_id)
            JOIN {_correlations_sql("ratings", "user_id", "business_id")} USING (user_id, b) GROUP BY line_no)
    SELECT line_no, user_id, business_id,
           CASE WHEN abs(weighted) > 1e-9 AND weights > 1e-9 THEN least(greatest(user_mean + weighted / weights, 0), 5)
                ELSE coalesce(user_mean, 2.7) END AS prediction
    FROM {_DELIVERED_REQUESTS} LEFT JOIN sums USING (line_no) {_JOIN_MEANS}"""

DELIVERED_ITEM_BASED_PREDICTIONS = f"""
    WITH ratings AS {valid_ratings(_DELIVERED_TRAINING)},
         asked AS {distinct_pairs(_DELIVERED_REQUESTS)},
         summed AS (SELECT user_id, business_id, sum(stars) AS stars FROM ratings GROUP BY ALL),
         terms AS (
            SELECT user_id, business_id, total, coalesce(nullif(pearson, 0), 2.5) AS weight
            FROM asked {_JOIN_USER_RATINGS}
            JOIN (SELECT user_id, business_id AS b, stars AS total FROM summed) USING (user_id, b)
            LEFT JOIN {_correlations_sql("summed", "business_id", "user_id")} USING (business_id, b)
            WHERE b <> business_id),
         sums AS (
            SELECT user_id, business_id, sum(weight * total) AS weighted, sum(abs(weight)) AS weights
            FROM terms GROUP BY ALL)
    SELECT user_id, business_id,
           CASE WHEN business_mean IS NOT NULL AND abs(weighted) > 1e-9 AND weights > 1e-9 THEN abs(weighted / weights)
                ELSE {_BASELINE} END AS prediction
    FROM asked LEFT JOIN sums USING (user_id, business_id) {_JOIN_MEANS}"""

PREDICTION_NEIGHBOURS = f"""
    WITH ratings AS {_LATEST_RATINGS}
    SELECT user_id, business_id, b AS neighbour_id, stars, coalesce(n_common, 0) AS n_common,
           coalesce(nullif(pearson, 0), 2.5) AS weight
    FROM {distinct_pairs("validation_ratings")} {_JOIN_USER_RATINGS}
    LEFT JOIN {_correlations_sql("ratings", "business_id", "user_id")} USING (business_id, b)
    WHERE b <> business_id AND business_id IN (SELECT business_id FROM ratings)"""

BASELINE_PREDICTIONS = f"""
    WITH ratings AS {_TRAINING}
    SELECT line_no, user_id, business_id, {_BASELINE} AS prediction,
           CASE WHEN business_mean IS NOT NULL THEN 'business' WHEN user_mean IS NOT NULL THEN 'user' ELSE 'default' END
               AS basis
    FROM {_REQUESTS} {_JOIN_MEANS}"""

BASELINE_ERRORS = f"""
    WITH ratings AS {_TRAINING},
         known AS (
            SELECT *, unnest(['all', CASE WHEN user_mean IS NOT NULL AND business_mean IS NOT NULL THEN 'warm'
                                          WHEN business_mean IS NOT NULL THEN 'cold_user'
                                          WHEN user_mean IS NOT NULL THEN 'cold_business'
                                          ELSE 'cold_both' END]) AS segment
            FROM {valid_ratings("validation_ratings")} {_JOIN_MEANS})
    SELECT predictor, segment, count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM (SELECT 'user_mean' AS predictor, segment, coalesce(user_mean, 2.7) - stars AS miss FROM known
          UNION ALL SELECT 'business_mean', segment, {_BASELINE} - stars FROM known)
    GROUP BY ALL"""


def _weighted_mean_predictions_sql(neighbours_sql: str) -> str:
    return f"""
        WITH ratings AS {_LATEST_RATINGS},
             sums AS (
                SELECT line_no, count(*) AS n, sum(weight * stars) / sum(weight) AS mean
                FROM ({neighbours_sql}) GROUP BY ALL)
        SELECT line_no, user_id, business_id, coalesce(n, 0)::INTEGER AS n_neighbours,
               coalesce(mean, {_BASELINE}) AS prediction
        FROM {_REQUESTS} LEFT JOIN sums USING (line_no) {_JOIN_MEANS}"""


TOP_NEIGHBOUR_PREDICTIONS = _weighted_mean_predictions_sql(
    f"""
    SELECT line_no, stars, pearson AS weight
    FROM {_REQUESTS} {_JOIN_USER_RATINGS}
    JOIN {_correlations_sql("ratings", "business_id", "user_id")} USING (business_id, b)
    WHERE b <> business_id AND n_common >= 3 AND round(pearson, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY round(pearson, 9) DESC, b) <= 10"""
)

OVERLAP_WEIGHTED_PREDICTIONS = _weighted_mean_predictions_sql(
    f"""
    SELECT line_no, stars, similarity AS weight
    FROM {_REQUESTS} {_JOIN_USER_RATINGS}
    JOIN (SELECT a AS business_id, b, similarity FROM {pairwise_jaccard_sql("ratings")}) USING (business_id, b)"""
)

SPLIT_CORE_RATINGS = r"""
    WITH RECURSIVE
    newest AS (
        SELECT user_id, business_id, review_id, stars, posted_at FROM reviews
        WHERE isfinite(stars) AND posted_at IS NOT NULL AND 'user_id' NOT IN (user_id, business_id)
          AND regexp_full_match(user_id, '[^,\r\n]+') AND regexp_full_match(business_id, '[^,\r\n]+')
        QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY posted_at DESC, review_id DESC) = 1),
    peeled AS (
        SELECT *, false AS is_final FROM newest
        UNION ALL
        SELECT user_id, business_id, review_id, stars, posted_at, min(n) OVER () >= 5
        FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY business_id)) AS n
              FROM peeled WHERE NOT is_final)
        QUALIFY n >= 5)
    SELECT user_id, business_id, review_id, stars,
           CASE WHEN 5 * row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC, review_id DESC)
                     <= count(*) OVER (PARTITION BY user_id) THEN 'validation' ELSE 'train' END AS split
    FROM peeled WHERE is_final"""
