"""DuckDB SQL for the set similarity queries, using brute-force comparison of all overlapping sets."""

from patronage.queries.inputs_sql import (
    DELIVERED_VISITS,
    OLD_VISITS,
    VISITS,
    WATCHED_SET_ITEMS,
)


def pairwise_jaccard_sql(
    visits: str, set_id: str = "business_id", element: str = "user_id"
) -> str:
    """Build SQL for ``a, b, n_shared, similarity`` per pair of overlapping sets, in both orders, excluding self-pairs."""
    with_set_size = f"(SELECT {set_id} AS id, {element} AS element, count(*) OVER (PARTITION BY {set_id}) AS n FROM {visits})"
    return f"""(
        SELECT one.id AS a, two.id AS b, count(*) AS n_shared, count(*) / (max(one.n + two.n) - count(*)) AS similarity
        FROM {with_set_size} AS one JOIN {with_set_size} AS two USING (element) WHERE one.id <> two.id GROUP BY ALL)"""


def _similar_businesses_sql(visits: str) -> str:
    return f"""
        SELECT a AS business_id_1, b AS business_id_2, similarity
        FROM {pairwise_jaccard_sql(visits)} WHERE a < b AND similarity >= 0.5"""


RAW_SIMILAR_BUSINESSES = _similar_businesses_sql(DELIVERED_VISITS)

SIMILAR_BUSINESSES = _similar_businesses_sql(VISITS)

AFFINE_SIGNATURES = f"""
    WITH numbered AS (
            SELECT business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS x, count(DISTINCT user_id) OVER () AS n
            FROM {VISITS}),
         multipliers AS (
            SELECT unnest([1, 3, 9, 11, 13, 17, 19]) AS a
            UNION ALL SELECT a FROM range(27, 254, 2) AS odd(a) WHERE a NOT IN (35, 45, 49, 55, 75, 89)
            UNION ALL SELECT unnest([269, 279, 289, 299]))
    SELECT business_id, list(lowest ORDER BY a) AS signature
    FROM (SELECT business_id, a, min((a * x + 1) % n) AS lowest FROM numbered, multipliers GROUP BY ALL)
    GROUP BY business_id"""


def _lsh_bands_sql(width: int) -> str:
    return f"""(
        SELECT business_id, band::INTEGER AS band, signature[band * {width} + 1 : band * {width} + {width}] AS bucket
        FROM ({AFFINE_SIGNATURES}), range({119 // width}) AS bands(band))"""


def _lsh_candidates_sql(width: int) -> str:
    return f"""
        WITH bands AS {_lsh_bands_sql(width)}
        SELECT one.business_id AS business_id_1, two.business_id AS business_id_2, count(*)::INTEGER AS n_bands
        FROM bands AS one JOIN bands AS two USING (band, bucket) WHERE one.business_id < two.business_id GROUP BY ALL"""


BAND_BUCKETS = f"""
    SELECT band, bucket[1] AS hash_1, bucket[2] AS hash_2, list_sort(list(business_id)) AS business_ids
    FROM {_lsh_bands_sql(2)} GROUP BY ALL HAVING count(*) > 1"""

BAND_CANDIDATE_PAIRS = _lsh_candidates_sql(2)

BANDING_RECALL = " UNION ALL ".join(
    f"""
    SELECT {width} AS band_width, count(n_bands) AS n_candidates, count(similarity) AS n_similar,
           count(n_bands + similarity) AS n_found, n_found / nullif(n_similar, 0) AS recall
    FROM ({_lsh_candidates_sql(width)}) FULL JOIN ({SIMILAR_BUSINESSES}) USING (business_id_1, business_id_2)"""
    for width in (2, 3, 4)
)

WATCHED_PAIR_JACCARD = f"""
    WITH pairs AS (
            SELECT set_id, min(business_id) AS business_id_1, max(business_id) AS business_id_2
            FROM {WATCHED_SET_ITEMS} GROUP BY set_id HAVING count(*) = 2),
         visitors AS (
            SELECT set_id, user_id, count(*) AS n FROM {WATCHED_SET_ITEMS} JOIN {VISITS} USING (business_id) GROUP BY ALL)
    SELECT set_id, business_id_1, business_id_2, count(*) FILTER (n = 2) AS n_shared, count(n) AS n_either,
           n_shared / nullif(n_either, 0) AS similarity
    FROM pairs LEFT JOIN visitors USING (set_id) GROUP BY set_id, business_id_1, business_id_2"""

NEAREST_BUSINESSES = f"""
    SELECT a AS business_id, (row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b))::INTEGER AS rank,
           b AS neighbour_id, n_shared, similarity
    FROM {pairwise_jaccard_sql(VISITS)} QUALIFY rank <= 5"""

_ACTIVE_VISITS = (
    f"(SELECT * FROM {VISITS} QUALIFY count(*) OVER (PARTITION BY user_id) >= 7)"
)

SIMILAR_ACTIVE_USERS = f"""
    SELECT a AS user_id_1, b AS user_id_2, n_shared, similarity
    FROM {pairwise_jaccard_sql(_ACTIVE_VISITS, "user_id", "business_id")} WHERE a < b AND similarity >= 0.5"""

SIMILAR_BUSINESS_GROUPS = f"""
    WITH RECURSIVE
    links AS (SELECT a, b FROM {pairwise_jaccard_sql(VISITS)} WHERE similarity >= 0.5),
    reach(id, a) AS (SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links USING (a))
    SELECT id AS business_id, min(a) AS group_id, count(*) AS group_size FROM reach GROUP BY id"""

NEIGHBOUR_RECOMMENDATIONS = f"""
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id))::INTEGER AS rank,
           business_id, score
    FROM (SELECT user_id, b AS business_id, sum(similarity) AS score
          FROM {pairwise_jaccard_sql(VISITS)} JOIN {VISITS} AS own ON own.business_id = a WHERE similarity >= 0.5 GROUP BY ALL)
    ANTI JOIN {VISITS} USING (user_id, business_id)
    QUALIFY rank <= 10"""

REFRESHED_SIMILAR_BUSINESSES = f"""
    SELECT business_id_1, business_id_2, earlier.similarity AS old_similarity, later.similarity,
           CASE WHEN earlier.similarity IS NULL THEN 'inserted'
                WHEN later.similarity IS NULL THEN 'deleted'
                WHEN earlier.similarity <> later.similarity THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM ({_similar_businesses_sql(OLD_VISITS)}) AS earlier
    FULL JOIN ({SIMILAR_BUSINESSES}) AS later USING (business_id_1, business_id_2)"""
