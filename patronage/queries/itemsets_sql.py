"""DuckDB reference queries for frequent itemsets, association rules and rule-based recommendations."""

from patronage.queries.inputs_sql import (
    DELIVERED_VISITS,
    OLD_VISITS,
    VISITS,
    WATCHED_SET_ITEMS,
    csv_records,
    drop_null_ids,
)


def _mine_itemsets_sql(baskets: str) -> str:
    """Build a subquery that mines frequent itemsets per partition, extending them one item at a time.

    ``baskets`` has columns ``part, needed, basket, item``, where ``needed`` is the minimum support.
    The result has columns ``part, items, size, support``.
    """
    return f"""(
        WITH RECURSIVE
        held AS (SELECT DISTINCT part, needed, basket, item FROM ({baskets})),
        holders AS (SELECT part, needed, item, list(basket) AS who FROM held GROUP BY ALL HAVING count(*) >= needed),
        links AS (
            SELECT part, one.item AS last, two.item AS item
            FROM held AS one JOIN held AS two USING (part, needed, basket)
            WHERE one.item < two.item GROUP BY part, needed, one.item, two.item HAVING count(*) >= needed),
        grown(part, items, last, who) AS (
            SELECT part, [item], item, who FROM holders
            UNION ALL
            SELECT part, list_append(items, item), item, list_intersect(grown.who, holders.who)
            FROM grown JOIN links USING (part, last) JOIN holders USING (part, item)
            WHERE len(list_intersect(grown.who, holders.who)) >= needed)
        SELECT part, items, len(items)::INTEGER AS size, len(who) AS support FROM grown)"""


def _frequent_itemsets_sql(
    visits: str, support: int, basket: str = "user_id", item: str = "business_id"
) -> str:
    baskets = f"SELECT 0 AS part, {support} AS needed, {basket} AS basket, {item} AS item FROM {visits}"
    return f"SELECT items, size, support FROM {_mine_itemsets_sql(baskets)}"


def _support_sql(itemsets: str) -> str:
    """Build a subquery returning ``items, support`` for each distinct itemset with non-zero support."""
    return f"""(
        SELECT items, count(*) AS support
        FROM (SELECT items, user_id
              FROM (SELECT items, unnest(items) AS business_id FROM (SELECT DISTINCT items FROM {itemsets}))
              JOIN {VISITS} USING (business_id) GROUP BY items, user_id HAVING count(*) = len(items))
        GROUP BY items)"""


_ACTIVE_USER_LINES = f"(SELECT * FROM {csv_records('interaction_lines')} QUALIFY count(*) OVER (PARTITION BY user_id) > 12)"
_BUSINESS_SETS = _frequent_itemsets_sql(VISITS, 6)

DELIVERED_BUSINESS_SETS = _frequent_itemsets_sql(DELIVERED_VISITS, 6)

DELIVERED_USER_SETS = _frequent_itemsets_sql(
    DELIVERED_VISITS, 7, basket="business_id", item="user_id"
)

DELIVERED_ACTIVE_USER_SETS = _frequent_itemsets_sql(_ACTIVE_USER_LINES, 6)

FREQUENT_ITEMS = f"SELECT * FROM ({_BUSINESS_SETS}) WHERE size = 1"

FREQUENT_PAIRS = f"SELECT * FROM ({_BUSINESS_SETS}) WHERE size = 2"

BASKETS = f"""
    SELECT 'user' AS kind, user_id AS basket_id, list_sort(list(business_id)) AS items, count(*)::INTEGER AS size
    FROM {VISITS} GROUP BY user_id
    UNION ALL
    SELECT 'business', business_id, list_sort(list(user_id)), count(*)::INTEGER FROM {VISITS} GROUP BY business_id"""

WATCHED_SET_SUPPORT = f"""
    WITH watched AS (SELECT set_id, list_sort(list(business_id)) AS items FROM {WATCHED_SET_ITEMS} GROUP BY set_id)
    SELECT set_id, len(items)::INTEGER AS size, support FROM watched JOIN {_support_sql("watched")} USING (items)"""

CANDIDATE_TRIPLES = f"""
    WITH pairs AS (SELECT items[1] AS a, items[2] AS b FROM ({FREQUENT_PAIRS})),
         triples AS (
            SELECT [a, one.b, two.b] AS items FROM pairs AS one JOIN pairs AS two USING (a) WHERE one.b < two.b)
    SELECT items, coalesce(counted.support, 0) AS support, coalesce(counted.support, 0) >= 6 AS is_frequent
    FROM triples LEFT JOIN {_support_sql("triples")} AS counted USING (items)"""

_CHUNKED_BASKETS = f"""
    SELECT part, user_id AS basket, business_id AS item,
           ceil(10 * count(DISTINCT user_id) OVER (PARTITION BY part) / count(DISTINCT user_id) OVER ()) AS needed
    FROM (SELECT *, greatest(unicode(user_id), 0) % 2 AS part FROM {VISITS})"""

CHUNK_CANDIDATE_SETS = f"""
    WITH candidates AS (SELECT items, size, count(*)::INTEGER AS n_chunks FROM {_mine_itemsets_sql(_CHUNKED_BASKETS)} GROUP BY ALL)
    SELECT *, support >= 10 AS is_frequent FROM candidates JOIN {_support_sql("candidates")} USING (items)"""

ASSOCIATION_RULES = f"""
    WITH frequent AS ({_BUSINESS_SETS}),
         offered AS (
            SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, support
            FROM (SELECT items, support, unnest(items) AS consequent FROM frequent WHERE size > 1))
    SELECT antecedent, consequent, offered.support, offered.support / given.support AS confidence,
           confidence * (SELECT count(DISTINCT user_id) FROM {VISITS}) / alone.support AS lift
    FROM offered JOIN frequent AS given ON given.items = antecedent JOIN frequent AS alone ON alone.items = [consequent]
    WHERE 5 * offered.support >= 4 * given.support"""

CLOSED_AND_MAXIMAL_SETS = f"""
    WITH frequent AS ({_BUSINESS_SETS}),
         supersets AS (
            SELECT small.items, max(large.support) AS highest
            FROM frequent AS small
            JOIN (SELECT *, unnest(items) AS member FROM frequent) AS large ON member = small.items[1]
            WHERE large.size > small.size AND list_has_all(large.items, small.items) GROUP BY ALL)
    SELECT items, size, support, highest IS NULL AS is_maximal
    FROM frequent LEFT JOIN supersets USING (items) WHERE highest IS DISTINCT FROM support"""

_YEARLY_BASKETS = f"""
    SELECT year(seen_on)::INTEGER AS part, 3 AS needed, user_id AS basket, business_id AS item
    FROM {drop_null_ids("interactions")} WHERE seen_on IS NOT NULL"""

FREQUENT_SETS_BY_YEAR = f"SELECT part AS seen_year, items, size, support FROM {_mine_itemsets_sql(_YEARLY_BASKETS)}"

RULE_RECOMMENDATIONS = f"""
    WITH visits AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS n FROM {VISITS}),
         strong AS (
            SELECT one.business_id AS because_of, two.business_id, count(*) / max(one.n) AS confidence
            FROM visits AS one JOIN visits AS two USING (user_id) WHERE one.business_id <> two.business_id
            GROUP BY ALL HAVING count(*) >= 6 AND confidence >= 0.5),
         offers AS (
            SELECT user_id, strong.* FROM strong JOIN visits ON visits.business_id = because_of
            QUALIFY row_number() OVER (PARTITION BY user_id, strong.business_id
                                       ORDER BY confidence DESC, because_of) = 1)
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, business_id))::INTEGER AS rank,
           business_id, confidence, because_of
    FROM offers ANTI JOIN visits USING (user_id, business_id) QUALIFY rank <= 5"""

REFRESHED_FREQUENT_SETS = f"""
    SELECT items, later.support, earlier.support AS stored_support
    FROM ({_BUSINESS_SETS}) AS later LEFT JOIN ({_frequent_itemsets_sql(OLD_VISITS, 6)}) AS earlier USING (items)"""
