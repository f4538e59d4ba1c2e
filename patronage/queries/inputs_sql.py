"""DuckDB subqueries that parse and clean the inputs for the other ``*_sql`` modules."""

_JSON_TYPES = {
    "VARCHAR": "'NULL', 'VARCHAR'",
    "BIGINT": "'NULL', 'BIGINT', 'UBIGINT'",
    "DOUBLE": "'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def json_lines(table: str, **fields: str) -> str:
    """Build a subquery that parses each JSON line of ``table`` into ``line_no, loaded`` and the given typed fields."""
    type_checks = " AND ".join(
        f"coalesce(json_type(doc, '$.{name}'), 'NULL') IN ({_JSON_TYPES[sql_type]})"
        for name, sql_type in fields.items()
    )
    select_list = ", ".join(
        f"CASE WHEN loaded THEN try_cast(json_extract_string(doc, '$.{name}') AS {sql_type}) END AS {name}"
        for name, sql_type in fields.items()
    )
    return f"""(
        SELECT line_no, loaded, {select_list}
        FROM (SELECT *, json_type(doc) = 'OBJECT' AND {type_checks} AS loaded
              FROM (SELECT line_no, CASE WHEN json_valid(raw_line) THEN raw_line ELSE 'null' END AS doc
                    FROM {table})))"""


def csv_lines(table: str) -> str:
    """``line_no, user_id, business_id, stars`` for every line of ``table``."""
    return rf"""(
        SELECT line_no, parts[1] AS user_id, coalesce(parts[2], '') AS business_id,
               CASE WHEN regexp_full_match(parts[3], '-?[0-9]+(\.[0-9]+)?')
                    THEN try_cast(parts[3] AS DOUBLE) END AS stars
        FROM (SELECT line_no, string_split(raw_line, ',') AS parts FROM {table}))"""


def csv_records(table: str) -> str:
    """Build a subquery over :func:`csv_lines` that drops headers and rows with a missing id."""
    return f"(SELECT * FROM {csv_lines(table)} WHERE user_id NOT IN ('', 'user_id') AND business_id <> '')"


def drop_null_ids(source: str) -> str:
    """Build a subquery that drops rows with a null ``user_id`` or ``business_id``."""
    return f"(SELECT * FROM {source} WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"


def distinct_pairs(source: str) -> str:
    """The distinct ``user_id, business_id`` pairs."""
    return f"(SELECT DISTINCT user_id, business_id FROM {drop_null_ids(source)})"


def valid_ratings(source: str) -> str:
    """Build a subquery for the rows with non-null ids and finite ``stars``."""
    return f"(SELECT * FROM {drop_null_ids(source)} WHERE isfinite(stars))"


def latest_ratings(source: str) -> str:
    """Build a subquery for the latest valid rating of each user-business pair, by ``line_no``."""
    return f"(SELECT user_id, business_id, arg_max(stars, line_no) AS stars FROM {valid_ratings(source)} GROUP BY ALL)"


def unpivot_ids(source: str) -> str:
    """Build a subquery that unpivots the user and business ids into ``kind, id``, one row per non-null id."""
    return f"""(
        SELECT 'user' AS kind, user_id AS id, * FROM {source} WHERE user_id IS NOT NULL
        UNION ALL SELECT 'business', business_id, * FROM {source} WHERE business_id IS NOT NULL)"""


VISITS = distinct_pairs("interactions")
OLD_VISITS = distinct_pairs(
    "(SELECT * FROM interactions WHERE seen_on IS NULL OR seen_on < DATE '2023-07-01')"
)
DELIVERED_VISITS = distinct_pairs(csv_records("interaction_lines"))
WATCHED_SET_ITEMS = """(
    SELECT DISTINCT * FROM (SELECT set_id, unnest(business_ids) AS business_id FROM watched_sets)
    WHERE business_id IS NOT NULL)"""
