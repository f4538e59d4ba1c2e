"""Brute-force DuckDB reference SQL for the corpus queries, or for their model-independent parts."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS_CTE = f"split AS (SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents)"


def _windows_cte(window_size: int) -> str:
    """Build the ``placed`` CTE: each word in ``split`` with the n-gram of up to ``window_size`` words it starts."""
    return f"""
    placed AS (
        SELECT *, string_agg(word, ' ')
                  OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING) AS gram
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM split))"""


def _covered_positions_cte(window_size: int, partition_by: str) -> str:
    """Build the ``covered`` CTE: word positions in windows that repeat within a ``partition_by`` group."""
    return f"""{_windows_cte(window_size)},
    repeats AS (
        SELECT doc_id, place AS start FROM placed WHERE place + {window_size - 1} <= n
        QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + {window_size})) AS place FROM repeats)"""


COSINE_COMPONENTS = """
WITH RECURSIVE
    usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
        WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END),
    reach(vec_id, reached) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT links.other, reached FROM reach JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE {_WORDS_CTE}, {_windows_cte(5)},
    shingles AS (
        SELECT DISTINCT doc_id, translate(gram, {_LOWERCASE_TRANSLATE_ARGS}) AS shingle FROM placed WHERE place = 1 OR place + 4 <= n),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT common.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT links.other, reached FROM reach JOIN links USING (doc_id))
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL"""

BASE_QUALITY_MEASURES = f"""
WITH {_WORDS_CTE}, {_covered_positions_cte(5, "doc_id, gram")},
    lined AS (
        SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
        FROM split)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_id
        FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < stored_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN stored_id END AS refers_to
FROM payloads"""

URL_RULE_MATCHES = f"""
WITH rules(verdict, rule_host, rule_path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
               ('allow', 'org', '/fr/')),
    parsed AS (
        SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

REPEAT_REMOVALS = f"""
WITH {_WORDS_CTE}, {_covered_positions_cte(35, "gram")},
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

GRID_DEVIATIONS = """
WITH entries AS (
        SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
               floor(1024 * unnest(embedding)::DOUBLE)::BIGINT + 100000 AS x
        FROM embeddings WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)),
    totals AS (SELECT axis, count(*) AS n, sum(x) AS total FROM entries GROUP BY axis)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM entries JOIN totals USING (axis) GROUP BY ALL"""
