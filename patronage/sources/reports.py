"""Write text reports in parallel, each as a directory of part files to be read in file name order.

Existing output is never overwritten, so the output path must not exist.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.numeric import to_plain_decimal_sql
from patronage.plans.lineage import union_all

# Report header lines.
MEANS_HEADER = "state,stars"
SIMILAR_PAIRS_HEADER = "business_id_1, business_id_2, similarity"
PREDICTIONS_HEADER = "user_id, business_id, prediction"
RATINGS_HEADER = "user_id,business_id,stars"
CANDIDATES_HEADING = "Candidates:"
FREQUENT_HEADING = "Frequent Itemsets:"


def write_profile_json(profile: DataFrame, path: str) -> None:
    """Write the single-row review profile as a JSON object, with its top-N lists as ``[id, count]`` pairs."""
    to_pair_expr = "entry -> array(cast(entry.id AS variant), cast(entry.n AS variant))"
    fields = (
        (
            f"transform({name}, {to_pair_expr}) AS {name}"
            if dtype.startswith("array")
            else name
        )
        for name, dtype in profile.dtypes
    )
    _write_lines(
        profile,
        f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))",
        path,
    )


def write_means_csv(ranked_means: DataFrame, path: str) -> None:
    """Write ``state,stars`` ordered by ``rank``. A null state becomes an empty field; an empty string is quoted."""
    csv_options = (
        "map('ignoreLeadingWhiteSpace', 'false', 'ignoreTrailingWhiteSpace', 'false')"
    )
    _write_lines(
        ranked_means,
        f"to_csv(struct(state, stars), {csv_options})",
        path,
        ["rank"],
        MEANS_HEADER,
    )


def write_similar_pairs(pairs: DataFrame, path: str) -> None:
    """Write lines like ``a, b, 0.5``, ordered by both business ids."""
    line_expr = "concat_ws(', ', business_id_1, business_id_2, similarity)"
    _write_lines(
        pairs, line_expr, path, ["business_id_1", "business_id_2"], SIMILAR_PAIRS_HEADER
    )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write lines like ``user,business,3.5``, in no particular order."""
    _write_lines(
        predictions,
        "concat_ws(',', user_id, business_id, prediction)",
        path,
        header=PREDICTIONS_HEADER,
    )


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write unordered lines like ``user,business,4.0``, the input format of the prediction jobs."""
    line_expr = f"concat_ws(',', user_id, business_id, {to_plain_decimal_sql('stars')})"
    _write_lines(ratings, line_expr, path, header=RATINGS_HEADER)


def write_betweenness(ranked_edges: DataFrame, path: str) -> None:
    """Write lines like ``('a', 'b'), 4.5``, ordered by ``rank``."""
    _write_lines(
        ranked_edges,
        """format_string("('%s', '%s'), %s", src, dst, betweenness)""",
        path,
        ["rank"],
    )


def write_communities(communities: DataFrame, path: str) -> None:
    """Write lines like ``'a', 'b'``, ordered by community size and then by members."""
    _write_lines(
        communities,
        """concat("'", array_join(members, "', '"), "'")""",
        path,
        ["size", "community"],
    )


def write_itemset_report(
    candidates: DataFrame, frequent_itemsets: DataFrame, path: str
) -> None:
    """Write the candidate and frequent itemsets as two sections.

    Each section has one paragraph per itemset size, with one line like ``('a, b')`` per itemset, ordered by items.
    """
    itemsets = union_all(
        section_df.selectExpr(f"{index} AS section", "size(items) AS size", "items")
        for index, section_df in enumerate([candidates, frequent_itemsets])
    )
    blank_lines = (
        itemsets.where("size > 1")
        .selectExpr("section", "size", "'' AS line")
        .distinct()
    )
    headings = itemsets.sparkSession.sql(
        f"VALUES (0, 0, '{CANDIDATES_HEADING}'), (1, -1, ''), (1, 0, '{FREQUENT_HEADING}') AS t(section, size, line)"
    )
    line_expr = """nvl(line, concat("('", array_join(items, ', '), "')"))"""
    _write_lines(
        union_all([headings, blank_lines, itemsets], pad=True),
        line_expr,
        path,
        ["section", "size", "items"],
    )


def _write_lines(
    df: DataFrame,
    line_expr: str,
    path: str,
    order_by: Sequence[str] = (),
    header: str | None = None,
) -> None:
    lines = df.selectExpr("true AS is_body", *order_by, f"{line_expr} AS value")
    if header is not None:
        header_df = df.sparkSession.sql(
            "SELECT false AS is_body, :header AS value", {"header": header}
        )
        lines = header_df.unionByName(lines, allowMissingColumns=True)
    if order_by:
        lines = lines.orderBy("is_body", *order_by)
    lines.select("value").write.text(path)
