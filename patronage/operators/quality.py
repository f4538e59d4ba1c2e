"""Compute data quality metrics for input tables before mining."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.prepare import distinct_keys
from patronage.plans.lineage import union_all


def audit_inputs(tables: Mapping[str, DataFrame], businesses: DataFrame) -> DataFrame:
    """Return one row per table with counts of rows, null ids, duplicate pairs, unmatched businesses and invalid stars.

    Stars are invalid when null, NaN or outside 0 to 5; that count is null for a table without a ``stars`` column.
    """
    known_businesses = distinct_keys(businesses, "business_id").withColumn(
        "listed", F.lit(True)
    )
    return union_all(
        _compute_quality_metrics(table, known_businesses).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    )


def _compute_quality_metrics(
    table: DataFrame, known_businesses: DataFrame
) -> DataFrame:
    has_stars = "stars" in table.columns
    is_invalid = "(stars BETWEEN 0 AND 5) IS NOT TRUE" if has_stars else "false"
    per_pair = table.groupBy("user_id", "business_id").agg(
        F.expr("count(*) AS n"), F.expr(f"count_if({is_invalid}) AS bad")
    )
    has_both_ids = "user_id IS NOT NULL AND business_id IS NOT NULL"
    per_business = per_pair.groupBy("business_id").agg(
        F.expr("sum(n) AS n"),
        F.expr(f"sum(if({has_both_ids}, 0, n)) AS null_id"),
        F.expr(f"sum(if({has_both_ids}, n - 1, 0)) AS repeated"),
        F.expr("sum(bad) AS bad"),
    )
    return per_business.join(known_businesses, "business_id", "left").selectExpr(
        "nvl(sum(n), 0) AS n_rows",
        "nvl(sum(null_id), 0) AS n_null_id",
        "nvl(sum(repeated), 0) AS n_repeated",
        "nvl(sum(n) FILTER (WHERE business_id IS NOT NULL AND listed IS NULL), 0) AS n_unlisted",
        f"if({has_stars}, nvl(sum(bad), 0), NULL) AS n_bad_stars",
    )
