"""Approximate review statistics using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from patronage.functions.numeric import is_finite
from patronage.operators.prepare import unpivot_ids, distinct_keys

_MERGE_SALT_BUCKETS = 256


def estimate_audience(
    reviews: DataFrame, businesses: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct counts ``state, n_users, n_businesses`` using theta sketches of ``2 ** precision`` hashes.

    The standard error is ``2 ** (-precision / 2)``, 0.8% by default. The sketch keeps the smallest
    hashes, so estimates are unaffected by duplicates or row order.
    """
    matched = reviews.join(
        distinct_keys(businesses, "business_id", "state"), "business_id"
    )
    metric_columns = {"n_users": "user_id", "n_businesses": "business_id"}
    partial_sketches = _salted_group_by(matched, "state").agg(
        *(
            F.expr(f"theta_sketch_agg({column}, {precision}) AS {name}")
            for name, column in metric_columns.items()
        )
    )
    return partial_sketches.groupBy("state").agg(
        *(
            F.expr(
                f"theta_sketch_estimate(theta_union_agg({name}, {precision})) AS {name}"
            )
            for name in metric_columns
        )
    )


def heavy_hitters(reviews: DataFrame, share: float = 0.002) -> DataFrame:
    """Return ``kind, id, n_estimate`` for all ids with at least ``share`` of their kind's rows, none below half that.

    A frequent-items sketch with ``20 / share`` counters has an error below a quarter of ``share``,
    so a threshold at three quarters of ``share`` is guaranteed to separate the two groups.
    """
    n_counters = math.ceil(20 / share)
    partial_sketches = _salted_group_by(unpivot_ids(reviews), "kind").agg(
        F.expr("count(*) AS n"),
        F.expr(f"approx_top_k_accumulate(id, {n_counters}) AS sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {math.ceil(2 / share)})"
    merged = partial_sketches.groupBy("kind").agg(
        F.expr("sum(n) AS total"), F.expr(f"{top_k_expr} AS leaders")
    )
    top_ids = merged.selectExpr("kind", "total", "inline(leaders) AS (id, n_estimate)")
    return top_ids.where(f"n_estimate >= double({0.75 * share}) * total").drop("total")


def text_length_quantiles(
    reviews: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Return text length percentiles as ``stars, percent, n, n_characters``; rank error is at most ``n / accuracy``."""
    fractions = ", ".join(f"{percent} / 100" for percent in percents)
    summaries = (
        reviews.where(is_finite("stars"))
        .where("text IS NOT NULL")
        .groupBy("stars")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"percentile_approx(length(text), array({fractions}), {accuracy}) AS lengths"
            ),
        )
    )
    quantiles = f"inline(arrays_zip(array({', '.join(map(str, percents))}), lengths)) AS (percent, n_characters)"
    return summaries.selectExpr("stars", "n", quantiles).select(
        "stars", "percent", "n", "n_characters"
    )


def _salted_group_by(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` and a salt, so that partial sketches are not all merged in a single task."""
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_SALT_BUCKETS).groupBy(
        key, "lane"
    )
