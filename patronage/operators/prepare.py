"""Clean and reshape visits and ratings for mining. Ids are never trimmed or case-folded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import is_finite
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize

PAIR_KEY = ["user_id", "business_id"]


def to_interactions(
    df: DataFrame, user: str, item: str, rating: str | None = None
) -> DataFrame:
    """Any table as ``user_id, business_id[, stars]``; swap the arguments to swap the roles."""
    columns = [
        F.col(user).cast("string").alias("user_id"),
        F.col(item).cast("string").alias("business_id"),
    ]
    if rating is not None:
        columns.append(F.col(rating).try_cast("double").alias("stars"))
    return df.select(columns)


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``business_id``."""
    return df.where("user_id IS NOT NULL AND business_id IS NOT NULL")


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and finite ``stars``; 0 is a valid rating."""
    return drop_null_ids(df).where(is_finite("stars"))


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    return (
        df.select(*columns)
        .where(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        .distinct()
    )


def unpivot_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot non-null user and business ids into ``kind, id, columns...`` rows, so one pass covers both."""
    stack_expr = "stack(2, 'user', user_id, 'business', business_id) AS (kind, id)"
    return df.selectExpr(stack_expr, *columns).where("id IS NOT NULL")


def filter_active(
    df: DataFrame, key: str, more_than: int, weight: str = "1"
) -> DataFrame:
    """Keep rows whose ``key`` has strictly more than ``more_than`` rows, and add that count as ``n_rows``.

    ``weight`` is a SQL expression for the number of rows that each input row represents.
    """
    active_keys = (
        df.groupBy(key)
        .agg(F.expr(f"sum({weight}) AS n_rows"))
        .where(f"n_rows > {more_than}")
    )
    return lookup_join(df, active_keys, key)


def active_pairs(visits: DataFrame, more_than: int) -> DataFrame:
    """Distinct ``user_id, business_id, user_rows`` of users with more than ``more_than`` visits, repeats counted."""
    pair_counts = materialize(drop_null_ids(visits).groupBy(PAIR_KEY).count())
    return filter_active(pair_counts, "user_id", more_than, weight="count").selectExpr(
        *PAIR_KEY, "n_rows AS user_rows"
    )


def collect_baskets(df: DataFrame, key: str, item: str) -> DataFrame:
    """Return ``basket_id, items, size`` with the distinct items of each key in ascending order.

    Intended for export, since each basket must fit in one row. No operator requires this format as input.
    """
    grouped = distinct_keys(df, key, item).groupBy(F.col(key).alias("basket_id"))
    return grouped.agg(
        F.expr(f"sort_array(collect_list({item})) AS items"),
        F.expr("int(count(*)) AS size"),
    )


def aggregate_ratings(ratings: DataFrame, order_by: str | None = None) -> DataFrame:
    """Aggregate to one row per user and business with ``n_ratings``, ``last_stars`` and ``sum_stars``.

    By default, the latest rating is determined by ``delivery`` (if that column exists) and then ``line_no``.
    """
    order_by = order_by or (
        "struct(delivery, line_no)" if "delivery" in ratings.columns else "line_no"
    )
    return ratings.groupBy(PAIR_KEY).agg(
        F.expr("count(*) AS n_ratings"),
        F.expr(f"max_by(stars, {order_by}) AS last_stars"),
        F.expr("sum(stars) AS sum_stars"),
    )


def current_ratings(ratings: DataFrame, order_by: str | None = None) -> DataFrame:
    """``user_id, business_id, stars`` with the latest usable rating of each pair."""
    aggregated = aggregate_ratings(filter_valid_ratings(ratings), order_by)
    return aggregated.selectExpr(*PAIR_KEY, "last_stars AS stars")
