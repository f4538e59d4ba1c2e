"""Predict ratings with mean baselines and user- or item-based collaborative filtering.

``ratings`` holds valid ``user_id, business_id, stars`` rows. Each row of ``requests`` identifies a user and
a business, and is returned with its original columns plus a ``prediction``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import TIE_DECIMALS, clamp, desc_rounded
from patronage.functions.sets import jaccard_index
from patronage.operators.correlation import (
    compare_with_holders,
    correlate_with_rated,
    correlate_with_raters,
)
from patronage.operators.jaccard import with_hot_overlap, with_hot_patterns
from patronage.operators.overlap import CROWDED
from patronage.operators.prepare import PAIR_KEY, distinct_keys
from patronage.plans.joins import lookup_join, semi_join, spread_join, triangle_join
from patronage.plans.lineage import materialize, materialize_measured, union_all
from patronage.plans.ranking import top_k

# Cold-start predictions, the weight of an uncorrelated business, and the rating scale.
UNKNOWN_USER_STARS = 2.7
UNKNOWN_PAIR_STARS = 2.5
DEFAULT_WEIGHT = 2.5
STAR_RANGE = (0.0, 5.0)

# Weighted sums this close to zero carry no information.
_HAS_NONZERO_SUMS = "abs(weighted) > 1e-9 AND abs(weights) > 1e-9"


def with_baseline_from_means(
    df: DataFrame, default: float = UNKNOWN_PAIR_STARS
) -> DataFrame:
    """Add ``baseline``, the first non-null of ``business_mean``, ``user_mean`` and ``default``, and its ``basis``."""
    basis = """
        CASE WHEN business_mean IS NOT NULL THEN 'business'
             WHEN user_mean IS NOT NULL THEN 'user'
             ELSE 'default' END AS basis"""
    return df.selectExpr(
        "*", f"coalesce(business_mean, user_mean, double({default})) AS baseline", basis
    )


def with_baseline(
    ratings: DataFrame, requests: DataFrame, default: float = UNKNOWN_PAIR_STARS
) -> DataFrame:
    """Add ``user_mean`` and ``business_mean`` (null without ratings), then apply :func:`with_baseline_from_means`."""
    return with_baseline_from_means(
        _with_mean(ratings, _with_mean(ratings, requests, "user"), "business"), default
    )


def predict_user_mean(
    ratings: DataFrame, requests: DataFrame, default: float = UNKNOWN_USER_STARS
) -> DataFrame:
    """Predict the user's mean rating, or ``default`` for an unknown user."""
    enriched = _with_mean(ratings, requests, "user")
    return enriched.selectExpr(
        *requests.columns, f"nvl(user_mean, double({default})) AS prediction"
    )


def predict_baseline(
    ratings: DataFrame, requests: DataFrame, default: float = UNKNOWN_PAIR_STARS
) -> DataFrame:
    """Predict the business mean, falling back to the user mean and then ``default``; ``basis`` records the source."""
    return with_baseline(ratings, requests, default).selectExpr(
        *requests.columns, "baseline AS prediction", "basis"
    )


def predict_user_based(
    ratings: DataFrame,
    requests: DataFrame,
    default: float = UNKNOWN_USER_STARS,
    bounds: tuple[float, float] = STAR_RANGE,
) -> DataFrame:
    """Predict the user's mean plus the correlation-weighted average of the business's mean-centred ratings.

    ``ratings`` must have one row per pair. All raters are considered, but a non-zero weight requires two
    co-rated businesses, so users are never compared solely because they rated the same hot business.
    """
    ratings = materialize(ratings)
    sums = (
        correlate_with_raters(ratings, distinct_keys(requests, *PAIR_KEY))
        .groupBy(PAIR_KEY)
        .agg(
            F.expr("sum(weight * deviation) AS weighted"),
            F.expr("sum(abs(weight)) AS weights"),
        )
    )
    enriched = _with_mean(
        ratings,
        lookup_join(requests, sums.where(_HAS_NONZERO_SUMS), PAIR_KEY, "left"),
        "user",
    )
    prediction = F.coalesce(
        clamp("user_mean + weighted / weights", bounds),
        "user_mean",
        F.lit(float(default)),
    )
    return enriched.select(*requests.columns, prediction.alias("prediction"))


def predict_item_based(
    ratings: DataFrame, requests: DataFrame, default_weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Predict the absolute value of the mean of the user's other ratings, weighted by correlation with the business.

    Duplicate ratings of a pair are summed, and that sum is counted once per rating. Uncorrelated businesses
    get ``default_weight``. Most are uncorrelated, so their contribution is derived from per-user totals
    and only the correlated ones are joined. Falls back to the baseline when there are no terms.
    """
    pair_totals = materialize(
        ratings.groupBy(PAIR_KEY).agg(
            F.expr("sum(stars) AS stars"), F.expr("count(*) AS n")
        )
    )
    request_keys = distinct_keys(requests, *PAIR_KEY)
    correlated = correlate_with_rated(pair_totals, request_keys, "n").where(
        "weight <> 0 AND neighbour_id <> business_id"
    )
    target_ratings = pair_totals.join(request_keys, PAIR_KEY, "left_semi").selectExpr(
        *PAIR_KEY, "stars", "n", "0D AS weight"
    )
    sums = (
        target_ratings.union(correlated.select(target_ratings.columns))
        .groupBy(PAIR_KEY)
        .agg(
            F.expr("sum(n * stars * weight) AS joined_weighted"),
            F.expr("sum(n * abs(weight)) AS joined_weights"),
            F.expr("sum(n * stars) AS joined_stars"),
            F.expr("sum(n) AS joined_n"),
        )
    )
    user_stats = pair_totals.groupBy("user_id").agg(
        F.expr("sum(n * stars) AS all_stars"),
        F.expr("sum(n) AS all_n"),
        F.expr("sum(stars) / sum(n) AS user_mean"),
    )
    business_means = pair_totals.groupBy("business_id").agg(
        F.expr("sum(stars) / sum(n) AS business_mean")
    )
    enriched = lookup_join(
        lookup_join(requests, sums, PAIR_KEY, "left"), user_stats, "user_id", "left"
    ).selectExpr(
        "*",
        f"nvl(joined_weighted, 0) + double({default_weight}) * (all_stars - nvl(joined_stars, 0)) AS weighted",
        f"nvl(joined_weights, 0) + double({abs(default_weight)}) * (all_n - nvl(joined_n, 0)) AS weights",
    )
    enriched = with_baseline_from_means(
        lookup_join(enriched, business_means, "business_id", "left")
    )
    prediction = f"if(business_mean IS NOT NULL AND {_HAS_NONZERO_SUMS}, abs(weighted / weights), baseline) AS prediction"
    return enriched.selectExpr(*requests.columns, prediction)


def item_neighbours(
    ratings: DataFrame, requests: DataFrame, default_weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Explain item-based predictions: ``user_id, business_id, neighbour_id, stars, n_common, weight``.

    There is a row for every other business that the user rated, if the requested one has a rating.
    ``ratings`` has one row per pair.
    """
    neighbours = _find_neighbour_businesses(
        materialize(ratings),
        materialize(distinct_keys(requests, *PAIR_KEY)),
        min_common=0,
    )
    weight = f"nvl(nullif(pearson, 0), double({default_weight})) AS weight"
    return neighbours.selectExpr(*PAIR_KEY, "neighbour_id", "stars", "n_common", weight)


def predict_from_top_neighbours(
    ratings: DataFrame, requests: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Predict the weighted mean of the user's ratings of the ``k`` most positively correlated businesses.

    Falls back to the baseline, and also adds ``n_neighbours``. ``ratings`` must have one row per pair.
    """
    ratings = materialize(ratings)
    correlated = correlate_with_rated(
        ratings, distinct_keys(requests, *PAIR_KEY)
    ).where("neighbour_id <> business_id")
    neighbours = correlated.where(
        f"n_common >= {min_common} AND round(weight, {TIE_DECIMALS}) > 0"
    )
    top_neighbours = top_k(
        neighbours, PAIR_KEY, [desc_rounded("weight"), "neighbour_id"], k
    )
    return _predict_weighted_mean(
        ratings,
        requests,
        top_neighbours.selectExpr(
            *PAIR_KEY, "1 AS n", "weight", "weight * stars AS weighted"
        ),
    )


def predict_by_overlap(
    ratings: DataFrame, requests: DataFrame, hot_threshold: int = CROWDED
) -> DataFrame:
    """Predict the mean of the user's other ratings, weighted by the Jaccard similarity of the businesses' raters.

    Falls back to the baseline, and also adds ``n_neighbours``. ``ratings`` must have one row per pair.
    Each request is compared with every business its user rated, unless that user's request and rating
    counts both exceed ``hot_threshold``.
    """
    ratings, request_keys = materialize(ratings), materialize(
        distinct_keys(requests, *PAIR_KEY)
    )
    heavy_requesters, heavy_raters = (
        df.groupBy("user_id").count().where(f"count > {hot_threshold}")
        for df in (request_keys, ratings)
    )
    skewed_users, n_skewed_users = materialize_measured(
        heavy_requesters.join(heavy_raters, "user_id", "left_semi")
    )
    terms = []
    if n_skewed_users:
        terms.append(
            _overlaps_by_pattern(
                ratings,
                request_keys.join(skewed_users, "user_id", "left_semi"),
                hot_threshold,
            )
        )
        request_keys = materialize(
            request_keys.join(skewed_users, "user_id", "left_anti")
        )
    overlaps = _find_neighbour_businesses(ratings, request_keys, 1).withColumn(
        "weight", jaccard_index("n_common", "size_a", "size_b")
    )
    terms.append(
        overlaps.selectExpr(*PAIR_KEY, "1 AS n", "weight", "weight * stars AS weighted")
    )
    return _predict_weighted_mean(ratings, requests, union_all(terms))


def _find_neighbour_businesses(
    ratings: DataFrame, request_keys: DataFrame, min_common: int
) -> DataFrame:
    """Compare each requested business with the user's other businesses that share at least ``min_common`` raters."""
    rating_vectors = ratings.selectExpr(
        "business_id AS set_id", "user_id AS element", "stars AS value"
    )
    compared = compare_with_holders(
        rating_vectors,
        request_keys.selectExpr("business_id AS a", "user_id AS element"),
        min_common,
    )
    column_mapping = {
        "element": "user_id",
        "a": "business_id",
        "b": "neighbour_id",
        "value": "stars",
    }
    return compared.where("a <> b").withColumnsRenamed(column_mapping)


def _overlaps_by_pattern(
    ratings: DataFrame, request_keys: DataFrame, hot_threshold: int
) -> DataFrame:
    """Return the ``n, weight, weighted`` terms for each request without enumerating all of its user's businesses.

    A hot user who rated nearly everything makes all businesses overlap. That part of a weight depends only on
    the two businesses' sizes and hot-user patterns, so it is pre-aggregated by size and pattern. Correction
    terms are then added for pairs that also share a non-hot user.
    """
    members = with_hot_patterns(
        ratings.selectExpr("business_id AS set_id", "user_id AS element", "stars"),
        hot_threshold,
    )
    rated = members.withColumnsRenamed(
        {"element": "user_id", "set_id": "business_id", "pattern": "pattern_b"}
    )
    rated = rated.drop("fingerprint")
    businesses = rated.selectExpr(
        "business_id", "size AS own_size", "pattern_b AS pattern_a"
    ).distinct()
    request_keys = materialize(lookup_join(request_keys, businesses, "business_id"))

    terms = with_hot_overlap(
        union_all(
            [
                _hot_user_overlaps(rated, request_keys),
                _non_hot_user_overlaps(rated, request_keys),
            ],
            pad=True,
        ),
        members,
    )
    terms = terms.withColumn("n_shared", F.expr("if(is_itself, 0, n_hot + n_ordinary)"))
    hot_jaccard, full_jaccard = (
        jaccard_index(shared, "size", "own_size") for shared in ("n_hot", "n_shared")
    )
    neighbour_count = F.expr(
        "if(n_shared IS NULL, n_alike * int(n_hot > 0), int(n_shared > 0) - int(n_hot > 0))"
    )
    terms = terms.withColumns(
        {
            "n": neighbour_count,
            "overlap": F.nvl(full_jaccard - hot_jaccard, hot_jaccard),
        }
    )
    return terms.selectExpr(
        *PAIR_KEY,
        "n",
        "overlap * nvl(n_alike, 1) AS weight",
        "overlap * stars AS weighted",
    )


def _hot_user_overlaps(rated: DataFrame, request_keys: DataFrame) -> DataFrame:
    """Join each request to the count and total stars of its user's businesses, grouped by size and pattern."""
    pattern_totals = rated.where("pattern_b <> 0").groupBy(
        "user_id", "size", "pattern_b"
    )
    pattern_totals = materialize(
        pattern_totals.agg(F.expr("count(*) AS n_alike"), F.expr("sum(stars) AS stars"))
    )
    return spread_join(
        request_keys.where("pattern_a <> 0"), pattern_totals, ["user_id"]
    )


def _non_hot_user_overlaps(rated: DataFrame, request_keys: DataFrame) -> DataFrame:
    """Join each request to its user's businesses that are the requested one or share a non-hot rater with it."""
    non_hot = rated.where("heat = 0").select(PAIR_KEY)
    shared_counts = (
        spread_join(
            semi_join(non_hot, request_keys, "business_id"),
            non_hot.toDF("user_id", "neighbour_id"),
            ["user_id"],
        )
        .where("business_id <> neighbour_id")
        .groupBy("business_id", "neighbour_id")
        .agg(F.expr("count(*) AS n_ordinary"))
    )
    self_pairs = request_keys.selectExpr(
        "business_id", "business_id AS neighbour_id", "0L AS n_ordinary"
    ).distinct()
    user_ratings = rated.withColumnRenamed("business_id", "neighbour_id")
    business_pairs = materialize(shared_counts.unionByName(self_pairs))
    joined = triangle_join(
        request_keys,
        user_ratings,
        "user_id",
        business_pairs,
        "business_id",
        via="neighbour_id",
    )
    return joined.withColumn("is_itself", F.expr("business_id = neighbour_id")).drop(
        "neighbour_id", "heat"
    )


def _with_mean(ratings: DataFrame, requests: DataFrame, entity: str) -> DataFrame:
    means = ratings.groupBy(f"{entity}_id").agg(F.expr(f"avg(stars) AS {entity}_mean"))
    return lookup_join(requests, means, f"{entity}_id", "left")


def _predict_weighted_mean(
    ratings: DataFrame, requests: DataFrame, terms: DataFrame
) -> DataFrame:
    """Aggregate each pair's ``n, weight, weighted`` terms into a weighted mean, or the baseline if no neighbours."""
    sums = terms.groupBy(PAIR_KEY).agg(
        F.expr("int(sum(n)) AS n_neighbours"),
        F.expr("try_divide(sum(weighted), sum(weight)) AS weighted_mean"),
    )
    enriched = with_baseline(
        ratings, lookup_join(requests, sums.where("n_neighbours > 0"), PAIR_KEY, "left")
    )
    return enriched.selectExpr(
        *requests.columns,
        "nvl(n_neighbours, 0) AS n_neighbours",
        "nvl(weighted_mean, baseline) AS prediction",
    )
