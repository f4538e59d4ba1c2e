"""Exact review statistics. Reviews are aggregated before any join, so each hot key reduces to one row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import finite_or_null, desc_rounded, is_finite
from patronage.operators.prepare import distinct_keys
from patronage.plans.joins import fits_broadcast, lookup_join, salted_join
from patronage.plans.ranking import top_k, with_global_row_number

# Businesses with more reviews than this are salted across several join tasks.
_REVIEWS_PER_SHARD = 50_000


def count_useful() -> Column:
    """Return an aggregate that counts reviews with at least one useful vote."""
    return F.expr("count_if(useful > 0)")


def count_with_stars(stars: float = 5.0) -> Column:
    """Return an aggregate that counts reviews with exactly this rating."""
    return F.expr(f"count_if(stars = {stars})")


def max_text_length(column: str = "text") -> Column:
    """Return an aggregate for the maximum text length in code points."""
    return F.max(F.length(column))


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Count the rows for each non-null key, returning ``key, n``."""
    return df.where(f"{key} IS NOT NULL").groupBy(key).agg(F.expr("count(*) AS n"))


def count_distinct_keys(*keys: str) -> list[Column]:
    """Return an exact distinct count aggregate for each key, aliased so that ``user_id`` becomes ``n_user``."""
    return [F.count_distinct(key).alias(f"n_{key.removesuffix('_id')}") for key in keys]


def review_totals(reviews: DataFrame) -> DataFrame:
    """Compute only the scalar metrics of :func:`review_profile`, in a single aggregation."""
    return reviews.agg(
        F.expr("count(*) AS n_reviews"),
        count_useful().alias("n_review_useful"),
        count_with_stars().alias("n_review_5_star"),
        max_text_length().alias("n_characters"),
        *count_distinct_keys("user_id", "business_id"),
    )


def top_users(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return ``user_id, n`` for the ``k`` users with the most reviews, breaking ties by ascending id."""
    return count_by(reviews, "user_id").orderBy(F.desc("n"), "user_id").limit(k)


def top_businesses(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return ``business_id, n`` for the ``k`` businesses with the most reviews, breaking ties by ascending id."""
    return count_by(reviews, "business_id").orderBy(F.desc("n"), "business_id").limit(k)


def replace_text_with_length(reviews: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``n_characters``, its length in code points."""
    return reviews.withColumn("n_characters", F.length("text")).drop("text")


def aggregate_reviews(
    reviews: DataFrame, *extra_aggs: Column, distinct_ids: DataFrame | None = None
) -> DataFrame:
    """Compute the aggregates for a review profile in a single pass, on batch or streaming input.

    ``reviews`` must come from :func:`replace_text_with_length`. The result has one row per user, one per
    business and a grand total with kind ``all``. ``extra_aggs`` are computed in the same pass.
    ``distinct_ids``, if given, has one row per id with its ``kind``. These rows are counted under kind
    ``distinct``, so the profile then needs only the top-ranked ids.
    """
    keyed = reviews.selectExpr(
        "*",
        "stack(3, 'all', '', 'user', user_id, 'business', business_id) AS (kind, id)",
    )
    if distinct_ids is not None:
        keyed = keyed.unionByName(
            distinct_ids.selectExpr("kind AS id", "'distinct' AS kind"),
            allowMissingColumns=True,
        )
    return (
        keyed.where("id IS NOT NULL")
        .groupBy("kind", "id")
        .agg(
            F.expr("count(*) AS n"),
            count_useful().alias("n_useful"),
            count_with_stars().alias("n_five_star"),
            F.expr("max(n_characters) AS n_characters"),
            *extra_aggs,
        )
    )


def profile_from_aggregates(aggregates: DataFrame, k: int = 20) -> DataFrame:
    """Build the single-row profile from the output of :func:`aggregate_reviews`."""
    top_ranked = top_k(aggregates, ["kind"], [F.desc("n"), "id"], k).selectExpr(
        "kind AS top_of", "rank", "id", "n"
    )
    columns = [
        "nvl(sum(n) FILTER (WHERE kind = 'all'), 0) AS n_reviews",
        "nvl(sum(n_useful) FILTER (WHERE kind = 'all'), 0) AS n_review_useful",
        "nvl(sum(n_five_star) FILTER (WHERE kind = 'all'), 0) AS n_review_5_star",
        "max(n_characters) AS n_characters",
    ]
    for kind in ("user", "business"):
        ranked = f"sort_array(collect_list(struct(rank, id, n)) FILTER (WHERE top_of = '{kind}'))"
        columns += [
            f"nvl(max(n) FILTER (WHERE kind = 'distinct' AND id = '{kind}'), count_if(kind = '{kind}')) AS n_{kind}",
            f"transform({ranked}, entry -> named_struct('id', entry.id, 'n', entry.n)) AS top{k}_{kind}",
        ]
    return aggregates.unionByName(top_ranked, allowMissingColumns=True).selectExpr(
        *columns
    )


def review_profile(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return one row with review counts, maximum text length, and the count and top ``k`` of users and businesses."""
    return profile_from_aggregates(
        aggregate_reviews(replace_text_with_length(reviews)), k
    )


def join_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner join reviews to businesses on ``business_id``; duplicate listings produce one row per match."""
    if fits_broadcast(businesses):
        return reviews.join(F.broadcast(businesses), "business_id")
    return salted_join(businesses, reviews, ["business_id"], _REVIEWS_PER_SHARD)


def star_totals(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``business_id, n, total`` with the count and sum of non-null stars, plus any ``extra_aggs``."""
    return reviews.groupBy("business_id").agg(
        F.expr("count(stars) AS n"), F.expr("sum(stars) AS total"), *extra_aggs
    )


def means_by_listing(
    totals: DataFrame, businesses: DataFrame, by: str = "state"
) -> DataFrame:
    """Compute ``by, n, stars`` from :func:`star_totals`, counting a business once per listing."""
    listings = businesses.groupBy("business_id", by).agg(
        F.expr("count(*) AS n_listings")
    )
    matched = lookup_join(listings, totals.where("n > 0"), "business_id")
    sums = matched.groupBy(by).agg(
        F.expr("sum(n * n_listings) AS n"), F.expr("sum(total * n_listings) AS total")
    )
    return sums.selectExpr(by, "n", "total / n AS stars")


def mean_stars_by(
    reviews: DataFrame, businesses: DataFrame, by: str = "state"
) -> DataFrame:
    """Return ``by, stars``, averaging over reviews with finite stars rather than over per-business means."""
    return means_by_listing(
        star_totals(reviews.where(is_finite("stars"))), businesses, by
    ).drop("n")


def rank_states(means: DataFrame) -> DataFrame:
    """Add a ``rank`` column, ordering by mean descending and then by state with nulls last."""
    return with_global_row_number(means, _state_order(), "rank", start=1).withColumn(
        "rank", F.expr("int(rank)")
    )


def top_states(means: DataFrame, k: int = 5) -> DataFrame:
    """Return the first ``k`` rows in :func:`rank_states` order without a full sort."""
    return means.orderBy(_state_order()).limit(k)


def top_businesses_by_state(
    reviews: DataFrame, businesses: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` most reviewed businesses per state; a business listed in two states is ranked in both."""
    review_stats = reviews.groupBy("business_id").agg(
        F.expr("count(*) AS n_reviews"),
        F.avg(finite_or_null("stars")).alias("mean_stars"),
    )
    listing_stats = lookup_join(
        distinct_keys(businesses, "business_id", "state"), review_stats, "business_id"
    )
    top_ranked = top_k(
        listing_stats, ["state"], [F.desc("n_reviews"), "business_id"], k
    )
    return top_ranked.select("state", "rank", "business_id", "n_reviews", "mean_stars")


def rating_means(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the rating count and mean per group as ``keys..., n_ratings, mean_stars``."""
    return ratings.groupBy(*keys).agg(
        F.expr("count(*) AS n_ratings"), F.expr("avg(stars) AS mean_stars")
    )


def _state_order() -> list[Column]:
    return [desc_rounded("stars"), F.asc_nulls_last("state")]
