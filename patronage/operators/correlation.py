"""Pearson correlation between users or between businesses.

The input must have one rating per user and business. Both series are centred on their means over the
co-rated entries only, and ``pearson`` is null when either has zero variance.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import pearson
from patronage.functions.sparse import (
    intersect_members,
    batch_by_cost,
    encode_pair_keys,
    reach,
    count_overlaps,
)
from patronage.operators.overlap import pairs_in_tile
from patronage.plans.groups import Columns
from patronage.plans.joins import lookup_join, probe_join, spread_join, triangle_join
from patronage.plans.lineage import materialize, materialize_measured, release
from patronage.plans.tiles import Block, map_tiles

# Tiling shuffles every rating several times, so queries that join fewer rows than this per rating use joins instead.
MAX_JOIN_ROWS_PER_RATING = 3

# The contribution of each co-rated entry, with values x and y, to the six sums.
_SUM_TERMS = {
    "n_common": "1L",
    "sum_x": "{x}",
    "sum_y": "{y}",
    "sum_xx": "{x} * {x}",
    "sum_yy": "{y} * {y}",
    "sum_xy": "{x} * {y}",
}
_ZERO_SUM_EXPRS = [
    f"0{'L' if name == 'n_common' else 'D'} AS {name}" for name in _SUM_TERMS
]


def user_similarity(ratings: DataFrame, min_common: int = 2) -> DataFrame:
    """Compute :func:`correlated_pairs` for users, over the businesses that both rated."""
    series = ratings.selectExpr(
        "user_id AS set_id", "business_id AS element", "stars AS value"
    )
    return correlated_pairs(series, min_common)


def item_similarity(ratings: DataFrame, min_common: int = 2) -> DataFrame:
    """Compute :func:`correlated_pairs` for businesses, over the users who rated both."""
    series = ratings.selectExpr(
        "business_id AS set_id", "user_id AS element", "stars AS value"
    )
    return correlated_pairs(series, min_common)


def correlated_pairs(series: DataFrame, min_common: int) -> DataFrame:
    """Return ``a, b, n_common, pearson, mean_a, mean_b`` once per pair sharing at least ``min_common`` elements.

    ``series`` has columns ``set_id, element, value``. Pairs are found by prefix filtering, as described in
    :mod:`patronage.operators.overlap`, and aggregated in the task that finds them.
    """
    if min_common < 1:
        raise ValueError("min_common must be at least 1.")

    def correlate_tile(left: Block, right: Block) -> Iterator[Columns]:
        for a, b, _ in pairs_in_tile(left, right, min_common):
            yield left.ids.take(a), right.ids.take(b), *_compute_tile_sums(
                left, a, right, b
            )

    series = materialize(series.select("set_id", "element", "value"))
    schema = series.selectExpr("set_id AS a", "set_id AS b", *_ZERO_SUM_EXPRS).schema
    sums = map_tiles(series, correlate_tile, schema, min_shared=min_common)
    release(series)
    return sums.select("a", "b", *_statistic_columns())


def correlate_businesses(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the columns of :func:`correlated_pairs` for the given distinct pairs ``a, b`` that share a rater."""
    return _correlate_pairs(
        ratings.selectExpr(
            "business_id AS set_id", "user_id AS element", "stars AS value"
        ),
        pairs,
    )


def correlate_with_raters(ratings: DataFrame, queries: DataFrame) -> DataFrame:
    """For each distinct ``user_id, business_id`` asked, the raters of the business who correlate with the user.

    Adds ``neighbour_id``, who may be the user, ``n_common``, the correlation as ``weight``, and the
    ``deviation`` of the neighbour's rating from their mean over the common businesses.
    """
    series = ratings.selectExpr(
        "user_id AS set_id", "business_id AS element", "stars AS value"
    )
    neighbours = _correlate_with_holders(
        series, queries.selectExpr("user_id AS a", "business_id AS element")
    )
    id_exprs = "a AS user_id", "element AS business_id", "b AS neighbour_id"
    return neighbours.selectExpr(
        *id_exprs, "n_common", "pearson AS weight", "value - mean_b AS deviation"
    )


def correlate_with_rated(
    ratings: DataFrame, queries: DataFrame, *extra_columns: str
) -> DataFrame:
    """For each distinct ``user_id, business_id`` asked, the user's businesses that correlate with that one.

    Adds ``neighbour_id``, which may be the business itself, ``n_common``, the correlation as ``weight``,
    and the ``stars`` that the user gave the neighbour, with any further columns of ``numbers`` from that rating.
    """
    series = ratings.selectExpr(
        "business_id AS set_id", "user_id AS element", "stars AS value", *extra_columns
    )
    neighbours = _correlate_with_holders(
        series, queries.selectExpr("business_id AS a", "user_id AS element")
    )
    id_exprs = "element AS user_id", "a AS business_id", "b AS neighbour_id"
    return neighbours.selectExpr(
        *id_exprs, "n_common", "pearson AS weight", "value AS stars", *extra_columns
    )


def compare_with_holders(
    series: DataFrame, queries: DataFrame, min_common: int
) -> DataFrame:
    """For each distinct ``a, element`` query, compare ``a`` with the sets ``b`` containing the element (its holders).

    Only holders sharing at least ``min_common`` elements with ``a`` are returned. Adds ``size_a``, ``size_b``,
    the statistics of :func:`correlated_pairs`, and the ``value`` and any other numeric columns from the
    holder's row in ``series``. A set may match itself; an unknown set has no matches.
    Each pair is fully aggregated in one task (see :mod:`patronage.plans.tiles`), so pairs are never shuffled.
    """
    value_columns = [
        name for name in series.columns if name not in ("set_id", "element")
    ]

    def compare_tile(left: Block, right: Block) -> Iterator[Columns]:
        for query_idx, positions in _find_holders_in_tile(left, right, min_common):
            a, b = left.asked.owner[query_idx], right.held.owner[positions]
            _, first_idx, pair_idx = np.unique(
                encode_pair_keys(a, b), return_index=True, return_inverse=True
            )
            sums = _compute_tile_sums(left, a[first_idx], right, b[first_idx])
            mask = sums[0][pair_idx] >= min_common
            a, b, query_idx, positions, pair_idx = (
                column[mask] for column in (a, b, query_idx, positions, pair_idx)
            )
            ids = left.ids.take(a), left.asked.ids.take(query_idx), right.ids.take(b)
            holder_values = (right.values[name][positions] for name in value_columns)
            yield *ids, left.size[a], right.size[b], *holder_values, *(
                column[pair_idx] for column in sums
            )

    base_exprs = (
        "set_id AS a",
        "element",
        "set_id AS b",
        "0L AS size_a",
        "0L AS size_b",
        *value_columns,
    )
    schema = series.selectExpr(*base_exprs, *_ZERO_SUM_EXPRS).schema
    sums = map_tiles(
        series,
        compare_tile,
        schema,
        queries.withColumnRenamed("a", "set_id"),
        min_shared=min_common,
    )
    return sums.select(*schema.names[: len(base_exprs)], *_statistic_columns())


def _find_holders_in_tile(
    left: Block, right: Block, min_common: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices in ``left`` with the positions of their element in ``right``.

    Uses the same strategy as :func:`_find_candidate_holders`.
    """
    queries = left.asked
    left_entries = left.held
    inverted_index = right.held.inverted()
    prefixes = left_entries.where(left_entries.n_later() >= min_common - 1)
    frequency = inverted_index.lengths[queries.member]
    fan_out = reach(prefixes, inverted_index)[queries.owner]
    is_hot = (frequency > fan_out) & (min_common > 0)

    def find_matches(
        query_idx: np.ndarray, set_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matched, positions = right.held.find(set_idx, queries.member[query_idx])
        return query_idx[matched], positions

    for query_idx in batch_by_cost(frequency * ~is_hot):
        batch_idx, positions = inverted_index.expand(queries.member[query_idx])
        yield find_matches(query_idx[batch_idx], inverted_index.member[positions])
    for query_idx in batch_by_cost(fan_out * is_hot):
        batch_idx, set_idx, _ = count_overlaps(
            prefixes, queries.owner[query_idx], inverted_index
        )
        yield find_matches(query_idx[batch_idx], set_idx)


def _compute_tile_sums(
    left: Block, a: np.ndarray, right: Block, b: np.ndarray
) -> list[np.ndarray]:
    """Return the six sums for each pair, in the order of ``_SUM_TERMS``."""
    sums = [np.zeros(len(a), np.int64), *np.zeros((len(_SUM_TERMS) - 1, len(a)))]
    for pair_idx, left_idx, right_idx in intersect_members(left.held, a, right.held, b):
        x = left.values["value"][left_idx].astype(float)
        y = right.values["value"][right_idx].astype(float)
        for total, term in zip(sums, (1, x, y, x * x, y * y, x * y)):
            np.add.at(total, pair_idx, term)
    return sums


def _is_small_join(series: DataFrame, queries: DataFrame) -> bool:
    """Return whether the estimated join size (set size times holder count, summed over queries) is small.

    The result only selects between two exact methods, so ids can safely be replaced by short hashes.
    """
    series = series.selectExpr("hash(set_id) AS set_id", "hash(element) AS element")
    queries = queries.selectExpr("hash(a) AS a", "hash(element) AS element")
    stats = lookup_join(
        queries,
        series.groupBy(F.col("set_id").alias("a")).agg(F.expr("count(*) AS size")),
        "a",
    )
    stats = lookup_join(
        stats,
        series.groupBy("element").agg(F.expr("count(*) AS popularity")),
        "element",
    )
    [(estimated_rows,)] = stats.selectExpr(
        "nvl(sum(double(size) * popularity), 0)"
    ).collect()
    return estimated_rows < MAX_JOIN_ROWS_PER_RATING * series.count()


def _correlate_with_holders(series: DataFrame, queries: DataFrame) -> DataFrame:
    """For each ``a, element`` query, find sets ``b`` with that element and a non-null correlation with ``a``."""
    queries = materialize(queries)
    if not _is_small_join(series, queries):
        return compare_with_holders(series, queries, min_common=2).where(
            "pearson IS NOT NULL"
        )
    candidates = materialize(_find_candidate_holders(series, queries))
    correlations = _correlate_pairs(series, candidates.select("a", "b").distinct())
    return lookup_join(
        candidates, correlations.where("pearson IS NOT NULL"), ["a", "b"]
    )


def _find_candidate_holders(series: DataFrame, queries: DataFrame) -> DataFrame:
    """Return candidate ``a, element, b, value`` rows, including all holders sharing two or more elements with ``a``.

    Each query uses the cheaper of two strategies. It either joins to all holders of its element or, if the
    element is a hot key, probes the sets that share any element with ``a`` other than ``a``'s most popular one.
    """
    popularity = series.groupBy("element").agg(F.expr("count(*) AS popularity"))
    fan_out = lookup_join(series, popularity, "element").groupBy(
        F.col("set_id").alias("a")
    )
    fan_out = fan_out.agg(
        F.expr("max(struct(popularity, element)).element AS most_popular"),
        F.expr("sum(popularity) - max(popularity) AS reach"),
    )
    routed = lookup_join(
        lookup_join(queries, fan_out.where("reach > 0"), "a"), popularity, "element"
    )
    routed, n_hot = materialize_measured(
        routed.selectExpr("*", "popularity > reach AS hot"), "count_if(hot)"
    )

    holders = series.withColumnRenamed("set_id", "b")
    cold_candidates = spread_join(
        routed.where("NOT hot").select("a", "element"), holders, ["element"]
    )
    if not n_hot:
        return cold_candidates
    hot = routed.where("hot")
    entries = lookup_join(
        series.withColumnRenamed("set_id", "a"),
        hot.select("a", "most_popular").distinct(),
        "a",
    )
    overlaps = spread_join(
        entries.where("element <> most_popular").select("a", "element"),
        holders,
        ["element"],
    )
    overlaps = materialize(overlaps.select("a", "b").distinct())
    return cold_candidates.unionByName(
        probe_join(
            hot.select("a", "element"), overlaps, ["a"], holders, ["b", "element"]
        )
    )


def _correlate_pairs(series: DataFrame, pairs: DataFrame) -> DataFrame:
    series_a = series.selectExpr("set_id AS a", "element", "value AS x")
    series_b = series.selectExpr("set_id AS b", "element", "value AS y")
    co_rated = triangle_join(
        pairs.select("a", "b"), series_a, "a", series_b, "b", via="element"
    )
    return (
        co_rated.groupBy("a", "b")
        .agg(*_sum_columns())
        .select("a", "b", *_statistic_columns())
    )


def _sum_columns() -> list[Column]:
    return [
        F.expr(f"sum({term.format(x='x', y='y')}) AS {name}")
        for name, term in _SUM_TERMS.items()
    ]


def _statistic_columns() -> list[Column]:
    means = [
        F.expr("try_divide(sum_x, n_common) AS mean_a"),
        F.expr("try_divide(sum_y, n_common) AS mean_b"),
    ]
    return [F.col("n_common"), pearson(*_SUM_TERMS).alias("pearson"), *means]
