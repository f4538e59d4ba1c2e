"""Exact Jaccard similarity of sets stored as membership rows (see :mod:`patronage.operators.overlap`)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sets import set_fingerprint, jaccard_index
from patronage.functions.sparse import (
    intersect_members,
    batch_by_cost,
    reach,
    count_overlaps,
)
from patronage.operators.graph.components import connected_components
from patronage.operators.overlap import CROWDED, is_canonical_order, prefix_join_in_tile
from patronage.plans.groups import Columns
from patronage.plans.joins import (
    lookup_join,
    semi_join,
    probe_join,
    spread_join,
    triangle_join,
)
from patronage.plans.lineage import materialize
from patronage.plans.ranking import top_k
from patronage.plans.tiles import Block, map_tiles

_SCORED_PAIR_EXPRS = "set_id AS a", "set_id AS b", "0L AS n_shared", "0D AS similarity"

# Filters scale the threshold by this factor so that floating-point error cannot drop a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 - 1e-12


def set_sizes(members: DataFrame) -> DataFrame:
    """Return ``set_id, size`` for each set."""
    return members.groupBy("set_id").agg(F.expr("count(*) AS size"))


def filter_sets_in_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter ``members`` to the sets referenced by column ``a`` or ``b`` of ``pairs``."""
    return semi_join(
        members, pairs.selectExpr("explode(array(a, b)) AS set_id"), "set_id"
    )


def with_jaccard(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_shared, n_either, similarity`` to pairs of set ids ``a`` and ``b``. Unknown sets are treated as empty."""
    members = materialize(filter_sets_in_pairs(members, pairs))
    sizes = set_sizes(members)
    sized_pairs = lookup_join(
        lookup_join(pairs, sizes.toDF("a", "size_a"), "a", "left"),
        sizes.toDF("b", "size_b"),
        "b",
        "left",
    )
    sized_pairs = materialize(
        sized_pairs.fillna(0, ["size_a", "size_b"]).selectExpr(
            "*",
            "if(size_a <= size_b, a, b) AS small",
            "if(size_a <= size_b, b, a) AS large",
        )
    )
    intersection_sizes = _with_intersection_size(
        sized_pairs.select("small", "large").distinct(), members
    )
    return (
        lookup_join(sized_pairs, intersection_sizes, ["small", "large"], "left")
        .fillna(0, "n_shared")
        .withColumn("similarity", jaccard_index("n_shared", "size_a", "size_b"))
        .selectExpr(
            *pairs.columns,
            "n_shared",
            "size_a + size_b - n_shared AS n_either",
            "similarity",
        )
    )


def similar_sets(
    members: DataFrame,
    threshold: float = 0.5,
    focus: DataFrame | None = None,
    shard_size: int | None = None,
) -> DataFrame:
    """Return ``a, b, n_shared, similarity`` for every pair ``a < b`` with similarity of at least ``threshold``.

    Uses exact prefix filtering (Xiao et al., 2008). Elements are sorted by ascending frequency, and two sets
    are compared only if they share an element early enough to still reach the threshold, so a frequent element
    generates candidates only for sets with few other elements. If ``focus``, a single-column table of set ids,
    is given, only pairs involving one of those ids are returned. Sets with more than ``shard_size`` elements
    are sharded across several rows (see :mod:`patronage.plans.tiles`).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    members = members.select("set_id", "element")
    schema = members.selectExpr(*_SCORED_PAIR_EXPRS).schema
    compare = partial(_similar_in_tile, threshold)
    pairs = map_tiles(
        members,
        compare,
        schema,
        focus=focus,
        row_entries=shard_size,
        min_fraction=threshold * _TOLERANCE_FACTOR,
    )
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "n_shared", "similarity"
    )


def group_duplicate_sets(members: DataFrame) -> DataFrame:
    """Return ``set_id, original, n_copies``: each set with the smallest id and the count of its group of identical sets."""
    fingerprints = members.groupBy("set_id").agg(
        set_fingerprint("element").alias("fingerprint")
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.expr("min(set_id) AS original"), F.expr("count(*) AS n_copies")
    )
    return lookup_join(fingerprints, groups, "fingerprint").drop("fingerprint")


def deduplicate_sets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical sets, keeping the smallest id as each group's representative.

    Returns ``set_id, original, n_copies`` for all sets, and the membership rows of the representatives.
    """
    duplicate_groups = materialize(group_duplicate_sets(members))
    return duplicate_groups, materialize(
        members.join(duplicate_groups.where("set_id = original"), "set_id", "left_semi")
    )


def similarity_groups(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``id, component, size`` for the connected components of pairs with similarity of at least ``threshold``.

    Duplicate sets are linked only to their representative, so a large duplicate group does not form a clique.
    """
    duplicate_groups, unique_members = deduplicate_sets(members)
    similarity_edges = similar_sets(unique_members, threshold).selectExpr(
        "a AS src", "b AS dst"
    )
    duplicate_edges = duplicate_groups.where("set_id <> original").selectExpr(
        "original AS src", "set_id AS dst"
    )
    return connected_components(
        materialize(similarity_edges.unionByName(duplicate_edges))
    )


def with_hot_patterns(members: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Add ``heat``: the number of sets containing the element if that exceeds ``crowded``, otherwise 0.

    Each row also gets its set's ``size``, ``fingerprint`` and ``pattern``, a hash of the set's hot elements
    (0 if it has none). Hot elements are never collected into one row, so there can be any number of them.
    """
    hot_elements = materialize(
        members.groupBy("element")
        .agg(F.expr("count(*) AS heat"))
        .where(f"heat > {crowded}")
    )
    rows = members.join(hot_elements, "element", "left").fillna(0, "heat")
    set_stats = rows.groupBy("set_id").agg(
        F.expr("count(*) AS size"),
        F.expr("bit_xor(if(heat > 0, xxhash64(element), 0)) AS pattern"),
        set_fingerprint("element").alias("fingerprint"),
    )
    return materialize(lookup_join(rows, set_stats, "set_id"))


def with_hot_overlap(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``n_hot``, the number of hot elements in both ``pattern_a`` and ``pattern_b``.

    ``rows`` is the output of :func:`with_hot_patterns`. Each distinct pair of patterns is compared once.
    """
    pairs = materialize(pairs)
    pattern_cols = ["pattern_a", "pattern_b"]
    pattern_elements = materialize(
        rows.where("heat > 0").select("pattern", "element").distinct()
    )
    elements_a, elements_b = (
        pattern_elements.toDF(pattern_col, "element") for pattern_col in pattern_cols
    )
    common = triangle_join(
        pairs.select(pattern_cols).distinct(),
        elements_a,
        "pattern_a",
        elements_b,
        "pattern_b",
        via="element",
    )
    counts = common.groupBy(pattern_cols).agg(F.expr("count(*) AS n_hot"))
    return lookup_join(pairs, counts, pattern_cols, "left").fillna(0, "n_hot")


def nearest_sets(members: DataFrame, k: int, crowded: int = CROWDED) -> DataFrame:
    """Return ``a, rank, b, n_shared, similarity`` for each set's exact ``k`` nearest neighbours among overlapping sets.

    Hot elements avoid an all-pairs join. When a hot element is the rarest one two sets share, candidates
    with the same hotter elements differ only in size, so only the ``k + 1`` smallest can be nearest
    neighbours. Sets that share a non-hot element are compared in tiles, and each tile emits only the
    top ``k`` per set.
    """
    rows = with_hot_patterns(members, crowded)
    hot_pairs = (
        _hot_element_candidates(rows, k)
        .where("a <> b")
        .select("a", "b", "size_a", "size_b", "pattern_a", "pattern_b")
        .distinct()
    )
    hot_scores = with_hot_overlap(hot_pairs, rows).select(
        "a", "b", "n_hot", jaccard_index("n_hot", "size_a", "size_b")
    )
    schema = rows.selectExpr(*_SCORED_PAIR_EXPRS).schema
    tile_scores = map_tiles(
        rows.select("set_id", "element", "heat"), partial(_nearest_in_tile, k), schema
    )
    # A pair can appear in both sources. Keep the maximum, which counts all shared elements rather than only hot ones.
    order = [F.desc("similarity"), "b"]
    candidates = top_k(tile_scores.union(hot_scores), ["a"], order, 2 * k).groupBy(
        "a", "b"
    )
    scored = candidates.agg(
        F.expr("max(n_shared) AS n_shared"), F.expr("max(similarity) AS similarity")
    )
    return top_k(scored, ["a"], order, k).select(
        "a", "rank", "b", "n_shared", "similarity"
    )


def _hot_element_candidates(rows: DataFrame, k: int) -> DataFrame:
    """Pair each set ``a`` of a hot element with its ``k + 1`` smallest sets ``b`` per prefix of hotter elements."""
    hot_rows = rows.where("heat > 0")
    prefix_hash_expr = "bit_xor(xxhash64(element)) OVER (PARTITION BY set_id ORDER BY heat DESC, element)"
    candidates = top_k(
        hot_rows.withColumn("rivals", F.expr(prefix_hash_expr)),
        ["element", "rivals"],
        ["size", "set_id"],
        k + 1,
    )
    return spread_join(
        hot_rows.selectExpr(
            "element", "heat", "set_id AS a", "size AS size_a", "pattern AS pattern_a"
        ),
        materialize(
            candidates.selectExpr(
                "element", "set_id AS b", "size AS size_b", "pattern AS pattern_b"
            )
        ),
        ["element"],
    )


def _nearest_in_tile(k: int, left: Block, right: Block) -> Iterator[Columns]:
    """Yield each ``left`` set's ``k`` nearest neighbours among the ``right`` sets that share a non-hot element with it."""
    is_hot_a = left.values["heat"] > 0
    is_hot_b = right.values["heat"] > 0
    hot_a = left.held.where(is_hot_a)
    hot_b = right.held.where(is_hot_b)
    non_hot_a = left.held.where(~is_hot_a)
    inverted_index = right.held.where(~is_hot_b).inverted()
    id_ranks = np.argsort(pc.sort_indices(right.ids).to_numpy())
    for batch in batch_by_cost(reach(non_hot_a, inverted_index)):
        positions, b, n_shared = count_overlaps(non_hot_a, batch, inverted_index)
        is_distinct = (batch[positions] != b) | (left.number != right.number)
        a = batch[positions[is_distinct]]
        b = b[is_distinct]
        n_shared = n_shared[is_distinct]
        for pair_indices, *_ in intersect_members(hot_a, a, hot_b, b):
            np.add.at(n_shared, pair_indices, 1)
        similarity = n_shared / (left.size[a] + right.size[b] - n_shared)
        nearest = np.lexsort((id_ranks[b], -similarity, a))[
            np.arange(len(a)) - np.searchsorted(a, a) < k
        ]
        yield left.ids.take(a[nearest]), right.ids.take(b[nearest]), n_shared[
            nearest
        ], similarity[nearest]


def _similar_in_tile(threshold: float, left: Block, right: Block) -> Iterator[Columns]:
    """Yield the pairs that meet ``threshold`` and whose smaller set is in ``left``."""
    relaxed_threshold = threshold * _TOLERANCE_FACTOR

    def passes_size_filter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size_a, size_b = left.size[a], right.size[b]
        is_smaller = np.where(
            size_a == size_b, is_canonical_order(left, a, right, b), size_a < size_b
        )
        return is_smaller & (size_a >= relaxed_threshold * size_b)

    # The suffix length is one less than the minimum overlap required with any larger set (a) or any smaller set (b).
    suffix_lengths_a = (
        np.ceil(2 * relaxed_threshold / (1 + relaxed_threshold) * left.size) - 1
    )
    suffix_lengths_b = np.ceil(relaxed_threshold * right.size) - 1
    for left_mask, right_mask in (left.in_focus, True), (
        ~left.in_focus,
        right.in_focus,
    ):
        if left_mask.any():
            left_suffixes = np.where(left_mask, suffix_lengths_a, left.size)
            right_suffixes = np.where(right_mask, suffix_lengths_b, right.size)
            for a, b, n_shared in prefix_join_in_tile(
                left, left_suffixes, right, right_suffixes, passes_size_filter
            ):
                similarity = n_shared / (left.size[a] + right.size[b] - n_shared)
                is_similar = similarity >= threshold
                yield left.ids.take(a[is_similar]), right.ids.take(
                    b[is_similar]
                ), n_shared[is_similar], similarity[is_similar]


def _with_intersection_size(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_shared`` to distinct ``small, large`` pairs, dropping pairs with an empty intersection."""
    small_members, large_members = (
        members.withColumnRenamed("set_id", side) for side in ("small", "large")
    )
    common = probe_join(
        pairs, small_members, ["small"], large_members, ["large", "element"]
    )
    return common.groupBy(pairs.columns).agg(F.expr("count(*) AS n_shared"))
