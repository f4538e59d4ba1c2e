"""Find pairs of sets with a minimum overlap, using prefix filtering to avoid self-joining on hot elements.

Sets are stored as *memberships*: distinct ``set_id, element`` rows, so no set has to fit in one row.

Two sets that share ``t`` elements still share one after each drops its ``t - 1`` most frequent
(Chaudhuri, Ganti and Kaushik, 2006). Those form the set's *suffix* and the rest its *prefix*. Candidates come
from joining prefixes, and suffixes are looked up afterwards, so a business that a third of all users visit
counts towards every overlap but never generates a candidate pair.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sparse import (
    intersect_members,
    batch_by_cost,
    reach,
    count_overlaps,
)
from patronage.operators.prepare import distinct_keys
from patronage.plans.groups import Columns
from patronage.plans.joins import lookup_join, spread_join
from patronage.plans.lineage import materialize, materialize_measured
from patronage.plans.ranking import top_k
from patronage.plans.tiles import Block, map_tiles

# Hot-key threshold: an element in more sets than this is always worth excluding from candidate generation.
CROWDED = 200


def to_memberships(df: DataFrame, set_id: str, element: str) -> DataFrame:
    """Convert two columns of ``df`` to distinct, non-null ``set_id, element`` rows."""
    return distinct_keys(df, set_id, element).toDF("set_id", "element")


def with_element_frequency(members: DataFrame) -> DataFrame:
    """Add ``popularity``: the number of sets that contain the element, or 0 if only one does."""
    popularity = F.expr("if(count(*) > 1, count(*), 0) AS popularity")
    return lookup_join(members, members.groupBy("element").agg(popularity), "element")


def most_popular(members: DataFrame, k: int, *columns: str) -> DataFrame:
    """For each set with at least ``k`` elements, return ``top``: its top ``k`` rows by descending ``popularity``."""
    entry = f"struct({', '.join(['popularity', *columns])})"
    top_by_set = top_k(members, ["set_id"], [F.desc("popularity")], k).groupBy("set_id")
    return top_by_set.agg(
        F.expr(f"sort_array(collect_list({entry}), false) AS top")
    ).where(f"size(top) = {k}")


def overlapping_pairs(
    members: DataFrame,
    min_shared: int,
    focus: DataFrame | None = None,
    scope: Sequence[str] = (),
    marks: Sequence[str] = (),
) -> DataFrame:
    """Return ``scope..., a, b, shared, marks...`` for all sets ``a < b`` with at least ``min_shared`` common elements.

    Sets are compared only when their ``scope`` columns match. If ``focus``, a single-column DataFrame of set
    ids, is given, only pairs that involve one of them are returned. ``marks`` are non-negative numeric columns;
    each pair gets the maximum over both sets' common elements. ``members`` is scanned three times.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1.")

    def generate_pairs(left: Block, right: Block) -> Iterator[Columns]:
        for a, b, shared in pairs_in_tile(left, right, min_shared):
            max_marks = (_max_shared_mark(left, a, right, b, name) for name in marks)
            yield left.ids.take(a), right.ids.take(b), shared, *max_marks

    members = members.select(*scope, "set_id", "element", *marks)
    if scope:
        members = members.dropna(subset=list(scope))
        scoped_keys = {name: F.struct(*scope, name) for name in ("set_id", "element")}
        if focus is not None:
            focus = members.join(focus.toDF("set_id"), "set_id", "left_semi").select(
                scoped_keys["set_id"]
            )
        members = members.withColumns(scoped_keys).drop(*scope)
    schema = members.selectExpr(
        "set_id AS a", "set_id AS b", "0L AS shared", *marks
    ).schema
    pairs = map_tiles(
        members, generate_pairs, schema, focus=focus, min_shared=min_shared
    )
    id_columns = "a.set_id, b.set_id" if scope else "a, b"
    scope_exprs = (f"a.{name} AS {name}" for name in scope)
    return pairs.selectExpr(
        *scope_exprs,
        f"least({id_columns}) AS a",
        f"greatest({id_columns}) AS b",
        "shared",
        *marks,
    )


def pairs_in_tile(
    left: Block, right: Block, min_shared: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``a, b, shared`` for pairs with a focus set that reach ``min_shared``, in only one of the block orders."""

    def should_emit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ~right.in_focus[b] | is_canonical_order(left, a, right, b)

    suffix_lengths_a = np.where(left.in_focus, min_shared - 1, left.size)
    suffix_lengths_b = np.where(
        right.in_focus & (left.number > right.number), right.size, min_shared - 1
    )
    for a, b, shared in prefix_join_in_tile(
        left, suffix_lengths_a, right, suffix_lengths_b, should_emit
    ):
        meets_threshold = shared >= min_shared
        yield a[meets_threshold], b[meets_threshold], shared[meets_threshold]


def is_canonical_order(
    left: Block, a: np.ndarray, right: Block, b: np.ndarray
) -> np.ndarray | bool:
    """Return True for exactly one ordering of any two distinct sets."""
    return a < b if left.number == right.number else left.number < right.number


def prefix_join_in_tile(
    left: Block,
    suffix_lengths_a: np.ndarray,
    right: Block,
    suffix_lengths_b: np.ndarray,
    pair_filter: Callable[..., np.ndarray],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``a, b, shared`` for pairs whose prefixes intersect and that pass ``pair_filter``, given suffix lengths."""
    sides = []
    for memberships, suffix_lengths in (left.held, suffix_lengths_a), (
        right.held,
        suffix_lengths_b,
    ):
        is_prefix = memberships.n_later() >= suffix_lengths[memberships.owner]
        prefixes = memberships.where(is_prefix)
        boundary = np.zeros(len(suffix_lengths), memberships.member.dtype)
        np.maximum.at(boundary, prefixes.owner, prefixes.member)
        sides.append((prefixes, boundary, memberships.where(~is_prefix)))
    (prefixes_a, boundary_a, suffixes_a), (prefixes_b, boundary_b, suffixes_b) = sides

    inverted_index = prefixes_b.inverted()
    for batch in batch_by_cost(reach(prefixes_a, inverted_index)):
        batch_idx, b, shared = count_overlaps(prefixes_a, batch, inverted_index)
        keep = pair_filter(batch[batch_idx], b)
        a = batch[batch_idx[keep]]
        b = b[keep]
        shared = shared[keep]
        # Any common element not yet counted is in the suffix of the set whose prefix ends first.
        a_ends_first = boundary_a[a] <= boundary_b[b]
        for mask, members_a, members_b in (a_ends_first, suffixes_a, right.held), (
            ~a_ends_first,
            left.held,
            suffixes_b,
        ):
            selected = np.flatnonzero(mask)
            for pair_idx, *_ in intersect_members(
                members_a, a[selected], members_b, b[selected]
            ):
                np.add.at(shared, selected[pair_idx], 1)
        yield a, b, shared


def _max_shared_mark(
    left: Block, a: np.ndarray, right: Block, b: np.ndarray, column: str
) -> np.ndarray:
    max_values = np.zeros(len(a), left.values[column].dtype)
    for pair_idx, left_idx, right_idx in intersect_members(left.held, a, right.held, b):
        np.maximum.at(
            max_values,
            pair_idx,
            np.maximum(left.values[column][left_idx], right.values[column][right_idx]),
        )
    return max_values


def find_non_hot_overlaps(
    members: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the :func:`overlapping_pairs` that share a non-hot element, and the memberships left to search.

    The pairs are ``a, b, shared, crowded_shared``. Hot elements generate no candidates, so there are at most
    :data:`CROWDED` pairs per membership. All other pairs come from the second DataFrame: the hot
    memberships of the sets that have at least ``min_shared`` of them, or ``None`` if there is no such set.
    """
    with_boundary = _with_suffix_boundary(with_element_frequency(members), min_shared)
    rows, n_remaining = materialize_measured(
        with_boundary, f"count_if(boundary > {CROWDED})"
    )
    if not n_remaining:
        return _count_overlaps(rows, min_shared), None
    hot_members = rows.where(f"least(boundary, popularity) > {CROWDED}").select(
        "set_id", "element"
    )
    with_hot_counts = lookup_join(
        rows,
        hot_members.groupBy("set_id").agg(F.expr("count(*) AS n_crowded")),
        "set_id",
        "left",
    )
    extended_suffixes = {
        "n_tail": F.coalesce("n_crowded", "n_tail"),
        "boundary": F.least("boundary", F.lit(CROWDED)),
    }
    return (
        _count_overlaps(
            materialize(with_hot_counts.withColumns(extended_suffixes)), min_shared
        ),
        hot_members,
    )


def _count_overlaps(members: DataFrame, min_shared: int) -> DataFrame:
    """Count overlaps of sets whose prefixes intersect. ``crowded_shared`` counts hot elements matched in a suffix."""
    prefixes = members.where("popularity <= boundary")
    prefixes = prefixes.select("element", "set_id", "boundary", "n_tail")
    prefix_matches = spread_join(
        prefixes.toDF("element", "a", "boundary_a", "n_tail"),
        prefixes.toDF("element", "b", "boundary_b", "tail_b"),
        ["element"],
    )
    # Order each pair so that a's prefix ends first; any common element not yet counted is then in a's suffix.
    a_ends_first = "if(boundary_a <> boundary_b, boundary_a < boundary_b, if(n_tail <> tail_b, n_tail < tail_b, a < b))"
    candidates = (
        prefix_matches.where(a_ends_first)
        .groupBy("a", "b", "n_tail")
        .agg(F.expr("count(*) AS in_heads"))
        .where(f"in_heads + n_tail >= {min_shared}")
    )
    suffixes = members.where("popularity > boundary").selectExpr(
        "set_id AS a", "element"
    )
    members_b = members.selectExpr(
        "set_id AS b", "element", f"popularity > {CROWDED} AS is_crowded"
    )
    return (
        candidates.join(suffixes, "a", "left")
        .join(members_b, ["b", "element"], "left")
        .groupBy("a", "b")
        .agg(
            F.expr("max(in_heads) + count(is_crowded) AS shared"),
            F.expr("count_if(is_crowded) AS crowded_shared"),
        )
        .where(f"shared >= {min_shared}")
        .selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "shared", "crowded_shared"
        )
    )


def _with_suffix_boundary(members: DataFrame, min_shared: int) -> DataFrame:
    """Keep the rows of shared elements and add each set's suffix ``boundary`` and suffix length ``n_tail``.

    Elements with ``popularity`` above the boundary form the suffix. Every candidate costs one lookup per
    suffix element, so beyond two thirds of ``min_shared`` only hot elements are added to the suffix.
    This prunes pairs whose prefixes intersect only by chance.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1.")
    members = members.where("popularity > 0")
    boundary = f"greatest(top[{min_shared - 1}].popularity, least(top[{2 * min_shared // 3}].popularity, {CROWDED}))"
    sets = most_popular(members, min_shared).withColumn("boundary", F.expr(boundary))
    sets = sets.withColumn(
        "n_tail", F.expr("size(filter(top, entry -> entry.popularity > boundary))")
    )
    return lookup_join(members, sets.drop("top"), "set_id")
