"""Mine closed and maximal frequent itemsets by closure extension (Uno, Kiyomi and Arimura, 2004).

An itemset is *closed* if adding any item lowers its support. The search never enumerates non-closed
itemsets: whenever it adds an item, it also adds every item present in all remaining baskets. Its cost
scales with the number of closed itemsets, whereas forty items that always co-occur would produce
2 ** 40 frequent ones.

As in :mod:`patronage.operators.itemsets`, each itemset is mined in the branch of its rarest item, which
contains only more frequent items. If rarer items extend the itemset, the most frequent of them has the
same itemset in its own branch, so a single join checks for extensions outside a branch.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.itemsets import (
    MAX_TASK_ROWS,
    build_basket_bitmaps,
    build_conditional_baskets,
    orient_pairs_by_frequency,
    min_support_count,
)
from patronage.plans.groups import (
    Columns,
    to_column_batches,
    map_groups,
    get_column_type,
)
from patronage.plans.lineage import materialize, union_all


def closed_itemsets(
    baskets: DataFrame, support: float, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return ``items, size, support, is_maximal`` for each closed frequent itemset.

    An itemset is maximal if it has no frequent proper superset.
    """
    min_count = min_support_count(support)
    closed = _search(
        baskets.withColumn("needed", F.lit(min_count)),
        min_count,
        ["needed"],
        max_task_rows,
    )
    return closed.selectExpr("items", "size(items) AS size", "support", "is_maximal")


def _search(
    rows: DataFrame, min_count: int, scope: Sequence[str], max_task_rows: int
) -> DataFrame:
    """Return ``scope..., items, support, is_maximal`` per scope, recursing into branches too large for one task."""
    rarest_col = f"item_{len(scope)}"
    branch = [*scope, rarest_col]
    counts = materialize(
        rows.groupBy(*scope, "item")
        .agg(F.expr("count(*) AS support"))
        .where("support >= needed")
    )
    roots = counts.selectExpr(*scope, f"item AS {rarest_col}", "support AS own_support")
    pairs = orient_pairs_by_frequency(rows, counts, min_count, scope).withColumnRenamed(
        "rarest", rarest_col
    )
    pairs = materialize(pairs.join(roots, branch))

    # An item present in every basket of a branch belongs to all its itemsets. Only the other (free) items are searched.
    branch_stats = pairs.groupBy(branch).agg(
        F.expr("collect_list(item) FILTER (WHERE support = own_support) AS implied"),
        F.expr("count_if(support < own_support) AS n_free"),
    )
    roots = materialize(roots.join(branch_stats, branch, "left").fillna(0, "n_free"))
    free_pairs = pairs.where("support < own_support").drop("own_support")
    single_extensions = free_pairs.join(roots.where("n_free = 1"), branch, "left_semi")
    small_branches, large_branches = build_conditional_baskets(
        rows, free_pairs, scope, rarest_col, max_task_rows
    )
    schema = f"items array<{get_column_type(rows, 'item')}>, support bigint, is_maximal boolean"
    partial_results = [
        map_groups(small_branches, branch, _mine_branch, schema, keep=branch),
        roots.selectExpr(
            *branch,
            "array() AS items",
            "own_support AS support",
            "n_free = 0 AS is_maximal",
        ),
        single_extensions.selectExpr(
            *branch, "array(item) AS items", "support", "true AS is_maximal"
        ),
    ]
    if large_branches is not None:
        partial_results.append(
            _search(large_branches, min_count, branch, max_task_rows)
        )
    candidates = union_all(partial_results).join(
        roots.select(*branch, "implied"), branch
    )
    items_with_implied = "sort_array(concat(items, nvl(implied, array()))) AS items"
    candidates = materialize(
        candidates.selectExpr(*branch, items_with_implied, "support", "is_maximal")
    )

    rarer_extensions = candidates.groupBy(*scope, "items").agg(
        F.expr("max(support) AS extended_support")
    )
    return (
        candidates.withColumn(
            "items", F.expr(f"sort_array(array_append(items, {rarest_col}))")
        )
        .join(rarer_extensions, [*scope, "items"], "left")
        .where("NOT support <=> extended_support")
        .selectExpr(
            *scope,
            "items",
            "support",
            "is_maximal AND extended_support IS NULL AS is_maximal",
        )
    )


def _mine_branch(branch: dict, rows: pa.Table) -> Iterator[Columns]:
    bitmaps_by_support = sorted(
        build_basket_bitmaps(rows), key=lambda entry: entry[1].bit_count()
    )
    return to_column_batches(
        _enumerate_closed_sets(bitmaps_by_support, branch["needed"])
    )


def _enumerate_closed_sets(
    item_bitmaps: list[tuple[str, int]], min_count: int
) -> Iterator[tuple[list, int, bool]]:
    """Yield each closed itemset once, pruning extensions whose closure includes a previously visited item."""
    stack = [([], item_bitmaps, [])]
    while stack:
        prefix, candidates, visited = stack.pop()
        for i, (item, bits) in enumerate(candidates):
            earlier = [
                common
                for other_bits in visited
                if (common := bits & other_bits).bit_count() >= min_count
            ]
            visited.append(bits)
            if bits in earlier:
                continue
            later = [
                (other, common)
                for other, other_bits in candidates[i + 1 :]
                if (common := bits & other_bits).bit_count() >= min_count
            ]
            closure = [
                *prefix,
                item,
                *(other for other, common in later if common == bits),
            ]
            next_candidates = [
                (other, common) for other, common in later if common != bits
            ]
            yield closure, bits.bit_count(), not (earlier or next_candidates)
            stack.append((closure, next_candidates, earlier))
