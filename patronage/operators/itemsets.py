"""Frequent itemset mining for itemsets of any size.

Baskets are stored as distinct ``basket, item`` rows, so a basket never has to fit in one row. An itemset is a
sorted array ``items``, and its ``support`` is the number of baskets that contain all of its items.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.dictionary import (
    decode_ids,
    encode_with_surrogate_keys,
    build_unordered_dictionary,
    with_codes,
)
from patronage.operators.overlap import overlapping_pairs
from patronage.operators.prepare import active_pairs, to_interactions, distinct_keys
from patronage.operators.support import with_support
from patronage.plans.groups import (
    Columns,
    to_column_batches,
    map_groups,
    get_column_type,
)
from patronage.plans.joins import lookup_join, pairs_within_group, probe_join
from patronage.plans.lineage import materialize, materialize_measured, union_all

# Search branches with at most this many rows are mined within a single task.
MAX_TASK_ROWS = 200_000

# In an incremental refresh, ``change`` is _FRESH for new rows, _TOUCHED for other rows in their baskets, and 0 otherwise.
# An itemset takes the maximum ``change`` of its rows across the baskets that contain the whole itemset.
_FRESH, _TOUCHED = 2, 1


def to_basket_rows(
    df: DataFrame, basket_col: str, item_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return distinct, non-null ``scope..., basket, item`` rows from ``df``, materialized for reuse."""
    return materialize(
        distinct_keys(df, *scope, basket_col, item_col).toDF(*scope, "basket", "item")
    )


def user_baskets(visits: DataFrame) -> DataFrame:
    """Build one basket of businesses per user."""
    return to_basket_rows(visits, "user_id", "business_id")


def business_baskets(visits: DataFrame) -> DataFrame:
    """Build one basket of users per business."""
    return user_baskets(to_interactions(visits, user="business_id", item="user_id"))


def active_user_baskets(visits: DataFrame, more_than: int) -> DataFrame:
    """Build a basket of businesses for each user with more than ``more_than`` visits, including repeat visits."""
    return materialize(
        active_pairs(visits, more_than).selectExpr(
            "user_id AS basket", "business_id AS item"
        )
    )


def frequent_business_sets(visits: DataFrame, support: float) -> DataFrame:
    """Find the sets of businesses that have at least ``support`` users in common."""
    return frequent_itemsets(user_baskets(visits), support)


def frequent_user_sets(visits: DataFrame, support: float) -> DataFrame:
    """Find the sets of users who have at least ``support`` businesses in common."""
    return frequent_itemsets(business_baskets(visits), support)


def frequent_sets_of_active_users(
    visits: DataFrame, more_than: int, support: float
) -> DataFrame:
    """Compute :func:`frequent_business_sets` for users with more than ``more_than`` visits."""
    return frequent_itemsets(active_user_baskets(visits, more_than), support)


def frequent_items(baskets: DataFrame, support: float) -> DataFrame:
    """Return ``items, size, support`` for frequent single items."""
    counts = baskets.groupBy("item").agg(F.expr("count(*) AS support"))
    return _to_itemsets(
        counts.where(f"support >= {min_support_count(support)}"), ["item"]
    )


def frequent_pairs(baskets: DataFrame, support: float) -> DataFrame:
    """Return ``items, size, support`` for frequent pairs."""
    return _to_itemsets(
        _count_frequent_pairs(
            baskets.select("basket", "item"), min_support_count(support)
        ),
        ["a", "b"],
    )


def frequent_itemsets(
    baskets: DataFrame,
    support: float,
    scope: Sequence[str] = (),
    task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return ``scope..., items, size, support`` for all frequent itemsets, mining each ``scope`` group independently."""
    min_support = min_support_count(support)
    return _search(
        baskets.select(*scope, "basket", "item", F.lit(min_support).alias("needed")),
        min_support,
        scope,
        task_rows,
    )


def itemsets_raised_by(
    new_rows: DataFrame, baskets: DataFrame, support: float
) -> DataFrame:
    """Return ``items, support`` for frequent itemsets whose support was increased by the ``new_rows`` in ``baskets``.

    Such an itemset contains a new row's item and is a subset of that row's basket. The search therefore extends
    only itemsets found in an updated basket, and visits each once regardless of how many new rows it has.
    """
    rows = baskets.join(
        new_rows.selectExpr("basket", "item", f"{_FRESH} AS of_row"),
        ["basket", "item"],
        "left",
    )
    rows = lookup_join(
        rows,
        new_rows.selectExpr("basket", f"{_TOUCHED} AS of_basket").distinct(),
        "basket",
        "left",
    )
    rows = materialize(
        rows.selectExpr("basket", "item", "coalesce(of_row, of_basket, 0) AS change")
    )
    min_support = min_support_count(support)
    return _search(
        rows.withColumn("needed", F.lit(min_support)), min_support, (), MAX_TASK_ROWS
    ).drop("size")


def son_candidates(
    baskets: DataFrame, support: float, chunk: Column, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return ``items, size, n_chunks`` for itemsets that are locally frequent in at least one chunk.

    The candidates include every frequent itemset (Savasere, Omiecinski and Navathe, 1995). ``chunk`` must
    depend only on ``basket``. Each chunk's threshold is ``support`` scaled by its fraction of the baskets.
    A threshold of 1 or less would admit every subset of every basket and raises ``ValueError``.
    """
    chunked = baskets.select("basket", "item", F.xxhash64(chunk).alias("chunk"))
    chunk_sizes = chunked.groupBy("chunk").agg(F.expr("count(DISTINCT basket) AS n"))
    chunk_sizes, (n_baskets, min_chunk_size) = materialize_measured(
        chunk_sizes, "array(nvl(sum(n), 1), nvl(min(n), 0))"
    )
    if min_chunk_size and support * min_chunk_size <= n_baskets:
        raise ValueError(
            f"A chunk with {min_chunk_size} of {n_baskets} baskets has a local support threshold of 1 or less; "
            "use fewer chunks or a higher support."
        )
    thresholds = chunk_sizes.selectExpr(
        "chunk", f"ceil(double({support}) * n / {n_baskets}) AS needed"
    )
    min_support = min_support_count(support * min_chunk_size / n_baskets)
    local_itemsets = _search(
        materialize(chunked.join(thresholds, "chunk")),
        min_support,
        ["chunk"],
        task_rows,
    )
    return local_itemsets.groupBy("items", "size").agg(
        F.expr("int(count(*)) AS n_chunks")
    )


def son_itemsets(baskets: DataFrame, support: float, chunk: Column) -> DataFrame:
    """Return :func:`son_candidates` with their global ``support`` and an ``is_frequent`` flag.

    Both passes run on integer-encoded ids. Item ids are decoded only after the candidates are counted.
    """
    item_dictionary = build_unordered_dictionary(baskets, "item")
    rows, _ = encode_with_surrogate_keys(
        baskets.select("basket", "item", chunk.alias("chunk")), "basket"
    )
    rows = materialize(
        with_codes(rows, item_dictionary, "item", "code").selectExpr(
            "basket", "code AS item", "chunk"
        )
    )
    candidates = materialize(son_candidates(rows, support, F.col("chunk")))
    counted = with_support(candidates, rows).withColumn(
        "set_no", F.monotonically_increasing_id()
    )
    exploded = materialize(counted).selectExpr(
        "set_no", "size", "n_chunks", "support", "explode(items) AS code"
    )
    decoded = decode_ids(exploded, item_dictionary, "code", "item").groupBy(
        "set_no", "size", "n_chunks", "support"
    )
    decoded = decoded.agg(F.expr("sort_array(collect_list(item)) AS items"))
    return decoded.select(
        "items",
        "size",
        "n_chunks",
        "support",
        (F.col("support") >= support).alias("is_frequent"),
    )


def generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate the next level's candidate ``items`` by merging pairs of itemsets that differ only in their last item."""
    prefixed = itemsets.selectExpr(
        "slice(items, 1, size(items) - 1) AS stem", "element_at(items, -1) AS last"
    )
    return pairs_within_group(prefixed, ["stem"], "last").selectExpr(
        "concat(stem, array(a, b)) AS items"
    )


def _search(
    rows: DataFrame, min_support: int, scope: Sequence[str], task_rows: int
) -> DataFrame:
    """Mine ``rows`` at the support threshold in their ``needed`` column, which must be at least ``min_support``.

    Frequent pairs come from a distributed overlap join. Larger itemsets are mined in the *branch* (conditional
    database) of their rarest item, which contains only that item's baskets and frequent extensions, so hot items
    have very small branches. A branch that fits in one task is mined locally; a larger one is split again with its
    item added to the prefix. If ``rows`` has a ``change`` column, only itemsets with a new row are returned.
    """
    scope = [*scope, "needed"]
    change_aggs = (F.max(name).alias(name) for name in _change_columns(rows))
    item_counts = rows.groupBy(*scope, "item").agg(
        F.expr("count(*) AS support"), *change_aggs
    )
    # At every level, `counts` holds the support of the prefix in `prefix_cols` extended by one item.
    counts = materialize(item_counts.where("support >= needed"))
    prefix_cols = []
    results = [_to_itemsets(counts, ["item"], scope)]
    while True:
        group_cols = [*scope, *prefix_cols]
        rarest_col = f"item_{len(prefix_cols)}"
        prefix_cols = [*prefix_cols, rarest_col]
        item_sizes = counts.selectExpr(
            *group_cols, f"item AS {rarest_col}", "support AS n_rows"
        )
        counts = materialize(
            orient_pairs_by_frequency(
                rows, counts, min_support, group_cols
            ).withColumnRenamed("rarest", rarest_col)
        )
        small_branches, large_branches = build_conditional_baskets(
            rows, counts, group_cols, rarest_col, task_rows, item_sizes
        )
        results += [
            _to_itemsets(counts, [*prefix_cols, "item"], scope),
            _mine_branches(small_branches, scope, prefix_cols),
        ]
        if large_branches is None:
            return union_all(results).drop("needed")
        rows = large_branches


def _change_columns(df: DataFrame) -> list[str]:
    return ["change"] if "change" in df.columns else []


def _count_frequent_pairs(
    rows: DataFrame, support: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    members = rows.withColumnsRenamed({"item": "set_id", "basket": "element"})
    pairs = overlapping_pairs(
        members, support, scope=group_cols, marks=_change_columns(rows)
    ).withColumnRenamed("shared", "support")
    return pairs.where(f"change >= {_TOUCHED}") if _change_columns(rows) else pairs


def orient_pairs_by_frequency(
    rows: DataFrame, counts: DataFrame, min_support: int, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``group_cols..., rarest, item, support`` for frequent pairs, with the less frequent item first."""
    pairs = _count_frequent_pairs(rows, min_support, group_cols).where(
        "support >= needed"
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            counts.selectExpr(*group_cols, f"item AS {side}", f"support AS of_{side}"),
            [*group_cols, side],
        )
    oriented_exprs = (
        "if(of_a <= of_b, a, b) AS rarest",
        "if(of_a <= of_b, b, a) AS item",
    )
    return pairs.selectExpr(
        *group_cols, *oriented_exprs, "support", *_change_columns(rows)
    )


def build_conditional_baskets(
    rows: DataFrame,
    pairs: DataFrame,
    group_cols: Sequence[str],
    rarest_col: str,
    task_rows: int,
    item_sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of branches that fit in one task, and those of oversized branches (``None`` if there are none).

    ``item_sizes`` provides ``n_rows`` for each branch's conditioning item, which avoids recounting ``rows``.
    """
    branch_keys = [*group_cols, rarest_col]
    sizes = pairs.groupBy(branch_keys).agg(
        F.expr(f"sum(support) <= {task_rows} AS fits"), F.expr("count(*) AS n_partners")
    )
    sizes, n_large = materialize_measured(
        sizes.where("n_partners > 1"), "count_if(NOT fits)"
    )
    branch_baskets = rows.withColumnsRenamed(
        {"item": rarest_col, "change": "own_change"}
    )
    extensions = pairs.join(sizes, branch_keys).select(*branch_keys, "item", "fits")
    branch_rows = probe_join(
        extensions,
        branch_baskets,
        branch_keys,
        rows,
        [*group_cols, "item", "basket"],
        item_sizes,
    )
    columns = (
        *branch_keys,
        "basket",
        "item",
        *(f"greatest({name}, own_{name}) AS {name}" for name in _change_columns(rows)),
    )
    small_branches, large_branches = (
        branch_rows.where(condition).selectExpr(*columns)
        for condition in ("fits", "NOT fits")
    )
    return small_branches, materialize(large_branches) if n_large else None


def build_basket_bitmaps(rows: pa.Table) -> list[tuple[str, int]]:
    """Return each ``item`` in a branch with an integer bitmap of the baskets that contain it."""
    basket_indices = (
        rows["basket"].combine_chunks().dictionary_encode().indices.to_pylist()
    )
    bitmaps: dict[str, int] = defaultdict(int)
    for item, basket_index in zip(rows["item"].to_pylist(), basket_indices):
        bitmaps[item] |= 1 << basket_index
    return list(bitmaps.items())


def _mine_branches(
    rows: DataFrame, scope: Sequence[str], prefix_cols: Sequence[str]
) -> DataFrame:
    """Mine the frequent itemsets that extend each branch's prefix by two or more items."""

    def mine_branch(key: dict, table: pa.Table) -> Iterator[Columns]:
        prefix = [key[name] for name in prefix_cols]
        if "change" in table.column_names:
            return to_column_batches(
                _mine_eclat_incremental(
                    prefix, *_build_change_bitmaps(table), key["needed"]
                )
            )
        return to_column_batches(
            _mine_eclat(prefix, build_basket_bitmaps(table), key["needed"])
        )

    itemsets = map_groups(
        rows,
        [*scope, *prefix_cols],
        mine_branch,
        f"items array<{get_column_type(rows, 'item')}>, support bigint",
        scope,
    )
    return itemsets.selectExpr(
        *scope, "sort_array(items) AS items", "size(items) AS size", "support"
    )


def _mine_eclat(
    prefix: list, extensions: list[tuple[str, int]], min_support: int
) -> Iterator[tuple[list, int]]:
    """Run Eclat, a depth-first search over basket bitmaps (Zaki, 2000)."""
    for i, (item, bits) in enumerate(extensions):
        frequent = [
            (other, common)
            for other, other_bits in extensions[i + 1 :]
            if (common := bits & other_bits).bit_count() >= min_support
        ]
        for other, common in frequent:
            yield [*prefix, item, other], common.bit_count()
        yield from _mine_eclat([*prefix, item], frequent, min_support)


def _build_change_bitmaps(rows: pa.Table) -> tuple[list[tuple[str, int, int]], int]:
    """Return each item with bitmaps of all its baskets and of those where it is new, plus a bitmap of updated baskets."""
    basket_indices = (
        rows["basket"].combine_chunks().dictionary_encode().indices.to_pylist()
    )
    new_bitmaps, updated_bits = defaultdict(int), 0
    for item, basket_index, change in zip(
        rows["item"].to_pylist(), basket_indices, rows["change"].to_pylist()
    ):
        new_bitmaps[item] |= (change == _FRESH) << basket_index
        updated_bits |= (change >= _TOUCHED) << basket_index
    return [
        (item, bits, new_bitmaps[item]) for item, bits in build_basket_bitmaps(rows)
    ], updated_bits


def _mine_eclat_incremental(
    prefix: list, extensions: list[tuple], updated_bits: int, min_support: int
) -> Iterator[tuple[list, int]]:
    """Like :func:`_mine_eclat`, but explore only itemsets in updated baskets and yield those whose support increased."""
    for i, (item, bits, new_bits) in enumerate(extensions):
        frequent = [
            (other, common, common & (new_bits | other_new_bits))
            for other, other_bits, other_new_bits in extensions[i + 1 :]
            if (common := bits & other_bits) & updated_bits
            and common.bit_count() >= min_support
        ]
        for other, common, new_common in frequent:
            if new_common:
                yield [*prefix, item, other], common.bit_count()
        yield from _mine_eclat_incremental(
            [*prefix, item], frequent, updated_bits, min_support
        )


def _to_itemsets(
    df: DataFrame, item_cols: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    df = df.where(f"change = {_FRESH}") if _change_columns(df) else df
    items_expr = f"sort_array(array({', '.join(item_cols)})) AS items"
    return df.selectExpr(*scope, items_expr, f"{len(item_cols)} AS size", "support")


def min_support_count(support: float) -> int:
    """Round ``support`` up to a basket count of at least 1, since an itemset must occur to be frequent."""
    return max(math.ceil(support), 1)
