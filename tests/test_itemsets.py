"""Test frequent itemset mining against a worked example and brute-force subset counts."""

import math
import random

import pytest
from pyspark.sql import functions as F

from patronage.operators import itemsets, support
from tests import brute_force
from tests.support import VISITS_SCHEMA, assert_rows_equal, create_df

EXAMPLE_BASKETS = {
    "u1": "abc",
    "u2": "abc",
    "u3": "ab",
    "u4": "acd",
    "u5": "bbd",
    None: "ab",
    "u6": [None],
}


def to_support_rows(**counts):
    return [(list(items), len(items), count) for items, count in counts.items()]


@pytest.fixture
def example(spark):
    return create_df(
        spark,
        VISITS_SCHEMA,
        [
            (user, business)
            for user, visited in EXAMPLE_BASKETS.items()
            for business in visited
        ],
    )


@pytest.fixture(scope="module")
def dense(spark):
    """Return random (user, item) pairs and their baskets. One item is in every basket and one basket has every item."""
    rng = random.Random(3)
    pairs = [
        (f"u{n}", item)
        for n in range(150)
        for item in "abcdefgh"
        if not n or item == "d" or rng.random() < 0.4
    ]
    return pairs, itemsets.user_baskets(
        create_df(spark, VISITS_SCHEMA, pairs + pairs[::5])
    )


def test_min_support_is_inclusive(example):
    assert_rows_equal(
        itemsets.frequent_business_sets(example, 2),
        to_support_rows(a=4, b=4, c=3, d=2, ab=3, ac=3, bc=2, abc=2),
    )


def test_fractional_min_support_rounds_up(example):
    expected = [(["u1"], 1, 3), (["u2"], 1, 3), (["u4"], 1, 3), (["u1", "u2"], 2, 3)]
    assert_rows_equal(itemsets.frequent_user_sets(example, 2.1), expected)


def test_user_activity_is_counted_before_deduplication(example):
    expected = to_support_rows(a=3, b=3, c=3, d=2, ab=2, ac=3, bc=2, abc=2)
    assert_rows_equal(
        itemsets.frequent_sets_of_active_users(example, more_than=2, support=2),
        expected,
    )


def test_min_support_above_basket_count_returns_no_itemsets(example):
    assert itemsets.frequent_business_sets(example, 99).collect() == []


@pytest.mark.parametrize(
    "task_rows", [itemsets.MAX_TASK_ROWS, 40], ids=["in tasks", "split further"]
)
def test_frequent_itemsets_match_brute_force(dense, task_rows):
    pairs, baskets = dense
    assert_rows_equal(
        itemsets.frequent_itemsets(baskets, 5, task_rows=task_rows),
        brute_force.frequent_itemsets(pairs, 5),
    )


def test_small_branch_can_yield_exponentially_many_itemsets(spark):
    visits = create_df(
        spark, VISITS_SCHEMA, [(user, f"b{n}") for user in "uv" for n in range(17)]
    )
    counts_by_size = (
        itemsets.frequent_business_sets(visits, 2)
        .distinct()
        .groupBy("size", "support")
        .count()
    )
    assert_rows_equal(
        counts_by_size, [(size, 2, math.comb(17, size)) for size in range(1, 18)]
    )


@pytest.mark.parametrize(
    "chunk", ["pmod(xxhash64(basket), 4)", "nullif(length(basket) > 3, true)"]
)
def test_son_finds_all_frequent_itemsets(dense, chunk):
    pairs, baskets = dense
    candidates = itemsets.son_itemsets(baskets, 12, F.expr(chunk)).collect()
    assert not all(row.is_frequent for row in candidates)
    frequent = [
        (row["items"], row.size, row.support) for row in candidates if row.is_frequent
    ]
    assert_rows_equal(frequent, brute_force.frequent_itemsets(pairs, 12))


def test_son_rejects_chunk_with_local_threshold_of_one(dense):
    with pytest.raises(ValueError, match="10 of 150"):
        itemsets.son_candidates(dense[1], 15, F.length("basket"))


def test_support_is_counted_across_bitmap_words_and_shards(spark, dense, monkeypatch):
    monkeypatch.setattr(support, "NUMBERED_SHARD", 100)
    pairs, baskets = dense
    expected = [
        (items, count) for items, _, count in brute_force.frequent_itemsets(pairs, 1)
    ]
    candidates = [(items,) for items, _ in expected] + [
        (["a"],),
        (["a", "unknown"],),
        ([],),
        (None,),
    ]
    assert_rows_equal(
        support.count_support(
            baskets, create_df(spark, "items array<string>", candidates)
        ),
        expected,
    )


def test_candidate_generation_joins_only_itemsets_with_common_prefix(spark):
    itemsets_df = create_df(
        spark,
        "items array<string>",
        [(list(items),) for items in ("x", "y", "abc", "abd", "acd")],
    )
    assert_rows_equal(
        itemsets.generate_candidates(itemsets_df), [(list("xy"),), (list("abcd"),)]
    )
