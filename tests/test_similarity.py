"""Test the overlap, Jaccard and MinHash operators against a brute-force all-pairs comparison."""

import random
import re
from statistics import mean

import pytest

from patronage.operators import jaccard, minhash, overlap
from patronage.queries.similarity import estimated_pair_jaccard
from patronage.queries.similarity_sql import WATCHED_PAIR_JACCARD
from tests import brute_force
from tests.support import (
    MEMBERS_SCHEMA,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    fetch_sql_rows,
)


def make_skewed_sets() -> list[tuple[str, str]]:
    """Generate sets with skewed element frequencies, including a group of duplicates and two very large sets."""
    rng = random.Random(5)
    pairs = [
        (f"s{n}", f"e{rank}")
        for n in range(70)
        for rank in range(1, 40)
        if rng.random() < 1.3 / rank
    ]
    pairs += [
        (f"copy{n}", element) for n in range(9) for element in ("e1", "e7", "e30")
    ]
    return (
        pairs
        + [(f"huge{n}", f"e{rank}") for n in (0, 9) for rank in range(n, 45)]
        + [("alone", "own")]
    )


def nearest_neighbour_rows(overlaps) -> list[tuple]:
    candidates_by_set = brute_force.group_by_key(
        (a, (-score, b, n)) for x, y, n, score in overlaps for a, b in ((x, y), (y, x))
    )
    return [
        (a, rank, b, n, -score)
        for a, candidates in candidates_by_set.items()
        for rank, (score, b, n) in enumerate(sorted(candidates)[:3], 1)
    ]


PAIRS = make_skewed_sets()
OVERLAPS = brute_force.pairwise_jaccard(PAIRS)


@pytest.fixture
def members(spark):
    return create_df(spark, MEMBERS_SCHEMA, PAIRS)


@pytest.fixture
def crowd(spark):
    """Return 60,000 sets that share one hot element, for which a naive self-join would produce 1.8 billion pairs.

    Each set also shares two more elements with exactly one duplicate set.
    """
    elements_expr = (
        "explode(array('hot', concat('p', id div 2), concat('q', id div 2))) AS element"
    )
    return spark.range(60_000).selectExpr("string(id) AS set_id", elements_expr)


@pytest.mark.parametrize("min_shared", [1, 2, 5])
def test_overlapping_pairs_have_exact_counts(members, min_shared, monkeypatch):
    monkeypatch.setattr(overlap, "CROWDED", 12)
    expected = [(a, b, n) for a, b, n, _ in OVERLAPS if n >= min_shared]
    assert_rows_equal(overlap.overlapping_pairs(members, min_shared), expected)


def test_focus_filters_to_pairs_containing_a_focus_id(spark, members):
    focus_ids = {"s3", "copy4", "unknown"}
    focus_df = create_df(
        spark, "id string", [(set_id,) for set_id in [*focus_ids, "s3"]]
    )
    focus_overlaps = [row for row in OVERLAPS if focus_ids & set(row[:2])]
    assert_rows_equal(
        overlap.overlapping_pairs(members, 2, focus_df),
        [row[:3] for row in focus_overlaps if row[2] >= 2],
    )
    assert_rows_equal(
        jaccard.similar_sets(members, 0.3, focus_df),
        [row for row in focus_overlaps if row[3] >= 0.3],
    )


@pytest.mark.parametrize(
    ("threshold", "shard_size"),
    [(0.1, 1000), (1 / 3, 4), (0.5, 1000), (0.8, 4), (1.0, 1000)],
)
def test_similar_sets_match_brute_force(members, threshold, shard_size):
    expected = [row for row in OVERLAPS if row[3] >= threshold]
    assert_rows_equal(
        jaccard.similar_sets(members, threshold, shard_size=shard_size), expected
    )


def test_zero_threshold_raises_value_error(members):
    with pytest.raises(ValueError):
        jaccard.similar_sets(members, 0)
    with pytest.raises(ValueError):
        overlap.overlapping_pairs(members, 0)


@pytest.mark.parametrize(
    "crowded", [1, 15, 1000], ids=["all hot", "some hot", "none hot"]
)
def test_nearest_sets_are_exact(members, crowded):
    assert_rows_equal(
        jaccard.nearest_sets(members, 3, crowded), nearest_neighbour_rows(OVERLAPS)
    )


def test_nearest_sets_are_exact_with_hundreds_of_hot_elements(spark):
    rng = random.Random(8)
    pairs = [
        (f"s{n}", f"e{element}")
        for element in range(200)
        for n in rng.sample(range(150), rng.randint(4, 9))
    ]
    assert_rows_equal(
        jaccard.nearest_sets(create_df(spark, MEMBERS_SCHEMA, pairs), 3, crowded=3),
        nearest_neighbour_rows(brute_force.pairwise_jaccard(pairs)),
    )


def test_candidate_count_is_constant_per_hot_element(spark):
    members_df = spark.range(200 * 300).selectExpr(
        "id AS set_id", "explode(array(id div 300, -1 - id)) AS element"
    )
    candidates_df = jaccard._hot_element_candidates(
        jaccard.with_hot_patterns(members_df), k=5
    ).where("heat > 0")
    assert_rows_equal(
        candidates_df.groupBy("element").count(),
        [(element, 300 * 6) for element in range(200)],
    )


def test_hot_element_counts_towards_overlap_without_pair_explosion(crowd):
    assert_rows_equal(
        overlap.overlapping_pairs(crowd, 2).groupBy("shared").count(), [(3, 30_000)]
    )
    assert_rows_equal(
        jaccard.similar_sets(crowd).groupBy("similarity").count(), [(1.0, 30_000)]
    )
    neighbour_counts_df = (
        jaccard.nearest_sets(crowd, 2).groupBy("rank", "similarity").count()
    )
    assert_rows_equal(neighbour_counts_df, [(1, 1.0, 60_000), (2, 0.2, 60_000)])


@pytest.mark.parametrize(
    "crowded", [1000, 4], ids=["all buckets paired", "large buckets joined exactly"]
)
def test_lsh_banding_finds_similar_pairs(members, crowded):
    expected = [(a, b, score) for a, b, _, score in OVERLAPS if score >= 0.5]
    assert_rows_equal(minhash.similar_items(members, crowded=crowded), expected)


def test_hot_buckets_return_only_pairs_that_share_a_band(members):
    bands = {
        set_id: (signature[:2], signature[2:])
        for set_id, signature in minhash.minhash_signatures(members, 4).collect()
    }
    similar_pairs = [(a, b, score) for a, b, _, score in OVERLAPS if score >= 0.3]
    expected = [
        (a, b, score)
        for a, b, score in similar_pairs
        if any(x == y for x, y in zip(bands[a], bands[b]))
    ]
    assert 0 < len(expected) < len(similar_pairs)
    assert_rows_equal(
        minhash.similar_items(members, 0.3, bands=2, width=2, crowded=2), expected
    )


def test_lsh_bands_drop_incomplete_trailing_band(spark):
    signatures_df = create_df(
        spark,
        "set_id string, signature array<bigint>",
        [("s", [1, 2, 3, 4, 5]), ("short", [1])],
    )
    assert_rows_equal(
        minhash.lsh_bands(signatures_df), [("s", 0, [1, 2]), ("s", 1, [3, 4])]
    )


def test_minhash_estimates_approximate_exact_jaccard(spark, medium_dir):
    visited_predicate = (
        "IN (SELECT business_id FROM interactions WHERE user_id NOTNULL)"
    )
    exact_sql = f"""SELECT set_id, similarity FROM ({WATCHED_PAIR_JACCARD})
                WHERE business_id_1 {visited_predicate} AND business_id_2 {visited_predicate}"""
    exact = dict(fetch_sql_rows(exact_sql, medium_dir))
    estimates = dict(estimated_pair_jaccard(spark, medium_dir).collect())
    assert estimates == pytest.approx(exact, abs=0.2)
    assert mean(abs(estimates[key] - exact[key]) for key in exact) < 0.04
    assert all(estimates[key] == 1 for key in exact if exact[key] == 1)


def test_candidates_are_counted_once_across_small_hot_and_oversized_buckets(
    members, monkeypatch
):
    monkeypatch.setattr(minhash, "CROWDED", 4)
    monkeypatch.setattr(minhash, "_LISTED_SETS", 10)
    signatures = dict(minhash.affine_signatures(members).collect())
    bands = [
        {(offset, *signature[offset : offset + 2]) for offset in range(0, 118, 2)}
        for signature in signatures.values()
    ]
    expected = sum(
        bool(bands_a & bands_b)
        for i, bands_a in enumerate(bands)
        for bands_b in bands[:i]
    )
    assert minhash.compare_band_widths(members, [2]).first().n_candidates == expected


def test_partner_aggregation_runs_only_on_partitions_scaled_to_row_count(
    spark, monkeypatch
):
    """Forty sets form one hot bucket in the first band, which fits one bitset word, and buckets of ten in the second."""
    monkeypatch.setattr(minhash, "CROWDED", 10)
    monkeypatch.setattr(minhash, "_PARTNER_ROWS_PER_TASK", (40 + 40 * 9) // 20)
    signatures_df = spark.range(40).selectExpr(
        "id AS set_id", "array(0L, 0L, id % 4, 0L) AS signature"
    )
    partner_counts_df = minhash._count_candidate_partners(
        signatures_df, signatures_df.selectExpr("set_id", "1L AS n_copies"), [2]
    )
    post_shuffle_plan, pre_shuffle_plan = get_executed_plan(partner_counts_df).split(
        "Union"
    )
    assert "Exchange" not in post_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    assert (
        len(re.findall(r"Exchange hashpartitioning\(\S+, 20\)", pre_shuffle_plan)) == 2
    )
    assert sum(row.n_partners for row in partner_counts_df.collect()) == 40 * 39


def test_compare_band_widths_ignores_null_ids_and_handles_empty_input(spark):
    duplicate_set_rows = [(set_id, element) for set_id in "abc" for element in "uv"]
    members_df = create_df(
        spark,
        MEMBERS_SCHEMA,
        [*duplicate_set_rows, (None, "u"), ("a", None), ("bare", None)],
    )
    assert_rows_equal(minhash.compare_band_widths(members_df, [2]), [(2, 3, 3, 3, 1.0)])
    assert_rows_equal(
        minhash.compare_band_widths(members_df.limit(0), [2]), [(2, 0, 0, 0, None)]
    )
