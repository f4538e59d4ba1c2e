import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from patronage.llm import jaccard_join as joining
from patronage.llm.jaccard_join import jaccard_components, jaccard_join
from patronage.llm.prefix_tree import TokenSets, join_sets
from patronage.llm.queries import near_duplicate_groups
from patronage.llm.queries_sql import SHINGLE_COMPONENTS
from patronage.llm.tiles import cross_label_tiles
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_matches_corpus_sql,
    find_connected_components,
    random_words,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def make_near_duplicates():
    """Return clusters of texts with similarities on both sides of 0.8, so many links require the full search."""
    rng, texts = random.Random(0), []
    for cluster_id, size in enumerate([90, 20, 5, 2]):
        for _ in range(size):
            words = random_words(90, cluster_id)
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
                words[rng.randrange(0, 90, 3)] = rng.choice("xyz")
            texts.append(" ".join(words[rng.randint(0, 6) :]))
    return texts


def brute_force_jaccard_join(texts):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(shingle_sets)), 2)
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return shingle_sets, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(4, 5)
    }


def test_near_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_corpus_sql(
        near_duplicate_groups(spark, corpus_dir), SHINGLE_COMPONENTS, corpus_dir
    )


def test_small_blocks_preserve_all_links(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(joining, "BLOCK_COST", 2_000)
    texts = make_near_duplicates()
    shingle_sets, links = brute_force_jaccard_join(texts)
    components = find_connected_components(range(len(texts)), links)
    assert 4 < len(set(components.values())) < len(texts) - 40
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in components.items()
    ]
    assert_rows_equal(jaccard_components(create_texts_df(spark, texts)), expected)

    result = jaccard_join(create_texts_df(spark, texts))
    set_ids = list(map(shingle_sets.index, shingle_sets))
    assert_rows_equal(
        result.members, zip(range(len(shingle_sets)), map(len, shingle_sets), set_ids)
    )
    assert_rows_equal(
        result.links,
        [
            (*pair, float(similarity))
            for pair, similarity in links.items()
            if {*pair} <= {*set_ids}
        ],
    )


def test_template_variants_match_template_but_not_each_other(spark, monkeypatch):
    template = random_words(200)
    rng = random.Random(3)
    tile_dfs = []
    texts = [" ".join(template)]
    for variant_id in range(150):
        field_positions = rng.sample(range(5, 195, 5), 5 if variant_id % 2 else 4)
        words = [
            f"field{variant_id}" if i in field_positions else word
            for i, word in enumerate(template)
        ]
        texts.append(" ".join([*words, f"signed{variant_id}", "and", "sealed"]))

    def spy_cross_label_tiles(*args):
        tile_dfs.append(cross_label_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(joining, "BLOCK_COST", 4_000)
    monkeypatch.setattr(joining, "cross_label_tiles", spy_cross_label_tiles)
    _, links = brute_force_jaccard_join(texts)
    assert len(links) == 75
    assert_rows_equal(
        jaccard_join(create_texts_df(spark, texts)).links,
        [(*pair, float(similarity)) for pair, similarity in links.items()],
    )
    assert tile_dfs[0].count() < 2 * len(texts)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_join_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    threshold = Fraction(1 + seed % 4, 5)
    weights = rng.integers(1, 4, 8)
    paths = [
        np.sort(rng.choice(8, rng.integers(1, 9), replace=False)) for _ in range(40)
    ]
    sizes = np.array([weights[path].sum() + rng.integers(0, 2) for path in paths])
    overlaps = {
        (a, b): weights[np.intersect1d(paths[a], paths[b])].sum()
        for a, b in product(range(25), range(15, 40))
    }
    expected = [
        (a, b, n)
        for (a, b), n in overlaps.items()
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    ]
    actual = join_sets(
        TokenSets(paths, sizes, weights), np.arange(25), np.arange(15, 40), threshold
    )
    assert sorted(zip(*actual)) == expected


def test_tiles_cover_cross_label_pairs_once_and_skip_pairs_within_dominant_label(spark):
    labels = [0] * 200 + [1] * 5 + list(range(2, 22))
    members = create_df(spark, "id int, label int", enumerate(labels)).selectExpr(
        "*", "7 AS cell", "1 AS cost"
    )
    tiles, pair_counts = defaultdict(list), Counter()
    for row in cross_label_tiles(members, block_cost=10).collect():
        tiles[row.low_block, row.high_block].append(row)
    for (low, high), rows in tiles.items():
        assert len(rows) < 45
        pair_counts.update(
            tuple(sorted((a.id, b.id)))
            for a, b in combinations(rows, 2)
            if {a.block, b.block} == {low, high}
        )
    assert all(
        pair_counts[a, b] == 1
        for a, b in combinations(range(len(labels)), 2)
        if labels[a] != labels[b]
    )
    assert not any(labels[a] == labels[b] == 0 for a, b in pair_counts)


def test_handles_threshold_ties_short_texts_and_edge_case_rows(spark):
    words = random_words(14)
    other_words = random_words(15, seed=5)
    rows = [
        (-1, " ".join(words)),
        (2, "\n".join(words[:12]).upper()),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:12])),
        (5, "Two Words"),
        (6, " two\twords "),
        (6, " two\twords "),
        (7, "É"),
        (8, "é"),
        (9, None),
        (10, " "),
        (11, " "),
        (None, "two words"),
    ]
    documents = add_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, rows),
        "id",
        "n_hits",
        "digest",
        "n_shingles",
        "component_id",
    )
    expected = [
        (-1, 10, -1),
        (2, 8, -1),
        (3, 11, 3),
        (4, 8, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 8),
    ]
    assert_rows_equal(
        jaccard_components(documents), [*expected, (9, 0, 9), (10, 0, 10), (11, 0, 11)]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_df(spark, TEXTS_SCHEMA, [])).collect() == []
