import numpy as np

from patronage.llm import embedding_dedup
from patronage.llm.embedding_dedup import find_near_duplicate_vectors
from patronage.llm.forest import fit_forest
from patronage.llm.queries import embedding_duplicates
from patronage.llm.queries_sql import COSINE_COMPONENTS
from patronage.llm.tiles import cross_label_tiles
from tests.llm.support import (
    assert_matches_corpus_sql,
    find_connected_components,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_cluster(n, cosine, seed=0):
    """Return `n` unit vectors around one direction, with pairwise cosine similarity close to `cosine`."""
    rng = np.random.default_rng(seed)
    direction = normalize_vectors(rng.normal(size=(1, 64)))
    noise = rng.normal(size=(n, 64)) / 8
    return normalize_vectors(np.sqrt(cosine) * direction + np.sqrt(1 - cosine) * noise)


def brute_force_dedup(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_embedding_duplicates_match_reference_sql(spark, corpus_dir):
    assert_matches_corpus_sql(
        embedding_duplicates(spark, corpus_dir), COSINE_COMPONENTS, corpus_dir
    )


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(1000, 48)))
    noise = rng.normal(size=(1000, 48))
    orthogonal = normalize_vectors(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(1000) < 800, 0.9000001, 0.8999999)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            3 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
        ]
    )
    result = find_near_duplicate_vectors(
        create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), leaf_size=24
    ).collect()
    expected = brute_force_dedup(vectors)
    assert all(row.n_links <= expected[row.vec_id][1] for row in result)
    assert (
        sum(row.n_links for row in result)
        >= 0.99 * 1600
        == 0.99 * sum(row[1] for row in expected)
    )


def test_oversized_leaves_match_brute_force(spark):
    rng = np.random.default_rng(2)
    noise_scales = np.repeat([0.0, 0.05, 0.3, 5.0], [40, 160, 60, 140])[:, None]
    vectors = rng.normal(size=24) + noise_scales * rng.normal(size=(400, 24))
    embeddings = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings, recall=1 - 1e-9, leaf_size=16),
        brute_force_dedup(vectors),
    )


def test_batched_leaf_comparison_counts_each_link_once(spark, monkeypatch):
    batch_sizes = []

    def spy_cross_label_tiles(members, block_cost):
        batch_sizes.append(members.count())
        return cross_label_tiles(members, block_cost)

    monkeypatch.setattr(embedding_dedup, "cross_label_tiles", spy_cross_label_tiles)
    monkeypatch.setattr(embedding_dedup, "MIN_WAVE_ROWS", 2_000)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(50, 24)).repeat(4, axis=0) + 0.3 * rng.normal(
        size=(200, 24)
    )
    embeddings = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings, recall=1 - 1e-9, leaf_size=16),
        brute_force_dedup(vectors),
    )
    assert len(batch_sizes) > 1 and max(batch_sizes) < 2_500


def test_tight_cluster_skips_pairwise_comparisons(spark, monkeypatch):
    tile_row_counts = []

    def spy_cross_label_tiles(members, block_cost):
        tile_row_counts.append(cross_label_tiles(members, block_cost).count())
        return cross_label_tiles(members, block_cost)

    monkeypatch.setattr(embedding_dedup, "cross_label_tiles", spy_cross_label_tiles)
    vectors = 1 + 0.01 * np.random.default_rng(3).normal(size=(3000, 8))
    result = find_near_duplicate_vectors(
        create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert_rows_equal(
        result, [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)]
    )
    assert tile_row_counts == [0, 0]


def test_loose_cluster_is_compared_once_across_all_trees(spark, monkeypatch):
    label_stats = []

    def spy_cross_label_tiles(members, block_cost):
        label_stats.append(
            members.where("id < 1000")
            .selectExpr("count(*)", "count(DISTINCT label)")
            .first()
        )
        return cross_label_tiles(members, block_cost)

    monkeypatch.setattr(embedding_dedup, "cross_label_tiles", spy_cross_label_tiles)
    vectors = np.vstack(
        [make_vector_cluster(1000, 0.92), make_vector_cluster(1000, 0, seed=1)]
    )
    embeddings = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings, leaf_size=64, sample_size=500),
        brute_force_dedup(vectors),
    )
    (n_in_region, _), (n_in_leaves, n_labels_in_leaves) = label_stats
    assert n_in_region == 1000 < n_in_leaves and n_labels_in_leaves == 1


def test_anisotropic_vectors_produce_balanced_leaves_and_preserve_recall():
    candidate_fractions = []
    for n in (4_000, 16_000):
        vectors = make_vector_cluster(n, 0.7)
        forest = fit_forest(
            vectors[:2_000], n, 0.9, recall=0.95, leaf_size=64, spill=0.1, seed=0
        )
        rows, leaves = forest.leaves(vectors)
        leaf_sizes = np.unique(leaves, return_counts=True)[1]
        assert (
            32 < np.median(leaf_sizes) <= 64 and np.quantile(leaf_sizes, 0.99) < 3 * 64
        )
        candidate_fractions.append((leaf_sizes**2).sum() / n**2)

        base_vectors = vectors[-2_000:]
        other_vectors = vectors[:2_000]
        orthogonal = normalize_vectors(
            other_vectors
            - (other_vectors * base_vectors).sum(axis=1, keepdims=True) * base_vectors
        )
        neighbor_leaves = set(
            zip(*forest.leaves(0.9 * base_vectors + np.sqrt(0.19) * orthogonal))
        )
        assert (
            len(
                {
                    row
                    for row, _ in neighbor_leaves.intersection(
                        zip(rows - n + 2_000, leaves)
                    )
                }
            )
            >= 0.9 * 2_000
        )
    assert candidate_fractions[1] < 0.8 * candidate_fractions[0] < 0.5


def test_large_table_uses_more_trees_with_bounded_split_count():
    small, large = (
        fit_forest(make_vector_cluster(100, 0), n, 0.9, 0.999, 256, 0.1, 0)
        for n in (100, 10**9)
    )
    assert (len(small.splits), len(small.roots)) == (0, 1)
    assert 20 < len(large.roots) < 60 and len(large.splits) < 5_000


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.000001]),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_rows_equal(
        find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, rows)), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, [1.0, 2.0]),
        (1, [1e300, 2e300]),
        (1, [1e300, 2e300]),
        (2, [1e-300, 2e-300]),
        (3, [1.0, 2.0, 0.0]),
    ]
    embeddings = add_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows),
        "id",
        "label",
        "leaves",
        "n_links",
        "kept",
    )
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )
    assert (
        find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, [])).collect()
        == []
    )
