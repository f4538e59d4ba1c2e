"""Find near-duplicate embeddings with a forest of random-projection trees.

The trees (:mod:`patronage.llm.forest`) are fitted to a bounded sample, and every vector is routed through all
of them. Vectors that share a leaf are compared exactly, and the verified links are merged into connected components.

A large cluster of near duplicates would produce an oversized leaf in every tree. It is treated as a *region*
instead, which is compared once for the whole forest. The vectors closest to the centroid of such a leaf form a
clique and are linked without pairwise comparison.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.expressions import let
from patronage.llm.forest import Forest, fit_forest, build_single_leaf_forest
from patronage.llm.tables import deduplicate_by_key
from patronage.llm.tiles import TILE_COLUMNS, cross_label_tiles
from patronage.operators.graph.arrays import min_reachable_vertex
from patronage.operators.graph.components import connected_components
from patronage.plans.groups import Columns, map_groups, get_column_type
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured, union_all

# A vector is replicated to every leaf it reaches, so leaves are compared in waves to bound shuffle disk usage.
# Each wave holds COPIES_PER_WAVE copies per vector, or MIN_WAVE_ROWS rows in total if that is larger.
COPIES_PER_WAVE = 4
MIN_WAVE_ROWS = 500_000

_ROW_BATCH_SIZE = 2_000
_LEAF_BATCH_SIZE = 2_000

_UNIT_VECTOR_EXPR = let(
    "transform(scaled, x -> x / norm)",
    largest="array_max(transform(embedding, x -> abs(double(x))))",
    scaled="transform(embedding, x -> x / largest)",
    norm="sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))",
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 256,
    spill: float = 0.1,
    seed: int = 0,
    sample_size: int = 8192,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Two vectors are linked if the search finds that their cosine similarity is at least ``threshold`` in double
    precision. A pair exactly at the threshold qualifies and is found with probability ``recall``; closer pairs
    are more likely to be found. The trees are fitted to about ``sample_size`` vectors, and each split sends a
    fraction ``spill`` of uniformly distributed vectors to both children. ``n_links`` counts directly linked
    vectors, ``component_id`` is the smallest id in the connected component, and ``kept`` marks that vector.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked, and vectors
    of different dimensions are never linked to each other. Identical vectors are always linked. Empty input
    returns no rows. Rows with a null ``vec_id`` are dropped, rows with the same ``vec_id`` are deduplicated
    (see :func:`deduplicate_by_key`), and other columns are ignored.

    Leaf and region sizes are not capped: large ones are compared block by block across many tasks.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 <= spill < 1):
        raise ValueError("threshold, recall and spill must lie between 0 and 1.")
    deduped = deduplicate_by_key(
        embeddings.selectExpr("vec_id AS id", "embedding"), "id"
    )
    valid = deduped.where(
        "forall(embedding, x -> abs(double(x)) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    n_vectors = valid.count()
    fit = partial(
        fit_forest,
        threshold=threshold,
        recall=recall,
        leaf_size=leaf_size,
        spill=spill,
        seed=seed,
    )
    forests = _fit_forests(valid, max(n_vectors / sample_size, 1), fit)
    vectors, n_copies = materialize_measured(
        _assign_leaves(valid, forests, seed), "nvl(sum(size(leaves)), 1)"
    )

    labelled = vectors.withColumn("label", F.col("id"))
    link_dfs = []
    if (
        neighbours := _find_near_dense_centroids(vectors, threshold, 2 * leaf_size)
    ) is not None:
        cliques = _find_cliques(neighbours, threshold)
        labelled = vectors.join(cliques, "id", "left").join(
            _build_regions(neighbours), "id", "left"
        )
        members = labelled.where("region IS NOT NULL").selectExpr(
            "region AS cell", "id", "nvl(linked_to, id) AS label"
        )
        link_dfs += [
            cliques,
            _find_links_in_cells(
                members, vectors, "slice(leaves, 1, 0)", threshold, 4 * leaf_size
            ),
        ]
        labelled = labelled.withColumn("label", F.coalesce("region", "linked_to", "id"))
    members = labelled.selectExpr("explode(leaves) AS cell", "id", "label")
    n_waves = math.ceil(n_copies / max(COPIES_PER_WAVE * n_vectors, MIN_WAVE_ROWS))
    waves = (
        members.where(f"pmod(cell, {n_waves}) = {wave}") for wave in range(n_waves)
    )
    earlier_leaves_expr = "slice(leaves, 1, int(array_position(leaves, cell)) - 1)"
    link_dfs += [
        _find_links_in_cells(
            wave, vectors, earlier_leaves_expr, threshold, 2 * leaf_size
        )
        for wave in waves
    ]

    links = union_all(link_dfs)
    components = connected_components(links.selectExpr("id AS src", "linked_to AS dst"))
    linked = (
        links.groupBy("id")
        .agg(F.expr("sum(n_links) AS n_links"))
        .join(components, "id")
    )
    result = deduped.join(linked, "id", "left")
    result = result.selectExpr(
        "id AS vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component, id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id = component_id"))


def _fit_forests(
    vectors: DataFrame,
    downsample_factor: float,
    fit: Callable[[np.ndarray, float], Forest],
) -> dict[int, Forest]:
    """Sample vectors by id hash and fit one forest for each embedding dimension in the sample."""
    sampled = (
        vectors.where(
            F.pmod(F.xxhash64("id"), F.lit(2**53)) < 2**53 / downsample_factor
        )
        .toArrow()
        .sort_by("id")
    )
    samples = (
        _to_unit_vectors(rows)
        for batch in sampled.combine_chunks().to_batches()
        for rows in _split_by_length(batch)
    )
    return {
        sample.shape[1]: fit(sample, len(sample) * downsample_factor)
        for sample in samples
    }


def _assign_leaves(
    vectors: DataFrame, forests: dict[int, Forest], seed: int
) -> DataFrame:
    """Add a ``leaves`` column with the ids of the leaves each vector reaches, in ascending order."""
    broadcast_forests = vectors.sparkSession.sparkContext.broadcast(
        {dim: tuple(forest) for dim, forest in forests.items()}
    )

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim_batch in (
            rows for batch in batches for rows in _split_by_length(batch)
        ):
            forest = Forest(
                *broadcast_forests.value.get(
                    len(dim_batch["embedding"][0]), build_single_leaf_forest(seed)
                )
            )
            for start in range(0, len(dim_batch), _ROW_BATCH_SIZE):
                chunk = dim_batch.slice(start, _ROW_BATCH_SIZE)
                rows, leaves = forest.leaves(_to_unit_vectors(chunk))
                order = np.lexsort([leaves, rows])
                offsets = np.searchsorted(rows[order], np.arange(len(chunk) + 1))
                yield chunk.append_column(
                    "leaves", pa.ListArray.from_arrays(offsets, leaves[order])
                )

    return vectors.mapInArrow(
        route_to_leaves,
        vectors.withColumn("leaves", F.expr("array(0L)")).schema.toNullable(),
    )


def _find_near_dense_centroids(
    vectors: DataFrame, threshold: float, crowded: int
) -> DataFrame | None:
    """Return ``id, leaf, leaf_size, cosine`` for vectors that would link to an oversized leaf's centroid, or None."""
    assignments = vectors.selectExpr("id", "explode(leaves) AS leaf")
    dense_leaves = (
        assignments.groupBy("leaf")
        .agg(F.expr("count(*) AS leaf_size"))
        .where(f"leaf_size > {crowded}")
    )
    assignments, n_assignments = materialize_measured(
        lookup_join(assignments, materialize(dense_leaves), "leaf")
    )
    if not n_assignments:
        return None
    unit_vectors = materialize(
        vectors.join(assignments, "id", "left_semi").selectExpr(
            "id", f"{_UNIT_VECTOR_EXPR} AS unit"
        )
    )
    assignments = assignments.join(unit_vectors, "id")
    coordinates = assignments.selectExpr("leaf", "posexplode_outer(unit) AS (axis, x)")
    sums = coordinates.groupBy("leaf", "axis").agg(F.expr("sum(x) AS x"))
    centroids = sums.groupBy("leaf").agg(
        F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
        F.expr("sqrt(sum(x * x)) AS centre_norm"),
    )
    dot_expr = "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    with_centroids = lookup_join(assignments, materialize(centroids), "leaf")
    similarities = with_centroids.selectExpr(
        "id", "leaf", "leaf_size", f"try_divide({dot_expr}, centre_norm) AS cosine"
    )
    similarities, n_neighbours = materialize_measured(
        similarities, f"count_if(cosine >= {threshold}D)"
    )
    return similarities.where(F.col("cosine") >= threshold) if n_neighbours else None


def _find_cliques(neighbours: DataFrame, threshold: float) -> DataFrame:
    """Return ``id, n_links, linked_to`` for vectors within half the threshold angle of a centroid, which form a clique.

    Each vector is assigned to its largest such leaf, so a tight cluster stays together even if some trees split it.
    """
    core = neighbours.where(F.col("cosine") > math.sqrt((1 + threshold) / 2) + 1e-9)
    assignments = materialize(
        core.groupBy("id").agg(F.expr("max(struct(leaf_size, leaf)).leaf AS leaf"))
    )
    cliques = assignments.groupBy("leaf").agg(
        F.expr("count(*) - 1 AS n_links"), F.expr("min(id) AS linked_to")
    )
    return materialize(lookup_join(assignments, cliques, "leaf").drop("leaf"))


def _build_regions(neighbours: DataFrame) -> DataFrame:
    """Merge overlapping centroid neighbourhoods and return ``id, region``, where ``region`` is the smallest member id.

    A region is formed only if it has no more pairs than its leaves combined, which excludes long chains of leaves.
    """
    primary_leaves = materialize(
        neighbours.groupBy("id").agg(F.expr("min(leaf) AS leaf"))
    )
    edges = materialize(
        neighbours.join(primary_leaves.toDF("id", "home"), "id")
        .selectExpr("home AS src", "leaf AS dst")
        .distinct()
    )
    components = materialize(
        connected_components(edges).selectExpr("id AS leaf", "component")
    )
    members = primary_leaves.join(components, "leaf")
    leaf_counts = neighbours.groupBy("leaf").count().join(components, "leaf")
    regions = members.groupBy("component").agg(
        F.expr("min(id) AS region"), F.expr("pow(count(*), 2) AS at_once")
    )
    costs = regions.join(
        leaf_counts.groupBy("component").agg(F.expr("sum(pow(count, 2)) AS by_leaves")),
        "component",
    )
    return materialize(
        lookup_join(members, costs.where("at_once <= by_leaves"), "component").select(
            "id", "region"
        )
    )


def _find_links_in_cells(
    members: DataFrame,
    vectors: DataFrame,
    earlier_leaves_expr: str,
    threshold: float,
    block: int,
) -> DataFrame:
    """Compare ``cell, id, label`` rows tile by tile and return ``id, n_links, linked_to``.

    Pairs are skipped if they have the same label or share a leaf selected by ``earlier_leaves_expr``.
    The result is materialized so that its shuffle files can be released.
    """
    tiles = cross_label_tiles(members.withColumn("cost", F.lit(1)), block).join(
        vectors, "id"
    )
    schema = "id {id}, n_links bigint, linked_to {id}".format(
        id=get_column_type(vectors, "id")
    )
    tiles = tiles.withColumn("leaves", F.expr(earlier_leaves_expr))
    return materialize(
        map_groups(tiles, TILE_COLUMNS, partial(_compare_tile, threshold), schema)
    )


def _compare_tile(threshold: float, tile: dict, rows: pa.Table) -> Iterator[Columns]:
    """Yield each linked vector's id, link count and component representative within the tile."""
    ids, labels, blocks = (rows[name].to_numpy() for name in ("id", "label", "block"))
    low, high = (
        np.flatnonzero(blocks == tile[side]) for side in ("low_block", "high_block")
    )
    matrix, norms = _to_scaled_matrix(rows["embedding"].combine_chunks())
    low_idx, high_idx = np.nonzero(
        matrix[low] @ matrix[high].T / np.outer(norms[low], norms[high]) >= threshold
    )
    pairs = np.stack([low[low_idx], high[high_idx]])
    is_canonical = (pairs[0] < pairs[1]) | (tile["low_block"] != tile["high_block"])
    pairs = pairs[:, is_canonical & (labels[pairs[0]] != labels[pairs[1]])]
    if pairs.size:
        pairs = pairs[:, ~_shares_earlier_leaf(rows["leaves"].combine_chunks(), pairs)]
        n_links = np.bincount(pairs.ravel(), minlength=len(ids))
        linked = np.flatnonzero(n_links)
        yield ids[linked], n_links[linked], ids[
            min_reachable_vertex(*pairs, len(ids))[linked]
        ]


def _shares_earlier_leaf(earlier_leaves: pa.Array, pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that share an earlier leaf. A link is counted only in the pair's first common leaf."""
    is_paired = np.bincount(pairs.ravel()) > 0
    paired_rows = np.flatnonzero(is_paired)
    endpoints = is_paired.cumsum()[pairs] - 1
    earlier_leaves = earlier_leaves.take(paired_rows)
    rows = earlier_leaves.value_parent_indices().to_numpy()
    leaves, columns = np.unique(
        earlier_leaves.flatten().to_numpy(), return_inverse=True
    )
    shares_leaf = np.zeros((len(paired_rows), len(paired_rows)), bool)
    for start in range(0, len(leaves), _LEAF_BATCH_SIZE):
        in_batch = (start <= columns) & (columns < start + _LEAF_BATCH_SIZE)
        incidence = np.zeros(
            (len(paired_rows), min(len(leaves) - start, _LEAF_BATCH_SIZE)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        shares_leaf |= incidence @ incidence.T > 0
    return shares_leaf[*endpoints]


def _split_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = batch["embedding"].value_lengths().to_numpy()
    return (batch.filter(lengths == length) for length in np.unique(lengths))


def _to_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(rows["embedding"])
    return matrix / norms[:, None]


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as scaled matrix rows, with their norms. Power-of-two scaling is exact and avoids overflow."""
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))
