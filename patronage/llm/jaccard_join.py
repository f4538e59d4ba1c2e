"""Exact Jaccard similarity join of documents on their word shingles, using prefix trees.

Shingles are sorted in one global order, rarest first, which makes each set a path in a prefix tree.

1. A path starts with the shingles unique to its document. If too few shingles remain after them, the
   document cannot reach the threshold and is pruned. In most corpora this prunes most documents.
2. Identical sets are deduplicated, and shingles that occur in exactly the same sets merge into one weighted token.
3. Prefix filter: the first token shared by two linked sets must leave enough weight in both to reach the
   threshold. Such tokens are a set's *branches*. Sets with a common branch are sent to the same task, which
   joins them using a prefix tree built from one block.
4. In the smaller set, that token even leaves enough weight to match a set of equal size: the set *leads* on
   the branch. Two sets that do not lead need no comparison, which is determined before any path is shuffled.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    map_texts,
    sizes_to_offsets,
    run_start_mask,
    segment_sums,
    total_text_bytes,
)
from patronage.llm.matching import MatchKeys, find_matching_positions
from patronage.llm.prefix_tree import TokenSets, join_sets
from patronage.llm.tables import broadcast_if_small, deduplicate_by_key
from patronage.llm.tiles import TILE_COLUMNS, cross_label_tiles
from patronage.llm.words import enumerate_windows, hash_windows, split_words
from patronage.operators.graph.arrays import min_reachable_vertex
from patronage.operators.graph.components import connected_components
from patronage.plans.groups import Columns, map_groups, get_column_type
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured

# A set's cost is its token count plus a fixed overhead, so a block holds at most about a thousand sets.
BLOCK_COST = 256_000
_COST_EXPR = "size(path) + 256 AS cost"
_SET_COLUMNS = ("id", "size", "path")

# Number of branches on which each set looks for matches in the initial pass, before the full search.
NUM_INITIAL_BRANCHES = 3


class JaccardJoin(NamedTuple):
    """All links found by the join, without expanding groups of exact duplicates into pairs.

    ``members`` has ``doc_id, n_shingles, set_id``, where ``set_id`` is the smallest ``doc_id`` with the same set.
    ``links`` has ``a, b, similarity`` for each linked pair of sets, with ``a < b``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> JaccardJoin:
    """Return all links between distinct shingle sets, using the matching rules of :func:`jaccard_components`."""
    exact_threshold = _to_fraction(threshold)
    members, paths = _build_ordered_sets(documents, exact_threshold, shingle_words)
    cells = materialize(_assign_cells(paths.withColumn("component", F.lit(None))))
    id_type = get_column_type(paths, "id")
    schema = f"a {id_type}, b {id_type}, similarity double"
    tiles = cross_label_tiles(cells, BLOCK_COST).join(paths.select(*_SET_COLUMNS), "id")
    return JaccardJoin(
        members,
        map_groups(
            tiles, TILE_COLUMNS, partial(_find_all_links, exact_threshold), schema
        ).distinct(),
    )


def jaccard_components(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, where ``component_id`` is the smallest id in the connected component.

    Words are compared after ASCII lowercasing. A document's set holds its distinct shingles of
    ``shingle_words`` consecutive words; a shorter document has its whole text as one shingle. Two documents
    are linked if their Jaccard similarity is at least ``threshold``. The test uses integer arithmetic, so
    a pair exactly at the threshold is linked.

    Text that is null or has no words yields the empty set and is never linked. Texts are never truncated,
    and empty input returns no rows. Rows with a null ``doc_id`` are dropped, rows with the same ``doc_id``
    are deduplicated (see :func:`deduplicate_by_key`), and other columns are ignored. Non-integer ids are
    rejected.

    A cheap initial pass connects most of each cluster. The full search then compares only sets in different
    components, so no connectivity is lost and a huge cluster of near duplicates is not expanded into pairs.
    """
    exact_threshold = _to_fraction(threshold)
    members, paths = _build_ordered_sets(documents, exact_threshold, shingle_words)
    components = materialize(
        connected_components(
            _search(_assign_initial_tiles(paths), paths, exact_threshold)
        ).drop("size")
    )
    cells, n_unresolved = materialize_measured(
        _assign_cells(paths.join(components, "id", "left"))
    )
    if n_unresolved:
        tiles = cross_label_tiles(cells, BLOCK_COST).withColumn(
            "label", F.expr("nvl(label, id)")
        )
        links = _search(tiles, paths, exact_threshold)
        if not links.isEmpty():
            components = connected_components(links.union(components)).drop("size")
    with_components = lookup_join(
        members, components.withColumnRenamed("id", "set_id"), "set_id", "left"
    )
    return with_components.selectExpr(
        "doc_id", "n_shingles", "nvl(component, set_id) AS component_id"
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_ordered_sets(
    documents: DataFrame, threshold: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``members`` of :class:`JaccardJoin` and the paths of the candidate sets (see :func:`_build_token_paths`)."""
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
    key_fn = partial(_compute_shingle_keys, shingle_words)
    matches = find_matching_positions(
        texts, key_fn, total_text_bytes(texts), fingerprint_bytes=4
    )
    # A set extends at least into the last byte of its hit bitmap. This lower bound on its size already prunes most sets.
    high_overlap = matches.where(
        f"n_hits * {threshold.denominator} >= (8L * length(hits) - 7) * {threshold.numerator}"
    )
    with_hits = texts.join(
        broadcast_if_small(high_overlap.select("doc_id", "n_hits")), "doc_id", "left"
    )
    schema = "n_shingles bigint, digest binary, shingles array<bigint>"
    sets = materialize(
        map_texts(
            with_hits,
            partial(_select_candidate_sets, threshold, shingle_words),
            schema,
            ["doc_id"],
        )
    )

    candidates = sets.where("digest IS NOT NULL")
    distinct_sets = materialize(
        candidates.groupBy("digest").agg(F.expr("min(doc_id) AS set_id"))
    )
    members = lookup_join(candidates, distinct_sets, "digest").select(
        "doc_id", "n_shingles", "set_id"
    )
    singletons = sets.where("digest IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS set_id"
    )
    representatives = candidates.join(
        distinct_sets.selectExpr("set_id AS doc_id"), "doc_id"
    )
    elements = representatives.selectExpr(
        "doc_id AS id", "n_shingles AS size", "explode(shingles) AS shingle"
    )
    return members.union(singletons), materialize(
        _build_token_paths(elements, threshold)
    )


def _build_token_paths(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``path`` of shared tokens in global order, its ``branches``, and the last branch it leads on.

    A token's high bits grow with the number of sets that contain it, and its low bits are a hash of their ids.
    """
    shingle_stats = elements.groupBy("shingle").agg(
        F.expr("count(*) AS n"), F.expr("bit_xor(xxhash64(id)) AS who")
    )
    token_expr = (
        "shiftleft(floor(4 * log2(n)), 55) | shiftrightunsigned(who, 9) AS token"
    )
    tokens = materialize(shingle_stats.where("n > 1").selectExpr("shingle", token_expr))
    with_tokens = lookup_join(elements, tokens, "shingle")
    weighted = with_tokens.groupBy("id", "size", "token").agg(
        F.expr("int(count(*)) AS weight")
    )
    with_remaining = weighted.selectExpr(
        "*", "sum(weight) OVER (PARTITION BY id ORDER BY token DESC) AS remaining"
    )
    branch_condition = (
        f"remaining * {threshold.denominator} >= size * {threshold.numerator}"
    )
    lead_condition = f"remaining * {threshold.denominator} >= (2 * size - remaining) * {threshold.numerator}"
    paths = with_remaining.groupBy("id", "size").agg(
        F.expr("sort_array(collect_list(struct(token, weight))) AS path"),
        F.expr(f"collect_list(token) FILTER (WHERE {branch_condition}) AS branches"),
        F.expr(f"max(token) FILTER (WHERE {lead_condition}) AS last_lead"),
    )
    return paths.where("size(branches) > 0")


def _assign_initial_tiles(paths: DataFrame) -> DataFrame:
    """Assign each set to its MinHash branches, which its near duplicates are likely to select too.

    An oversized branch is split into blocks, and each set is assigned to two of them to keep the blocks connected.
    """
    minhash_expr = "array_min(transform(branches, token -> struct(xxhash64(draw, token), token AS token))).token"
    branches_expr = f"array_distinct(transform(sequence(1, {NUM_INITIAL_BRANCHES}), draw -> {minhash_expr}))"
    members = paths.selectExpr(f"explode({branches_expr}) AS cell", "id", _COST_EXPR)
    cells = members.groupBy("cell").agg(
        F.expr("count(*) AS n"), F.expr(f"ceil(sum(cost) / {BLOCK_COST}) AS needed")
    )
    blocks_expr = "explode(array_distinct(transform(array(1, 2), draw -> pmod(xxhash64(draw, cell, id), 2 * needed - 1))))"
    assignments = lookup_join(members, cells.where("n > 1"), "cell").selectExpr(
        "cell", "id", f"{blocks_expr} AS block"
    )
    return assignments.selectExpr(
        "*", "block AS low_block", "block AS high_block", "id AS label"
    )


def _assign_cells(paths: DataFrame) -> DataFrame:
    """Return ``cell, id, label, cost`` for the sets on each branch that has a leading set and spans several components.

    Branches with the same minimum set id mostly contain the same sets, so they share a cell. A set's label is
    its ``component``. If it has none, the label is its id in cells where it leads and null elsewhere.
    """
    members = paths.selectExpr("id", "component", _COST_EXPR, "last_lead", "branches")
    members = members.selectExpr(
        "id", "component", "cost", "last_lead", "explode(branches) AS branch"
    )
    has_lead = "any(branch <= last_lead)"
    spans_components = "min(nvl(component, id)) < max(nvl(component, id))"
    branches = members.groupBy("branch").agg(
        F.expr("min(id) AS cell"),
        F.expr(f"{has_lead} AND {spans_components} AS is_open"),
    )
    grouped = lookup_join(members, branches.where("is_open"), "branch").groupBy(
        "cell", "id", "component", "cost"
    )
    return grouped.agg(
        F.expr(f"coalesce(component, IF({has_lead}, id, NULL)) AS label")
    ).drop("component")


def _search(tiles: DataFrame, paths: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``src, dst`` edges that form a spanning forest of the linked labels within each tile."""
    id_type = get_column_type(paths, "id")
    with_paths = tiles.join(paths.select(*_SET_COLUMNS), "id")
    return materialize(
        map_groups(
            with_paths,
            TILE_COLUMNS,
            partial(_find_spanning_links, threshold),
            f"src {id_type}, dst {id_type}",
        )
    )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the number of hashes per text."""
    words = split_words(pc.ascii_lower(texts))
    n_windows = np.where(
        words.counts() > 0, (words.counts() - shingle_words + 1).clip(1), 0
    )
    rows, positions = enumerate_windows(n_windows)
    starts = words.first[rows] + positions
    offsets = sizes_to_offsets(n_windows)
    hashes = hash_windows(
        words.hashes(),
        starts,
        np.minimum(starts + shingle_words, words.first[rows + 1]),
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes) | (positions == 0)
    return hashes[is_distinct], segment_sums(is_distinct, offsets)


def _compute_shingle_keys(shingle_words: int, batch: pa.RecordBatch) -> MatchKeys:
    hashes, sizes = _compute_shingle_sets(batch["text"], shingle_words)
    rows, positions = enumerate_windows(sizes)
    return MatchKeys(
        batch["doc_id"].to_numpy()[rows],
        positions,
        hashes,
        hashes,
        np.ones(len(hashes), bool),
    )


def _select_candidate_sets(
    threshold: Fraction, shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    """Return each set's size, plus its digest and shingles if enough of them occur in other documents."""
    hashes, sizes = _compute_shingle_sets(batch["text"], shingle_words)
    n_shared = batch["n_hits"].fill_null(0).to_numpy()
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    hashes, offsets = hashes[is_candidate.repeat(sizes)].view(
        np.int64
    ), sizes_to_offsets(sizes * is_candidate)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end]) if start < end else None
        for start, end in pairwise(offsets)
    ]
    return sizes, digests, pa.ListArray.from_arrays(offsets, hashes)


def _join_tile(threshold: Fraction, tile: dict, rows: pa.Table) -> np.ndarray:
    """Run :func:`join_sets` on the two blocks of a tile and return the matches by row index."""
    path_column = rows["path"].combine_chunks()
    tokens, weights = (field.to_numpy() for field in path_column.flatten().flatten())
    _, first_idx, ranks = np.unique(tokens, return_index=True, return_inverse=True)
    paths = np.split(ranks, path_column.value_lengths().to_numpy().cumsum()[:-1])
    build_rows, probe_rows = (
        np.flatnonzero(rows["block"].to_numpy() == tile[side])
        for side in ("low_block", "high_block")
    )
    return join_sets(
        TokenSets(paths, rows["size"].to_numpy(), weights[first_idx]),
        build_rows,
        probe_rows,
        threshold,
    )


def _find_spanning_links(
    threshold: Fraction, tile: dict, rows: pa.Table
) -> Iterator[Columns]:
    left, right, _ = _join_tile(threshold, tile, rows)
    labels, label_idx = np.unique(rows["label"].to_numpy(), return_inverse=True)
    min_labels = labels[
        min_reachable_vertex(label_idx[left], label_idx[right], len(labels))
    ]
    yield min_labels[min_labels != labels], labels[min_labels != labels]


def _find_all_links(
    threshold: Fraction, tile: dict, rows: pa.Table
) -> Iterator[Columns]:
    matches = _join_tile(threshold, tile, rows)
    is_canonical = (matches[0] < matches[1]) | (tile["low_block"] != tile["high_block"])
    pairs = matches[:2, is_canonical]
    overlap = matches[2, is_canonical]
    ids = np.sort(rows["id"].to_numpy()[pairs], axis=0)
    yield ids[0], ids[1], overlap / (
        rows["size"].to_numpy()[pairs].sum(axis=0) - overlap
    )
