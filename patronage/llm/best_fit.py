"""Bin-pack documents into as few sequences as possible, splitting only those that exceed the capacity.

Packing uses lengths only. Items are sorted by length and assigned to pools round-robin, so each pool
has about the same length distribution as the corpus. Each task packs its pool with best-fit decreasing
and refines the result by local search (:mod:`patronage.llm.swaps`). Full bins are final. Underfull bins
are hash-partitioned into new pools, where they can swap items with different bins. Only the token ids
of each document's first piece are shuffled, for the join with their placements.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    map_batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    slice_text_batches,
)
from patronage.llm.swaps import best_fit_decreasing, improve_packing
from patronage.llm.tables import deduplicate_by_key
from patronage.llm.tokenizing import tokenize_documents
from patronage.llm.words import enumerate_windows
from patronage.plans.groups import Columns, map_groups, get_column_type
from patronage.plans.lineage import materialize_measured, union_all
from patronage.plans.ranking import with_global_row_number

# Target number of items in each pool that a task optimizes.
POOL_ITEMS = 4096

_PLACEMENT_SCHEMA = "item bigint, length bigint, bin bigint, offset bigint, fill bigint"


def pack_whole_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = 1024,
    max_passes: int = 4,
) -> DataFrame:
    """Pack ``doc_id, text`` rows into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``. It is split only if it exceeds ``capacity``,
    in which case the first piece holds the remainder and all later pieces are full. Each output row has
    ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in the document, its
    ``sequence_id`` and ``offset`` (pieces in a sequence are contiguous), and its ``ids`` as little-endian
    unsigned 32-bit integers. Sequence ids are not consecutive. The search runs for up to ``max_passes``
    passes, and the grouping of pieces into sequences is independent of partitioning.

    Null or empty text yields only ``end_id``, and long text is never truncated. Pieces of equal length
    are placed in ``doc_id`` order. Empty input returns no rows. Rows with a null ``doc_id`` are dropped,
    the rest are deduplicated by ``doc_id`` (see :func:`deduplicate_by_key`), and other columns are
    ignored.
    """
    if min(capacity, max_passes) < 1:
        raise ValueError("capacity and max_passes must be at least 1.")
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
    tokenized, id_type = tokenize_documents(
        texts, tokenizer_path, end_id, keep=["doc_id"]
    )
    tokenized, n_documents = materialize_measured(tokenized)

    # Only the first piece of each document needs packing, since each later piece fills a whole sequence.
    with_length = tokenized.withColumn(
        "length", F.expr(f"(doc_tokens - 1) % {capacity} + 1")
    )
    items = with_global_row_number(
        with_length.select("doc_id", "length"), ["length", "doc_id"], "item"
    )
    placements = items.join(
        pack_items(items, n_documents, capacity, max_passes), "item"
    ).drop("item", "length")

    n_bytes = f"int(length) * {id_type.itemsize}"
    heads = with_length.selectExpr(
        "doc_id", "0L AS start", f"substring(ids, 1, {n_bytes}) AS ids"
    ).join(placements, "doc_id")
    oversized = with_length.where(f"doc_tokens > {capacity}")
    tails = oversized.selectExpr(
        "doc_id",
        "length AS start",
        f"substring(ids, {n_bytes} + 1) AS ids",
        "0L AS offset",
    )
    schema = f"""doc_id {get_column_type(texts, "doc_id")}, piece int, start bigint, length bigint,
                 sequence_id bigint, offset bigint, ids binary"""
    pieces = map_batches(
        union_all([tails, heads], pad=True), partial(_cut, capacity, id_type), schema
    )
    # Tails are read directly from materialized files, so their generated ids are stable across task retries.
    return pieces.withColumn(
        "sequence_id",
        F.coalesce("sequence_id", n_documents + F.monotonically_increasing_id()),
    )


def pack_items(
    items: DataFrame, n_items: int, capacity: int, max_passes: int
) -> DataFrame:
    """Assign ``item, length`` rows to bins and return ``item, bin, offset``.

    Items must be numbered consecutively in order of length. Each bin takes the id of one of its items.
    The search stops early if a pass eliminates no bins, all underfull bins were in a single pool, or the
    total free space is less than the capacity of one bin.
    """
    is_underfull = f"fill < {capacity}"
    metrics_expr = f"array(count_if(offset = 0), count_if(offset = 0 AND {is_underfull}), count_if({is_underfull}), sum(length))"
    pending = items.selectExpr("item", "length", "bigint(NULL) AS bin", "item AS card")
    full_bins, n_open_bins = [], math.inf
    for pass_index in range(max_passes):
        n_pools = max(math.ceil(n_items / POOL_ITEMS), 1)
        pools = pending.selectExpr(
            "item", "length", "bin", f"pmod(card, {n_pools}) AS pool"
        )
        optimized = map_groups(
            pools, ["pool"], partial(_optimize_pool, capacity), _PLACEMENT_SCHEMA
        )
        placements, (n_bins, n_underfull, n_items, n_tokens) = materialize_measured(
            optimized, metrics_expr
        )
        full_bins.append(placements.where(f"NOT {is_underfull}"))
        pending = placements.where(is_underfull).withColumn(
            "card", F.xxhash64(F.lit(pass_index), "bin")
        )
        if n_pools == 1 or n_bins in (n_open_bins, -(-n_tokens // capacity)):
            break
        n_open_bins = n_underfull
    return union_all([*full_bins, pending.drop("card")]).select("item", "bin", "offset")


def _optimize_pool(capacity: int, _: dict, pool: pa.Table) -> Iterator[Columns]:
    """Improve the pool's packing (building an initial one if needed) and assign items to slots by length."""
    pool = pool.sort_by([("bin", "ascending"), ("item", "ascending")])
    items = pool["item"].to_numpy()
    lengths = pool["length"].to_numpy()
    if pool["bin"].null_count:
        bins = best_fit_decreasing(lengths.tolist(), capacity)
    else:
        bins = [
            sizes.tolist()
            for sizes in np.split(
                lengths, np.flatnonzero(run_start_mask(pool["bin"].to_numpy()))[1:]
            )
        ]
    bins = improve_packing(bins, capacity)

    slot_lengths = np.concatenate(bins)
    bin_offsets = sizes_to_offsets(np.array([len(sizes) for sizes in bins]))
    slot_items = np.empty_like(items)
    slot_bins = offsets_to_segment_ids(bin_offsets)
    starts = sizes_to_offsets(slot_lengths)
    slot_items[np.argsort(slot_lengths, kind="stable")] = np.sort(items)
    first_slots = bin_offsets[slot_bins]
    bin_fills = np.diff(starts[bin_offsets])
    yield slot_items, slot_lengths, slot_items[first_slots], starts[:-1] - starts[
        first_slots
    ], bin_fills[slot_bins]


def _cut(
    capacity: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each row's ids into pieces of at most ``capacity`` tokens and widen the ids to 32 bits."""
    for batch in slice_text_batches(batches, "ids"):
        data, offsets = to_byte_buffer(batch["ids"])
        n_tokens = np.diff(offsets) // id_type.itemsize
        row_index, piece_index = enumerate_windows(-(-n_tokens // capacity))
        start = batch["start"].to_numpy()[row_index] + piece_index * capacity
        length = np.minimum(n_tokens[row_index] - piece_index * capacity, capacity)
        pieces = {
            "doc_id": batch["doc_id"].take(row_index),
            "piece": -(-start // capacity).astype(np.int32),
        }
        pieces["start"], pieces["length"] = start, length
        pieces["sequence_id"], pieces["offset"] = batch["bin"].take(row_index), batch[
            "offset"
        ].take(row_index)
        pieces["ids"] = from_byte_buffer(
            data.view(id_type).astype("<u4"), 4 * sizes_to_offsets(length)
        ).cast(pa.binary())
        yield pa.record_batch(pieces)
