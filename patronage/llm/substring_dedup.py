"""Substring deduplication: remove passages that repeat in a corpus, using fixed-size blocks as anchors.

1. Split each document into non-overlapping blocks of half the minimum passage length, so that every
   passage contains a full block. Index the blocks and probe them with every sliding window of that size.
2. Extend each hit left and right into all full-length windows that contain it. An extension that
   matches an extension of another hit is a duplicate. Extensions are compared by grouping, so even a
   passage with a million copies needs no pairwise comparison.
3. Merge overlapping duplicates into maximal spans and remove them.

Anchors use short fingerprints because false positives are eliminated during extension. Extensions are
compared by two 64-bit hashes, giving each a false positive probability of about 1e-13.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.llm.batches import (
    from_byte_buffer,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    total_text_bytes,
    find_true_runs,
)
from patronage.llm.matching import (
    MatchKeys,
    decode_hit_positions,
    find_matching_positions,
)
from patronage.llm.tables import deduplicate_by_key
from patronage.llm.words import Words, enumerate_windows, hash_windows, split_words
from patronage.plans.lineage import materialize

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, length: bigint>>"


def remove_repeats(
    documents: DataFrame, min_words: int = 35, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove repeated passages and return ``keep..., text, n_words, n_removed, spans`` for each document.

    A word is removed if it lies in a window of ``min_words`` words that also occurs elsewhere in the
    input, in the same document or another. All copies are removed, so no tie-breaking is needed.
    ``spans`` are the maximal runs of removed words, as zero-based word positions. Whitespace after a
    span is removed with it; the rest of the text is unchanged.

    A null text stays null and has no words. Texts are never truncated, and empty input returns no rows.
    Rows with a null ``doc_id`` are dropped, duplicate ids are reduced to one row (see
    :func:`deduplicate_by_key`), and non-integer ids are rejected. Columns not in ``keep`` are ignored.
    Passthrough columns may have any name, but an output column overwrites one with the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    result_columns = StructType.fromDDL(_RESULT_SCHEMA).names
    keep_aliases = {
        name: name if name == "doc_id" else f"kept_{i}"
        for i, name in enumerate(keep)
        if name not in result_columns
    }
    passthrough_columns = (
        F.col(name).alias(alias)
        for name, alias in keep_aliases.items()
        if name != "doc_id"
    )
    documents = deduplicate_by_key(
        documents.select("doc_id", "text", *passthrough_columns), "doc_id"
    )
    texts = documents.select("doc_id", "text")
    block = (min_words + 1) // 2
    total_bytes = total_text_bytes(texts)
    anchors = find_matching_positions(
        texts,
        partial(_compute_block_keys, block),
        total_bytes,
        fingerprint_bytes=4,
        indexed_share=1 / block,
    )
    # Both joins read the same columns in one plan, so they reuse a single shuffle of the texts.
    with_anchors = documents.join(
        materialize(anchors.selectExpr("doc_id", "hits AS _anchors")), "doc_id"
    )
    repeats = find_matching_positions(
        with_anchors,
        partial(_compute_extension_keys, block, min_words),
        total_bytes,
        fingerprint_bytes=8,
    )
    with_repeats = documents.join(
        repeats.selectExpr("doc_id", "hits AS _repeats"), "doc_id", "left"
    )
    return map_texts(
        with_repeats,
        partial(_cut, min_words),
        _RESULT_SCHEMA,
        list(keep_aliases.values()),
    ).toDF(*keep_aliases, *result_columns)


def _compute_block_keys(block: int, batch: pa.RecordBatch) -> MatchKeys:
    """Compute match keys for every window of ``block`` words, indexing those that start on a block boundary."""
    words = split_words(batch["text"])
    rows, positions = enumerate_windows((words.counts() - block + 1).clip(0))
    starts = words.first[rows] + positions
    hashes = hash_windows(words.hashes(), starts, starts + block)
    return MatchKeys(
        batch["doc_id"].to_numpy()[rows],
        positions,
        hashes,
        hashes,
        positions % block == 0,
    )


def _compute_extension_keys(
    block: int, min_words: int, batch: pa.RecordBatch
) -> MatchKeys:
    """Compute match keys for every window of ``min_words`` words that contains an anchor hit."""
    words = split_words(batch["text"])
    rows, anchors = decode_hit_positions(batch["_anchors"])
    min_starts = words.first[rows] + (anchors + block - min_words).clip(0)
    max_starts = words.first[rows] + np.minimum(
        anchors, words.counts()[rows] - min_words
    )
    has_window = min_starts <= max_starts
    starts = np.flatnonzero(
        _coverage_mask(
            min_starts[has_window], max_starts[has_window] + 1, len(words.starts)
        )
    )
    rows = offsets_to_segment_ids(words.first)[starts]
    word_hashes = words.hashes()
    hashes, fingerprints = (
        hash_windows(word_hashes, starts, starts + min_words, family)
        for family in (1, 2)
    )
    doc_ids = batch["doc_id"].to_numpy()[rows]
    return MatchKeys(
        doc_ids,
        starts - words.first[rows],
        hashes,
        fingerprints,
        np.ones(len(starts), bool),
    )


def _cut(min_words: int, batch: pa.RecordBatch) -> tuple:
    words = split_words(batch["text"])
    rows, positions = decode_hit_positions(batch["_repeats"])
    repeat_starts = words.first[rows] + positions
    is_removed = _coverage_mask(
        repeat_starts, repeat_starts + min_words, len(words.starts)
    )
    starts, ends = find_true_runs(is_removed, words.first)

    span_offsets = np.searchsorted(starts, words.first)
    relative_starts = starts - words.first[offsets_to_segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [relative_starts, ends - starts], ["start", "length"]
    )
    nullable_indices = pa.array(
        np.arange(len(batch)),
        mask=batch["text"].is_null().to_numpy(zero_copy_only=False),
    )
    cleaned_texts = _remove_spans(words, starts, ends, span_offsets).take(
        nullable_indices
    )
    return (
        cleaned_texts,
        words.counts(),
        segment_sums(is_removed, words.first),
        pa.ListArray.from_arrays(span_offsets, spans),
    )


def _remove_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray
) -> pa.Array:
    """Return the texts with each span removed, up to the next remaining word or the end of the text."""
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_offsets[offsets_to_segment_ids(span_offsets) + 1],
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    offsets = (
        words.text_offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return (
        from_byte_buffer(words.data[keep_mask], offsets)
        .cast(pa.binary())
        .view(pa.string())
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Return a boolean mask of length ``n`` marking the positions covered by any of the half-open ranges."""
    return (
        np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    ).cumsum()[:n] > 0
