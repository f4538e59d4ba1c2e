"""Find corpus positions whose key also occurs elsewhere, without generating candidate pairs.

Keys are hash-partitioned into buckets. Each task builds a deduplicated index for one bucket and
streams the probe keys against it. A key that repeats within a batch is marked as a hit on the map side
and shuffled only once, so even a key shared by a third of all documents does not skew its bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from patronage.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    map_batches,
    sizes_to_offsets,
    run_start_mask,
    segment_sums,
    slice_text_batches,
)
from patronage.llm.packs import (
    PACK_SCHEMA,
    choose_bucket_count,
    coalesce_arrays,
    plan_route,
    unpack,
)
from patronage.llm.words import mix64
from patronage.plans.groups import Columns, map_groups
from patronage.session import get_shuffle_partitions

# Pack roles, in the order they are processed within a bucket.
_INDEXED, _PROBING, _KNOWN_HIT = range(3)

_ENTRIES_AT_ONCE = 500_000


class MatchKeys(NamedTuple):
    """Match keys for selected positions in a batch of documents, one key per position.

    Two keys match if their ``hashes`` map to the same bucket and their ``fingerprints`` are equal.
    Bucket size is bounded, so the false positive rate does not grow with the corpus.
    """

    doc_ids: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    fingerprints: np.ndarray
    indexed: np.ndarray


def find_matching_positions(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], MatchKeys],
    text_bytes: int,
    fingerprint_bytes: int,
    indexed_share: float = 1.0,
) -> DataFrame:
    """Return ``doc_id, n_hits, hits`` for each document with a hit.

    Decode ``hits`` with :func:`decode_hit_positions`. Two positions are hits if their keys match and at
    least one of them is indexed. Matching keys may also be reported when neither is indexed.
    ``text_bytes`` and ``indexed_share`` determine the number of buckets.
    """
    if not isinstance(texts.schema["doc_id"].dataType, IntegralType):
        raise TypeError(
            "doc_id must be an integer; number other ids with operators.dictionary.encode_ids first."
        )
    spark = texts.sparkSession
    entry_dtype = np.dtype(
        [
            ("doc_id", "<i8"),
            ("position", "<i4"),
            ("fingerprint", f"<u{fingerprint_bytes}"),
        ]
    )
    key_route = plan_route(
        entry_dtype, choose_bucket_count(spark, text_bytes * indexed_share)
    )
    doc_route = plan_route(entry_dtype, choose_bucket_count(spark, text_bytes))

    def emit_key_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for role, entries, hashes in _assign_roles(
                extract_keys(batch), entry_dtype
            ):
                yield key_route.send(entries, hashes, role)

    def probe_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("bucket"),
        )
        for hits in coalesce_arrays(
            (hits for _, rows in buckets for hits in _match_bucket(rows, entry_dtype)),
            _ENTRIES_AT_ONCE,
        ):
            hits["fingerprint"] = 0
            yield doc_route.send(hits, mix64(hits["doc_id"]))

    def aggregate_hits(_: dict, rows: pa.Table) -> Iterator[Columns]:
        yield _encode_hit_bitmaps(
            np.concatenate(
                [unpack(packed, entry_dtype) for packed in rows["pack"].to_pylist()]
            )
        )

    # Sort the rows so that a retried task produces the same batches and packs.
    key_packs = key_route.deliver(
        map_batches(texts.sortWithinPartitions("doc_id"), emit_key_packs, PACK_SCHEMA)
    )
    partitioned = key_packs.repartition(
        get_shuffle_partitions(spark), "bucket"
    ).sortWithinPartitions("bucket", "role")
    hit_packs = doc_route.deliver(
        partitioned.mapInArrow(probe_buckets, PACK_SCHEMA)
    ).drop("role")
    return map_groups(
        hit_packs,
        ["bucket"],
        aggregate_hits,
        "doc_id bigint, n_hits bigint, hits binary",
    )


def decode_hit_positions(hits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of every hit in a column of ``hits`` bitmaps; nulls have no hits."""
    data, offsets = to_byte_buffer(hits)
    set_bits = np.flatnonzero(np.unpackbits(data))
    rows = np.searchsorted(8 * offsets, set_bits, "right") - 1
    return rows, set_bits - 8 * offsets[rows]


def _assign_roles(
    keys: MatchKeys, entry_dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each role with its entries and their partitioning hashes."""
    entries = np.empty(len(keys.hashes), entry_dtype)
    entries["doc_id"], entries["position"], entries["fingerprint"] = (
        keys.doc_ids,
        keys.positions,
        keys.fingerprints,
    )
    order, is_first, duplicates = _group_equal_values(keys.hashes)
    representatives = order[is_first]
    is_indexed = np.logical_or.reduceat(keys.indexed[order], np.flatnonzero(is_first))
    for role, selected in (_INDEXED, representatives[is_indexed]), (
        _PROBING,
        representatives[~is_indexed],
    ):
        selected = _sort_unique_positions(selected, len(entries))
        yield role, entries.take(selected), keys.hashes[selected]
    known_hits = entries.take(duplicates)
    known_hits["fingerprint"] = 0
    yield _KNOWN_HIT, known_hits, mix64(known_hits["doc_id"])


def _match_bucket(rows: Iterable[dict], entry_dtype: np.dtype) -> Iterator[np.ndarray]:
    """Yield the hits in one bucket's packs; the output may contain duplicate entries."""
    index = np.empty(0, entry_dtype)
    for role, packs in groupby(rows, itemgetter("role")):
        for entries in coalesce_arrays(
            (unpack(row["pack"], entry_dtype) for row in packs), _ENTRIES_AT_ONCE
        ):
            if role == _KNOWN_HIT:
                yield entries
            elif role == _INDEXED:
                index = np.concatenate([index, entries])
                order, is_first, duplicates = _group_equal_values(index["fingerprint"])
                yield index.take(duplicates)
                index = index.take(_sort_unique_positions(order[is_first], len(index)))
            elif len(index):
                order = np.argsort(index["fingerprint"])
                sorted_fingerprints = index["fingerprint"][order]
                candidates = np.searchsorted(
                    sorted_fingerprints, entries["fingerprint"]
                ).clip(max=len(index) - 1)
                matched = np.flatnonzero(
                    sorted_fingerprints[candidates] == entries["fingerprint"]
                )
                yield entries.take(matched)
                yield index.take(
                    _sort_unique_positions(order[candidates[matched]], len(index))
                )


def _group_equal_values(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of ``values``, a run-start mask in that order, and the positions of all duplicates."""
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    return (
        order,
        is_first,
        _sort_unique_positions(order[~(is_first & np.roll(is_first, -1))], len(values)),
    )


def _sort_unique_positions(positions: np.ndarray, n: int) -> np.ndarray:
    """Sort and deduplicate ``positions``, keeping each document's entries adjacent so that packs compress well."""
    mask = np.zeros(n, bool)
    mask[positions] = True
    return np.flatnonzero(mask)


def _encode_hit_bitmaps(hits: np.ndarray) -> Columns:
    doc_ids, rows = np.unique(hits["doc_id"], return_inverse=True)
    max_positions = np.zeros(len(doc_ids), np.int32)
    np.maximum.at(max_positions, rows, np.ascontiguousarray(hits["position"]))
    offsets = sizes_to_offsets(max_positions // 8 + 1)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[8 * offsets[rows] + hits["position"]] = True
    data = np.packbits(bits)
    return (
        doc_ids,
        segment_sums(np.bitwise_count(data), offsets),
        from_byte_buffer(data, offsets),
    )
