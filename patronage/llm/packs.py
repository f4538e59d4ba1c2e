"""Shuffle small records in compressed binary packs.

Storing one Spark row per word takes several times the space of the corpus. All records from one batch
that go to the same bucket are therefore shuffled as a single binary value, called a pack.

A very large corpus has more buckets than a batch has records, which would leave one record per pack.
In that case the shuffle takes multiple hops: records first go to a range of buckets, where packs are
merged and repartitioned.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from patronage.llm.batches import run_start_mask
from patronage.session import get_shuffle_partitions

# Approximate amount of input text whose records go into one bucket.
BUCKET_BYTES = 6 << 20

# Maximum bucket id bits resolved per hop: one hop handles 25 GB of text and two handle 100 TB.
HOP_BITS = 12

PACK_SCHEMA = "bucket int, pack binary, role tinyint"

_RELAY_BATCH_SIZE = 500_000


class ShuffleRoute(NamedTuple):
    """A multi-hop shuffle plan. ``open_bits`` is the number of unresolved bucket id bits after each hop."""

    record: np.dtype
    n_buckets: int
    open_bits: tuple[int, ...]

    def send(
        self, records: np.ndarray, hashes: np.ndarray, role: int = 0
    ) -> pa.RecordBatch:
        """Build the :data:`PACK_SCHEMA` rows for the first hop. Packs with different roles are never merged."""
        return self._cut(
            records, hash_to_bucket(hashes, self.n_buckets), role, self.open_bits[0]
        )

    def deliver(self, packs: DataFrame) -> DataFrame:
        """Run the remaining hops on the ``packs`` from :meth:`send`, until each holds only its own bucket's records.

        Each bucket range is salted with as many ``lane`` values as it has buckets. The salt comes from the
        upstream partition id rather than the pack's contents, so a retried task routes each record the same
        way even if it builds different packs.
        """
        for bits, remaining_bits in pairwise(self.open_bits):
            salted = packs.selectExpr("*", f"spark_partition_id() % {2**bits} AS lane")
            partitioned = salted.repartition(
                get_shuffle_partitions(packs.sparkSession), "bucket", "lane"
            )
            repack = partial(self._relay, remaining_bits)
            packs = partitioned.sortWithinPartitions("bucket", "role").mapInArrow(
                repack, PACK_SCHEMA
            )
        return packs

    def _relay(
        self, remaining_bits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        tagged_dtype = self._addressed()
        for (_, role), group in groupby(rows, itemgetter("bucket", "role")):
            for merged in coalesce_arrays(
                (unpack(row["pack"], tagged_dtype) for row in group), _RELAY_BATCH_SIZE
            ):
                yield self._cut(
                    merged["record"].copy(), merged["bucket"], role, remaining_bits
                )

    def _cut(
        self, records: np.ndarray, buckets: np.ndarray, role: int, remaining_bits: int
    ) -> pa.RecordBatch:
        if remaining_bits:
            tagged_records = np.empty(len(records), self._addressed())
            tagged_records["record"], tagged_records["bucket"] = records, buckets
            records = tagged_records
        packs = pack_by_bucket(records, buckets >> remaining_bits)
        return packs.append_column(
            "role", pa.repeat(pa.scalar(role, pa.int8()), len(packs))
        )

    def _addressed(self) -> np.dtype:
        return np.dtype([("record", self.record), ("bucket", "<u4")])


def plan_route(record_dtype: np.dtype, n_buckets: int) -> ShuffleRoute:
    """Plan a shuffle with the fewest hops, dividing the bucket id bits evenly among them."""
    bits = max((n_buckets - 1).bit_length(), 1)
    n_hops = math.ceil(bits / HOP_BITS)
    return ShuffleRoute(
        record_dtype,
        n_buckets,
        tuple(bits * hops_left // n_hops for hops_left in reversed(range(n_hops))),
    )


def choose_bucket_count(spark: SparkSession, text_bytes: float) -> int:
    """Return a bucket count that is at least the shuffle partition count and lets each bucket fit in task memory."""
    return max(get_shuffle_partitions(spark), math.ceil(text_bytes / BUCKET_BYTES))


def choose_section_count(n_buckets: int) -> int:
    """Return the number of sections needed for all buckets in a section to be reachable in one hop."""
    return math.ceil(n_buckets / 2**HOP_BITS)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map the upper 32 bits of each hash to a bucket id, using the narrowest dtype for faster sorting."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def group_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct buckets in ascending order, each with the sorted indices where it occurs."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    return zip(buckets[order[starts]].tolist(), np.split(order, starts[1:]))


def pack(records: np.ndarray) -> bytes:
    """Transpose records into byte planes and compress them, so unused and slowly changing bytes take little space."""
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(packed: bytes, record_dtype: np.dtype) -> np.ndarray:
    """Decompress the records serialized by :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        record_dtype.itemsize, -1
    )
    return planes.T.flatten().view(record_dtype)


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Return one ``bucket, pack`` row per bucket, preserving record order within each pack."""
    packs = {
        bucket: pack(records.take(indices))
        for bucket, indices in group_by_bucket(buckets)
    }
    return pa.record_batch(
        {
            "bucket": pa.array(list(packs), pa.int32()),
            "pack": pa.array(packs.values(), pa.binary()),
        }
    )


def coalesce_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``size``; the last may be smaller but is never empty."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= size:
            merged = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield np.concatenate(buffer)
