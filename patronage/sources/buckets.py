"""Hash-partition Parquet directories by key, so that lookups of a few keys read only a few files.

The bucket count is a power of two that grows with the row count. A key's bucket in any directory is
therefore its bucket at ``MAX_BUCKETS`` modulo that directory's bucket count, so a single list of
bucket ids can prune partitions in directories of any size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

# The bucket count doubles until buckets average at most this many rows, or it reaches MAX_BUCKETS.
BUCKET_ROWS = 500_000
MAX_BUCKETS = 2**16


class BucketFilter(NamedTuple):
    """The ``buckets`` of ``column`` to read, at :data:`MAX_BUCKETS` granularity; ``None`` selects all buckets."""

    column: str
    buckets: Sequence[int] | None = None


def compute_bucket_count(n_rows: int) -> int:
    """Return the number of buckets for a directory with ``n_rows`` rows."""
    return min(2 ** (max(n_rows - 1, 0) // BUCKET_ROWS).bit_length(), MAX_BUCKETS)


def capacity(n_buckets: int) -> int:
    """Return the row capacity of ``n_buckets`` buckets."""
    return n_buckets * BUCKET_ROWS


def build_bucketed_writer(
    df: DataFrame, columns: Sequence[str], n_buckets: int
) -> DataFrameWriter:
    """Return a writer for one copy of ``df`` bucketed by each of ``columns``. Skewed buckets are split across tasks."""
    stack_args = ", ".join(
        f"'{column}', {_bucket(column, n_buckets)}" for column in columns
    )
    bucketed_df = df.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (_by, _bucket)"
    )
    return bucketed_df.hint("rebalance", "_by", "_bucket").write.partitionBy(
        "_by", "_bucket"
    )


def build_bucket_filter(keys: DataFrame) -> BucketFilter:
    """Build a filter for the single-column DataFrame ``keys``, collecting at most :data:`MAX_BUCKETS` bucket ids."""
    [column] = keys.columns
    buckets = keys.selectExpr(_bucket(column, MAX_BUCKETS)).distinct()
    return BucketFilter(column, [bucket for (bucket,) in buckets.collect()])


def read_buckets(
    reader: DataFrameReader,
    paths: Sequence[str],
    n_buckets: int,
    bucket_filter: BucketFilter,
) -> DataFrame:
    """Read the buckets selected by ``bucket_filter`` from ``paths``, returning one copy of each row."""
    # Without this option, Spark's partition discovery rejects partitions under multiple root directories.
    df = (
        reader.option("ignoreInvalidPartitionPaths", True)
        .parquet(*paths)
        .where(f"_by = '{bucket_filter.column}'")
    )
    if bucket_filter.buckets is not None:
        buckets = sorted({bucket % n_buckets for bucket in bucket_filter.buckets})
        if len(buckets) < n_buckets:
            df = df.where(
                f"_bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
            )
    return df.drop("_by", "_bucket")


def _bucket(column: str, n_buckets: int) -> str:
    return f"int(pmod(xxhash64({column}), {n_buckets}))"
