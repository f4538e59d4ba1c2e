"""Process text in size-bounded Arrow batches without creating a Python object per row."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate amount of text a task processes at a time. A longer document is still processed whole.
SLICE_BYTES = 2_500_000

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4_900_000


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about :data:`SLICE_BYTES` of ``column`` data."""
    for batch in filter(len, batches):
        starts = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        split_points = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
        for begin, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(begin, end - begin)
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, step: Callable[[Iterator], Iterator], schema: str | StructType
) -> DataFrame:
    """Apply ``step`` with ``mapInArrow``, using a batch size limit suited to text.

    Spark's default 64 MB batches are held off-heap in both the JVM and Python at the same time. Unless
    the session already configures a limit, this sets it to about twice :data:`SLICE_BYTES`.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)
    return df.mapInArrow(step, schema)


def map_texts(
    documents: DataFrame,
    step: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    keep: Sequence[str],
    column: str = "text",
) -> DataFrame:
    """Apply ``step`` to each slice and return the ``keep`` columns followed by the new ``schema`` columns.

    A new column replaces any ``keep`` column with the same name.
    """
    added_schema = StructType.fromDDL(schema)
    keep = [name for name in keep if name not in added_schema.names]
    output_schema = StructType(
        [*documents.select(*keep).schema, *added_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, column):
            yield pa.record_batch(
                [*(batch[name] for name in keep), *step(batch)], schema=arrow_schema
            )

    return map_batches(documents, process_batches, output_schema)


def select_unique_columns(documents: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, ignoring duplicate names."""
    return documents.select(*dict.fromkeys(columns))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and byte ``offsets`` without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment. Empty segments sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values within each segment."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
