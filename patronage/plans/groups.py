"""Apply a Python function to each of many small groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.session import get_shuffle_partitions

Columns = Sequence[Sequence]

_ROWS_PER_BATCH = 10_000


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    step: Callable[[dict, pa.Table], Iterable[Columns]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``step`` to each group, returning the ``keep`` key columns followed by the ``schema`` columns it yields.

    ``step`` receives the key and all rows of a group, so the caller must ensure each group fits in memory.
    Its output is streamed and may be of any size.
    """
    output_schema = StructType(
        [*df.select(*keep).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(
        key_values: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        scalars = dict(zip(key, key_values))
        for columns in step(
            {name: value.as_py() for name, value in scalars.items()},
            pa.Table.from_batches(batches),
        ):
            key_columns = (pa.repeat(scalars[name], len(columns[0])) for name in keep)
            yield pa.record_batch([*key_columns, *columns], schema=arrow_schema)

    # Small partitions can be expensive to process here, so AQE must not coalesce them by size.
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *key)
        .groupBy(*key)
        .applyInArrow(process_group, output_schema)
    )


def to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Convert rows to the columnar batches that a :func:`map_groups` step must yield."""
    return (list(zip(*batch)) for batch in batched(rows, _ROWS_PER_BATCH))


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[column].dataType.simpleString()
