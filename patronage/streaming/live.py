"""Helpers for starting streaming queries that keep a stored table up to date.

Each query has its own directory for its checkpoint and tables. On restart, Spark reprocesses the
unfinished micro-batch. Batches upsert absolute values by key, so reprocessing is idempotent.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.plans.lineage import scratch_scope


class StreamingTable(NamedTuple):
    """A running ``query`` and a function that reads the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def build_checkpointed_writer(
    stream: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer that checkpoints under ``path``.

    Without a trigger ``interval``, the query processes all available data and then stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{path}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    interval: str | None,
    process_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with the new or updated rows of each micro-batch."""

    def process_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df)

    return (
        build_checkpointed_writer(stream, path, interval)
        .outputMode("update")
        .foreachBatch(process_with_cleanup)
        .start()
    )
