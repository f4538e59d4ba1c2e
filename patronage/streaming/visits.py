"""Streaming jobs that maintain mining results from visits, with one incremental refresh per micro-batch."""

from functools import partial

from pyspark.sql import DataFrame

from patronage.jobs import refresh
from patronage.streaming.live import StreamingTable, start_foreach_batch


def maintain_watched_support(
    visits: DataFrame, watched_sets: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain ``set_id, support``: the number of users who visited every business in each watched set."""
    process_batch = partial(
        refresh.update_watched_support, path=path, watched_sets=watched_sets
    )
    query = start_foreach_batch(visits, path, interval, process_batch)
    return StreamingTable(query, refresh.support_table(visits.sparkSession, path).read)


def maintain_user_graph(
    visits: DataFrame, min_shared: int, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain ``src, dst, shared`` edges between users with at least ``min_shared`` businesses in common."""
    process_batch = partial(refresh.update_user_graph, path=path, min_shared=min_shared)
    query = start_foreach_batch(visits, path, interval, process_batch)
    return StreamingTable(query, refresh.edge_table(visits.sparkSession, path).read)
