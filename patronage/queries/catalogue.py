"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.queries import (
    factors,
    graph,
    ingest,
    itemsets,
    ratings,
    reviews,
    similarity,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in (
            reviews,
            ingest,
            itemsets,
            similarity,
            ratings,
            factors,
            graph,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
