"""Expressions for sets stored as arrays or as one row per element. Arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_sorted_set(values: str) -> Column:
    """Return the distinct non-null values of an array in ascending order."""
    return F.expr(f"sort_array(array_distinct(array_compact({values})))")


def jaccard_index(intersection_size: str, size_a: str, size_b: str) -> Column:
    """Compute intersection over union, or null if both sets are empty."""
    return F.expr(
        f"try_divide({intersection_size}, {size_a} + {size_b} - ({intersection_size}))"
    )


def set_fingerprint(element: str) -> Column:
    """Aggregate distinct elements into a fingerprint made of the set size and a 128-bit hash."""
    return F.expr(
        f"named_struct('size', count(*), 'low', bit_xor(xxhash64({element})), 'high', bit_xor(xxhash64(1, {element})))"
    )
