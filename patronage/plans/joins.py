"""Joins and shuffles that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from patronage.plans.lineage import materialize
from patronage.session import get_shuffle_partitions

# Target number of matches per row within one shard of a many-to-many join.
PAIRING_SHARD_ROWS = 500

# Spark's broadcast threshold applies to file size. Allow uncompressed rows to be this many times larger.
_DECOMPRESSION_FACTOR = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows of ``df`` are small enough to broadcast under ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate rests on compressed files, which can stand for any number of rows. A table that
    looks small is therefore measured.
    """
    if not _is_estimated_broadcastable(df):
        return False
    column_widths = (
        F.octet_length(F.col(field.name).cast("string"))
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    )
    row_bytes = sum(
        (F.nvl(width, F.lit(0)) for width in column_widths),
        F.lit(8 + 8 * len(df.columns)),
    )
    # A single task is fastest for a small input and avoids a shuffle.
    [(n_bytes,)] = df.coalesce(1).agg(F.sum(row_bytes)).collect()
    return (
        n_bytes or 0
    ) <= _DECOMPRESSION_FACTOR * df.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate so that AQE skew join optimisation can split hot keys.

    Spark splits a skewed join only when both sides come directly from a shuffle. An aggregate on
    the join key would reuse its existing partitioning instead, so a large one is rebalanced first.
    """
    if not _is_estimated_broadcastable(lookup):
        lookup = lookup.hint("rebalance")
    return facts.join(lookup, on if isinstance(on, str) else list(on), how)


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the ``left`` rows whose ``key`` occurs in ``right``; either side may have hot keys."""
    return lookup_join(left, right.select(key).distinct(), key, "left_semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    shard_rows: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner join by salting each hot key's ``right`` rows into shards and replicating its ``left`` rows to each.

    Only keys with more than ``shard_rows`` rows are salted. Finding them takes a second scan of ``right``,
    unless ``sizes`` provides one ``on..., n_rows`` row per key. Keys missing from ``sizes`` are not salted.
    """
    hot_keys = _find_hot_keys(right, on, shard_rows, sizes)
    all_shards = F.expr("explode(sequence(0, nvl(_shards, 1) - 1))")
    replicated = (
        left.join(hot_keys, list(on), "left")
        .withColumn("_shard", all_shards)
        .drop("_shards")
    )
    return replicated.join(
        _with_salt(right, hot_keys, on).hint("merge"), [*on, "_shard"]
    ).drop("_shard")


def salted_repartition(df: DataFrame, on: Sequence[str], shard_rows: int) -> DataFrame:
    """Repartition by key, salting keys with more than ``shard_rows`` rows across several partitions."""
    return (
        _with_salt(df, _find_hot_keys(df, on, shard_rows), on)
        .repartition(*on, "_shard")
        .drop("_shard")
    )


def spread_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], sizes: DataFrame | None = None
) -> DataFrame:
    """Inner join with balanced tasks, even when one key fans out into most of the output.

    Spark does not detect such a key as skewed because its input is small. If ``right`` can be broadcast,
    ``left`` is repartitioned across all tasks; otherwise this falls back to :func:`salted_join` with ``sizes``.
    """
    if not fits_broadcast(right):
        return salted_join(left, right, on, PAIRING_SHARD_ROWS, sizes)
    return left.repartition(
        get_shuffle_partitions(left.sparkSession), *left.columns
    ).join(F.broadcast(right), list(on))


def pairs_within_group(
    df: DataFrame, group: Sequence[str], member_col: str
) -> DataFrame:
    """Self-join each group into ``group..., a, b`` pairs with ``a < b``, for results that need every pair.

    Large groups are distributed across many tasks. To find pairs that meet an overlap threshold, use
    :mod:`patronage.operators.overlap`, which avoids generating most pairs.
    """
    members = df.select(*group, F.col(member_col).alias("a"))
    return spread_join(members, members.withColumnRenamed("a", "b"), group).where(
        "a < b"
    )


def probe_join(
    pairs: DataFrame,
    expand_side: DataFrame,
    expand_key: Sequence[str],
    probe_side: DataFrame,
    probe_key: Sequence[str],
    expand_sizes: DataFrame | None = None,
) -> DataFrame:
    """Expand each pair with its rows in ``expand_side`` and keep those that also match ``probe_side``.

    The expansion dominates the cost, so ``expand_side`` should be the smaller side of every pair.
    ``expand_sizes`` optionally provides its row count per key (see :func:`salted_join`).
    """
    return spread_join(pairs, expand_side, expand_key, expand_sizes).join(
        probe_side, list(probe_key)
    )


def triangle_join(
    pairs: DataFrame,
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    via: str,
) -> DataFrame:
    """Join each ``left_key, right_key`` pair to the ``left`` and ``right`` rows that match on ``via``.

    Each pair is expanded from whichever side has fewer rows, so a hot key is only ever probed.
    """
    sized_pairs = lookup_join(
        pairs, left.groupBy(left_key).agg(F.expr("count(*) AS _left")), left_key
    )
    sized_pairs = lookup_join(
        sized_pairs,
        right.groupBy(right_key).agg(F.expr("count(*) AS _right")),
        right_key,
    )
    sized_pairs = materialize(
        sized_pairs.selectExpr(*pairs.columns, "_left <= _right AS _from_left")
    )
    from_left = probe_join(
        sized_pairs.where("_from_left"), left, [left_key], right, [right_key, via]
    )
    from_right = probe_join(
        sized_pairs.where("NOT _from_left"), right, [right_key], left, [left_key, via]
    )
    return from_left.unionByName(from_right).drop("_from_left")


def _is_estimated_broadcastable(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], shard_rows: int, sizes: DataFrame | None = None
) -> DataFrame:
    """Return each hot key with its ``_shards`` count, materialized so Spark picks a join strategy by actual size."""
    if sizes is None:
        sizes = df.groupBy(*on).agg(F.expr("count(*) AS n_rows"))
    return materialize(
        sizes.select(*on, F.expr(f"ceil(n_rows / {shard_rows}) AS _shards")).where(
            "_shards > 1"
        )
    )


def _with_salt(df: DataFrame, hot_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add a ``_shard`` salt derived from the row hash, so partitioning is deterministic across task retries."""
    shard = F.pmod(F.xxhash64(*df.columns), F.expr("nvl(_shards, 1)"))
    return (
        df.join(hot_keys, list(on), "left").withColumn("_shard", shard).drop("_shards")
    )
