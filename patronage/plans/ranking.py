"""Rank rows without shuffling an entire table or group into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.plans.lineage import materialize

Keys = Sequence[str | Column]


def top_k(df: DataFrame, group: Keys, order: Keys, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).where(f"rank <= {k}")


def with_shard_row_numbers(
    df: DataFrame,
    group: str,
    group_size_col: str,
    order: Sequence[str],
    shard_rows: int,
) -> DataFrame:
    """Hash each group into shards of about ``shard_rows`` rows; add ``shard`` and a 1-based ``slot`` within it."""
    shard = F.pmod(F.xxhash64(*order), F.expr(f"ceil({group_size_col} / {shard_rows})"))
    # Repartition explicitly, or input already partitioned by group would keep a group's shards in one partition.
    sharded = df.withColumn("shard", shard).repartition(group, "shard")
    return sharded.withColumn(
        "slot", F.row_number().over(Window.partitionBy(group, "shard").orderBy(*order))
    )


def with_global_row_number(
    df: DataFrame, order: Keys, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers using a distributed sort of the whole table."""
    ordered = df.orderBy(*order).withColumn("_partition", F.spark_partition_id())
    return number_rows_by_block(ordered, ["_partition"], output_col, start).drop(
        "_partition"
    )


def number_rows_by_block(
    df: DataFrame, block_cols: Sequence[str], output_col: str, start: int
) -> DataFrame:
    """Assign row numbers ordered by ``block_cols`` and then by read order within each block.

    A block is a contiguous range of rows read by one task: a sorted partition or a file split. Only the
    per-block counts go through a global window. Rows are materialized first, so task retries cannot renumber them.
    """
    materialized = materialize(df.withColumn("_read", F.monotonically_increasing_id()))
    block_ranges = materialized.groupBy(*block_cols).agg(
        F.expr("min(_read) AS first"), F.expr("count(*) AS size")
    )
    offset_expr = f"{start} + sum(size) OVER (ORDER BY {', '.join(block_cols)}) - size - first AS _shift"
    offsets = materialize(block_ranges.selectExpr(*block_cols, offset_expr))
    return materialized.join(offsets, list(block_cols)).select(
        *df.columns, F.expr("_read + _shift").alias(output_col)
    )


def with_running_sums(
    df: DataFrame, order: Keys, terms: Mapping[str, Column], group: Sequence[str] = ()
) -> DataFrame:
    """Add a cumulative sum column for each of ``terms``; ``order`` must be a total order within each ``group``.

    Each sorted partition is summed independently and then offset by the totals of the preceding partitions,
    so a group may be as large as the table.
    """
    materialized = materialize(
        df.withColumns(terms)
        .orderBy(*group, *order)
        .withColumn("_partition", F.spark_partition_id())
    )
    partition_cols = [*group, "_partition"]
    offset_window = Window.partitionBy(*group).orderBy("_partition")
    totals = materialized.groupBy(partition_cols).agg(
        *(F.sum(name).alias(name) for name in terms)
    )
    offsets = (
        (F.sum(name).over(offset_window) - F.col(name)).alias(f"_before_{name}")
        for name in terms
    )
    with_offsets = materialized.join(
        totals.select(*partition_cols, *offsets), partition_cols
    )
    running_window = Window.partitionBy(partition_cols).orderBy(*order)
    running_sums = (
        (F.col(f"_before_{name}") + F.sum(name).over(running_window)).alias(name)
        for name in terms
    )
    return with_offsets.select(*df.columns, *running_sums)
