"""One half-iteration of alternating least squares (ALS): solve one side's factors with the other side's held fixed.

Ratings are shuffled once into user blocks and business blocks, then stored in buckets. After that only
factor vectors are shuffled. Each id's ``routes`` lists the blocks that hold its ratings on the other side,
and its vector is sent once to each of those blocks, regardless of how many ratings it has there.

An id's normal equations are a sum over its ratings. A hot id's ratings are sharded across blocks, and
the partial sums are combined before solving, so partitioning does not affect the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.vectors import to_list_array, to_matrix
from patronage.operators.prepare import unpivot_ids
from patronage.plans.lineage import (
    materialize,
    materialize_bucketed,
    materialize_measured,
    release,
)
from patronage.session import get_shuffle_partitions

ENTITY_KINDS = ("user", "business")

# Target number of ratings per block (a task loads one block at a time) and per shard of a single id.
BLOCK_RATINGS = 250_000
SHARD_RATINGS = 32_768

# The block size leaves memory for vectors of this rank. Lower ranks allow larger blocks, up to a cap, and thus fewer routes.
FULL_RANK = 32
_MAX_BLOCK_GROWTH = 8

# Approximate number of matrix entries per batch of normal equations.
_MAX_BATCH_VALUES = 2_000_000

_ID_COLUMNS = ["id", "n_ratings", "stars", "routes"]


@dataclass(frozen=True)
class RatingBlocks:
    """Ratings partitioned into blocks for both halves of an ALS iteration.

    ``lists`` has one row per ``kind, block, id, shard`` with its ``ratings`` and ``routes``; ``shard`` is null
    unless the id is hot. ``hot_ids`` maps each kind that has hot ids to their totals across shards.
    """

    lists: DataFrame
    hot_ids: dict[str, DataFrame]

    @classmethod
    def of(cls, entries: DataFrame, max_rank: int = FULL_RANK) -> "RatingBlocks":
        """Lay out one row per ``user_id, business_id``, in blocks that suit vectors of up to ``max_rank``.

        A row has its ``n`` ratings, their ``stars`` in all, and its ``weight`` and ``target`` in the equations.
        """
        spark = entries.sparkSession
        entries, n_entries = materialize_measured(entries)
        shard_counts = (
            unpivot_ids(entries)
            .groupBy("kind", "id")
            .agg(F.expr(f"ceil(count(*) / {SHARD_RATINGS}) AS n_shards"))
        )
        hot_ids, hot_kinds = materialize_measured(
            shard_counts.where("n_shards > 1"), "collect_set(kind)"
        )
        ratings_per_block = BLOCK_RATINGS * min(
            math.ceil(FULL_RANK / max(max_rank, 1)), _MAX_BLOCK_GROWTH
        )
        n_blocks = max(
            math.ceil(n_entries / ratings_per_block),
            spark.sparkContext.defaultParallelism,
        )
        n_buckets = min(n_blocks, get_shuffle_partitions(spark))

        assigned, stack_args = entries, []
        for kind, other_kind in ENTITY_KINDS, ENTITY_KINDS[::-1]:
            shard = F.lit(None).cast("bigint")
            if kind in hot_kinds:
                kind_shard_counts = hot_ids.where(F.col("kind") == kind).selectExpr(
                    f"id AS {kind}_id", f"n_shards AS {kind}_shards"
                )
                assigned = assigned.join(kind_shard_counts, f"{kind}_id", "left")
                shard = F.pmod(F.xxhash64(f"{other_kind}_id"), f"{kind}_shards")
            block = F.pmod(F.xxhash64(f"{kind}_id", shard), F.lit(n_blocks)).cast("int")
            assigned = assigned.withColumns(
                {f"{kind}_shard": shard, f"{kind}_block": block}
            )
            stack_args.append(
                f"'{kind}', {kind}_block, {kind}_id, {kind}_shard, {other_kind}_id, {other_kind}_block"
            )
        stacked = assigned.selectExpr(
            "*",
            f"stack(2, {', '.join(stack_args)}) AS (kind, block, id, shard, partner, route)",
        )
        rating_lists = (
            stacked.repartition(n_buckets, "block")
            .groupBy("kind", "block", "id", "shard")
            .agg(
                F.expr("sum(n) AS n_ratings"),
                F.expr("sum(stars) AS stars"),
                F.expr("collect_set(route) AS routes"),
                F.expr("collect_list(struct(partner, weight, target)) AS ratings"),
            )
        )
        rating_lists = materialize_bucketed(
            rating_lists, n_buckets, "block", order=["kind", "block"]
        )
        release(entries, hot_ids)
        return cls(
            rating_lists,
            {
                kind: materialize(
                    _merge_shards(rating_lists.where(F.col("kind") == kind))
                )
                for kind in hot_kinds
            },
        )

    def ids(self, kind: str) -> DataFrame:
        """Return ``id, n_ratings, stars, routes`` for every id of the given ``kind``."""
        unsharded = self.lists.where(f"kind = '{kind}' AND shard IS NULL").select(
            _ID_COLUMNS
        )
        return (
            unsharded.unionByName(self.hot_ids[kind])
            if kind in self.hot_ids
            else unsharded
        )

    def solve(
        self,
        kind: str,
        fixed_factors: DataFrame,
        rank: int,
        regularisation: float,
        shared_gram: np.ndarray | float = 0.0,
    ) -> DataFrame:
        """Return the :meth:`ids` of ``kind`` with their ``factors``, given ``id, routes, factors`` of the other kind.

        With ``y`` ranging over the fixed factor vectors for an id's ratings, its factors ``x`` solve
        ``(shared_gram + sum(weight * y * y') + regularisation * n_ratings * I) x = sum(target * y)``.
        """

        def solve_equations(equations: np.ndarray, n_ratings: pa.Array) -> np.ndarray:
            ridge = regularisation * n_ratings.to_numpy()[:, None, None] * np.eye(rank)
            return np.linalg.solve(
                equations[..., :rank] + shared_gram + ridge, equations[..., rank:]
            )

        def solve_block(rating_lists: pa.Table, block_factors: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _solve_block(rating_lists, block_factors, rank, solve_equations)
            )

        @F.arrow_udf("array<double>")
        def solve_sums(sums: pa.Array, n_ratings: pa.Array) -> pa.Array:
            return to_list_array(
                solve_equations(
                    to_matrix(sums, rank + 1).reshape(-1, rank, rank + 1), n_ratings
                )
            )

        kind_ratings = self.lists.where(F.col("kind") == kind).drop("kind")
        routed_factors = fixed_factors.selectExpr(
            "explode_outer(routes) AS block", "id AS partner", "factors AS vector"
        )
        schema = kind_ratings.selectExpr(
            "shard", *_ID_COLUMNS, "array(0D) AS factors"
        ).schema.toNullable()
        solved = (
            kind_ratings.groupBy("block")
            .cogroup(routed_factors.groupBy("block"))
            .applyInArrow(solve_block, schema)
        )
        if kind not in self.hot_ids:
            return solved.drop("shard")

        solved = materialize(solved)
        partial_sums = solved.where("shard IS NOT NULL").selectExpr(
            "id", "posexplode(factors) AS (cell, value)"
        )
        totals = partial_sums.groupBy("id", "cell").agg(F.expr("sum(value) AS value"))
        hot_equations = totals.groupBy("id").agg(
            F.expr("sort_array(collect_list(struct(cell, value))).value AS sums")
        )
        hot_factors = hot_equations.join(self.hot_ids[kind], "id").select(
            *_ID_COLUMNS, solve_sums("sums", "n_ratings")
        )
        return solved.where("shard IS NULL").drop("shard").union(hot_factors)


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Sum ``y * y'`` over all ``factors``. Only the ``rank ** 2`` matrix entries are collected to the driver."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["factors"], rank)
            yield pa.record_batch(
                {"cell": np.arange(rank * rank), "value": (matrix.T @ matrix).ravel()}
            )

    partial_grams = vectors.select("factors").mapInArrow(
        compute_partial_grams, "cell bigint, value double"
    )
    entries = dict(partial_grams.groupBy("cell").agg(F.sum("value")).collect())
    return np.array([entries.get(index, 0.0) for index in range(rank * rank)]).reshape(
        rank, rank
    )


def _merge_shards(rating_lists: DataFrame) -> DataFrame:
    exploded = rating_lists.where("shard IS NOT NULL").selectExpr(
        "*", "posexplode(routes) AS (at, route)"
    )
    sum_aggs = (
        F.expr(f"sum({name}) FILTER (WHERE at = 0) AS {name}")
        for name in ("n_ratings", "stars")
    )
    return exploded.groupBy("id").agg(*sum_aggs, F.expr("collect_set(route) AS routes"))


def _solve_block(
    rating_lists: pa.Table, block_factors: pa.Table, rank: int, solver: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield ``factors`` for one block's ids. For sharded ids, that column holds the partial normal equations instead."""
    factor_ids = block_factors["partner"].combine_chunks()
    vectors = to_matrix(block_factors["vector"], rank)
    for is_shard in False, True:
        subset = rating_lists.filter(
            pc.equal(rating_lists["shard"].is_valid(), is_shard)
        ).combine_chunks()
        for batch in filter(
            len, subset.to_batches(max(_MAX_BATCH_VALUES // rank**2, 1))
        ):
            equations = _build_normal_equations(batch["ratings"], factor_ids, vectors)
            factors = equations if is_shard else solver(equations, batch["n_ratings"])
            yield batch.select(["shard", *_ID_COLUMNS]).append_column(
                "factors", to_list_array(factors)
            )


def _build_normal_equations(
    ratings: pa.Array, factor_ids: pa.Array, vectors: np.ndarray
) -> np.ndarray:
    """Build the augmented matrix ``[A | b]`` of each rating list's normal equations, batching lists of equal length."""
    (rated_ids, weights, targets), rank = ratings.flatten().flatten(), vectors.shape[1]
    design_matrix = vectors[pc.index_in(rated_ids, factor_ids).to_numpy()]
    lengths = ratings.value_lengths().to_numpy()
    weighted = np.column_stack(
        [design_matrix * weights.to_numpy()[:, None], targets.to_numpy()]
    )
    offsets = lengths.cumsum() - lengths
    equations = np.empty((len(ratings), rank, rank + 1))
    for length in np.unique(lengths):
        indices = offsets[lengths == length, None] + np.arange(length)
        equations[lengths == length] = design_matrix[indices].mT @ weighted[indices]
    return equations
