"""Pack documents into training sequences that all have the same mixture of sources.

Each source is a queue of tokens, and each sequence is one round of deficit round-robin (Shreedhar and
Varghese, 1995). A queue's deficit grows by its share of the sequence's remaining capacity. The integer
part is served and the fraction carries over. The last queue takes all remaining capacity, so every
sequence but the last is full, and an exhausted queue's share is redistributed to the others.

Any number of sources may lack an explicit weight. They form the leaves of a binary tree in which each node
runs its own round-robin between its two branches, weighted by token count. Scheduling a source requires
only its ancestors, so these sources stay in a DataFrame and are not collected to the driver.

The deficits at the start of a round can be computed from the round number alone. Each task therefore
starts from the exact deficits left by earlier rounds, without waiting for the tasks that process them.
"""

import struct
from collections.abc import Mapping, Sequence
from fractions import Fraction
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import to_byte_buffer, from_byte_buffer
from patronage.llm.tables import deduplicate_by_key
from patronage.llm.tokenizing import tokenize_documents
from patronage.plans.groups import get_column_type
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured
from patronage.plans.ranking import with_global_row_number

# Approximate number of consecutive tokens from one queue that a task processes at a time.
BLOCK_TOKENS = 1_000_000

# Weights are scaled to integers with roughly this sum, so that deficits are exact and fit in 64 bits.
_WEIGHT_SCALE = 2**30


class QueueTurns(NamedTuple):
    """A queue's allocation per round: tokens served before it, tokens served in it, and their sequence offset."""

    served_before: np.ndarray
    served: np.ndarray
    offsets: np.ndarray


class TreeBranch(NamedTuple):
    """One of a node's two branches, holding ``own`` of the node's ``total`` tokens."""

    own: int
    total: int
    is_second: bool

    def served(self, n_tokens: np.ndarray) -> np.ndarray:
        """Count this branch's tokens among the node's first ``n_tokens``; its deficit stays within half a token."""
        return _mul_add_div(n_tokens, self.own, self._first_deficit(), self.total)

    def places(self, positions: np.ndarray) -> np.ndarray:
        """Map token ``positions`` in this branch to positions in its parent node."""
        return _mul_add_div(
            positions + 1, self.total, -self._first_deficit() - 1, self.own
        )

    def _first_deficit(self) -> int:
        return (self.total - self.is_second) // 2


class RoundRobin(NamedTuple):
    """A deficit round-robin schedule: each queue's token count and integer weight, in order of exhaustion."""

    sizes: list[int]
    weights: list[int]
    window: int

    def turns(
        self, queue: int, rounds: np.ndarray, branches: Sequence[TreeBranch] = ()
    ) -> QueueTurns:
        """Compute the allocation in each of ``rounds`` for ``queue``, or for its source at the path ``branches``.

        Deficits start at half a token to avoid bias towards any queue.
        """
        prior_capacity = rounds * self.window
        capacity = np.full(len(rounds), self.window)
        remaining_weight = sum(self.weights)
        for size, weight in zip(self.sizes[: queue + 1], self.weights):
            cycles, remainder = np.divmod(prior_capacity, remaining_weight)
            accrued, deficit = np.divmod(
                remainder * weight + remaining_weight // 2, remaining_weight
            )
            served_before = np.minimum(cycles * weight + accrued, size)
            served = np.minimum(
                (deficit + capacity * weight) // remaining_weight, size - served_before
            )
            prior_capacity = prior_capacity - served_before
            capacity = capacity - served
            remaining_weight = remaining_weight - weight
        offsets = self.window - capacity - served
        for branch in branches:
            branch_before = branch.served(served_before)
            branch_served = branch.served(served_before + served) - branch_before
            served_before, served, offsets = (
                branch_before,
                branch_served,
                offsets + branch.is_second * (served - branch_served),
            )
        return QueueTurns(served_before, served, offsets)

    def rounds_serving(
        self, queue: int, begin: int, end: int, branches: Sequence[TreeBranch] = ()
    ) -> np.ndarray:
        """Return the sorted rounds that serve any token of a queue or source in the range ``[begin, end)``."""
        first, last = self._round_of(queue, np.array([begin, end - 1]), branches)
        if last - first > end - begin:
            return np.unique(self._round_of(queue, np.arange(begin, end), branches))
        rounds = np.arange(first, last + 1)
        return rounds[self.turns(queue, rounds, branches).served > 0]

    def _round_of(
        self, queue: int, positions: np.ndarray, branches: Sequence[TreeBranch]
    ) -> np.ndarray:
        for branch in reversed(branches):
            positions = branch.places(positions)
        rounds = np.zeros(len(positions), np.int64)
        for bit in reversed(range((sum(self.sizes) // self.window).bit_length())):
            candidates = rounds + (1 << bit)
            rounds = np.where(
                self.turns(queue, candidates).served_before <= positions,
                candidates,
                rounds,
            )
        return rounds


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split ``doc_id, text, source`` rows into pieces and assign them to sequences of ``window`` tokens.

    Each piece has ``doc_id, source, doc_tokens``, its ``start`` and ``length`` in the document, its
    ``sequence_id`` and ``offset``, and its ``ids`` as little-endian unsigned 32-bit integers. Each document's
    tokens are followed by ``end_id``, and every token belongs to exactly one piece. The tokenizer must
    encode words independently, as tokenizers that split on whitespace and punctuation do.

    ``weights`` are the target proportions. The key ``None`` covers all unlisted sources, which share its
    weight in proportion to size; without it they are scheduled last. By default each source keeps its share
    of the corpus: with ``k`` sources, none deviates from its running target by more than
    ``ceil(log2(k)) / 2`` tokens. A sequence includes a piece from every source that is due a token, so
    thousands of sources produce very small pieces. ``seed`` shuffles the documents within each source, and
    the result is independent of partitioning.

    A null or empty text yields only ``end_id``, a long text spans multiple sequences, and a null source
    counts as unlisted. Empty input returns no rows. Rows with a null ``doc_id`` are dropped, rows that
    share a ``doc_id`` are deduplicated (see :func:`deduplicate_by_key`), and other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    if weights is not None and (
        sum(weights.values()) <= 0 or min(weights.values()) < 0
    ):
        raise ValueError("weights must be at least 0 and have a positive sum.")
    texts = deduplicate_by_key(
        documents.selectExpr("doc_id", "text", "string(source) AS source"), "doc_id"
    )
    tokenized, id_type = tokenize_documents(
        texts, tokenizer_path, end_id, keep=["doc_id", "source"]
    )
    tokenized, n_tokens = materialize_measured(tokenized, "sum(doc_tokens)")

    keyed_docs = tokenized.withColumns(
        {"lane": F.xxhash64("source"), "draw": F.xxhash64(F.lit(seed), "doc_id")}
    )
    sources = materialize(
        keyed_docs.groupBy("lane", "source").agg(F.expr("sum(doc_tokens) AS size"))
    )
    round_robin, queue_col = _plan_queues(sources, n_tokens or 0, window, weights)
    source_paths = _build_source_paths(sources.where(~_has_explicit_weight(weights)))

    large_sources = materialize(
        sources.selectExpr("lane", f"size DIV {BLOCK_TOKENS} + 1 AS n_blocks").where(
            "n_blocks > 1"
        )
    )
    keyed_docs = keyed_docs.join(large_sources, "lane", "left").withColumn(
        "block", F.expr("pmod(draw, nvl(n_blocks, 1))")
    )
    blocks = keyed_docs.groupBy("lane", "block", queue_col.alias("queue")).agg(
        F.expr("sum(doc_tokens) AS size")
    )
    block_offsets = blocks.selectExpr(
        "*", "sum(size) OVER (PARTITION BY lane ORDER BY block) - size AS begin"
    )
    block_plans = materialize(block_offsets.join(source_paths, "lane", "left"))

    def split_into_pieces(block: pa.Table, plan: pa.Table) -> pa.Table:
        return _split_block(round_robin, id_type, block, *plan.to_pylist())

    schema = f"""doc_id {get_column_type(texts, "doc_id")}, source string, doc_tokens bigint, start bigint, length bigint,
                 sequence_id bigint, offset bigint, ids binary"""
    return (
        keyed_docs.groupBy("lane", "block")
        .cogroup(block_plans.groupBy("lane", "block"))
        .applyInArrow(split_into_pieces, schema)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences padded to ``window`` tokens.

    Returns ``sequence_id, n_tokens, ids, pieces``, where ``pieces`` lists the location of each piece.
    The input is the output of either packer, which has no nulls, ties or duplicates; a duplicate row would
    be included twice. Other columns are ignored, and empty input returns no rows.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr(
            "sort_array(collect_list(struct(offset, length, doc_id, start, ids))) AS parts"
        ),
    )
    padding = (
        f"unhex(repeat('{struct.pack('<I', pad_id).hex()}', int({window} - n_tokens)))"
    )
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        f"concat(aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)), {padding}) AS ids",
        "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.start)) AS pieces",
    )


def _has_explicit_weight(weights: Mapping[str | None, float] | None) -> Column:
    return (
        F.col("source")
        .isin([source for source in weights or () if source is not None])
        .eqNullSafe(True)
    )


def _plan_queues(
    sources: DataFrame,
    n_tokens: int,
    window: int,
    weights: Mapping[str | None, float] | None,
) -> tuple[RoundRobin, Column]:
    """Return the schedule and a queue index column. Listed sources get a queue each; all others share one."""
    sizes = dict(
        sorted(
            sources.where(_has_explicit_weight(weights))
            .select("source", "size")
            .collect()
        )
    )
    sizes[None] = n_tokens - sum(sizes.values())
    weights = sizes if weights is None else weights
    weight_unit = sum(weights.values()) / _WEIGHT_SCALE or 1
    int_weights = {
        source: max(round(weights.get(source, 0) / weight_unit), 1) for source in sizes
    }
    order = sorted(
        sizes, key=lambda source: Fraction(sizes[source], int_weights[source])
    )
    position = F.array_position(F.lit(order).cast("array<string>"), F.col("source"))
    queue_col = (
        F.when(position > 0, position - 1).otherwise(order.index(None)).cast("int")
    )
    return (
        RoundRobin(
            [sizes[source] for source in order],
            [int_weights[source] for source in order],
            window,
        ),
        queue_col,
    )


def _build_source_paths(sources: DataFrame) -> DataFrame:
    """Return ``lane, halves``: each source's root-to-leaf path in a binary tree with leaves ordered by size."""
    n_levels = max(sources.count() - 1, 1).bit_length()
    leaves = with_global_row_number(
        sources.select("lane", "size"), [F.desc("size"), "lane"], "leaf"
    )
    ancestors = leaves.selectExpr("*", f"explode(sequence(0, {n_levels - 1})) AS level")
    ancestors = ancestors.selectExpr(
        "*",
        "shiftright(leaf, level + 1) AS node",
        "bit_get(leaf, level) = 1 AS is_second",
    )
    size_aggs = F.expr("sum(size) AS total"), F.expr(
        "sum(IF(is_second, size, 0)) AS of_second"
    )
    branching_nodes = (
        ancestors.groupBy("level", "node").agg(*size_aggs).where("of_second > 0")
    )
    branch_sql = "struct(IF(is_second, of_second, total - of_second) AS own, total, is_second) AS half"
    path_agg = F.expr(
        f"sort_array(collect_list(struct(level, {branch_sql})), false).half AS halves"
    )
    return (
        lookup_join(ancestors, branching_nodes, ["level", "node"])
        .groupBy("lane")
        .agg(path_agg)
    )


def _mul_add_div(
    values: np.ndarray, factor: int, bias: int, divisor: int
) -> np.ndarray:
    """Compute ``(values * factor + bias) // divisor`` exactly.

    The product may overflow, but the residual from a floating-point estimate does not.
    """
    estimate = ((values * float(factor) + bias) / divisor).astype(np.int64)
    return estimate + (values * factor + bias - estimate * divisor) // divisor


def _split_block(
    round_robin: RoundRobin, id_type: np.dtype, block: pa.Table, plan: dict
) -> pa.Table:
    """Split a block of one source's tokens into pieces at document and sequence boundaries."""
    block = block.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    queue = plan["queue"]
    begin = plan["begin"]
    branches = [TreeBranch(**branch) for branch in plan["halves"] or ()]
    data, offsets = to_byte_buffer(block["ids"].combine_chunks())
    doc_offsets = begin + offsets // id_type.itemsize
    rounds = round_robin.rounds_serving(queue, begin, doc_offsets[-1], branches)
    turns = round_robin.turns(queue, rounds, branches)

    boundaries = np.union1d(doc_offsets, turns.served_before[1:])
    doc_idx, turn_idx = (
        np.searchsorted(starts, boundaries[:-1], "right") - 1
        for starts in (doc_offsets, turns.served_before)
    )
    pieces = {
        name: block[name].take(doc_idx) for name in ("doc_id", "source", "doc_tokens")
    }
    pieces["start"], pieces["length"] = boundaries[:-1] - doc_offsets[doc_idx], np.diff(
        boundaries
    )
    pieces["sequence_id"], pieces["offset"] = (
        rounds[turn_idx],
        turns.offsets[turn_idx] + boundaries[:-1] - turns.served_before[turn_idx],
    )
    pieces["ids"] = from_byte_buffer(
        data.view(id_type).astype("<u4"), 4 * (boundaries - begin)
    ).cast(pa.binary())
    return pa.table(pieces)
