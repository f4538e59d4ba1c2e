"""Merge conversations with common prefixes into a trie and measure the savings from prefix sharing.

Each prefix is keyed by the sum of its turn hashes, each salted with the turn's depth. The key is a running
sum, so no conversation has to fit in a single task, and it has 128 bits, so collisions are negligible.
Grouping by this key produces the nodes, and :mod:`patronage.llm.tree_contraction` aggregates their subtrees.
Text is hashed map-side and is shuffled only if a conversation has duplicate turn numbers.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_batches
from patronage.llm.tree_contraction import compute_subtree_totals
from patronage.plans.groups import to_column_batches
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_and_clean_up
from patronage.plans.ranking import with_global_row_number, with_running_sums

ROOT_ID = 0

_HASH_HALVES = ("low", "high")

# Ids of conversations ending at the same node are bucketed into runs that differ only in this many low bits.
_RUN_BITS = 14


class Trie(NamedTuple):
    """The trie's ``nodes`` (see :func:`build_trie`) and ``ends``, mapping each ``conv_id`` to its last ``node_id``."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(
    turns: DataFrame, columns: Sequence[str] = ("role", "text")
) -> DataFrame:
    """Number the turns of each conversation, returning ``conv_id``, 1-based ``depth``, ``n_turns`` and ``columns``.

    ``columns`` are SQL expressions over ``role`` and ``text``, with nulls replaced by empty strings. Rows
    are ordered by ``turn``, nulls first, with ties broken by role and then text. Duplicate rows count as
    separate turns, and rows with a null ``conv_id`` are dropped.
    """
    valid_turns = turns.where("conv_id IS NOT NULL")
    valid_turns = valid_turns.selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS text"
    )
    is_unique = (
        valid_turns.groupBy("conv_id", "turn").count().where("count > 1").isEmpty()
    )
    tie_break = "0" if is_unique else "struct(role, text)"
    keyed = valid_turns.selectExpr(
        "conv_id", "turn", f"{tie_break} AS tie_break", *columns
    )
    indexed = with_global_row_number(keyed, ["conv_id", "turn", "tie_break"], "place")
    conv_spans = indexed.groupBy("conv_id").agg(
        F.expr("min(place) AS first"), F.expr("count(*) AS n_turns")
    )
    numbered = lookup_join(indexed, conv_spans, "conv_id")
    return numbered.selectExpr(
        "conv_id", "place - first + 1 AS depth", "n_turns", *keyed.columns[3:]
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: str = "octet_length(text)",
) -> Trie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with one node per distinct conversation prefix.

    Each node has ``node_id, parent_id, depth`` and the ``n_tokens`` of its last turn, computed by the SQL
    expression ``size`` over role and text. ``n_convs`` counts the conversations that share the prefix and
    ``conv_id`` is their minimum id, so joining with :func:`number_turns` on ``conv_id, depth`` recovers the
    node's text. Nodes also have ``parent_conv_id``, ``n_children`` and two aggregates over their subtree,
    including the node itself: ``n_leaves``, and ``saved_tokens``, the tokens saved by processing each node
    once instead of once per conversation.

    The root has depth 0, no text and no parent, and is shared by all conversations. Pass ``conversations``
    (``conv_id``) to include conversations with no turns. Nulls, ties and duplicate rows are handled as in
    :func:`number_turns`, and empty or very long texts get no special treatment. If there are no
    conversations, the trie has no nodes, not even a root. Other columns are ignored.
    """
    spark = turns.sparkSession
    prefixes = materialize_and_clean_up(
        spark, lambda: _compute_prefix_keys(turns, size)
    )
    final_prefixes = prefixes.where("is_last").select("conv_id", "prefix")
    if conversations is not None:
        empty_convs = (
            conversations.select("conv_id")
            .dropna()
            .distinct()
            .join(final_prefixes, "conv_id", "left_anti")
        )
        final_prefixes = materialize(
            final_prefixes.union(empty_convs.selectExpr("conv_id", "X''"))
        )

    root_prefixes = final_prefixes.selectExpr(
        "conv_id", "X'' AS prefix", "0L AS depth", "0L AS n_tokens"
    )
    all_prefixes = prefixes.drop("is_last").unionByName(
        root_prefixes, allowMissingColumns=True
    )
    grouped = all_prefixes.groupBy("prefix", "shorter", "depth", "n_tokens")
    grouped = grouped.agg(
        F.expr("min(conv_id) AS conv_id"), F.expr("count(*) AS n_convs")
    )
    with_ids = with_global_row_number(
        grouped, ["depth", "conv_id"], "node_id", start=ROOT_ID
    )
    parents = with_ids.selectExpr(
        "prefix AS shorter", "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    with_parents = materialize(
        lookup_join(with_ids, parents, "shorter", "left").drop("shorter")
    )
    ends = lookup_join(
        final_prefixes, with_parents.select("prefix", "node_id"), "prefix"
    ).drop("prefix")

    child_counts = with_parents.groupBy(F.col("parent_id").alias("node_id")).agg(
        F.expr("count(*) AS n_children")
    )
    nodes = materialize(
        with_parents.drop("prefix")
        .join(child_counts, "node_id", "left")
        .fillna(0, "n_children")
    )
    metric_exprs = (
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * n_tokens AS saved_tokens",
    )
    tree = nodes.selectExpr("node_id AS id", "parent_id AS parent", *metric_exprs)
    totals = compute_subtree_totals(
        tree, ["n_leaves", "saved_tokens"]
    ).withColumnRenamed("id", "node_id")
    return Trie(nodes.join(totals, "node_id"), ends)


def describe_nodes(trie: Trie) -> DataFrame:
    """Return a node report keyed by ``conv_id, depth``, with an ``ends_sha256`` checksum. Ids must be integers.

    The checksum is the hex SHA-256 of the sorted, comma-separated ids of the conversations that end at the
    node. SHA-256 cannot be computed from partial results, so each node's ids are concatenated into bounded
    runs in parallel and then streamed through the hash in order.
    """
    ids_csv = F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids")
    runs = trie.ends.groupBy(
        "node_id", F.shiftright("conv_id", _RUN_BITS).alias("run")
    ).agg(ids_csv)
    sorted_runs = (
        runs.repartition("node_id").sortWithinPartitions("node_id", "run").drop("run")
    )
    digests = map_batches(
        sorted_runs, _hash_id_runs, "node_id bigint, ends_sha256 string"
    )
    count_columns = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return trie.nodes.join(digests, "node_id", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        *count_columns,
        "nvl(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _compute_prefix_keys(turns: DataFrame, size: str) -> DataFrame:
    """Compute each turn's ``prefix`` key and its parent's key, ``shorter``. The root's key is empty."""
    digest_expr = "unhex(md5(concat(octet_length(role), ' ', role, text))) AS digest"
    numbered = number_turns(turns, [digest_expr, f"bigint({size}) AS n_tokens"])
    terms = {
        half: f"cast(xxhash64('{half}', depth, digest) AS decimal(19))"
        for half in _HASH_HALVES
    }
    summed = with_running_sums(
        numbered,
        ["depth"],
        {half: F.expr(term) for half, term in terms.items()},
        ["conv_id"],
    )
    parent_sums = ", ".join(f"{half} - {term}" for half, term in terms.items())
    return summed.selectExpr(
        "conv_id",
        "depth",
        "n_tokens",
        "depth = n_turns AS is_last",
        f"unhex(md5(concat_ws(' ', {', '.join(terms)}))) AS prefix",
        f"IF(depth = 1, X'', unhex(md5(concat_ws(' ', {parent_sums})))) AS shorter",
    )


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(runs: Iterator[tuple[int, str]]) -> str:
        hasher = hashlib.sha256(next(runs)[1].encode())
        for _, ids in runs:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for columns in to_column_batches(
        (node_id, compute_digest(runs))
        for node_id, runs in groupby(rows, itemgetter(0))
    ):
        yield pa.record_batch(columns, names=["node_id", "ends_sha256"])
