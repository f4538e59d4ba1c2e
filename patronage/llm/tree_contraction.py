"""Compute subtree totals by parallel tree contraction (Miller and Reif, 1985), implemented with joins.

Each live node accumulates its own values and those of the removed nodes between it and its live
children, so its total is always its partial sum plus its live children's totals. Each round *rakes*
all leaves into their parents and then *compresses* chains by splicing out single-child nodes. A round
removes a constant fraction of any tree, so the number of rounds is logarithmic in the tree's size,
regardless of depth. A raked node's total is known immediately. Totals of spliced nodes are computed
in the expansion phase, which processes the rounds in reverse order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.plans.lineage import (
    materialize,
    materialize_measured,
    release,
    union_all,
)


def compute_subtree_totals(forest: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return ``id`` and the sum of each ``values`` column over that node's subtree, for ``id, parent, values...`` rows.

    Ids must be unique 64-bit integers, and the parent links must be acyclic. A node whose ``parent`` is
    null or missing from the input is a root. Null values count as 0, other columns are ignored, and empty
    input returns no rows. Children are pre-aggregated before the shuffle, so high fan-out causes no skew.
    """
    sum_columns = [f"held_{i}" for i in range(len(values))]
    initial_sums = (
        F.coalesce(name, F.lit(0)).alias(alias)
        for name, alias in zip(values, sum_columns)
    )
    rounds = _contract(forest.select("id", "parent", *initial_sums), sum_columns)
    return _expand(rounds, sum_columns).toDF("id", *values)


def _contract(
    forest: DataFrame, sum_columns: Sequence[str]
) -> list[tuple[DataFrame, int]]:
    """Contract the forest, returning each round's input nodes, tagged with their ``fate``, and its spliced node count.

    ``child`` is the XOR of the ids of a node's live children, which is the child's id if there is only one.
    """
    by_parent = forest.groupBy(F.col("parent").alias("id"))
    child_stats = by_parent.agg(
        F.expr("count(*) AS n_children"), F.expr("bit_xor(id) AS child")
    )
    live = forest.join(child_stats, "id", "left").fillna(0, ["n_children", "child"])
    rounds = []
    while True:
        leaves = live.where("n_children = 0").withColumn("fate", F.lit("raked"))
        internal_nodes = _merge_into_parents(
            live.where("n_children > 0"), leaves, sum_columns
        )
        internal_nodes = internal_nodes.withColumn(
            "fate", F.expr(f"IF({_splice_condition(len(rounds))}, 'spliced', 'live')")
        )
        counts_expr = "array(count_if(fate = 'raked'), count_if(fate = 'spliced'), count_if(fate = 'live'))"
        nodes, (n_raked, n_spliced, n_live) = materialize_measured(
            internal_nodes.unionByName(leaves), counts_expr
        )
        rounds.append((nodes, n_spliced))
        if not n_live:
            return rounds
        if not n_raked:
            raise ValueError("The parent links form a cycle.")
        live, spliced = (
            nodes.where(F.col("fate") == status).drop("fate")
            for status in ("live", "spliced")
        )
        if n_spliced:
            new_parents = spliced.selectExpr("child AS id", "parent AS grandparent")
            live = _merge_into_parents(live, spliced, sum_columns).join(
                new_parents, "id", "left"
            )
            live = live.withColumn("parent", F.coalesce("grandparent", "parent")).drop(
                "grandparent"
            )


def _splice_condition(seed: int) -> str:
    """Build the SQL predicate that selects the single-child nodes to splice out.

    A node's hash must exceed both its parent's and its child's, so adjacent nodes are never spliced together.
    """
    node_hash, parent_hash, child_hash = (
        f"xxhash64({seed}, {column})" for column in ("id", "parent", "child")
    )
    return f"n_children = 1 AND parent IS NOT NULL AND {node_hash} > greatest({parent_hash}, {child_hash})"


def _merge_into_parents(
    remaining: DataFrame, removed: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Transfer each ``removed`` node's partial sums, and its single child if it has one, to its parent."""
    parent_updates = removed.groupBy(F.col("parent").alias("id")).agg(
        F.expr("count_if(n_children = 0) AS n_lost"),
        F.expr("bit_xor(id ^ child) AS swapped"),
        *(F.expr(f"sum({name}) AS more_{name}") for name in sum_columns),
    )
    return remaining.join(parent_updates, "id", "left").selectExpr(
        "id",
        "parent",
        "n_children - nvl(n_lost, 0) AS n_children",
        "child ^ nvl(swapped, 0) AS child",
        *(f"{name} + nvl(more_{name}, 0) AS {name}" for name in sum_columns),
    )


def _expand(
    rounds: list[tuple[DataFrame, int]], sum_columns: Sequence[str]
) -> DataFrame:
    """Compute every node's total by processing the rounds in reverse.

    A spliced node's child is removed in a later round, so the child's total is already available.
    """
    resolved: list[DataFrame] = []
    to_release: list[DataFrame] = []
    for nodes, n_spliced in reversed(rounds):
        if n_spliced:
            resolved_totals = union_all(resolved)
            child_totals = resolved_totals.toDF(
                "child", *(f"below_{name}" for name in sum_columns)
            )
            spliced = nodes.where("fate = 'spliced'").join(child_totals, "child")
            totals = materialize(
                resolved_totals.union(
                    spliced.selectExpr(
                        "id", *(f"{name} + below_{name}" for name in sum_columns)
                    )
                )
            )
            release(*to_release)
            resolved, to_release = [totals], [totals]
        resolved.append(nodes.where("fate = 'raked'").select("id", *sum_columns))
        to_release.append(nodes)
    return union_all(resolved)
