"""Partition the pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.plans.joins import lookup_join

TILE_COLUMNS = ("cell", "low_block", "high_block")


def cross_label_tiles(members: DataFrame, block_cost: int) -> DataFrame:
    """Assign ``cell, id, label, cost`` rows to tiles, returning :data:`TILE_COLUMNS` and ``block, id, label``.

    Any two members of a cell with different labels are paired in exactly one tile, one in its low block
    and one in its high block, which may be the same block. Members with the same label need no
    comparison. An oversized cell therefore puts its dominant label in dedicated blocks that are never
    paired with each other, so the work for a large group of duplicates is linear in its size. Null is
    treated as a regular label. ``members`` is scanned twice.
    """
    label_costs = members.groupBy("cell", "label").agg(F.expr("sum(cost) AS cost"))
    cell_costs = label_costs.groupBy("cell").agg(
        F.expr("max(struct(cost, label)) AS main"), F.expr("sum(cost) AS total")
    )
    layouts = cell_costs.where("main.cost < total").selectExpr(
        "cell",
        "main.label AS main_label",
        f"ceil((total - main.cost) / {block_cost}) AS mixed_blocks",
        f"IF(total > {block_cost}, ceil(main.cost / {block_cost}), 0) AS main_blocks",
    )
    block_expr = """IF(label <=> main_label AND main_blocks > 0,
                  mixed_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), mixed_blocks)) AS block"""
    partner_expr = "explode(sequence(0, mixed_blocks + IF(block < mixed_blocks, main_blocks, 0) - 1)) AS partner"
    replicated = (
        lookup_join(members, layouts, "cell")
        .selectExpr("*", block_expr)
        .selectExpr("*", partner_expr)
    )
    return replicated.selectExpr(
        "cell",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "block",
        "id",
        "label",
    )
