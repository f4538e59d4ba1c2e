"""Derive association rules from frequent itemsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.itemsets import frequent_items, frequent_pairs
from patronage.plans.lineage import materialize


def derive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return ``antecedent, consequent, support, confidence`` for rules with a single consequent.

    ``itemsets`` must be downward closed (contain every subset of each itemset), as mining results are.
    """
    antecedents = itemsets.selectExpr(
        "items AS antecedent", "support AS antecedent_support"
    )
    rules = _explode_consequents(itemsets).join(antecedents, "antecedent")
    rules = rules.selectExpr(
        "antecedent",
        "consequent",
        "support",
        "support / antecedent_support AS confidence",
    )
    return rules.where(F.col("confidence") >= min_confidence)


def with_lift(rules: DataFrame, itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Add ``lift``: the rule's confidence divided by the fraction of baskets that contain the consequent."""
    item_supports = itemsets.where("size = 1").selectExpr(
        "items[0] AS consequent", "support AS consequent_support"
    )
    lift = f"confidence * {n_baskets} / consequent_support AS lift"
    return rules.join(item_supports, "consequent").selectExpr(*rules.columns, lift)


def pair_rules(baskets: DataFrame, support: float, min_confidence: float) -> DataFrame:
    """Return item-to-item rules without mining itemsets larger than pairs."""
    itemsets = frequent_items(baskets, support).unionByName(
        frequent_pairs(baskets, support)
    )
    return derive_rules(materialize(itemsets), min_confidence)


def _explode_consequents(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.where("size > 1").selectExpr(
        "items", "support", "explode(items) AS consequent"
    )
    return exploded.selectExpr(
        "array_remove(items, consequent) AS antecedent", "consequent", "support"
    )
