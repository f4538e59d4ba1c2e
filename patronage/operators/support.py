"""Count the support of given itemsets, that is, the number of baskets containing each one.

An itemset can only occur in baskets that contain its least frequent item, the *anchor*. Those baskets
are indexed, a bitmap over them is built for every item that appears in an itemset with that anchor, and
an itemset's support is the popcount of the AND of its bitmaps. Bitmaps are stored as one row per 64-bit
word, so none has to fit in a single row. Itemsets, items and baskets are shuffled as integer ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sets import to_sorted_set
from patronage.operators.dictionary import (
    decode_ids,
    encode_with_surrogate_keys,
    build_unordered_dictionary,
    with_codes,
)
from patronage.plans.joins import lookup_join, probe_join, spread_join
from patronage.plans.lineage import materialize
from patronage.plans.ranking import with_shard_row_numbers

# Target shard size when assigning row numbers to an anchor's baskets.
NUMBERED_SHARD = 50_000


def normalise_watched_sets(watched_sets: DataFrame) -> DataFrame:
    """Convert ``set_id, business_ids`` to ``set_id, items``, sorting each array and dropping nulls and duplicates."""
    return watched_sets.select("set_id", to_sorted_set("business_ids").alias("items"))


def with_support(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``support``, dropping rows whose ``items`` occur in no basket; duplicate itemsets are computed once."""
    return lookup_join(itemsets, count_support(baskets, itemsets), "items")


def count_support(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return ``items, support`` for each distinct itemset contained in at least one basket.

    ``baskets`` has ``basket, item`` rows. It is scanned once and filtered to the items in ``itemsets``.
    """
    sets = materialize(
        itemsets.select("items")
        .distinct()
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    item_dictionary = build_unordered_dictionary(
        sets.selectExpr("explode(items) AS item"), "item"
    )
    relevant_baskets = with_codes(
        baskets.select("basket", "item"), item_dictionary, "item", "item_no"
    )
    relevant_baskets = materialize(relevant_baskets.select("basket", "item_no"))
    item_counts = relevant_baskets.groupBy("item_no").agg(
        F.expr("count(*) AS n_baskets")
    )
    anchored_sets = _with_anchor_item(
        sets, decode_ids(item_counts, item_dictionary, "item_no", "item")
    )
    baskets = materialize(
        encode_with_surrogate_keys(relevant_baskets, "basket")[0].toDF("basket", "item")
    )
    set_items = anchored_sets.selectExpr(
        "set_no", "size", "anchor", "n_baskets", "explode(items) AS item"
    )
    supports = (
        spread_join(
            set_items.drop("n_baskets"),
            _build_anchor_bitmaps(set_items, baskets),
            ["anchor", "item"],
        )
        .groupBy("set_no", "size", "shard", "word")
        .agg(F.expr("if(count(*) = size, bit_count(bit_and(bits)), 0) AS complete"))
        .groupBy("set_no")
        .agg(F.expr("sum(complete) AS support"))
    )
    return sets.join(supports.where("support > 0"), "set_no").select("items", "support")


def _with_anchor_item(sets: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Return ``set_no, items, size, anchor, n_baskets``, with encoded items, for itemsets whose items all occur."""
    return materialize(
        sets.selectExpr("set_no", "size(items) AS size", "explode(items) AS item")
        .join(item_counts, "item")
        .groupBy("set_no", "size")
        .agg(
            F.expr("min(struct(n_baskets, item_no AS anchor)) AS rarest"),
            F.expr("collect_list(item_no) AS items"),
        )
        .where("size = size(items)")
        .select("set_no", "items", "size", "rarest.*")
    )


def _build_anchor_bitmaps(set_items: DataFrame, baskets: DataFrame) -> DataFrame:
    """Build ``anchor, item, shard, word, bits`` bitmaps marking which of the anchor's baskets contain the item."""
    anchors = set_items.select("anchor", "n_baskets").distinct()
    anchor_baskets = lookup_join(
        baskets.withColumnRenamed("item", "anchor"), anchors, "anchor"
    )
    numbered = with_shard_row_numbers(
        anchor_baskets, "anchor", "n_baskets", ["basket"], NUMBERED_SHARD
    )
    slots = materialize(numbered.select("anchor", "basket", "shard", "slot"))
    return materialize(
        probe_join(
            set_items.select("anchor", "item").distinct(),
            slots,
            ["anchor"],
            baskets,
            ["item", "basket"],
        )
        .groupBy("anchor", "item", "shard", F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64)) AS bits"))
    )
