"""Jobs that read CSV visits and write frequent itemset and business similarity reports.

Each job also returns its result as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import itemsets
from patronage.operators.jaccard import similar_sets
from patronage.operators.minhash import similar_items
from patronage.operators.overlap import to_memberships
from patronage.plans.lineage import materialize
from patronage.sources.csv_lines import read_interactions_csv
from patronage.sources.reports import write_itemset_report, write_similar_pairs

BUSINESS_SETS, USER_SETS = 1, 2
BASKET_CASES = {
    BUSINESS_SETS: itemsets.user_baskets,
    USER_SETS: itemsets.business_baskets,
}
SIMILARITY_METHODS = {"exact": similar_sets, "minhash": similar_items}


def find_frequent_sets(
    spark: SparkSession,
    case: int,
    support: float,
    input_path: str,
    output_path: str,
    chunks: int = 1,
) -> DataFrame:
    """Report the frequent itemsets of businesses (case 1) or users (case 2).

    The reported candidates are the itemsets that are frequent in any of ``chunks`` hash partitions of
    the baskets. Mining is distributed regardless of ``chunks``, so a single chunk is fastest and
    produces no false positives.
    """
    if case not in BASKET_CASES:
        raise ValueError(f"case must be one of {sorted(BASKET_CASES)}, not {case!r}.")
    return _mine_and_report(
        BASKET_CASES[case](read_interactions_csv(spark, input_path)),
        support,
        output_path,
        chunks,
    )


def find_active_user_sets(
    spark: SparkSession,
    more_than: int,
    support: float,
    input_path: str,
    output_path: str,
    chunks: int = 1,
) -> DataFrame:
    """Report the frequent itemsets of businesses among users with more than ``more_than`` input rows."""
    baskets = itemsets.active_user_baskets(
        read_interactions_csv(spark, input_path), more_than
    )
    return _mine_and_report(baskets, support, output_path, chunks)


def find_similar_businesses(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: float = 0.5,
    method: str = "exact",
) -> DataFrame:
    """Report business pairs whose user sets have a Jaccard similarity of at least ``threshold``."""
    if method not in SIMILARITY_METHODS:
        raise ValueError(
            f"method must be one of {sorted(SIMILARITY_METHODS)}, not {method!r}."
        )
    memberships = materialize(
        to_memberships(
            read_interactions_csv(spark, input_path), "business_id", "user_id"
        )
    )
    similarities = SIMILARITY_METHODS[method](memberships, threshold)
    pairs = materialize(
        similarities.selectExpr(
            "a AS business_id_1", "b AS business_id_2", "similarity"
        )
    )
    write_similar_pairs(pairs, output_path)
    return pairs


def _mine_and_report(
    baskets: DataFrame, support: float, output_path: str, chunks: int
) -> DataFrame:
    if chunks == 1:
        candidates = itemsets.frequent_itemsets(baskets, support)
    else:
        candidates = itemsets.son_itemsets(
            baskets, support, F.expr(f"pmod(xxhash64(basket), {chunks})")
        )
    candidates = materialize(candidates.select("items", "size", "support"))
    frequent = candidates.where(F.col("support") >= support)
    write_itemset_report(candidates, frequent, output_path)
    return frequent
