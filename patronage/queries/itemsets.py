"""Queries for frequent itemsets of businesses and users, and for association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs import mining, refresh
from patronage.operators import itemsets, prepare, rules
from patronage.operators.closed_sets import closed_itemsets
from patronage.operators.recommend import recommend_by_rules
from patronage.operators.support import (
    count_support,
    normalise_watched_sets,
    with_support,
)
from patronage.plans.lineage import materialize, new_scratch_path, union_all
from patronage.queries.ingest import ACTIVE_USER_THRESHOLD
from patronage.queries.inputs import read_old_and_new_visits, get_visits_dir
from patronage.sources.tables import read_table

BUSINESS_SET_SUPPORT = 6
USER_SET_SUPPORT = 7


def frequent_business_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the raw visit files for business itemsets shared by at least six users and write the report."""
    input_dir = get_visits_dir(spark, data_dir)
    report_path = new_scratch_path(spark, "itemsets")
    return mining.find_frequent_sets(
        spark, mining.BUSINESS_SETS, BUSINESS_SET_SUPPORT, input_dir, report_path
    )


def frequent_user_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the raw visit files for user itemsets shared by at least seven businesses and write the report."""
    input_dir = get_visits_dir(spark, data_dir)
    report_path = new_scratch_path(spark, "itemsets")
    return mining.find_frequent_sets(
        spark, mining.USER_SETS, USER_SET_SUPPORT, input_dir, report_path
    )


def active_user_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the raw visit files for business itemsets shared by at least six active users and write the report."""
    input_dir = get_visits_dir(spark, data_dir)
    report_path = new_scratch_path(spark, "itemsets")
    return mining.find_active_user_sets(
        spark, ACTIVE_USER_THRESHOLD, BUSINESS_SET_SUPPORT, input_dir, report_path
    )


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a basket of businesses for each user and a basket of users for each business."""
    visits = read_table(spark, data_dir, "interactions")
    return union_all(
        prepare.collect_baskets(visits, f"{basket_kind}_id", f"{item_kind}_id").select(
            F.lit(basket_kind).alias("kind"), "*"
        )
        for basket_kind, item_kind in (("user", "business"), ("business", "user"))
    )


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses visited by at least six distinct users."""
    return itemsets.frequent_items(
        _read_user_baskets(spark, data_dir), BUSINESS_SET_SUPPORT
    )


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business pairs that co-occur in at least six user baskets."""
    return itemsets.frequent_pairs(
        _read_user_baskets(spark, data_dir), BUSINESS_SET_SUPPORT
    )


def watched_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the support of each watched set: the number of users who visited all of its businesses."""
    watched_sets = normalise_watched_sets(read_table(spark, data_dir, "watched_sets"))
    return with_support(watched_sets, _read_user_baskets(spark, data_dir)).selectExpr(
        "set_id", "size(items) AS size", "support"
    )


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one Apriori step: generate candidate triples from the frequent business pairs and count their support."""
    user_baskets = _read_user_baskets(spark, data_dir)
    pairs = materialize(itemsets.frequent_pairs(user_baskets, BUSINESS_SET_SUPPORT))
    triples = materialize(itemsets.generate_candidates(pairs))
    support_counts = triples.join(
        count_support(user_baskets, triples), "items", "left"
    ).fillna(0, "support")
    return support_counts.withColumn(
        "is_frequent", F.col("support") >= BUSINESS_SET_SUPPORT
    )


def chunk_candidate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SON algorithm on two chunks of users, checking local candidates against a global support of 10."""
    return itemsets.son_itemsets(
        _read_user_baskets(spark, data_dir), 10, F.expr("pmod(ascii(basket), 2)")
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association rules between businesses with a confidence of at least 0.8, including their lift."""
    user_baskets = _read_user_baskets(spark, data_dir)
    frequent_sets = materialize(
        itemsets.frequent_itemsets(user_baskets, BUSINESS_SET_SUPPORT)
    )
    return rules.with_lift(
        rules.derive_rules(frequent_sets, 0.8),
        frequent_sets,
        user_baskets.select("basket").distinct().count(),
    )


def closed_and_maximal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent business itemsets, flagging those that are maximal."""
    return closed_itemsets(_read_user_baskets(spark, data_dir), BUSINESS_SET_SUPPORT)


def frequent_sets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business itemsets with a minimum support of 3 per calendar year, covering all years in one run."""
    visits = read_table(spark, data_dir, "interactions").withColumn(
        "seen_year", F.year("seen_on")
    )
    yearly_baskets = itemsets.to_basket_rows(
        visits, "user_id", "business_id", scope=["seen_year"]
    )
    return itemsets.frequent_itemsets(yearly_baskets, 3, scope=["seen_year"])


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unvisited businesses per user from pairwise rules with a confidence of at least 0.5."""
    return recommend_by_rules(
        read_table(spark, data_dir, "interactions"), BUSINESS_SET_SUPPORT, 0.5, 5
    )


def refresh_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the frequent itemsets of the old visits, refresh with the new visits and return support before and after."""
    old_visits, new_visits = read_old_and_new_visits(spark, data_dir)
    path = new_scratch_path(spark, "frequent-sets")
    table = refresh.frequent_set_table(spark, path)
    refresh.update_frequent_sets(old_visits, path, BUSINESS_SET_SUPPORT)
    old_support = table.read().withColumnRenamed("support", "stored_support")
    refresh.update_frequent_sets(new_visits, path, BUSINESS_SET_SUPPORT)
    return table.read().join(old_support, "items", "left")


def _read_user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.user_baskets(read_table(spark, data_dir, "interactions"))
