"""Backtest recommenders by measuring how well recommendations from earlier visits predict later visits."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.dictionary import (
    build_dictionary,
    encode_with_surrogate_keys,
    with_codes,
)
from patronage.operators.prepare import PAIR_KEY, distinct_keys
from patronage.plans.joins import semi_join
from patronage.plans.lineage import materialize, union_all


def backtest(
    train: DataFrame,
    test: DataFrame,
    recommenders: Mapping[str, Callable[..., DataFrame]],
    k: int,
    as_numbers: bool = False,
) -> DataFrame:
    """Return coverage and mean ``precision``, ``recall`` and ``ndcg`` at ``k`` for each ``recommender``.

    A recommender takes the ``train`` visits and ``k`` and returns ``user_id, rank, business_id``. It is
    evaluated on all users in ``train`` who visit a new business in the later ``test`` period, including
    those who get no recommendations.

    With ``as_numbers``, ids are replaced by integer surrogate keys, which greatly reduces shuffle size.
    Business sort order is preserved, so this suits any recommender that uses only the visits.
    """
    if as_numbers:
        train, test = _encode_visit_ids(train, test)
    seen = materialize(distinct_keys(train, *PAIR_KEY))
    relevant = materialize(
        semi_join(
            distinct_keys(test, *PAIR_KEY).join(seen, PAIR_KEY, "left_anti"),
            seen,
            "user_id",
        )
    )
    users = relevant.groupBy("user_id").agg(F.expr("count(*) AS n_new"))
    ideal_dcg = f"aggregate(sequence(1, least(n_new, {k})), 0D, (total, place) -> total + 1 / log2(place + 1))"

    def evaluate(name: str) -> DataFrame:
        recs = semi_join(
            recommenders[name](seen, k=k).select(*PAIR_KEY, "rank"), relevant, "user_id"
        )
        recs = materialize(
            recs.join(relevant.withColumn("hit", F.lit(1)), PAIR_KEY, "left")
        )
        per_user = recs.groupBy("user_id").agg(
            F.expr("count(hit) AS n"), F.expr("sum(hit / log2(rank + 1)) AS gain")
        )
        metrics = users.join(per_user, "user_id", "left").selectExpr(
            "count(*) AS n_users",
            "count(n) AS n_served",
            "nvl(sum(n), 0) AS n_hits",
            f"avg(nvl(n, 0) / {k}) AS precision",
            "avg(nvl(n, 0) / n_new) AS recall",
            f"avg(nvl(gain, 0) / {ideal_dcg}) AS ndcg",
        )
        n_businesses = (
            recs.agg(F.count_distinct("business_id")).scalar().alias("n_businesses")
        )
        return metrics.select(
            F.lit(name).alias("recommender"),
            *metrics.columns[:2],
            n_businesses,
            *metrics.columns[2:],
        )

    return union_all(map(evaluate, recommenders))


def _encode_visit_ids(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    visits = train.selectExpr(*PAIR_KEY, "true AS is_earlier").union(
        test.selectExpr(*PAIR_KEY, "false")
    )
    business_codes = materialize(build_dictionary(visits, "business_id"))
    visits = with_codes(
        encode_with_surrogate_keys(visits, "user_id")[0],
        business_codes,
        "business_id",
        "code",
    )
    visits = materialize(
        visits.selectExpr("user_id", "code AS business_id", "is_earlier")
    )
    return visits.where("is_earlier"), visits.where("NOT is_earlier")
