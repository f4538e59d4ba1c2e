"""Make a data set for rating prediction from uncleaned reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import is_finite
from patronage.operators.prepare import PAIR_KEY, unpivot_ids
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured, release
from patronage.plans.ranking import with_running_sums


def get_latest_ratings(reviews: DataFrame) -> DataFrame:
    """``user_id, business_id, posted_at, review_id, stars`` of each pair's latest usable review.

    A usable review has a time, finite stars and two ids that a CSV line can carry: not empty, without
    commas or line breaks, and not the word that starts a header. The higher ``review_id`` wins a tie.
    """
    usable = reviews.where(is_finite("stars") & F.col("posted_at").isNotNull())
    for name in PAIR_KEY:
        usable = usable.where(
            F.col(name).rlike(r"\A[^,\r\n]+\z") & (F.col(name) != "user_id")
        )
    latest = F.expr("max(struct(posted_at, review_id, stars)) AS latest")
    return usable.groupBy(PAIR_KEY).agg(latest).select(*PAIR_KEY, "latest.*")


def extract_k_core(pairs: DataFrame, min_count: int) -> DataFrame:
    """The largest part of the distinct ``pairs`` in which every user and business has at least ``min_count``.

    Dropping an id can pull its partners below the bar in turn. Each pass takes only the ids that have
    just fallen and lowers their partners' counts, so the pairs are stored once and filtered at the end.
    """
    pairs = materialize(pairs)
    both_ways = "stack(2, 'user', user_id, 'business', business_id, 'business', business_id, 'user', user_id)"
    partners = pairs.selectExpr(f"{both_ways} AS (kind, id, partner_kind, partner)")
    key = ["kind", "id"]
    counts = materialize(unpivot_ids(pairs).groupBy(key).agg(F.expr("count(*) AS n")))
    while True:
        # Stored on their own, a few fallen ids are seen to be few, and the pairs are scanned but not shuffled.
        fallen, n_fallen = materialize_measured(counts.where(f"n < {min_count}"))
        if not n_fallen:
            break
        losses = (
            partners.join(fallen, key, "left_semi")
            .groupBy("partner_kind", "partner")
            .count()
        )
        lowered = counts.where(f"n >= {min_count}").join(
            losses.toDF(*key, "n_lost"), key, "left"
        )
        earlier = counts
        counts = materialize(lowered.selectExpr(*key, "n - nvl(n_lost, 0) AS n"))
        release(earlier, fallen)
    for kind in ("user", "business"):
        kept = counts.where(F.col("kind") == kind).selectExpr(f"id AS {kind}_id")
        pairs = pairs.join(kept, f"{kind}_id", "left_semi").select(pairs.columns)
    return pairs


def hold_out_latest(ratings: DataFrame, one_in: int = 5) -> DataFrame:
    """Add ``split``: ``validation`` for the latest ``n // one_in`` of a user's ``n`` rows, else ``train``.

    Rows are ordered by ``posted_at`` and ``review_id``, and a user's rows need not fit in one task.
    """
    aged = with_running_sums(
        ratings, ["posted_at", "review_id"], {"n_so_far": F.lit(1)}, group=["user_id"]
    )
    counted = lookup_join(
        aged, ratings.groupBy("user_id").agg(F.expr("count(*) AS n")), "user_id"
    )
    return counted.selectExpr(
        *ratings.columns,
        f"if(n_so_far > n - n DIV {one_in}, 'validation', 'train') AS split",
    )
