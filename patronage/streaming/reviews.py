"""Streaming jobs that maintain review statistics.

Reviews may arrive arbitrarily late, so there is no watermark and state is never evicted. The library's
Spark session therefore uses the RocksDB state store.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import finite_or_null, is_finite
from patronage.operators import statistics
from patronage.operators.prepare import unpivot_ids
from patronage.plans.lineage import materialize
from patronage.plans.ranking import top_k
from patronage.sources.store import AppendTable, KeyedTable
from patronage.streaming.live import StreamingTable, start_foreach_batch

# Number of entries in each of the profile's top user and top business lists.
TOP_N = 20


def once_per_review(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by ``review_id``."""
    return deduplicate_by_key(reviews, "review_id")


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row received for each ``key``.

    Spark would shuffle every duplicate to the single task holding that key's state. To limit skew, each
    Arrow batch is deduplicated first, so a hot key is shuffled only once per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def maintain_review_profile(
    reviews: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain the single-row review profile, counting each ``review_id`` once.

    All counts are held in the state store, and a micro-batch updates only the ids it contains. Counts never
    decrease, so the new top k must come from the previous top k and the updated ids. Only the top k and the
    totals are therefore written to storage.
    """
    spark, k = reviews.sparkSession, TOP_N
    distinct_ids = deduplicate_by_key(
        unpivot_ids(reviews).selectExpr("kind", "concat(kind, ' ', id) AS key"), "key"
    )
    updates = statistics.aggregate_reviews(
        once_per_review(statistics.replace_text_with_length(reviews)),
        distinct_ids=distinct_ids,
    )
    top_k_table = KeyedTable(spark, f"{path}/leaders", updates.schema.toDDL(), ["kind"])
    profile_table = AppendTable(
        spark,
        f"{path}/result",
        statistics.profile_from_aggregates(top_k_table.read(), k).schema.toDDL(),
    )

    def select_top_counts(
        counts: DataFrame, group_cols: list[str], n_rows: int
    ) -> DataFrame:
        return top_k(counts, group_cols, [F.desc("n"), "id"], n_rows).drop("rank")

    def write_profile() -> None:
        profile_table.replace(statistics.profile_from_aggregates(top_k_table.read(), k))

    def process_batch(batch_df: DataFrame) -> None:
        candidates = materialize(select_top_counts(batch_df, ["kind"], k)).unionByName(
            top_k_table.read()
        )
        top_k_table.upsert(
            select_top_counts(
                select_top_counts(candidates, ["kind", "id"], 1), ["kind"], k
            )
        )
        write_profile()

    if profile_table.version() < 0:
        write_profile()
    return StreamingTable(
        start_foreach_batch(updates, path, interval, process_batch), profile_table.read
    )


def maintain_state_stars(
    reviews: DataFrame, businesses: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain the review count and mean stars per state as ``state, n, stars``.

    Reviews are pre-aggregated per business, so a hot key contributes only one row to the join.
    """
    spark = reviews.sparkSession
    updates = statistics.star_totals(
        reviews.where(is_finite("stars")).where("business_id IS NOT NULL")
    )
    totals_table = KeyedTable(
        spark, f"{path}/totals", updates.schema.toDDL(), ["business_id"]
    )
    states_table = KeyedTable(
        spark, f"{path}/result", "state string, n bigint, stars double", ["state"]
    )
    businesses_with_state = businesses.where("state IS NOT NULL")

    def process_batch(batch_df: DataFrame) -> None:
        totals_table.upsert(batch_df)
        state_means = statistics.means_by_listing(
            totals_table.read(), businesses_with_state
        )
        states_table.upsert(
            state_means.join(states_table.read(), states_table.columns, "left_anti")
        )

    return StreamingTable(
        start_foreach_batch(updates, path, interval, process_batch), states_table.read
    )


def maintain_monthly_stars(
    reviews: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain review counts and mean stars per business and month posted. Late reviews update past months."""
    updates = (
        reviews.where("business_id IS NOT NULL AND posted_at IS NOT NULL")
        .selectExpr(
            "review_id",
            "business_id",
            "trunc(date(posted_at), 'month') AS posted_month",
            "stars",
            "useful",
        )
        .transform(once_per_review)
        .groupBy("business_id", "posted_month")
        .agg(
            F.expr("count(*) AS n_reviews"),
            statistics.count_useful().alias("n_useful"),
            F.avg(finite_or_null("stars")).alias("mean_stars"),
        )
    )
    monthly_table = KeyedTable(
        reviews.sparkSession,
        f"{path}/result",
        updates.schema.toDDL(),
        ["business_id", "posted_month"],
    )
    return StreamingTable(
        start_foreach_batch(updates, path, interval, monthly_table.upsert),
        monthly_table.read,
    )
