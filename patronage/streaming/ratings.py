"""Streaming jobs that maintain per-user mean ratings and serve prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.factors import FactorModel, predict_with_fallback
from patronage.operators.prepare import (
    PAIR_KEY,
    aggregate_ratings,
    filter_valid_ratings,
    drop_null_ids,
)
from patronage.plans.lineage import materialize
from patronage.sources.store import KeyedTable
from patronage.streaming.live import (
    StreamingTable,
    start_foreach_batch,
    build_checkpointed_writer,
)


def maintain_user_means(
    ratings: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each user's mean over their latest rating of each business.

    The latest rating is the one with the highest ``line_no``, regardless of arrival order.
    """
    spark = ratings.sparkSession
    updates = aggregate_ratings(filter_valid_ratings(ratings))
    pairs_table = KeyedTable(
        spark, f"{path}/pairs", updates.schema.toDDL(), PAIR_KEY, found_by=["user_id"]
    )
    schema = "user_id string, n_businesses bigint, mean_stars double, n_replaced bigint"
    means_table = KeyedTable(spark, f"{path}/result", schema, ["user_id"])

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        pairs_table.upsert(batch_df)
        affected_user_ratings = pairs_table.find(batch_df, "user_id")
        means_table.upsert(
            affected_user_ratings.groupBy("user_id").agg(
                F.expr("count(*) AS n_businesses"),
                F.expr("avg(last_stars) AS mean_stars"),
                F.expr("sum(n_ratings - 1) AS n_replaced"),
            )
        )

    return StreamingTable(
        start_foreach_batch(updates, path, interval, process_batch), means_table.read
    )


def serve_predictions(
    requests: DataFrame, model_path: str, path: str, interval: str | None = None
) -> StreamingTable:
    """Append a prediction from the saved model for each request with non-null user and business ids.

    Spark's file sink logs the files of each committed micro-batch, which gives exactly-once output.
    """
    spark = requests.sparkSession
    predictions = predict_with_fallback(
        FactorModel.load(spark, model_path), drop_null_ids(requests)
    )
    query = (
        build_checkpointed_writer(predictions, path, interval)
        .format("parquet")
        .start(f"{path}/result")
    )
    return StreamingTable(
        query, lambda: spark.read.schema(predictions.schema).parquet(f"{path}/result")
    )
