"""Streams that fail in the middle of a batch and resume end up with the batch result."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from patronage.queries import graph_sql, streams_sql
from patronage.queries.ratings_sql import BASELINE_PREDICTIONS
from patronage.queries.streams import stream_rating_requests
from patronage.sources.store import KeyedTable
from patronage.sources.tables import SCHEMAS, read_table
from patronage.streaming import ratings, reviews, visits
from patronage.streaming.live import start_foreach_batch
from patronage.streaming.replay import read_stream, replay_as_stream
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    fetch_sql_rows,
)

WATCHED_SUPPORT = f"SELECT set_id, support FROM ({streams_sql.COMPLETED_WATCHED_SETS})"

# The job, the table it streams, its fixed inputs (table names or values), and the expected result.
JOBS = [
    (
        reviews.maintain_review_profile,
        "reviews",
        [],
        streams_sql.DISTINCT_REVIEW_PROFILE,
    ),
    (reviews.maintain_state_stars, "reviews", ["businesses"], streams_sql.STATE_STARS),
    (reviews.maintain_monthly_stars, "reviews", [], streams_sql.MONTHLY_BUSINESS_STARS),
    (ratings.maintain_user_means, "train_ratings", [], streams_sql.CURRENT_USER_MEANS),
    (
        visits.maintain_watched_support,
        "interactions",
        ["watched_sets"],
        WATCHED_SUPPORT,
    ),
    (visits.maintain_user_graph, "interactions", [7], graph_sql.EDGES),
]


@pytest.mark.parametrize(
    ("job", "source", "fixed", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_a_batch_that_is_written_twice_counts_once(
    spark, odd_dir, tmp_path, monkeypatch, job, source, fixed, sql
):
    read_table(spark, odd_dir, source).repartition(2).write.parquet(
        str(tmp_path / "in")
    )
    inputs = [
        read_table(spark, odd_dir, value) if isinstance(value, str) else value
        for value in fixed
    ]

    def run():
        stream = read_stream(
            spark, str(tmp_path / "in"), SCHEMAS[source], files_per_batch=1
        )
        return job(stream, *inputs, str(tmp_path / "live")).result()

    upsert, failures = KeyedTable.upsert, count()

    def fail_once_in_the_second_batch(table, *arguments, **options):
        upsert(table, *arguments, **options)
        if (tmp_path / "live/checkpoint/offsets/1").exists() and not next(failures):
            raise InterruptedError("stopped after writing")

    monkeypatch.setattr(KeyedTable, "upsert", fail_once_in_the_second_batch)
    with pytest.raises(StreamingQueryException, match="stopped after writing"):
        run()
    assert_matches_sql(run(), sql, odd_dir)


def test_after_a_restart_a_batch_of_the_profile_touches_only_its_own_ids(
    spark, tmp_path
):
    def deliver_and_run(rows):
        delivery = create_df(
            spark, SCHEMAS["reviews"], [(*row, 5.0, 1, "", None) for row in rows]
        )
        delivery.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = read_stream(
            spark, str(tmp_path / "in"), SCHEMAS["reviews"], files_per_batch=1
        )
        live = reviews.maintain_review_profile(stream, str(tmp_path / "live"))
        return live.result().first(), live.query.lastProgress

    deliver_and_run([(n, f"u{n:04d}", f"b{n % 500:03d}") for n in range(2_000)])
    profile, progress = deliver_and_run([(0, "u0000", "b000"), (2_000, "u1999", "new")])
    assert (profile.n_reviews, profile.n_user, profile.n_business) == (
        2_001,
        2_000,
        501,
    )
    assert list(map(tuple, profile.top20_user)) == [
        ("u1999", 2),
        *((f"u{n:04d}", 1) for n in range(19)),
    ]
    assert sum(state.numRowsUpdated for state in progress.stateOperators) == 6
    assert spark.read.parquet(str(tmp_path / "live/leaders/*")).count() == 2 * (
        1 + 2 + 20 + 20
    )


def test_a_flood_of_copies_is_thinned_before_it_reaches_the_state(spark, tmp_path):
    flooded = spark.range(3_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS review_id"
    )
    flooded.selectExpr("*", "-review_id AS useful").write.parquet(str(tmp_path / "in"))
    stream = read_stream(
        spark,
        str(tmp_path / "in"),
        "review_id bigint, useful bigint",
        files_per_batch=2,
    )
    once, rows = reviews.once_per_review(stream), []
    query = start_foreach_batch(
        once, str(tmp_path / "live"), None, lambda batch: rows.extend(batch.collect())
    )
    query.awaitTermination()
    assert_rows_equal(rows, [(n, -n) for n in range(3_000) if n % 3 or n == 0])
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        <= 1
    )


def test_a_running_stream_follows_new_files_and_the_highest_line_wins(spark, tmp_path):
    folder = tmp_path / "in"
    schema = SCHEMAS["train_ratings"]
    folder.mkdir()
    stream = read_stream(spark, str(folder), schema, files_per_batch=10)
    live = ratings.maintain_user_means(
        stream, str(tmp_path / "live"), interval="100 milliseconds"
    )
    deliveries = [
        ((9, "u", "a", 5.0), ("u", 1, 5.0, 0)),
        ((2, "u", "a", 1.0), ("u", 1, 5.0, 1)),
    ]
    try:
        for rating, expected in deliveries:
            create_df(spark, schema, [rating]).write.mode("append").parquet(str(folder))
            live.query.processAllAvailable()
            assert_rows_equal(live.read(), [expected])
    finally:
        live.query.stop()


def test_replayed_requests_get_the_model_or_the_baseline(spark, odd_dir):
    baseline = {row[0]: row for row in fetch_sql_rows(BASELINE_PREDICTIONS, odd_dir)}
    answers = stream_rating_requests(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:3] for row in answers], [row[:3] for row in baseline.values()]
    )
    cold = [
        (*row[:3], row.prediction, row.basis) for row in answers if row.basis != "model"
    ]
    assert 0 < len(cold) < len(answers) / 2
    assert_rows_equal(cold, [baseline[row[0]] for row in cold])


def test_a_replay_has_several_batches_and_every_row_once(spark, tmp_path):
    batches = []
    stream = replay_as_stream(spark.range(100, numPartitions=1))
    start_foreach_batch(
        stream, str(tmp_path), None, lambda batch: batches.append(batch.collect())
    ).awaitTermination()
    assert len(batches) == 3
    assert_rows_equal(sum(batches, []), spark.range(100))
