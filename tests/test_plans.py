"""Tests for joins, ranking and materialization, covering both results and the physical plans they need to scale."""

import random
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from patronage.operators.graph.arrays import edge_credits
from patronage.operators.statistics import join_reviews
from patronage.plans.joins import (
    lookup_join,
    pairs_within_group,
    salted_join,
    salted_repartition,
    spread_join,
    triangle_join,
)
from patronage.plans.lineage import (
    get_checkpoint_dir,
    materialize,
    materialize_bucketed,
    materialize_measured,
    materialize_and_clean_up,
    release,
    scratch_scope,
)
from patronage.plans.ranking import (
    with_shard_row_numbers,
    top_k,
    with_global_row_number,
    with_running_sums,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    list_materialized_tables,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS value"
    )


def test_salted_join_matches_plain_join(spark, skewed):
    left = create_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "a"), (0, "b"), (1, "c"), (3, "d"), (None, "e")],
    )
    assert_rows_equal(
        salted_join(left, skewed, ["key"], shard_rows=100), left.join(skewed, "key")
    )


@pytest.mark.parametrize(
    ("limit", "join"), [("10m", "BroadcastHashJoin"), ("100k", "SortMergeJoin")]
)
def test_spread_join_distributes_hot_key_with_or_without_broadcast(
    spark, like_a_cluster, configure, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    left, right = (
        spark.range(0, n, 1, 2).selectExpr(f"id AS of_{n}", f"id div {n} AS key")
        for n in (200, 50_000)
    )
    partition_counts = (
        spread_join(left, right, ["key"]).groupBy(F.spark_partition_id()).count()
    )
    assert [
        line
        for line in get_executed_plan(partition_counts).splitlines()
        if join in line and "Inner" in line
    ]
    assert sum(row["count"] for row in partition_counts.collect()) == 10_000_000
    assert max(row["count"] for row in partition_counts.collect()) < 2_500_000


@pytest.mark.parametrize(
    ("n_rows", "join"), [(1000, "BroadcastHashJoin"), (2_000_000, "SortMergeJoin")]
)
def test_broadcast_depends_on_row_count_not_file_size(spark, n_rows, join):
    businesses = materialize(
        spark.range(n_rows).selectExpr(
            "repeat('b', 22) AS business_id", "'XX' AS state"
        )
    )
    assert (
        sum(
            Path(path.removeprefix("file://")).stat().st_size
            for path in businesses.inputFiles()
        )
        < 100_000
    )
    reviews = create_df(spark, "business_id string", [("other",)])
    for joined in spread_join(reviews, businesses, ["business_id"]), join_reviews(
        reviews, businesses
    ):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert [join in line for line in plan.splitlines() if "Inner" in line] == [True]


def test_salted_repartition_splits_only_hot_keys(skewed, like_a_cluster):
    partitioned = salted_repartition(skewed.union(skewed), ["key"], 1000).withColumn(
        "task", F.spark_partition_id()
    )
    assert_rows_equal(
        partitioned.groupBy("key")
        .agg(F.count_distinct("task").alias("n"))
        .where("n > 1")
        .select("key"),
        [(0,)],
    )


def test_lookup_join_allows_aqe_skew_handling(skewed, like_a_cluster, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), "key")
    )


def test_pairs_within_group_returns_each_pair_once(spark):
    df = create_df(
        spark,
        "team int, name string",
        [(1, "c"), (1, "a"), (1, "b"), (2, "a"), (None, "x"), (None, "y")],
    )
    assert_rows_equal(
        pairs_within_group(df, ["team"], "name"),
        [(1, "a", "b"), (1, "a", "c"), (1, "b", "c")],
    )


def test_triangle_join_is_correct_from_either_side(spark):
    rng = random.Random(0)
    pairs, left, right = (
        {(rng.randrange(8), rng.randrange(8)) for _ in range(35)} for _ in range(3)
    )
    joined = triangle_join(
        create_df(spark, "a int, b int", pairs),
        create_df(spark, "a int, via int", left),
        "a",
        create_df(spark, "b int, via int", right),
        "b",
        via="via",
    )
    expected = [
        (a, b, via)
        for a, b in pairs
        for via in range(8)
        if (a, via) in left and (b, via) in right
    ]
    assert_rows_equal(joined.select("a", "b", "via"), expected)


def test_top_k_applies_group_limit_before_shuffle(skewed):
    top_rows = top_k(skewed, ["key"], [F.desc("value")], 2)
    assert_rows_equal(top_rows.where("key = 0"), [(0, 29_997, 1), (0, 29_994, 2)])
    assert "2, Partial" in get_executed_plan(top_rows)


def test_shard_row_numbers_distribute_hot_key_from_single_partition(
    skewed, like_a_cluster
):
    partitioned = skewed.repartition("key").withColumn(
        "size", F.expr("if(key = 0, 10000, 1)")
    )
    numbered = with_shard_row_numbers(
        partitioned, "key", "size", ["value"], 100
    ).withColumn("task", F.spark_partition_id())
    hot_rows = [row for row in numbered.collect() if row.key == 0]
    assert len({(row.shard, row.slot) for row in hot_rows}) == 10_000
    assert len({row.task for row in hot_rows}) == 8


def test_global_row_numbers_are_contiguous_across_partitions(skewed, like_a_cluster):
    numbered = with_global_row_number(skewed, [F.desc("value")], "position", start=1)
    assert len(numbered.inputFiles()) > 1
    assert numbered.where("position + value = 30000").count() == 30_000


def test_running_sums_accumulate_across_partitions(skewed, like_a_cluster):
    summed = with_running_sums(
        skewed, ["value"], {"n": F.lit(1), "total": F.col("value")}
    )
    assert summed.where("n = value + 1 AND 2 * total = value * n").count() == 30_000


def test_running_sums_reset_per_group_and_distribute_hot_key(skewed, like_a_cluster):
    summed = with_running_sums(skewed, ["value"], {"n": F.lit(1)}, group=["key"])
    rows = summed.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.value for row in rows) == list(range(30_000))
    assert all(row.n == (1 if row.key else row.value // 3 + 1) for row in rows)
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, skewed):
    materialized, total = materialize_measured(skewed, "sum(value)")
    assert total == sum(range(30_000))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )
    assert materialize(skewed.limit(0)).collect() == []


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with scratch_scope(spark):
        materialize(spark.range(3))
        assert set(Path(get_checkpoint_dir(spark)).iterdir()) > paths_before
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before
    assert outer_df.count() == 3


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    with scratch_scope(spark):
        stale_df = materialize(external_df)
        retained_df = materialize(external_df)
        release(stale_df, stale_df, external_df, retained_df.where("id > 0"))
        assert len(list_materialized_tables(spark)) == 1
        assert external_df.count() == retained_df.count() == 3


def test_materialize_and_clean_up_deletes_intermediate_tables(spark):
    with scratch_scope(spark):
        result = materialize_and_clean_up(
            spark,
            lambda: materialize(spark.range(3)).union(materialize(spark.range(2))),
        )
        assert len(list_materialized_tables(spark)) == 1
        assert result.count() == 5


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(
    spark, skewed
):
    counts = (
        materialize_bucketed(skewed.repartition(4, "key"), 4, "key", ["key"])
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in get_executed_plan(counts)
    assert_rows_equal(counts.where("count > 1"), [(0, 10_000)])
    assert spark.catalog.listTables() == []


def test_concurrent_writes_preserve_session_config(spark, configure):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configure({config_key: "false"})
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(materialize, [spark.range(10**exponent) for exponent in range(7)])
        )
    assert spark.conf.get(config_key) == "false"


def test_task_functions_run_without_package_installed():
    script = (
        "import pickle, sys, numpy as np; sys.modules['patronage'] = None; "
        "print(pickle.load(sys.stdin.buffer)(np.array([0, 1]), np.array([1, 2]), 3, np.arange(3)).tolist())"
    )
    serialized = cloudpickle.dumps(edge_credits)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=serialized
        ).strip()
        == b"[2.0, 2.0]"
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session)
