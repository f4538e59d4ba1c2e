"""Tests for bucket pruning: small incremental loads should read few stored files. All IDs and lines are synthetic."""

import random
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from patronage.jobs import loads, refresh
from patronage.sources import buckets, store
from patronage.sources.store import AppendTable, KeyedTable
from tests import brute_force
from tests.support import (
    VISITS_SCHEMA,
    assert_rows_equal,
    create_df,
    stopping_at_write,
    unreadable,
    write_files,
)


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 8)


def find_files_without_marker(folder: str | Path, marker: str) -> list[Path]:
    """Return the Parquet files in which no value contains ``marker``, asserting that they are at least 75% of all files."""
    files = list(Path(folder).rglob("*.parquet"))
    unmarked_files = [
        file
        for file in files
        if marker not in str(pq.ParquetFile(file).read().to_pydict().values())
    ]
    assert len(unmarked_files) >= 0.75 * len(files) > 0
    return unmarked_files


def test_bucket_count_doubles_with_row_count_up_to_max():
    assert [buckets.compute_bucket_count(n) for n in (0, 8, 9, 16, 17, 10**12)] == [
        1,
        1,
        2,
        2,
        4,
        buckets.MAX_BUCKETS,
    ]


def test_lookups_return_latest_rows_after_upserts_of_varying_size(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 4)
    table = KeyedTable(
        spark,
        str(tmp_path),
        "a bigint, b string, n int",
        ["a", "b"],
        found_by=["a", "b"],
    )
    rng, latest_by_key, keys = (
        random.Random(1),
        {},
        [(a, b) for a in range(12) for b in "pqrst"],
    )
    for batch_index, batch_size in enumerate([50, 3, 12, 14, 0]):
        rows = [
            (*key, rng.choice([batch_index, batch_index, None]))
            for key in rng.sample(keys, batch_size)
        ]
        table.upsert(create_df(spark, table.schema, rows), delete_if="n IS NULL")
        latest_by_key |= {row[:2]: row for row in rows}
        if batch_index >= 3:
            live_rows = [row for row in latest_by_key.values() if row[2] is not None]
            lookup_df = create_df(
                spark,
                "a int, b string, n int",
                [(3, "p", 0), (3, "p", 0), (7, None, 0), (None, "z", 0)],
            )
            assert_rows_equal(table.read(), live_rows)
            assert_rows_equal(
                table.find(lookup_df, "a"),
                [row for row in live_rows if row[0] in (3, 7)],
            )
            assert_rows_equal(
                table.find(lookup_df, "b"), [row for row in live_rows if row[1] == "p"]
            )
    assert_rows_equal(table.find(lookup_df.limit(0), "a"), [])
    assert len(table.superseded_folders()) == 5


def test_null_keys_are_preserved_and_hot_key_is_split_across_tasks(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10_000)
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    configure({f"spark.sql.adaptive.{setting}": "20k" for setting in size_settings})
    table = AppendTable(
        spark, str(tmp_path), "name string, id bigint", found_by=["name"]
    )
    name_expr = "CASE WHEN id < 5 THEN NULL WHEN id % 2 = 0 THEN 'hot' ELSE string(id) END AS name"
    table.append(spark.range(60_000, numPartitions=8).selectExpr(name_expr, "id"))
    assert_rows_equal(
        table.read().selectExpr("count(*)", "count(name)"), [(60_000, 59_995)]
    )
    assert (
        sum(
            "hot" in pq.ParquetFile(file).read()["name"].to_pylist()
            for file in tmp_path.rglob("*.parquet")
        )
        >= 4
    )


def test_rejects_unsupported_lookup_columns(spark, tmp_path):
    with pytest.raises(ValueError):
        KeyedTable(
            spark, str(tmp_path), VISITS_SCHEMA, ["user_id"], found_by=["business_id"]
        )
    with pytest.raises(ValueError):
        AppendTable(spark, str(tmp_path), VISITS_SCHEMA).find(
            create_df(spark, VISITS_SCHEMA, []), "user_id"
        )


def test_rating_merge_reads_only_affected_user_buckets(spark, tmp_path):
    table = loads.current_rating_table(spark, str(tmp_path / "table"))
    unchanged_rows = [(f"u{n}", "a", 2.0) for n in range(100)]
    table.replace(
        create_df(
            spark,
            table.schema,
            [("near", "a", 1.0), ("near", "b", 1.0), *unchanged_rows],
        )
    )
    input_dir = write_files(tmp_path / "in", ["near,a,3", "near,b,1", "near,c,5"])
    with unreadable(find_files_without_marker(table.path, "near")):
        outcomes_df = loads.merge_rating_files(
            spark, input_dir, table.path, str(tmp_path / "bad")
        )
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            table.read().collect()
    assert_rows_equal(
        outcomes_df, [("near", "a", "updated"), ("near", "c", "inserted")]
    )
    assert_rows_equal(
        table.read(),
        [("near", "a", 3.0), ("near", "b", 1.0), ("near", "c", 5.0), *unchanged_rows],
    )


def test_listing_merge_reads_only_affected_business_buckets(spark, tmp_path):
    table = loads.listing_table(spark, str(tmp_path / "table"))
    unchanged_rows = [(f"b{n}", "TX", None, None) for n in range(100)]
    table.replace(
        create_df(
            spark,
            table.schema,
            [("near", "CA", "Old", None), ("near", "OR", "Old", None), *unchanged_rows],
        )
    )
    input_dir = write_files(tmp_path / "in", ['{"business_id":"near","state":"NV"}'])
    with unreadable(find_files_without_marker(table.path, "near")):
        assert_rows_equal(
            loads.merge_listing_files(
                spark, input_dir, table.path, str(tmp_path / "bad")
            ),
            [("near", "replaced")],
        )
    assert_rows_equal(table.read(), [("near", "NV", None, None), *unchanged_rows])


def test_load_reads_only_batches_missing_from_file_ledger(spark, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "bad")
    loads.load_rating_files(
        spark,
        write_files(tmp_path / "in", ["u,a,1", "u,a,one"]),
        table_path,
        quarantine_path,
    )
    with unreadable(tmp_path.glob("*/*-batch-*/*.parquet")):
        with stopping_at_write("table/files"):
            loads.load_rating_files(
                spark,
                write_files(tmp_path / "in", ["u,a,2"]),
                table_path,
                quarantine_path,
            )
        loads.load_rating_files(
            spark,
            write_files(tmp_path / "other", ["u,a,3"]),
            table_path,
            quarantine_path,
        )
    with unreadable(tmp_path.glob("*/*-batch-*/*.parquet")):
        loads.load_rating_files(
            spark, write_files(tmp_path / "in", ["u,a,4"]), table_path, quarantine_path
        )
    assert_rows_equal(
        loads.rating_table(spark, table_path).read().select("delivery", "stars"),
        enumerate([1.0, 2.0, 3.0, 4.0]),
    )
    assert_rows_equal(
        loads.quarantine_table(spark, quarantine_path).read().select("raw_line"),
        [("u,a,one",)],
    )


def pairwise_overlaps(visits, key_index):
    """Return ``(a, b, intersection_size, union_size)`` for all pairs of users (``key_index`` 0) or businesses (1)."""
    sets = {}
    for visit in sorted(visits, key=lambda visit: visit[key_index]):
        sets.setdefault(visit[key_index], set()).add(visit[1 - key_index])
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]


def frequent_sets(visits):
    return [
        (items, support)
        for items, _, support in brute_force.frequent_itemsets(visits, 2)
    ]


def similar_pairs(visits):
    return [
        (a, b, overlap / union_size)
        for a, b, overlap, union_size in pairwise_overlaps(visits, 1)
        if 2 * overlap >= union_size
    ]


def user_edges(visits):
    return [
        (a, b, overlap)
        for a, b, overlap, _ in pairwise_overlaps(visits, 0)
        if overlap >= 2
    ]


@pytest.mark.parametrize(
    ("update", "setting", "table", "expected"),
    [
        (refresh.update_frequent_sets, 2, refresh.frequent_set_table, frequent_sets),
        (
            refresh.update_similar_businesses,
            0.5,
            refresh.similar_pair_table,
            similar_pairs,
        ),
        (refresh.update_user_graph, 2, refresh.edge_table, user_edges),
    ],
)
def test_incremental_refresh_reads_only_affected_buckets(
    spark, tmp_path, update, setting, table, expected
):
    towns = ["near", *(f"far{n}" for n in range(30))]
    visits_per_town = ["1a", "1b", "2a", "2b", "2c", "3c"]
    old_visits = [
        (f"{town}-{user}", f"{town}-{business}")
        for town in towns
        for user, business in visits_per_town
    ]
    new_visits = [("near-3", "near-a")]
    update(create_df(spark, VISITS_SCHEMA, old_visits), str(tmp_path), setting)
    with unreadable(find_files_without_marker(tmp_path, "near")):
        update(
            create_df(spark, VISITS_SCHEMA, [*new_visits, old_visits[0]]),
            str(tmp_path),
            setting,
        )
    assert expected(old_visits) != expected(old_visits + new_visits)
    assert_rows_equal(
        table(spark, str(tmp_path)).read(), expected(old_visits + new_visits)
    )
