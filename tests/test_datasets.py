"""Tests for building training and validation files from reviews. All reviews, including the invalid ones, are synthetic."""

from datetime import datetime

from patronage.cli import main
from patronage.operators.datasets import extract_k_core
from patronage.sources.csv_lines import read_interactions_csv
from patronage.sources.tables import SCHEMAS
from tests.support import VISITS_SCHEMA, assert_rows_equal, create_df, read_report


def test_k_core_prunes_entire_path_and_keeps_cycle(spark):
    path_edges = [(f"u{n + step}", f"b{n}") for n in range(4) for step in (0, 1)]
    cycle_edges = [(f"v{(n + step) % 3}", f"c{n}") for n in range(3) for step in (0, 1)]
    assert_rows_equal(
        extract_k_core(
            create_df(spark, VISITS_SCHEMA, [*path_edges, *cycle_edges, ("v0", "b0")]),
            2,
        ),
        cycle_edges,
    )
    assert (
        extract_k_core(create_df(spark, VISITS_SCHEMA, cycle_edges), 3).collect() == []
    )


def test_rating_files_contain_latest_ratings_and_round_trip(spark, tmp_path):
    stars = [0.0, 4.5, -1.25e-7, 1.2345678e7, 1e300, 5e-324, 0.1 + 0.2]
    review_time = datetime(2022, 1, 1)
    retained_rows = [
        (user, f'b"{n} ', rating, review_time)
        for user in (" u", "U")
        for n, rating in enumerate(stars)
    ]
    dropped_rows = [
        (user, business, 1.0, review_time)
        for user in (None, "", "a,b", "a\n", "user_id")
        for _, business, *_ in retained_rows
    ]
    dropped_rows += [
        ("U", 'b"1 ', 2.0, datetime(2021, 1, 1)),
        ("U", 'b"1 ', 2.0, None),
        ("U", "lonely", 2.0, review_time),
    ]
    dropped_rows += [
        ("U", 'b"1 ', rating, datetime(2023, 1, 1))
        for rating in (None, float("nan"), float("inf"))
    ]
    rows = [
        (n, *pair, rating, 0, "", timestamp)
        for n, (*pair, rating, timestamp) in enumerate(retained_rows + dropped_rows)
    ]
    create_df(spark, SCHEMAS["reviews"], rows + rows[:3]).write.parquet(
        str(tmp_path / "reviews")
    )

    main(
        [
            "rating-files",
            "2",
            *(str(tmp_path / name) for name in ("reviews", "train", "validation")),
        ]
    )
    for split in ("train", "validation"):
        expected = [
            row[:3]
            for row in retained_rows
            if (row[1] == 'b"6 ') == (split == "validation")
        ]
        assert sorted(
            read_interactions_csv(spark, str(tmp_path / split), rated=True).collect()
        ) == sorted(expected)
        assert read_report(tmp_path / split).startswith("user_id,business_id,stars\n")
