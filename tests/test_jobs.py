"""End-to-end job tests, including reruns after an interruption. All input lines, valid or malformed, are synthetic."""

import json
import random

import pytest

from patronage.cli import main
from patronage.jobs import loads, mining, predictions, refresh, reviews
from patronage.operators.itemsets import itemsets_raised_by
from patronage.operators.prepare import current_ratings
from patronage.sources.lines import unpack_archive_with_file_names
from patronage.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    VISITS_SCHEMA,
    assert_rows_equal,
    create_df,
    read_report,
    stopping_at_write,
    write_files,
)

REVIEW_LINES = [
    '{"user_id":"u1","business_id":"b1","stars":5,"useful":1,"text":"tr\\u00e8s bon"}',
    '{"user_id":"u2","business_id":"b1","stars":4.0,"useful":0,"text":"ok"}',
    '{"user_id":"u2","business_id":"b2","stars":"five"}',
    "",
    '{"user_id":"u2","business_id":"b2","stars":1}',
]
BUSINESS_LINES = [
    '{"business_id":"b1","state":"NV"}',
    '{"business_id":"b2","state":"AZ"}',
    '{"business_id":',
]
HEADER = "user_id,business_id"
VISIT_FILES = (
    [HEADER, "u1,a", "u1,b", "u2,a", "u2,b", "u2,c", "u2,"],
    [HEADER, "u3,b", HEADER, "u3,c", "u3,c,app", "u4,d"],
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def visit_files(spark, tmp_path):
    return write_files(tmp_path / "visits", *VISIT_FILES)


def test_review_profile_job(spark, tmp_path, out):
    report = reviews.profile_reviews(
        spark, write_files(tmp_path / "in", REVIEW_LINES), out
    )
    assert report.n_skipped == 2
    assert json.loads(read_report(out)) == {
        "n_review_useful": 1,
        "n_review_5_star": 1,
        "n_characters": 8,
        "n_user": 2,
        "top20_user": [["u2", 2], ["u1", 1]],
        "n_business": 2,
        "top20_business": [["b1", 2], ["b2", 1]],
    }


def test_state_ranking_job(spark, tmp_path, out):
    inputs = write_files(tmp_path / "reviews", REVIEW_LINES), write_files(
        tmp_path / "businesses", BUSINESS_LINES
    )
    assert reviews.rank_states_by_stars(spark, *inputs, out)[1:] == (["NV", "AZ"], 2, 1)
    assert read_report(out) == "state,stars\nNV,4.5\nAZ,1.0\n"


def test_itemsets_command(visit_files, out):
    main(["itemsets", "1", "2", visit_files, out])
    expected_itemsets = "('a')\n('b')\n('c')\n\n('a, b')\n('b, c')\n"
    assert (
        read_report(out)
        == f"Candidates:\n{expected_itemsets}\nFrequent Itemsets:\n{expected_itemsets}"
    )


def test_chunking_adds_candidates_without_changing_frequent_itemsets(
    spark, tmp_path, out
):
    lines = [
        f"u{n},{business}" for n in range(90) for business in ("all", f"b{n % 10}")
    ]
    frequent_df = mining.find_active_user_sets(
        spark, 1, 10, write_files(tmp_path / "in", lines), out, chunks=2
    )
    candidates_section, _, frequent_section = read_report(out).partition(
        "\nFrequent Itemsets:\n"
    )
    assert_rows_equal(frequent_df, [(["all"], 1, 90)])
    assert frequent_section == "('all')\n"
    assert "('all')" in candidates_section and "('all, b" in candidates_section


def test_jobs_reject_unknown_case_or_method(spark, visit_files, out):
    with pytest.raises(ValueError):
        mining.find_frequent_sets(spark, 3, 2, visit_files, out)
    with pytest.raises(ValueError):
        mining.find_similar_businesses(spark, visit_files, out, method="guess")
    with pytest.raises(ValueError):
        predictions.predict_ratings(spark, visit_files, visit_files, 5, out)


@pytest.mark.parametrize("method", ["exact", "minhash"])
def test_similar_command(visit_files, out, method):
    main(["similar", visit_files, out, "--method", method])
    assert (
        read_report(out)
        == f"business_id_1, business_id_2, similarity\na, b, {2 / 3}\nb, c, {2 / 3}\n"
    )


def test_prediction_job_uses_latest_rating(spark, tmp_path, out):
    train_path = write_files(
        tmp_path / "train", [HEADER, "u1,a,1", "u1,b,4"], [HEADER, "u1,a,5", "u1,a,n/a"]
    )
    validation_path = write_files(
        tmp_path / "validation", [HEADER, "u1,z,3.5", "u9,a", ",a,1"]
    )
    assert predictions.predict_ratings(spark, train_path, validation_path, 2, out)[
        1:
    ] == (1, 1.0)
    header, *rows = read_report(out).splitlines()
    assert (header, sorted(rows)) == (
        "user_id, business_id, prediction",
        ["u1,z,4.5", "u9,a,2.7"],
    )


def test_communities_command(visit_files, tmp_path, out):
    main(
        [
            "communities",
            "2",
            visit_files,
            str(tmp_path / "scores"),
            out,
            "--max-removals",
            "all",
        ]
    )
    assert read_report(tmp_path / "scores") == "('u1', 'u2'), 2.0\n('u2', 'u3'), 2.0\n"
    assert read_report(out) == "'u1'\n'u2', 'u3'\n"


def test_query_command(spark, odd_dir, out, capsys):
    with pytest.raises(SystemExit):
        main(["query", "read_table", odd_dir, out])
    assert "no query 'read_table'" in capsys.readouterr().err
    main(["query", "top_users", odd_dir, out])
    assert spark.read.parquet(out).count() == 20


def test_interrupted_review_load_completes_on_rerun(spark, tmp_path):
    paths = (
        write_files(tmp_path / "in", REVIEW_LINES, REVIEW_LINES[:1]),
        str(tmp_path / "table"),
        str(tmp_path / "bad"),
    )
    with stopping_at_write("bad"):
        loads.load_review_files(spark, *paths)
    for _ in range(2):
        loads.load_review_files(spark, *paths)
    assert_rows_equal(
        loads.review_table(spark, paths[1]).read().select("line_no"),
        [(1,), (2,), (5,), (6,)],
    )
    rejected_df = (
        loads.quarantine_table(spark, paths[2])
        .read()
        .where("file_name = 'delivery-000.txt'")
    )
    assert_rows_equal(
        rejected_df.select("line_no", "raw_line"), [(3, REVIEW_LINES[2]), (4, "")]
    )


def test_rating_load_rerun_ingests_only_new_files(spark, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "bad")
    for lines in ([HEADER, "u,a,4", "u,a,4", "u,a,four"], [HEADER, "u,a,4", ",a,1"]):
        loads.load_rating_files(
            spark, write_files(tmp_path / "in", lines), table_path, quarantine_path
        )
    assert_rows_equal(
        loads.rating_table(spark, table_path).read().select("line_no"),
        [(2,), (3,), (6,)],
    )
    rejected_df = (
        loads.quarantine_table(spark, quarantine_path)
        .read()
        .select("status", "raw_line")
    )
    assert_rows_equal(rejected_df, [("bad_stars", "u,a,four"), ("missing_id", ",a,1")])


def test_archive_load_is_idempotent_and_preserves_file_names_and_line_numbers(
    spark, tmp_path, like_a_cluster
):
    lines = [
        (3, "b/é 1.csv", "u,a,4"),
        (7, "007", "u,a,four"),
        (8, "b/é 1.csv", ",a,1"),
        (20, "007", "u,a,4"),
    ]
    lines += [(21, "", ""), *((100 + 2 * n, "007", f"u,b,{n}") for n in range(40))]
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "bad")
    for archive in lines, lines[::-1]:
        files = unpack_archive_with_file_names(
            create_df(spark, SCHEMAS["train_lines"], archive)
        )
        loads.load_rating_files(
            spark, files.folder, table_path, quarantine_path, files.line_numbers
        )
    loaded_df = (
        loads.rating_table(spark, table_path)
        .read()
        .select("line_no", "file_name", "stars")
    )
    assert_rows_equal(
        loaded_df,
        [
            (3, "b/é 1.csv", 4.0),
            (20, "007", 4.0),
            *((100 + 2 * n, "007", float(n)) for n in range(40)),
        ],
    )
    assert_rows_equal(
        loads.quarantine_table(spark, quarantine_path)
        .read()
        .select("line_no", "file_name", "raw_line"),
        [*lines[1:3], lines[4]],
    )


def test_later_batch_supersedes_earlier_batch_with_same_file_name(spark, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "bad")
    loads.load_rating_files(
        spark,
        write_files(tmp_path / "monday", [HEADER, "u,b,2"]),
        table_path,
        quarantine_path,
    )
    loads.load_rating_files(
        spark, write_files(tmp_path / "tuesday", ["u,b,5"]), table_path, quarantine_path
    )
    assert_rows_equal(
        current_ratings(loads.rating_table(spark, table_path).read()), [("u", "b", 5.0)]
    )


def test_incremental_refresh_mines_only_changed_itemsets(spark, out, monkeypatch):
    rng, mined_dfs = random.Random(7), []
    pairs = [
        (f"u{user}", f"b{user // 12}-{n}")
        for user in range(72)
        for n in range(7)
        if rng.random() < 0.65
    ]
    new_pairs = pairs[50::110]
    existing_pairs = [pair for pair in pairs if pair not in new_pairs]

    def spy_itemsets_raised_by(*args):
        mined_dfs.append(itemsets_raised_by(*args))
        return mined_dfs[-1]

    monkeypatch.setattr(refresh, "itemsets_raised_by", spy_itemsets_raised_by)
    for visits in existing_pairs, new_pairs:
        refresh.update_frequent_sets(create_df(spark, VISITS_SCHEMA, visits), out, 3)
    before, after = (
        {(items, n) for items, _, n in brute_force.frequent_itemsets(rows, 3)}
        for rows in (existing_pairs, pairs)
    )
    assert_rows_equal(refresh.frequent_set_table(spark, out).read(), after)
    assert_rows_equal(*mined_dfs, after - before)
    assert 0 < len(after - before) < len(after) / 5


def test_listing_merge_is_idempotent(spark, tmp_path):
    table = loads.listing_table(spark, str(tmp_path / "table"))
    quarantine_path = str(tmp_path / "bad")
    unmatched_rows = [
        ("b7", "TX", "Old", None),
        ("b7", "TX", "Old", None),
        (None, "TX", None, None),
    ]
    table.replace(
        create_df(
            spark,
            table.schema,
            [("b1", "CA", "Old", "Town"), ("b1", "OR", "Old", "Town"), *unmatched_rows],
        )
    )
    input_path = write_files(
        tmp_path / "in", ['{"business_id":"b1","state":"earlier"}'], BUSINESS_LINES
    )
    for _ in range(2):
        loads.merge_listing_files(spark, input_path, table.path, quarantine_path)
        assert_rows_equal(
            table.read(),
            [("b1", "NV", None, None), ("b2", "AZ", None, None), *unmatched_rows],
        )
    assert loads.quarantine_table(spark, quarantine_path).read().count() == 1


def test_rating_merge_is_idempotent(spark, tmp_path):
    table = loads.current_rating_table(spark, str(tmp_path / "table"))
    table.replace(create_df(spark, table.schema, [("u", "a", 1.0), ("u", "b", 2.0)]))
    input_path = write_files(
        tmp_path / "in", ["u,a,3", "u,a,0", "u,b,2", "u,c,5", "u,c,"]
    )
    paths = input_path, table.path, str(tmp_path / "bad")
    assert_rows_equal(
        loads.merge_rating_files(spark, *paths),
        [("u", "a", "updated"), ("u", "c", "inserted")],
    )
    assert_rows_equal(loads.merge_rating_files(spark, *paths), [])
    assert_rows_equal(table.read(), [("u", "a", 0.0), ("u", "b", 2.0), ("u", "c", 5.0)])


def test_extend_dictionaries_is_idempotent(spark, out):
    visits = create_df(spark, VISITS_SCHEMA, [("u2", "b"), ("u1", None)])
    assert loads.extend_dictionaries(visits, out).count() == 3
    assert loads.extend_dictionaries(visits, out).count() == 0
    assert_rows_equal(
        loads.dictionary_table(spark, out).read(),
        [("user", "u1", 0), ("user", "u2", 1), ("business", "b", 0)],
    )


@pytest.mark.parametrize(
    ("update", "setting", "table", "expected"),
    [
        (
            refresh.update_frequent_sets,
            2,
            refresh.frequent_set_table,
            [(["a"], 3), (["c"], 2), (["a", "c"], 2)],
        ),
        (
            refresh.update_similar_businesses,
            0.5,
            refresh.similar_pair_table,
            [("a", "c", 2 / 3), ("x", "y", 1.0)],
        ),
    ],
)
def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, out, update, setting, table, expected
):
    initial_visits = create_df(
        spark,
        VISITS_SCHEMA,
        [("u1", "a"), ("u1", "b"), ("u2", "c"), ("u3", "c"), ("u9", "x"), ("u9", "y")],
    )
    new_visits = create_df(
        spark,
        VISITS_SCHEMA,
        [("u2", "a"), ("u3", "a"), ("u3", "a"), ("u1", "a"), (None, "a")],
    )
    update(initial_visits, out, setting)
    with stopping_at_write("visits"):
        update(new_visits, out, setting)
    update(new_visits, out, setting)
    version = table(spark, out).version()
    update(new_visits, out, setting)
    assert table(spark, out).version() == version
    assert_rows_equal(table(spark, out).read(), expected)
