"""Edge-case rows and hot keys to add to the test tables. All data, including the malformed lines, is synthetic."""

import random
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# IDs that differ only in case or whitespace, or that sort differently by code point and by UTF-16 code unit.
USERS = ["", "odd", "Odd", "odd ", "10", "2", "é", "～", "\U0001f35c", "o'dd"]
BUSINESSES = ["", "shop", "Shop", " shop", "10", "2", "～", "\U0001f642", 'sh"op']
STARS = [0.0, 0.5, 1.0, 3.7, 3.7, 4.1, 5.0, 6.0, -1.0]

REVIEW_LINES = [
    "",
    "   ",
    "{}",
    "5",
    '[{"user_id":"odd"}]',
    '{"user_id":"odd"} trailing',
    '{"user_id":"odd"},{"user_id":"odd"}',
    "{'user_id':'odd'}",
    '{"user_id":7,"business_id":"shop","stars":1}',
    '{"user_id":"odd","business_id":"shop","stars":"5"}',
    '{"user_id":"odd","business_id":"shop","stars":5e0,"useful":1.0}',
    '{"user_id":"odd","business_id":"shop","stars":45e-1,"text":"\\ud83c\\udf5c\\n \\"x\\""}',
    ' {"user_id":"","business_id":"","stars":0,"useful":-1,"text":""} ',
    '{"user_id":null,"business_id":"Shop","stars":2,"reply":{"text":5,"useful":"x"}}',
]
BUSINESS_LINES = [
    '{"business_id":"shop","state":"a,b"}',
    '{"business_id":"shop","state":"a,b","city":"Last"}',
    '{"business_id":"shop","state":"ZZ","city":5}',
    '{"business_id":"Shop"}',
    '{"business_id":"","state":""}',
    '{"state":"ZZ"}',
    '{"business_id":"2","state":',
]
CSV_LINES = [
    *("", ",", ",,", "user_id", "user_id,x,4", "odd", "odd,shop"),
    *("odd,shop,4.", "odd,shop, 4", "odd,shop,٤", "odd,shop,4\r", "o\rdd,shop,4"),
]


def add_edge_case_rows(source_dir: str, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    rng = random.Random(1)
    dense_pairs = [
        (user, business)
        for user in USERS
        for business in BUSINESSES
        if rng.random() < 0.85
    ]
    hot_business_pairs = [
        (f"fan{n}", business)
        for n in range(520)
        for business in ("hot", f"stall{n % 260}")
    ]
    hot_user_pairs = [("critic", f"stall{n}") for n in range(210)]
    identical_user_pairs = [
        (f"twin{user}", f"branch{business}")
        for user in range(2)
        for business in range(12)
    ]
    pairs = [
        *dense_pairs,
        *dense_pairs[::4],
        *hot_business_pairs,
        *hot_user_pairs,
        *identical_user_pairs,
    ]
    null_key_pairs = [(None, "shop"), ("odd", None), (None, None)]
    dates = [None, date(2021, 12, 31), date(2023, 6, 30), date(2023, 7, 1)]
    cold_start_pairs = [("new", "hot"), ("odd", "new"), ("new", "new")]
    validation_pairs = [
        *rng.sample(pairs, 40),
        ("critic", "hot"),
        ("critic", "stall250"),
        *cold_start_pairs,
    ]

    def add_ratings(rows):
        return [(*pair, rng.choice([*STARS, *STARS, nan, inf, None])) for pair in rows]

    def build_csv_lines(rows):
        return [
            *CSV_LINES,
            *(
                f"{user},{business},{stars}"
                for user, business, stars in add_ratings(rows)
            ),
        ]

    def add_row_ids(rows):
        return [(10**10 + 7 * index, *row) for index, row in enumerate(rows)][::-1]

    def build_line_rows(lines):
        return add_row_ids(("a-late-file", line) for line in lines)

    texts = [None, "", " \n", "\U0001f35c" * 40_000, "très bon"]
    timestamps = [None, datetime(2022, 1, 31, 23, 59, 59, 999999), datetime(2022, 2, 1)]
    reviews = add_row_ids(
        (*row, rng.choice([None, -1, 0, 3]), rng.choice(texts), rng.choice(timestamps))
        for row in add_ratings(dense_pairs + null_key_pairs)
    )
    listings = [
        (business, rng.choice([None, "", "zz", "ZZ "]), "Name", None)
        for business in [*BUSINESSES, None] * 2
    ]
    watched_sets = [
        None,
        [],
        [None],
        ["hot"],
        ["hot", "hot", None],
        ["stall1", "hot"],
        ["hot", "stall1"],
        ["new", "newer"],
    ]
    rows_by_table = {
        "reviews": reviews + reviews[::3],
        "businesses": listings + listings[:4],
        "interactions": [(*pair, rng.choice(dates)) for pair in pairs + null_key_pairs],
        "train_ratings": add_row_ids(add_ratings(pairs + null_key_pairs)),
        "validation_ratings": add_row_ids(
            add_ratings(validation_pairs + validation_pairs[:5] + null_key_pairs)
        ),
        "watched_sets": add_row_ids(
            (ids,)
            for ids in [*watched_sets, ["new", "shop"], ["", "2"], BUSINESSES[:4]]
        ),
        "review_lines": build_line_rows(REVIEW_LINES),
        "business_lines": build_line_rows(BUSINESS_LINES),
        "interaction_lines": build_line_rows(build_csv_lines(pairs)),
        "train_lines": build_line_rows(build_csv_lines(pairs)),
        "validation_lines": build_line_rows(
            build_csv_lines(validation_pairs + validation_pairs[:5])
        ),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
