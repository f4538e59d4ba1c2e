"""Test that tiled comparisons return the same results however the sets are split into blocks, rows and batches."""

import random
import statistics

import pytest

from patronage.functions import sparse
from patronage.operators import correlation
from patronage.plans import tiles
from tests.support import MEMBERS_SCHEMA, assert_rows_equal, create_df


def make_skewed_series() -> dict[str, dict[str, float]]:
    """Generate series in which both set sizes and element frequencies are skewed."""
    rng = random.Random(4)
    return {
        f"s{n}": {
            f"e{rank}": float(rng.randint(0, 5))
            for rank in range(1, 41)
            if rng.random() < 40 / (n * rank)
        }
        for n in range(1, 41)
    }


SERIES = make_skewed_series()


@pytest.fixture
def series(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(tiles, "ROW_ENTRIES", 12)
    monkeypatch.setattr(sparse, "_ENTRIES_AT_ONCE", 30)
    rows = [
        (set_id, *entry)
        for set_id, values in SERIES.items()
        for entry in values.items()
    ]
    return create_df(spark, f"{MEMBERS_SCHEMA}, value double", rows)


@pytest.mark.parametrize("min_common", [0, 1, 2])
def test_sets_containing_requested_element_are_compared_on_all_common_elements(
    spark, series, min_common
):
    requests = [
        (a, f"e{rank}") for a in [*SERIES, "unknown"] for rank in (0, 1, 2, 9, 25, 40)
    ]
    expected = []
    for a, element in requests:
        for b, values_b in SERIES.items():
            values_a = SERIES.get(a, {})
            x, y = (
                [values[key] for key in sorted(values_a.keys() & values_b.keys())]
                for values in (values_a, values_b)
            )
            if values_a and element in values_b and len(x) >= min_common:
                pearson = (
                    statistics.correlation(x, y)
                    if len(set(x)) > 1 and len(set(y)) > 1
                    else None
                )
                expected.append(
                    (
                        a,
                        element,
                        b,
                        len(values_a),
                        len(values_b),
                        values_b[element],
                        len(x),
                        pearson,
                    )
                )
    result_df = correlation.compare_with_holders(
        series, create_df(spark, "a string, element string", requests), min_common
    )
    assert_rows_equal(result_df.drop("mean_a", "mean_b"), expected)


def test_empty_input_returns_no_rows(spark):
    series_df = create_df(spark, f"{MEMBERS_SCHEMA}, value double", [])
    requests_df = create_df(spark, "a string, element string", [])
    assert correlation.compare_with_holders(series_df, requests_df, 0).collect() == []
