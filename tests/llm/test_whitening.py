import random
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from patronage.llm.queries import whitened_embeddings
from patronage.llm.queries_sql import GRID_DEVIATIONS
from patronage.llm.whitening import (
    fit_whitening,
    quantize_embeddings,
    identity_error,
    compute_polarised_covariance,
    whiten,
)
from tests.llm.support import run_corpus_sql, add_conflicting_columns
from tests.support import assert_rows_equal, create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
POINTS_SCHEMA = "vec_id bigint, point array<bigint>"


def test_whitened_embeddings_match_numpy_svd(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    valid_vectors = [
        vec
        for vec in table["embedding"].to_pylist()
        if vec and None not in vec and np.isfinite(vec).all()
    ]
    points = np.floor(1024 * np.array(valid_vectors)) + 100_000
    left_vectors, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :8] * np.sqrt(len(points))

    result_df = whitened_embeddings(spark, corpus_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,"
        "identity_error:double>"
    )
    rows = sorted(result_df.collect())
    assert [row.component for row in rows] == list(range(1, 9)) * len(points)
    whitened = np.array([row.whitened for row in rows]).reshape(-1, 8)
    assert whitened == pytest.approx(
        expected * np.sign(whitened[0] * expected[0]), abs=1e-9
    )
    assert [row.explained for row in rows[-8:]] == pytest.approx(
        singular_values[:8] ** 2 / (singular_values**2).sum()
    )
    [error] = {row.identity_error for row in rows}
    assert 0 < error < 1e-12
    deviations = {(row.vec_id, row.n, row.deviation) for row in rows}
    assert_rows_equal(
        deviations, run_corpus_sql(GRID_DEVIATIONS, corpus_dir).fetchall()
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_covariance_is_exact_for_mixed_scale_dimensions(spark, n_partitions):
    rng = random.Random(0)
    points = [
        [rng.randint(-(2**52), 2**52), 2**52 + rng.randint(0, 1), rng.randint(-9, 9)]
        for _ in range(300)
    ]
    sums = [sum(column) for column in zip(*points)]
    centred = np.array(
        [
            [x - Fraction(total, 300) for x, total in zip(point, sums)]
            for point in points
        ]
    )
    covariance = compute_polarised_covariance(
        create_df(spark, POINTS_SCHEMA, enumerate(points)).repartition(n_partitions),
        300,
        sums,
    )
    assert covariance.tolist() == (centred.T @ centred / 300).astype(float).tolist()


def test_model_whitens_held_out_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = 5 + rng.normal(size=(6000, 6)) @ rng.normal(size=(6, 6))
    points_df = quantize_embeddings(
        create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    model = fit_whitening(points_df.where("vec_id < 3000"))
    assert (
        model.explained().sum() == pytest.approx(1)
        and (np.diff(model.variances) < 0).all()
    )
    assert (
        1e-3
        < identity_error(whiten(points_df.where("vec_id >= 3000"), model), 6)
        < 0.15
    )
    with pytest.raises(ValueError, match="more than 5"):
        fit_whitening(points_df, max_dimensions=5)


def test_invalid_rows_are_dropped_and_collinear_points_have_one_component(spark):
    collinear_rows = [
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (2, [0.0, 0.0]),
        (3, [3.0, 4.0]),
        (4, [3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1e300, 1.0],
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [*collinear_rows, (None, [9.0, 1.0]), *enumerate(invalid_vectors, 10)],
    )
    points_df = quantize_embeddings(
        add_conflicting_columns(vectors_df, "point", "c", "count", "whitened")
    )
    model = fit_whitening(points_df)
    whitened_df = whiten(add_conflicting_columns(points_df, "whitened"), model).select(
        "vec_id", "whitened"
    )
    assert_rows_equal(whitened_df, [(1, [-1.0]), (2, [-1.0]), (3, [1.0]), (4, [1.0])])


def test_equal_variances_are_whitened_and_deviation_is_null_on_int64_overflow(spark):
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        enumerate([[0, 0], [2**40, 0], [-(2**40), 0], [0, 2**40], [0, -(2**40)]]),
    )
    model = fit_whitening(points_df)
    assert model.explained() == pytest.approx([0.5, 0.5])
    assert identity_error(whiten(points_df, model), 2) < 1e-12
    assert_rows_equal(
        points_df.select("vec_id", model.deviation()),
        enumerate([0, None, None, None, None]),
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[0.5, 1.0]] * 3],
    ids=["no rows", "no vectors", "equal vectors"],
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    create_df(spark, VECTORS_SCHEMA, enumerate(vectors)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
