"""Whiten embeddings using a covariance matrix computed from variances alone.

Entries are quantized to integers, so every sum is exact and independent of partitioning. Spark sums
the squared centred values of each dimension and of each pairwise sum of dimensions. The polarisation
identity ``2 cov(a, b) = var(a + b) - var(a) - var(b)`` gives the cross-covariances; it subtracts exact
integers, so there is no catastrophic cancellation. Only that matrix is collected to the driver, where
``eigh`` decomposes it.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.vectors import to_list_array, to_matrix
from patronage.llm.tables import deduplicate_by_key
from patronage.operators.least_squares import gram_matrix

# A double represents every integer below this exactly, so it bounds the quantization range.
_GRID_LIMIT = 2**53

# Approximate number of entries that a task squares per chunk.
_ENTRIES_AT_ONCE = 65_536

# Exact sums are split into a high and a low digit in this base, so that Spark can sum each as a decimal.
_DIGIT_BASE = 2**80
_DIGIT_TYPE = pa.decimal128(38, 0)


class WhiteningModel(NamedTuple):
    """Count and exact sums of the fitted points, and their principal components as columns by descending variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / self.total_variance

    def deviation(self) -> Column:
        """Return the exact sum of ``(n * x - sum) ** 2`` over a ``point``'s entries, or null on 64-bit overflow."""
        centre = _bigint_array_sql(total // self.n for total in self.sums)
        remainder = _bigint_array_sql(total % self.n for total in self.sums)
        diffs = f"transform(point, (x, at) -> try_subtract(try_multiply(x - {centre}[at], {self.n}L), {remainder}[at]))"
        return F.expr(
            f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
        )


def quantize_embeddings(
    embeddings: DataFrame, scale: float = 1024, shift: int = 100_000
) -> DataFrame:
    """Return ``vec_id, point``, quantizing each ``embedding`` entry ``c`` to ``floor(scale * c) + shift``.

    A vector is dropped if it is null or empty, or has an entry that is null, not finite, or so large
    that ``scale * c`` reaches ``2 ** 53``. Rows without a ``vec_id`` are dropped, the rest are
    deduplicated by it (see :func:`deduplicate_by_key`), and other columns are ignored.
    """
    deduplicated = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id"
    )
    scaled = f"double({scale}) * double(c)"
    valid = deduplicated.where(
        f"size(embedding) > 0 AND forall(embedding, c -> abs({scaled}) < {_GRID_LIMIT})"
    )
    return valid.selectExpr(
        "vec_id", f"transform(embedding, c -> floor({scaled}) + {shift}) AS point"
    )


def fit_whitening(
    points: DataFrame, n_components: int | None = None, max_dimensions: int = 2048
) -> WhiteningModel:
    """Fit the top ``n_components`` (all by default) to the ``point`` column, including duplicate points.

    The model's dimension is the most common vector length, the longer on a tie; points of other lengths
    are ignored. A dimension above ``max_dimensions`` raises ``ValueError``, which bounds the data collected
    to the driver. Zero-variance directions cannot be whitened and are dropped, so empty input or identical
    points yield no components. Each component's largest-magnitude entry is positive. Components with
    equal variance form an arbitrary basis of their eigenspace.
    """
    length_counts = points.groupBy(F.size("point").alias("width")).count()
    n_dims, n = length_counts.orderBy(F.desc("count"), F.desc("width")).first() or (
        0,
        0,
    )
    if n_dims > max_dimensions:
        raise ValueError(f"The vectors have more than {max_dimensions} dimensions.")
    if not n:
        return WhiteningModel(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    points = points.where(F.size("point") == n_dims).select("point")
    entries = points.selectExpr("posexplode_outer(point) AS (axis, x)")
    sums = [
        int(total)
        for _, total in sorted(
            entries.groupBy("axis").agg(F.expr("sum(decimal(0) + x)")).collect()
        )
    ]

    covariance = compute_polarised_covariance(points, n, sums)
    variances, components = np.linalg.eigh(covariance)
    above_tolerance = variances > variances[-1] * n_dims * np.finfo(float).eps
    selected = np.flatnonzero(above_tolerance)[::-1][:n_components]
    signs = np.sign(components[np.abs(components).argmax(axis=0), np.arange(n_dims)])
    return WhiteningModel(
        n,
        sums,
        variances[selected],
        (components * signs)[:, selected],
        float(covariance.trace()),
    )


def compute_polarised_covariance(
    points: DataFrame, n: int, sums: list[int]
) -> np.ndarray:
    """Compute the population covariance of ``n`` points with the given ``sums``, rounding each cell only once.

    Points are centred on the integer part of their mean. The totals are corrected exactly for the fractional part.
    """
    centre, remainder = (
        np.array(part, object) for part in zip(*(divmod(total, n) for total in sums))
    )
    schema = "cell bigint, high decimal(38), low decimal(38)"
    partial_sums = points.mapInArrow(
        partial(_compute_partial_square_sums, centre.astype(np.int64)), schema
    )
    cell_sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("high"), F.sum("low"))
        .toArrow()
        .sort_by("cell")
    )
    high, low = (
        np.array([int(digit) for digit in column.to_pylist()], object)
        for column in cell_sums.columns[1:]
    )

    i, j = np.triu_indices(len(sums), 1)
    # Variances scaled by n * n.
    scaled_variances = (
        n * (high * _DIGIT_BASE + low)
        - np.concatenate([remainder, remainder[i] + remainder[j]]) ** 2
    )
    dim_variances, pair_variances = np.split(scaled_variances, [len(sums)])
    covariance = np.diag((dim_variances / n**2).astype(float))
    cross_covariances = (pair_variances - dim_variances[i] - dim_variances[j]) / (
        2 * n**2
    )
    covariance[i, j] = covariance[j, i] = cross_covariances
    return covariance


def whiten(points: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: the centred ``point`` projected onto each component and scaled to unit variance.

    Points that are null or do not match the model's dimension are dropped. Every other row yields one
    row, and empty input yields none. Other columns are kept, but an existing ``whitened`` is replaced.
    """
    n_dims = len(model.sums)
    centre = np.array([total // model.n for total in model.sums], np.int64)
    fraction = np.array([total % model.n / model.n for total in model.sums])
    projection = model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        return to_list_array(
            (to_matrix(batch, n_dims) - centre - fraction) @ projection
        )

    return points.where(F.size("point") == n_dims).withColumn(
        "whitened", project("point")
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity; 0 if empty."""
    moments = gram_matrix(
        whitened.selectExpr("array_prepend(whitened, 1D) AS factors"), n_components + 1
    )
    if not moments[0, 0]:
        return 0.0
    moments /= moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def _compute_partial_square_sums(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sums of squares: one cell per dimension, followed by one per pair of dimensions."""
    n_dims = len(centre)
    totals, chunk_size = np.zeros(n_dims * (n_dims + 1) // 2, object), max(
        _ENTRIES_AT_ONCE // n_dims, 256
    )
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            centred = (
                to_matrix(batch["point"].slice(offset, chunk_size), n_dims) - centre
            ).T.copy()
            if 4 * chunk_size * int(np.abs(centred).max()) ** 2 >= 2**63:
                centred = centred.astype(object)
            pair_square_sums = (
                _sum_of_squares(centred[i] + centred[i + 1 :])
                for i in range(n_dims - 1)
            )
            totals += np.concatenate(
                [_sum_of_squares(centred), *pair_square_sums]
            ).astype(object)
    high, low = (
        pa.array(digits.tolist(), _DIGIT_TYPE)
        for digits in (totals // _DIGIT_BASE, totals % _DIGIT_BASE)
    )
    yield pa.record_batch({"cell": np.arange(len(totals)), "high": high, "low": low})


def _sum_of_squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _bigint_array_sql(values: Iterable[int]) -> str:
    return f"cast(array({', '.join(map(str, values))}) AS array<bigint>)"
