"""Numeric expressions for ratings, scores and factor vectors. Arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimals are treated as ties, so summation order cannot change a ranking.
TIE_DECIMALS = 9

# A variance or covariance this small, relative to the sums of squares, is floating-point noise.
_RELATIVE_TOLERANCE = 1e-13


def is_finite(value: str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.expr(f"abs({value}) < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), F.expr(value))


def desc_rounded(score: str) -> Column:
    """Return a sort key that orders scores descending and treats nearly equal scores as ties."""
    return F.expr(f"-round({score}, {TIE_DECIMALS})")


def clamp(value: str, bounds: tuple[float, float]) -> Column:
    """Clamp ``value`` to ``bounds``, preserving nulls."""
    low, high = bounds
    return F.expr(
        f"if(({value}) IS NULL, NULL, least(greatest({value}, double({low})), double({high})))"
    )


def pearson(
    n: str, sum_x: str, sum_y: str, sum_xx: str, sum_yy: str, sum_xy: str
) -> Column:
    """Compute the Pearson correlation from six sums: null for zero variance, exactly 0 for zero covariance.

    Unlike ``corr``, the sums are exact for whole- and half-star ratings and can be merged from partial aggregates.
    """
    var_x = f"({n} * {sum_xx} - {sum_x} * {sum_x})"
    var_y = f"({n} * {sum_yy} - {sum_y} * {sum_y})"
    cov_xy = f"({n} * {sum_xy} - {sum_x} * {sum_y})"
    return F.expr(f"""
        CASE WHEN {var_x} <= {_RELATIVE_TOLERANCE} * {n} * {sum_xx} OR {var_y} <= {_RELATIVE_TOLERANCE} * {n} * {sum_yy} THEN NULL
             WHEN abs({cov_xy}) <= {_RELATIVE_TOLERANCE} * {n} * sqrt({sum_xx} * {sum_yy}) THEN 0D
             ELSE {cov_xy} / sqrt({var_x} * {var_y}) END""")


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two arrays, unrolled so that it stays in whole-stage codegen."""
    return F.expr(
        " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(length))
    )


def to_plain_decimal_sql(value: str) -> str:
    """Return SQL that formats a finite double without scientific notation and round-trips exactly."""
    text = f"string(abs({value}))"
    digits = f"replace(substring_index({text}, 'E', 1), '.', '')"
    exponent = f"int(substring_index({text}, 'E', -1))"
    padded = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    return f"""concat(if({value} < 0, '-', ''),
        CASE WHEN NOT contains({text}, 'E') THEN {text}
             WHEN {exponent} < 0 THEN concat('0.', repeat('0', -{exponent} - 1), {digits})
             ELSE overlay({padded} PLACING '.' FROM {exponent} + 2 FOR 0) END)"""
