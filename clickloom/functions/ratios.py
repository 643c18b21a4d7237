"""Ratios of counts that avoid floating-point rounding errors. Arguments are column names or SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL = "DECIMAL(38, 0)"


def _product(factors: Sequence[str], sql_type: str) -> str:
    return "(" + " * ".join(f"CAST({factor} AS {sql_type})" for factor in factors) + ")"


def exact_product(*factors: str) -> Column:
    """Multiply integer factors as decimal(38,0) to avoid bigint overflow."""
    return F.expr(_product(factors, _WIDE_DECIMAL))


def ratio(numerator: Sequence[str], denominator: Sequence[str]) -> Column:
    """Divide the product of `numerator` by that of `denominator` as a double; null on division by zero."""
    return F.expr(
        f"try_divide({_product(numerator, 'DOUBLE')}, {_product(denominator, 'DOUBLE')})"
    )


def rounded_ratio(
    numerator: Sequence[str], denominator: Sequence[str], digits: int
) -> Column:
    """Return the `ratio` of integer factors, rounded half away from zero. Denominator factors must be non-negative.

    A double cannot distinguish 1.005 from a value just below it, so rounding uses integer arithmetic: bigints
    where possible, falling back to the much slower decimals only for rows that would overflow.
    """
    scale = 10**digits

    def scaled_ratio_sql(sql_type: str) -> str:
        num = _product(numerator, sql_type)
        denom = _product(denominator, sql_type)
        return f"({2 * scale} * {num} + IF({num} < 0, -{denom}, {denom})) DIV nullif(2 * {denom}, 0)"

    fits_bigint = f"abs({_product(numerator, 'DOUBLE')}) * {scale} + {_product(denominator, 'DOUBLE')} < 4e18"
    return F.expr(
        f"IF({fits_bigint}, {scaled_ratio_sql('BIGINT')}, {scaled_ratio_sql(_WIDE_DECIMAL)}) / {scale}"
    )


def ratio_sort_key(numerator: str, denominator: str) -> Column:
    """Return a sort key that preserves the exact ordering of ratios for counts below 10^12."""
    return F.expr(
        f"CAST({numerator} AS DECIMAL(13, 0)) / CAST({denominator} AS DECIMAL(24, 0))"
    )
