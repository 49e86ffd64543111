"""Sums and ratios of integer amounts.

Rounding a double is unreliable on ties: 23 of 160 is exactly 14.375%, but the floating-point result
is slightly lower and would round to 14.37. Ratios are therefore rounded using integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.codes import as_column


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", numerator, denominator)


def divide_half_up(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Round ``scale * numerator / denominator`` to the nearest integer, with ties away from zero.

    Both columns must contain integers. The result is null if the denominator is 0 or null.
    """
    dividend = as_column(numerator).cast("decimal(20,0)") * scale
    divisor = F.nullifzero(denominator)
    # Round away from zero when the remainder is at least half the divisor in magnitude.
    return integer_divide(dividend, divisor) + integer_divide(
        dividend % divisor * 2, divisor
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Round the exact ratio to ``places`` decimal places, with ties away from zero."""
    return divide_half_up(numerator, denominator, 10**places) / 10**places


def rounded_percent(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Round the exact percentage to ``places`` decimal places, with ties away from zero."""
    return divide_half_up(numerator, denominator, 100 * 10**places) / 10**places
