"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive integer without casting to double."""
    truncated_quotient = F.call_function("div", dividend, F.lit(divisor))
    return truncated_quotient - (dividend % divisor < 0).cast("long")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two partial sums. As with ``sum``, the result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null for null input.

    Spark orders NaN above every other number, so the comparison with infinity also excludes it.
    """
    return F.abs(value) < float("inf")
