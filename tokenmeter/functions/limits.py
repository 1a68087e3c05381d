"""Column expressions for detecting budget limit violations.

Functions without arguments read a row's three ``*_dollar_limit`` columns and its three
``dollar_cost_*`` columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenmeter.functions.periods import PERIODS, Period


def is_limit_violated(cost: Column, limit: Column) -> Column:
    """Return whether ``cost`` exceeds ``limit``.

    A null limit is never violated; a zero limit is always violated.
    """
    return limit.isNotNull() & ((limit == 0) | (cost > limit))


def period_usage_struct(period: Period) -> Column:
    """Build a struct of ``period``, ``reason``, ``dollar_usage`` and ``dollar_limit``."""
    return F.struct(
        F.lit(period.name).alias("period"),
        F.lit(period.reason).alias("reason"),
        _period_spend(period).alias("dollar_usage"),
        F.col(period.limit_column).alias("dollar_limit"),
    )


def limit_violations() -> Column:
    """Return an array with one ``period_usage_struct`` per violated limit.

    Violations are ordered daily, weekly, monthly.
    """
    return F.array_compact(F.array(*map(_period_violation, PERIODS)))


def first_violation() -> Column:
    """Return the ``period_usage_struct`` of the first violated limit, or null if there is none."""
    return F.coalesce(*map(_period_violation, PERIODS))


def _period_violation(period: Period) -> Column:
    return F.when(
        is_limit_violated(_period_spend(period), F.col(period.limit_column)),
        period_usage_struct(period),
    )


def _period_spend(period: Period) -> Column:
    return F.coalesce(period.cost_column, F.lit(0))
