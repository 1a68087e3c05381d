"""Helpers for null-safe joins and for preventing broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df`` so that neither side is broadcast.

    Use this when both tables grow with the number of users. Spark estimates a table's size after
    compression and pruning, and would otherwise collect hundreds of thousands of rows to the
    driver for every join in every cycle.
    """
    return df.hint("merge")
