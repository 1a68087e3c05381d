"""Partition-level rewrites for state tables partitioned by date or hash bucket."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.operators.joins import null_safe_join
from tokenmeter.sources.schemas import Table
from tokenmeter.sources.state import UNPARTITIONED, StateStore, Step


def bucket_id(step: Step, key: str) -> Column:
    """Return the hash bucket number for the ``key`` column."""
    return F.pmod(F.xxhash64(key), F.lit(step.store.buckets))


def affected_partitions(df: DataFrame, partition_expr: Column) -> set[str]:
    """Return the partitions that may hold the rows of ``df``. Only their names are collected."""
    names = df.select(partition_expr.cast("string")).distinct().collect()
    return {name for (name,) in names} | {UNPARTITIONED} if names else set()


def unaffected_partitions(
    step: Step, table: Table, changes: DataFrame, partition_expr: Column
) -> set[str]:
    """Return the existing partitions of ``table`` that are not affected by ``changes``."""
    partitions = set(step.store.folders(table).values()) - {UNPARTITIONED}
    return (
        partitions - affected_partitions(changes, partition_expr)
        if partitions
        else set()
    )


def merge_partitions(
    step: Step,
    table: Table,
    changes: DataFrame,
    partition_expr: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
    sort_columns: Sequence[str] = (),
) -> set[str]:
    """Stage ``merge_fn(existing)`` for partitions affected by ``changes`` and return their names.

    Unpartitioned rows, such as those from the input table, are partitioned during the rewrite.
    """
    partitions = affected_partitions(changes, partition_expr)
    if partitions:
        step.replace_parts(
            table,
            merge_fn(step.read(table, partitions)),
            partition_expr,
            partitions,
            sort_columns,
        )
    return partitions


def upsert_rows(
    step: Step,
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
) -> set[str]:
    """Stage an upsert of ``updates`` into ``table``, matching and sorting on ``keys``."""

    def apply_updates(existing: DataFrame) -> DataFrame:
        return null_safe_join(existing, updates, keys, "left_anti").unionByName(updates)

    return merge_partitions(step, table, updates, partition_expr, apply_updates, keys)


def compact(store: StateStore, table: Table) -> None:
    """Compact each partition of ``table`` that appends have spread across multiple folders."""
    partitions = list(store.folders(table).values())
    for partition in sorted(
        partition for partition in set(partitions) if partitions.count(partition) > 1
    ):
        with store.step() as step:
            step.replace_parts(
                table, step.read(table, [partition]), F.lit(partition), [partition]
            )
