"""Skew-resistant joins and window functions for data with hot keys.

Plain aggregates need no special handling, because Spark partially aggregates before the shuffle.
Joins and windows send all of a key's rows to one task, so these helpers split the key first.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import add_ignoring_nulls
from tokenmeter.functions.utc import BUCKET_WIDTH, to_micros, time_bucket
from tokenmeter.operators.joins import null_safe_join
from tokenmeter.sources.folders import checkpointed

# A key with more than this share of the rows is salted. Adaptive execution splits milder skew.
HOT_KEY_SHARE = 0.01

# Ordered from coarsest to finest. A hot time slice is subdivided using the next width.
_SLICE_WIDTHS = (BUCKET_WIDTH, timedelta(seconds=1), timedelta(milliseconds=1))

_SALT = "_salt"
_PIECE = "_piece"
_SLICE = "_slice"
_ROW = "_row"
_RUN = "_run"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's Spark session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def may_be_hot_key(df: DataFrame, keys: Sequence[str], share: float) -> Column:
    """Return a predicate matching all keys with over ``share`` of rows, plus a few false positives.

    Builds a frequent-items sketch of at most ``1 / share`` hashes in one pass, without a shuffle.
    """
    return _frequent_hashes(df, [F.xxhash64(*keys)], share)[0]


def may_be_hot_key_from_totals(
    totals: DataFrame, keys: Sequence[str], count_col: str, share: float
) -> Column:
    """Like ``may_be_hot_key``, but use the counts in ``totals`` instead of scanning the rows."""
    key_hash = F.xxhash64(*keys)
    key_counts = totals.groupBy(key_hash).agg(F.sum(count_col).alias("size"))
    return key_hash.isin(
        [row[0] for row in key_counts.orderBy(F.desc("size")).take(int(1 / share))]
    )


def balanced_slice(df: DataFrame, keys: Sequence[str], timestamp_col: str) -> Column:
    """Return the start of each row's time slice in epoch microseconds, sized adaptively per key.

    Slices default to one hour. Potentially hot hours are split into seconds, and hot seconds into
    milliseconds (at most 1,000 distinct timestamps). Detection takes one pass, without a shuffle.
    """
    *coarse_starts, finest_start = (
        time_bucket(timestamp_col, width) * to_micros(width) for width in _SLICE_WIDTHS
    )
    hot_flags = _frequent_hashes(
        df, [F.xxhash64(*keys, start) for start in coarse_starts], HOT_KEY_SHARE
    )
    return F.coalesce(
        *(F.when(~is_hot, start) for is_hot, start in zip(hot_flags, coarse_starts)),
        finest_start,
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    is_hot: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that is unique on ``join_keys``, salting the hot keys.

    Supports inner, left, semi and anti joins. If ``is_hot`` is omitted, an extra scan of ``facts``
    detects the hot keys. Only lookup rows for hot keys are replicated. The salt is derived from the
    input partition ID, so it spreads even exact duplicates and is stable across task retries.
    """
    if is_hot is None:
        is_hot = may_be_hot_key(facts, join_keys, HOT_KEY_SHARE)
    num_salts = F.when(is_hot, get_shuffle_partitions(facts)).otherwise(1)
    salted_facts = facts.withColumn(_SALT, F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*join_keys, _SALT], how).drop(_SALT)


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value: str, spread_by: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the minimum ``value`` per group of ``keys``, including null keys.

    Each group is hashed on ``spread_by`` into one bucket per task, and only the bucket minimums
    are combined. ``df`` is evaluated twice, so it should be cheap to compute.
    """
    bucketed = df.withColumn(
        _PIECE, F.pmod(F.xxhash64(*spread_by), F.lit(get_shuffle_partitions(df)))
    )
    minimums = (
        bucketed.groupBy(*keys, _PIECE)
        .agg(F.min(value).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(*keys)))
    )
    return null_safe_join(bucketed, minimums, [_PIECE, *keys], "inner").drop(_PIECE)


def with_skew_safe_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns over groups of any size, or over the whole table if ``keys`` is empty.

    A sort range-partitions the rows evenly, splitting a large group into one run per partition.
    Windows are computed per run and then adjusted with a summary of the group's other runs. The
    sort is checkpointed eagerly, since its sampled boundaries would change on recomputation.

    Args:
        df: The input DataFrame. All of its columns are preserved.
        keys: The grouping columns. Null keys also form groups.
        order: The sort order within a group, which must have no ties.
        running: Maps output columns to expressions to sum cumulatively, through the current row.
        totals: Maps output columns to expressions to sum over the whole group.
        following: Maps output columns to values from the group's next row (null for the last row).
    """
    totals, following = totals or {}, following or {}
    partitioned = checkpointed(
        df.orderBy(*keys, *order).withColumns(
            {_SLICE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
        )
    )
    run_window = Window.partitionBy(_SLICE, *keys).orderBy(_ROW)
    cumulative_frame = run_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_results = partitioned.select(
        *df.columns,
        F.first(_ROW).over(cumulative_frame).alias(_RUN),
        *(
            F.sum(amount).over(cumulative_frame).alias(name)
            for name, amount in running.items()
        ),
        *(
            F.sum(amount).over(full_frame).alias(name)
            for name, amount in totals.items()
        ),
        *(
            F.lead(_wrap_in_struct(value)).over(run_window).alias(name)
            for name, value in following.items()
        ),
    )
    # Safe to broadcast: only a partition's first and last run can cross it, so two rows at most.
    summaries = F.broadcast(
        _cross_partition_state(partitioned, keys, running, totals, following)
    )
    state = F.col("carried")
    return partial_results.join(summaries, _RUN, "left").select(
        *df.columns,
        *(add_ignoring_nulls(state[name], F.col(name)).alias(name) for name in running),
        *(F.coalesce(state[name], name).alias(name) for name in totals),
        *(F.coalesce(name, state[name])["value"].alias(name) for name in following),
    )


def _frequent_hashes(
    df: DataFrame, hashes: Sequence[Column], share: float
) -> list[Column]:
    """Return one predicate per hash column that matches its frequent items in ``df``."""
    names = [f"hash_{index}" for index in range(len(hashes))]
    frequent_items = df.select(*hashes).toDF(*names).freqItems(names, share).first()
    return [hash_col.isin(items) for hash_col, items in zip(hashes, frequent_items)]


def _cross_partition_state(
    partitioned: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    """Compute per-run offsets, group totals and lead values for groups that span partitions."""
    runs = partitioned.groupBy(_SLICE, *keys).agg(
        F.min(_ROW).alias(_RUN),
        *(F.sum(amount).alias(name) for name, amount in {**running, **totals}.items()),
        *(
            F.min_by(_wrap_in_struct(value), _ROW).alias(name)
            for name, value in following.items()
        ),
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(
        *(F.sum(name).over(preceding_frame).alias(name) for name in running),
        *(F.sum(name).over(full_frame).alias(name) for name in totals),
        *(F.lead(name).over(group_window).alias(name) for name in following),
    )
    spans_partitions = F.count(_RUN).over(full_frame) > 1
    return runs.select(_RUN, F.when(spans_partitions, state).alias("carried")).dropna(
        subset="carried"
    )


def _wrap_in_struct(value: Column) -> Column:
    """Wrap a value in a struct to distinguish a null in the next row from a missing next row."""
    return F.struct(value.alias("value"))
