"""Tests that skew helpers match standard Spark results and distribute hot keys across tasks."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tokenmeter.operators.components import connected_components
from tokenmeter.operators.skew import (
    balanced_slice,
    may_be_hot_key_from_totals,
    with_skew_safe_windows,
    salted_join,
    with_group_minimum,
)
from tokenmeter.operators.upserts import upsert, with_new_ids

ROW_COUNT = 6000

KEYED_VALUES = st.dictionaries(
    st.text("aA ", max_size=2), st.none() | st.integers(0, 9), min_size=3
)


@pytest.fixture(scope="module")
def skewed(scattered) -> DataFrame:
    """Return skewed rows: half with key 0, a sixth with a null key, and the rest in small groups."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 3 != 0, F.col("id") % 500)
    value = F.when(F.col("id") % 7 != 0, F.col("id") % 11)
    return scattered.range(ROW_COUNT, numPartitions=16).select(
        "id", key.alias("key"), value.alias("value")
    )


def get_max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of the hot key's rows produced by a single task."""
    partition_ids = [
        row.task
        for row in df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(scattered, skewed, how):
    lookup = scattered.range(0, 500, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    salted = salted_join(skewed, lookup, ["key"], how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key(scattered, skewed):
    lookup = scattered.range(500).toDF("key")
    assert get_max_task_share(skewed.join(lookup, "key")) == 1
    assert (
        get_max_task_share(salted_join(skewed.select("key"), lookup, ["key"], "inner"))
        <= 0.5
    )


def test_salted_join_distributes_hot_keys_detected_from_totals(scattered, skewed):
    is_hot = may_be_hot_key_from_totals(
        skewed.groupBy("key", "value").count(), ["key"], "count", 0.25
    )
    lookup = scattered.range(500).toDF("key")
    salted = salted_join(skewed, lookup, ["key"], "inner", is_hot)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed.join(lookup, "key")
    )
    assert get_max_task_share(salted) <= 0.5


@pytest.mark.parametrize("micros_apart", [100, 500_000])
def test_high_volume_hour_or_second_is_split_into_small_ordered_slices(
    skewed, micros_apart
):
    epoch_micros = (F.col("id") - ROW_COUNT // 3) * micros_apart
    events = skewed.select(
        "key",
        epoch_micros.alias("micros"),
        F.timestamp_micros(epoch_micros).alias("time"),
    )
    sliced = events.withColumn("slice", balanced_slice(events, ["key"], "time"))
    rows = collect_sorted_rows(sliced, "key", "micros", "slice")
    assert all(0 <= micros - start < 3_600_000_000 for _, micros, start in rows)
    for (key, micros, start), (next_key, _, next_start) in pairwise(rows):
        assert key != next_key or start == next_start or micros < next_start
    assert (
        max(Counter((key, start) for key, _, start in rows).values()) <= ROW_COUNT / 100
    )


def test_group_minimum_matches_window_and_distributes_hot_key(skewed):
    actual = with_group_minimum(
        skewed, ["key"], "value", spread_by=["id"], name="least"
    )
    expected = skewed.withColumn(
        "least", F.min("value").over(Window.partitionBy("key"))
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert get_max_task_share(actual) <= 0.5


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_safe_windows_match_standard_windows_and_distribute_hot_key(skewed, keys):
    order, value = [F.desc("id")], F.col("value")
    actual = with_skew_safe_windows(
        skewed, keys, order, {"so_far": value}, {"total": value}, {"next": value}
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy(*order)
    expected = skewed.select(
        "*",
        F.sum(value).over(ordered_window),
        F.sum(value).over(partition_window),
        F.lead(value).over(ordered_window),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert get_max_task_share(actual) < 1


def test_new_ids_are_unique_and_do_not_depend_on_partitioning(scattered, skewed):
    existing_df = scattered.range(100)
    new_df = skewed.select(F.col("id").alias("name"))
    first, second = (
        collect_sorted_rows(with_new_ids(new_df.repartition(n), existing_df, ["name"]))
        for n in (1, 5)
    )
    ids = {row_id for _, row_id in first}
    assert first == second
    assert len(ids) == ROW_COUNT and min(ids) > 99


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(stored=KEYED_VALUES, changes=KEYED_VALUES)
def test_upsert_matches_dict_update_semantics(spark, stored, changes):
    existing_rows = [(n, *item) for n, item in enumerate(stored.items())]
    target_df = spark.createDataFrame(existing_rows, "id long, name string, value long")
    merged_df = upsert(
        target_df,
        spark.createDataFrame(changes.items(), "name string, value long"),
        ["name"],
    )
    rows = merged_df.collect()
    assert {row.name: row.value for row in rows} == stored | changes
    assert len({row.id for row in rows}) == len(rows) == len(stored | changes)
    assert {(n, name) for n, name, _ in existing_rows} <= {
        (row.id, row.name) for row in rows
    }


def test_connected_components_handles_path_cycle_and_star_graphs(spark):
    cycle_nodes = Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        *((299, leaf) for leaf in range(200, 300)),
    ]
    roots = connected_components(spark.createDataFrame(edges, "node long, peer long"))
    assert collect_sorted_rows(roots) == [
        (node, node // 100 * 100) for node in range(300) if node % 100
    ]
