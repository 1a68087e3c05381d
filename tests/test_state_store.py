"""Tests that each state store step commits its tables and progress atomically."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.builders import make_budget, reopen_store
from tests.compare import collect_sorted_rows
from tokenmeter.plans.parts import compact
from tokenmeter.sources.schemas import BUDGET_CONFIGS, Table
from tokenmeter.sources.state import StateStore

NUMBERS_TABLE = Table("numbers", "id bigint")


@pytest.fixture
def store(store_of):
    return store_of(budget_configs=[make_budget(1, "ann")])


def test_unwritten_tables_default_to_input_or_empty(store):
    assert collect_sorted_rows(store.read(BUDGET_CONFIGS), "id") == [(1,)]
    assert collect_sorted_rows(store.read(NUMBERS_TABLE)) == []


def test_append_preserves_input_rows_and_replace_discards_them(store, frame):
    with store.step() as step:
        step.append(BUDGET_CONFIGS, frame(BUDGET_CONFIGS, make_budget(2, "bob")))
        assert collect_sorted_rows(step.read(BUDGET_CONFIGS), "id") == [(1,)]
    appended = store.read(BUDGET_CONFIGS)
    assert collect_sorted_rows(store.read_written(BUDGET_CONFIGS), "id") == [(2,)]
    with store.step() as step:
        step.replace(BUDGET_CONFIGS, frame(BUDGET_CONFIGS, make_budget(3, "cy")))
    assert collect_sorted_rows(reopen_store(store).read(BUDGET_CONFIGS), "id") == [(3,)]
    assert collect_sorted_rows(appended, "id") == [(1,), (2,)]
    assert collect_sorted_rows(store.inputs.read(BUDGET_CONFIGS), "id") == [(1,)]


def test_append_writes_only_new_rows_and_empty_append_adds_no_folder(store, spark):
    for df in [*(spark.range(i, i + 1) for i in range(17)), spark.range(0)]:
        previous_folders = store.folders(NUMBERS_TABLE)
        with store.step() as step:
            step.append(NUMBERS_TABLE, df)
        assert previous_folders.items() <= store.folders(NUMBERS_TABLE).items()
    assert len(store.folders(NUMBERS_TABLE)) == 17
    assert collect_sorted_rows(store.read(NUMBERS_TABLE)) == [(i,) for i in range(17)]
    assert collect_sorted_rows(reopen_store(store).read_newest(NUMBERS_TABLE)) == [
        (16,)
    ]


def test_deleting_unused_paths_after_compaction_preserves_data(store, spark):
    for df in (spark.range(2), spark.range(2, 3)):
        with store.step() as step:
            step.append(NUMBERS_TABLE, df, F.col("id") % 2)
    compact(store, NUMBERS_TABLE)
    assert sorted(store.folders(NUMBERS_TABLE).values()) == ["0", "1"]
    unused_paths = [Path(path) for path in store.unused_paths()]
    assert len(unused_paths) == 4
    for path in unused_paths:
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert collect_sorted_rows(reopen_store(store).read(NUMBERS_TABLE)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert reopen_store(store).unused_paths() == []


def test_first_step_persists_bucket_count(store):
    with StateStore(store.inputs, store.folder, buckets=3).step() as step:
        step.record("job", "done")
    assert reopen_store(store).buckets == 3


def test_replace_parts_preserves_other_partitions_and_drops_empty_ones(store, spark):
    partition_expr = (F.col("id") / 10).cast("int")
    with store.step() as step:
        step.replace_parts(NUMBERS_TABLE, spark.range(0, 30, 10), partition_expr, [])
    with store.step() as step:
        step.replace_parts(
            NUMBERS_TABLE, spark.range(11, 12), partition_expr, ["1", "2"]
        )
    assert collect_sorted_rows(store.read(NUMBERS_TABLE)) == [(0,), (11,)]
    assert collect_sorted_rows(store.read(NUMBERS_TABLE, only_parts=["1", "7"])) == [
        (11,)
    ]


def test_failed_write_aborts_entire_step(store, spark, frame):
    with pytest.raises(PySparkException, match="disk full"), store.step() as step:
        step.replace(BUDGET_CONFIGS, frame(BUDGET_CONFIGS))
        step.append(
            NUMBERS_TABLE,
            spark.range(1).select(F.raise_error("disk full").cast("long").alias("id")),
        )
        step.record("job", "done")
    for reader in (store, reopen_store(store)):
        assert collect_sorted_rows(reader.read(BUDGET_CONFIGS), "id") == [(1,)]
        assert reader.progress("job") is None


def test_write_rejects_missing_columns(store, spark):
    with pytest.raises(AnalysisException, match="entity_type"), store.step() as step:
        step.replace(BUDGET_CONFIGS, spark.range(1))


def test_step_rejects_second_write_to_same_table(store, spark):
    with pytest.raises(ValueError, match="only once"), store.step() as step:
        step.append(NUMBERS_TABLE, spark.range(1))
        step.append(NUMBERS_TABLE, spark.range(1))


def test_reopened_store_loads_latest_step(store):
    for i in range(20):
        with store.step() as step:
            step.record("job", str(i))
        assert reopen_store(store).progress("job") == str(i)


def test_second_commit_fails_for_concurrent_writers(store):
    with pytest.raises(FileExistsError), store.step() as stale_step:
        stale_step.record("job", "slow")
        with reopen_store(store).step() as concurrent_step:
            concurrent_step.record("job", "quick")
    assert reopen_store(store).progress("job") == "quick"


def test_sequential_writers_do_not_conflict(store):
    with reopen_store(store).step() as step:
        step.record("theirs", "done")
    with store.step() as step:
        step.record("ours", "done")
    assert store.progress("theirs") == "done"
