"""Versioned storage for the tables that jobs maintain, with atomic multi-table commits.

A cycle updates several tables, and a warning must never exist without its audit entry. Each step
is therefore a transaction: it writes all output to new Parquet folders, then commits one small
manifest that lists the current folders of every table and records each job's progress::

    manifests/000000007.json
    budget_warnings/000000007-5f0c19aa/part-*.parquet
    daily_usage/000000007-9d41e7b2/part=2024-01-25/part-*.parquet

Nothing is overwritten or deleted. If a step fails before its manifest is committed, readers still
see the previous version and the step can safely be retried.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cache
from threading import RLock
from typing import Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tokenmeter.functions.utc import as_utc
from tokenmeter.sources.folders import Folder, Scratch, scratch_space
from tokenmeter.sources.schemas import STATE_TABLES, Table
from tokenmeter.sources.tables import Tables, select_declared_columns, empty_table

_log = logging.getLogger(__name__)

# Maps each of a table's folders, oldest first, to its partition value.
PartitionByPath = dict[str, str]

# Partition value for rows that are not partitioned by date or bucket.
UNPARTITIONED = "all"

DEFAULT_BUCKETS = 16

# Sentinel path for the input table that seeded a state table.
_INPUT_MARKER = ""
_PART_COLUMN = "part"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: dict[str, PartitionByPath] = field(default_factory=dict)
    progress: dict[str, str] = field(default_factory=dict)
    inputs: dict[str, str] = field(default_factory=dict)
    buckets: int = 0


class StateStore:
    """Transactional store for the state tables under ``folder``.

    A table that no step has written yet is read from the read-only ``inputs``, or is empty if it
    has no input location. Input locations are persisted, so later runs only need to pass those
    that change. Streams partition keyed tables into ``buckets`` buckets; the first commit fixes
    that count. A lock serializes jobs that share a store instance; only one application should
    write to a folder at a time.
    """

    def __init__(
        self, inputs: Tables, folder: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.spark = inputs.spark
        self.folder = folder
        self._manifests = Folder(self.spark, f"{folder}/manifests")
        manifest_names = [name for name in self._manifests.names() if name[0].isdigit()]
        self._manifest = (
            self._read_manifest(manifest_names[-1]) if manifest_names else _Manifest()
        )
        self._turn, self._is_gathering = RLock(), False
        self.buckets = self._manifest.buckets or buckets
        self.inputs = replace(
            inputs, locations={**self._manifest.inputs, **inputs.locations}
        )
        self._read_input = cache(self.inputs.read)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the store in ``folder`` with the input locations from its latest commit."""
        return cls(Tables(spark, {}), folder)

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self._manifest.version == 0

    def refresh(self) -> None:
        """Load any newer manifests committed by another application."""
        with self._turn:
            if self._is_gathering:
                return
            while self._manifests.has(
                name := _manifest_name(self._manifest.version + 1)
            ):
                self._manifest = self._read_manifest(name)

    def read(
        self, table: Table, only_parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the committed rows of ``table``, optionally limited to the given partitions."""
        return self.read_folders(
            table, _filter_paths_by_partition(self.folders(table), only_parts)
        )

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders of ``table``."""
        paths = [f"{self.folder}/{name}" for name in folders if name != _INPUT_MARKER]
        if not paths:
            return (
                self._read_input(table) if folders else empty_table(self.spark, table)
            )
        df = self.spark.read.schema(table.schema).parquet(*paths)
        return (
            self._read_input(table).unionByName(df) if _INPUT_MARKER in folders else df
        )

    def read_written(self, table: Table) -> DataFrame:
        """Read the rows that steps wrote to ``table``, excluding those still in its input."""
        return self.read_folders(table, self.folders(table).keys() - {_INPUT_MARKER})

    def read_newest(self, table: Table) -> DataFrame:
        """Read the most recently written folder of ``table``."""
        return self.read_folders(table, list(self.folders(table))[-1:])

    def folders(self, table: Table) -> PartitionByPath:
        """Return the current folders of ``table``, mapped to their partition values."""
        initial = (
            {_INPUT_MARKER: UNPARTITIONED}
            if table.name in self.inputs.locations
            else {}
        )
        return self._manifest.folders.get(table.name, initial)

    def unused_paths(self) -> list[str]:
        """List old manifests and unreferenced folders, safe to delete while no job is running."""
        latest = _manifest_name(self._manifest.version)
        unused = [
            f"manifests/{name}" for name in self._manifests.names() if name != latest
        ]
        for table_name, active_paths in self._manifest.folders.items():
            active_parents = {path.rpartition("/")[0] for path in active_paths}
            for write_dir in self._subfolders(table_name):
                paths = (
                    self._subfolders(write_dir)
                    if write_dir in active_parents
                    else [write_dir]
                )
                unused += [path for path in paths if path not in active_paths]
        return [f"{self.folder}/{path}" for path in unused]

    def progress(self, job: str) -> str | None:
        """Return the progress value that ``job`` last recorded with ``Step.record``."""
        return self._manifest.progress.get(job)

    def time_reached(self, job: str) -> datetime | None:
        """Return the timestamp that ``job`` last recorded with ``Step.record_time``."""
        iso_timestamp = self.progress(job)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    @contextmanager
    def step(self) -> Iterator["Step"]:
        """Yield a ``Step`` and commit its changes atomically on exit, unless the block raises."""
        with self._turn, scratch_space(
            self.spark
        ) as scratch, ThreadPoolExecutor() as pool:
            self.refresh()
            base = self._manifest
            step = Step(self, base.version + 1, scratch, pool)
            yield step
            folders = base.folders | step.written()
            progress = base.progress | step.progress
            if (folders, progress) != (base.folders, base.progress):
                locations = dict(self.inputs.locations)
                self._publish(
                    _Manifest(step.version, folders, progress, locations, self.buckets)
                )

    @contextmanager
    def steps_as_one(self) -> Iterator[None]:
        """Group the block's steps into one atomic commit; each sees the changes of earlier ones."""
        with self._turn:
            self.refresh()
            base, self._is_gathering = self._manifest, True
            try:
                yield
                pending = self._manifest
            finally:
                self._manifest, self._is_gathering = base, False
            if pending != base:
                self._publish(replace(pending, version=base.version + 1))

    def _publish(self, manifest: _Manifest) -> None:
        if self._is_gathering:
            self._manifest = replace(manifest, version=self._manifest.version)
            return
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._manifest = manifest
        _log.info(
            "Published step %d in %s: %s",
            manifest.version,
            self.folder,
            manifest.progress,
        )

    def _read_manifest(self, name: str) -> _Manifest:
        return _Manifest(**json.loads(self._manifests.read_text(name)))

    def _subfolders(self, path: str) -> list[str]:
        names = Folder(self.spark, f"{self.folder}/{path}").names()
        return [f"{path}/{name}" for name in names if not name.startswith(("_", "."))]


class Step:
    """The staged changes of one transaction.

    Staging a table starts its write immediately as a background Spark job, without blocking.
    """

    def __init__(
        self,
        store: StateStore,
        version: int,
        scratch: Scratch,
        pool: ThreadPoolExecutor,
    ) -> None:
        self.store = store
        self.version = version
        self.progress: dict[str, str] = {}
        self._scratch = scratch
        self._writers = pool
        self._writes: dict[str, Future[PartitionByPath]] = {}

    def read(
        self, table: Table, only_parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read ``table``, or the given partitions, as of the start of this step."""
        return self.store.read(table, only_parts)

    def read_staged(
        self, table: Table, only_parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read ``table``, or the given partitions, including this step's staged changes."""
        return self.store.read_folders(
            table, _filter_paths_by_partition(self.staged_folders(table), only_parts)
        )

    def staged_folders(self, table: Table) -> PartitionByPath:
        """Wait for any staged write to ``table`` and return the folders it will have on commit."""
        future = self._writes.get(table.name)
        return future.result() if future else self.store.folders(table)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` on shared storage for the duration of the step."""
        return self._scratch.keep(df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Stage a full overwrite of ``table`` with ``df``."""
        self._stage(
            table, self.store.folders(table).values(), lambda: self._write(table, df)
        )

    def append(
        self, table: Table, df: DataFrame, partition_expr: Column | None = None
    ) -> None:
        """Append ``df``, partitioned by ``partition_expr`` if given, without rewriting any rows."""

        def write() -> PartitionByPath:
            if partition_expr is not None:
                return self._write_parts(table, df, partition_expr, ())
            new_folders = self._write(table, df)
            return (
                {}
                if self.store.read_folders(table, new_folders).isEmpty()
                else new_folders
            )

        self._stage(table, (), write)

    def replace_parts(
        self,
        table: Table,
        df: DataFrame,
        partition_expr: Column,
        drop_partitions: Collection[str],
        sort_cols: Collection[str] = (),
    ) -> None:
        """Remove ``drop_partitions`` and append ``df``, partitioned by ``partition_expr``."""
        self._stage(
            table,
            drop_partitions,
            lambda: self._write_parts(table, df, partition_expr, sort_cols),
        )

    def record(self, job: str, progress: str) -> None:
        """Record the progress of ``job``, to be committed with this step."""
        self.progress[job] = progress

    def record_time(self, job: str, timestamp: datetime) -> None:
        """Record ``timestamp`` as the progress of ``job``, to be committed with this step."""
        self.record(job, as_utc(timestamp).isoformat())

    def written(self) -> dict[str, PartitionByPath]:
        """Wait for the staged writes and return the updated folders of each changed table."""
        return {name: future.result() for name, future in self._writes.items()}

    def _stage(
        self,
        table: Table,
        drop_partitions: Collection[str],
        write: Callable[[], PartitionByPath],
    ) -> None:
        if table.name in self._writes:
            raise ValueError(f"{table.name} can be changed only once in a step")
        existing = self.store.folders(table)
        dropped = set(drop_partitions)
        retained = {
            path: partition
            for path, partition in existing.items()
            if partition not in dropped
        }
        with_job_group = inheritable_thread_target(self.store.spark)
        self._writes[table.name] = self._writers.submit(
            with_job_group(lambda: retained | write())
        )

    def _write(self, table: Table, df: DataFrame) -> PartitionByPath:
        path = self._new_path(table)
        _conform_to_schema(df, table).write.parquet(f"{self.store.folder}/{path}")
        return {path: UNPARTITIONED}

    def _write_parts(
        self,
        table: Table,
        df: DataFrame,
        partition_expr: Column,
        sort_cols: Collection[str],
    ) -> PartitionByPath:
        path = self._new_path(table)
        target = Folder(self.store.spark, f"{self.store.folder}/{path}")
        output_df = _conform_to_schema(df, table).withColumn(
            _PART_COLUMN, partition_expr
        )
        rebalanced_df = output_df.hint("rebalance", _PART_COLUMN)
        sorted_df = rebalanced_df.sortWithinPartitions(_PART_COLUMN, *sort_cols)
        sorted_df.write.parquet(target.path, partitionBy=_PART_COLUMN)
        prefix = f"{_PART_COLUMN}="
        partition_dirs = (name for name in target.names() if name.startswith(prefix))
        return {f"{path}/{name}": name.removeprefix(prefix) for name in partition_dirs}

    def _new_path(self, table: Table) -> str:
        return f"{table.name}/{self.version:09d}-{uuid4().hex[:8]}"


@dataclass(frozen=True)
class _CurrentTables(Tables):
    store: StateStore

    def read(self, table: Table) -> DataFrame:
        return self.store.read(table) if table in STATE_TABLES else super().read(table)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in an input folder, or their latest versions in a state folder."""
    store = StateStore.open(spark, folder)
    if store.is_new:
        return Tables.in_folder(spark, folder)
    state_locations = {table.name: folder for table in STATE_TABLES}
    return _CurrentTables(spark, {**store.inputs.locations, **state_locations}, store)


def _filter_paths_by_partition(
    folders: PartitionByPath, partitions: Collection[str] | None
) -> list[str]:
    return [
        path
        for path, value in folders.items()
        if partitions is None or value in partitions
    ]


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return select_declared_columns(df, table).to(table.schema)


def _manifest_name(version: int) -> str:
    return f"{version:09d}.json"
