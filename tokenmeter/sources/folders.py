"""Access to folders on shared cluster storage through the Hadoop FileSystem API."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tokenmeter.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """Hadoop FileSystem wrapper for listing a folder and reading and writing small text files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._file_system.isFile(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._root)
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        with self._publishing(name) as temp_name:
            stream = self._file_system.create(self._entry(temp_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def publishing_subfolder(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path and rename it to the new subfolder ``name`` on success."""
        with self._publishing(name) as temp_name:
            yield f"{self.path}/{temp_name}"

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique subfolder path and delete it on exit."""
        name = f"scratch-{uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._file_system.delete(self._entry(name), True)

    @contextmanager
    def _publishing(self, name: str) -> Iterator[str]:
        temp_name = f".{name}.{uuid4().hex}"
        yield temp_name
        if self.has(name) or not self._file_system.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)


@dataclass(frozen=True)
class Scratch:
    """A folder for intermediate results."""

    spark: SparkSession
    path: str

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame valid while the folder exists.

        All downstream queries see the same rows, even if an executor is lost or the source
        receives new data between actions.
        """
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors can access.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tokenmeter-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for the output of one run."""
    return f"{get_shared_folder(spark)}/run-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a new ``Scratch`` under the shared folder and delete its data on exit."""
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as path:
        yield Scratch(spark, path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_dir = get_shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()
