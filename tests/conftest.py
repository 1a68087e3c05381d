"""Shared fixtures for Spark sessions and test data."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, write_tables
from tokenmeter.session import build_session
from tokenmeter.sources.folders import Folder
from tokenmeter.sources.state import StateStore
from tokenmeter.sources.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session with a large UTC offset to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Avoid checksum files and repeated code generation across the many small test jobs.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Create a session without partition coalescing or auto broadcast, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function mapping a scale factor such as ``sf0.01`` to its sample data directory."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a table definition and dicts; omitted columns are null."""
    return lambda table, *rows: spark.createDataFrame(make_arrow_table(table, rows))


@pytest.fixture
def store_of(spark: SparkSession, tmp_path: Path) -> Callable[..., StateStore]:
    """Return a state store factory taking rows by table name; omitted tables are empty."""

    def make_store(**rows: list[dict]) -> StateStore:
        inputs = Tables.in_folder(spark, write_tables(tmp_path / "tables", rows))
        return StateStore(inputs, str(tmp_path / "state"))

    return make_store


@pytest.fixture
def stop_before_step(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that makes the given step (1-based) fail once after writing its tables."""

    def inject_failure(step_number: int) -> None:
        original_publish = Folder.publish_text
        attempts = count(1)

        def publish_or_fail(folder: Folder, name: str, text: str) -> None:
            if next(attempts) == step_number:
                raise InterruptedError("stopped by the test")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure
