"""Fixtures for the corpus tests."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import LABELS_SCHEMA, make_document_table, table


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(id, text[, source])`` rows."""
    return lambda rows: spark.createDataFrame(make_document_table(rows))


@pytest.fixture(scope="session")
def labels(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a labels DataFrame from ``(id, quality)`` rows."""
    return lambda rows: spark.createDataFrame(table(LABELS_SCHEMA, rows))


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
