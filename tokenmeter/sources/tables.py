"""Input table locations and readers that validate the source schema.

Given an explicit schema, Spark fills missing columns with nulls. Here that would price every
request at zero and bypass budget enforcement, so each source is validated before it is read.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tokenmeter.sources.folders import Folder
from tokenmeter.sources.schemas import INPUT_TABLES, Table

CATALOG_PREFIX = "table:"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing from a source or has the wrong type."""


@dataclass(frozen=True)
class Tables:
    """A deployment's input tables, mapping each name to a location that ``read_table`` accepts."""

    spark: SparkSession
    locations: Mapping[str, str]

    def __post_init__(self) -> None:
        unknown = set(self.locations) - {table.name for table in INPUT_TABLES}
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, **overrides: str) -> Self:
        """Map each table to ``<folder>/<name>.parquet``, unless it is listed in ``overrides``."""
        locations = {
            table.name: f"{folder}/{table.name}.parquet" for table in INPUT_TABLES
        }
        return cls(spark, locations | overrides)

    def location(self, table: Table) -> str:
        """Return the location of ``table``; raise ``ValueError`` if none is configured."""
        if table.name not in self.locations:
            raise ValueError(f"no location was given for the table {table.name}")
        return self.locations[table.name]

    def has(self, table: Table) -> bool:
        """Return whether ``table`` is mapped to a catalog table or to an existing path."""
        location = self.locations.get(table.name)
        if location is None or location.startswith(CATALOG_PREFIX):
            return location is not None
        return Folder(self.spark, location).exists()

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` from its location."""
        return read_table(self.spark, table, self.location(table))


def read_table(spark: SparkSession, table: Table, location: str) -> DataFrame:
    """Read a table with its declared schema; raise ``SchemaMismatch`` if the source differs.

    ``location`` is either a path or ``table:<name>`` for a table in any of the session's catalogs.
    Paths ending in ``.orc`` or ``.csv`` are read in that format, and all others as Parquet.
    """
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
        check_schema(table, df.schema, location)
        return select_declared_columns(df, table)
    return _read_paths(spark, table, [location], file_format(location))


def read_files(
    spark: SparkSession, table: Table, location: str, files: Sequence[str]
) -> DataFrame:
    """Read a subset of the ``inputFiles()`` of the table at ``location``."""
    fmt = file_format(files[0] if location.startswith(CATALOG_PREFIX) else location)
    return _read_paths(spark, table, list(map(unquote, files)), fmt)


def file_format(path: str) -> str:
    """Infer the file format from the path's extension, defaulting to Parquet."""
    return next((fmt for fmt in ("csv", "orc") if path.endswith(f".{fmt}")), "parquet")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame for ``table`` that the optimizer prunes from joins and unions."""
    return spark.range(0).select(*map(_null_column, table.schema)).limit(0)


def resolve_csv_schema(spark: SparkSession, table: Table, path: str) -> StructType:
    """Validate the header and return the declared types in its order. Values are checked on read."""
    header = spark.read.options(**CSV_OPTIONS).csv(path).schema
    declared_fields = {field.name: field for field in table.schema}
    schema = StructType([declared_fields.get(field.name, field) for field in header])
    check_schema(table, schema, path)
    return schema


def _read_paths(
    spark: SparkSession, table: Table, paths: list[str], fmt: str
) -> DataFrame:
    if fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).csv(
            paths, resolve_csv_schema(spark, table, paths[0])
        )
    else:
        check_schema(table, spark.read.load(paths, fmt).schema, paths[0])
        df = spark.read.load(paths, fmt, table.schema)
    return select_declared_columns(df, table)


def select_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in order, filling missing metadata columns with nulls."""
    source_cols = df.columns
    if source_cols == table.schema.names:
        return df
    expected_cols = {*source_cols, *table.required.names}
    columns = [
        field.name if field.name in expected_cols else _null_column(field)
        for field in table.schema
    ]
    if table.date_partition in source_cols:
        columns.append(table.date_partition)
    return df.select(*columns)


def _null_column(field: StructField) -> Column:
    return F.lit(None).cast(field.dataType).alias(field.name)


def check_schema(table: Table, actual: StructType, location: str) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` has every required column with the right type."""
    mismatches = list(_find_schema_mismatches(table.required, actual, table.name))
    if mismatches:
        raise SchemaMismatch(f"{location}: {'; '.join(mismatches)}")


def _find_schema_mismatches(
    expected: DataType, actual: DataType, path: str
) -> Iterator[str]:
    """Yield schema mismatches, ignoring field order, extra fields and nullability."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    field.dataType, actual[field.name].dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            expected.elementType, actual.elementType, path
        )
    elif expected.simpleString() != actual.simpleString():
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
