"""Streaming readers for input tables: ingest files as they arrive or replay historical data."""

from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmeter.sources.folders import Folder
from tokenmeter.sources.schemas import Table
from tokenmeter.sources.tables import (
    CATALOG_PREFIX,
    CSV_OPTIONS,
    check_schema,
    resolve_csv_schema,
    file_format,
    read_table,
)

# A replayed batch has few files; small row groups let many tasks read them in parallel.
_ROW_GROUP_ROWS = 100_000

# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, table: Table, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving rows from any location that ``read_table`` accepts.

    The schema of any existing files is validated first.
    """
    reader = spark.readStream.options(maxFileAge=_MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.options(maxFilesPerTrigger=files_per_batch)
    if location.startswith(CATALOG_PREFIX):
        check_schema(
            table, spark.table(location.removeprefix(CATALOG_PREFIX)).schema, location
        )
        return reader.table(location.removeprefix(CATALOG_PREFIX)).select(
            *table.schema.names
        )
    schema = table.schema
    try:
        read_table(spark, table, location)
        if file_format(location) == "csv":
            reader, schema = reader.options(**CSV_OPTIONS), resolve_csv_schema(
                spark, table, location
            )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if Folder(spark, location).is_file():
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        parent, sep, file_name = location.rpartition("/")
        path = f"{parent}{sep}{{{file_name}}}"
    else:
        path = location
    stream = reader.load(path, file_format(location), schema, recursiveFileLookup=True)
    return stream.select(*table.schema.names)


def split_by_arrival_time(
    df: DataFrame, arrival_time: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches on hour boundaries of ``arrival_time``.

    The split is independent of file layout, and computing the boundaries needs one count per hour.
    Rows with a null arrival time go in the first batch.
    """
    hour = F.coalesce(F.floor(F.unix_seconds(arrival_time) / 3600), F.lit(0))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = df.agg(F.percentile(hour, quantiles)).first()[0] or [0] * num_batches
    batch_index = sum(
        ((hour > boundary).cast("int") for boundary in boundaries[:-1]), F.lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay(
    batches: Sequence[DataFrame], table: Table, staging: Folder
) -> Iterator[DataFrame]:
    """Write ``batches`` to ``staging`` one at a time, yielding a stream over it after each.

    The caller must process all available data after each yield, so that each batch becomes exactly
    one micro-batch. Batches that were already written are not rewritten on restart.
    """
    for batch_index, batch_df in enumerate(batches):
        if not staging.has(name := f"delivery={batch_index}"):
            with staging.publishing_subfolder(name) as temp_path:
                writer = batch_df.select(*table.schema.names).write
                writer.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS).parquet(
                    temp_path
                )
        yield read_stream(batch_df.sparkSession, table, staging.path)
