"""Writers for output consumed by downstream systems."""

from pyspark.sql import DataFrame

from tokenmeter.sources.tables import CATALOG_PREFIX


def write_new_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder or ``table:<name>`` and read it back.

    Fails if the location already exists.
    """
    spark = df.sparkSession
    if location.startswith(CATALOG_PREFIX):
        table_name = location.removeprefix(CATALOG_PREFIX)
        df.write.saveAsTable(table_name)
        return spark.table(table_name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def append_incremental(stream: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Append new rows from ``stream`` to a partitioned table and return the full table.

    The checkpoint and file sink log under ``path`` give exactly-once writes across calls.
    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    writer = stream.hint("rebalance", partition_col).writeStream.partitionBy(
        partition_col
    )
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{path}/_checkpoint"
    )
    writer.start(path, "parquet").awaitTermination()
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(path)
        .select(*stream.columns)
    )
