"""Default SparkSession for the CLI and for callers that do not provide their own."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the UTC time zone, a RocksDB state store and checkpoint cleanup.

    Results do not depend on these settings. Size resources through ``spark-submit`` or ``conf``.
    """
    builder = SparkSession.builder.appName("tokenmeter").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Unlike the default INT96, this type has statistics for timestamp predicate pushdown.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Deduplication state covers the whole lookback window and would not fit on the heap.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording the Python call site of every column makes plans much slower to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A micro-batch generates several hundred classes; cache them for the next batch.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
