"""Ingestion, merging and data quality checks for the gateway and fallback request logs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tokenmeter.operators import fallback, quality
from tokenmeter.operators.usage import filter_lookback
from tokenmeter.plans import landing, rollups
from tokenmeter.queries.common import create_state_store, read
from tokenmeter.queries.examples import AS_OF, LOAD_BOUNDARIES
from tokenmeter.sources.folders import new_run_folder
from tokenmeter.sources.schemas import GATEWAY_USAGE, SERVING_USAGE
from tokenmeter.sources.state import open_tables


def usage_log_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the request log partitioned by day and read back the lookback window."""
    inputs = open_tables(spark, data_dir)
    run_dir = new_run_folder(spark)
    ingested = landing.ingest_usage_log(
        inputs, f"{run_dir}/usage", f"{run_dir}/quarantine"
    )
    return filter_lookback(ingested, as_of)


def daily_rollup_increment(
    spark: SparkSession, data_dir: str, boundaries: Sequence[datetime] = LOAD_BOUNDARIES
) -> DataFrame:
    """Build the daily rollup incrementally, merging only newly ingested rows in each load."""
    store = create_state_store(spark, data_dir)
    for until in (*boundaries, None):
        rollups.load_daily_rollup(store, until)
    return store.read(rollups.DAILY_ROLLUP)


def usage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing data, invalid counts, clock skew, late rows and duplicates per ingest date."""
    return quality.usage_quality_report(*read(spark, data_dir, GATEWAY_USAGE))


def normalize_serving_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the gateway log with the requests found only in the fallback log."""
    return fallback.combine_logs(*read(spark, data_dir, GATEWAY_USAGE, SERVING_USAGE))


def estimate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback log with missing token counts estimated from the logged text."""
    return fallback.estimate_tokens(*read(spark, data_dir, SERVING_USAGE))


def fallback_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's fallback records that match, differ from or bypassed the gateway."""
    serving, gateway = read(spark, data_dir, SERVING_USAGE, GATEWAY_USAGE)
    return fallback.fallback_log_reconciliation(serving, gateway)
