"""Jobs that ingest raw logs into query-optimized tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.utc import utc_date
from tokenmeter.operators.points import (
    SESSION_ATTRIBUTE,
    otel_points,
    rows_without_point,
)
from tokenmeter.operators.usage import with_usage_date
from tokenmeter.sources.schemas import GATEWAY_USAGE, OTEL_METRICS
from tokenmeter.sources.sinks import append_incremental, write_new_table
from tokenmeter.sources.streams import read_stream
from tokenmeter.sources.tables import Tables


def ingest_usage_log(inputs: Tables, target: str, quarantine: str) -> DataFrame:
    """Append new request log files to ``target``, partitioned by ``usage_date``, and return it.

    Rows with a null event time go to ``quarantine`` by ingest date; none are corrected or dropped.
    Each file is ingested exactly once across reruns and restarts, and output files are immutable.
    Batch and streaming jobs can then use ``target`` as the ``gateway_usage`` location.
    """
    usage = read_stream(inputs.spark, GATEWAY_USAGE, inputs.location(GATEWAY_USAGE))
    ingest_date = utc_date("ingested_at")
    invalid_rows = usage.filter(F.isnull("event_time")).withColumn(
        "ingest_date", ingest_date
    )
    append_incremental(invalid_rows, quarantine, "ingest_date")
    return append_incremental(with_usage_date(usage), target, "usage_date")


def read_points(
    inputs: Tables, quarantine: str, session_attribute: str = SESSION_ATTRIBUTE
) -> DataFrame:
    """Return telemetry data points, writing rows without one to a new table at ``quarantine``."""
    metrics = inputs.read(OTEL_METRICS)
    write_new_table(rows_without_point(metrics), quarantine)
    return otel_points(metrics, session_attribute)
