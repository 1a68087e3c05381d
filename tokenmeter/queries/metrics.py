"""Reports on client telemetry, attributed to users through session mappings."""

from pyspark.sql import DataFrame, SparkSession

from tokenmeter.operators import histograms, points, sessions, sketches, telemetry
from tokenmeter.operators.points import SESSION_ATTRIBUTE
from tokenmeter.plans import landing
from tokenmeter.queries.common import read
from tokenmeter.sources.folders import new_run_folder
from tokenmeter.sources.schemas import (
    CHANGE_REQUESTS,
    GATEWAY_USAGE,
    OTEL_METRICS,
    SESSION_MAPPINGS,
)
from tokenmeter.sources.state import open_tables


def otel_points(
    spark: SparkSession, data_dir: str, session_attribute: str = SESSION_ATTRIBUTE
) -> DataFrame:
    """Flatten all metric types to one row per data point and quarantine rows without a point."""
    inputs = open_tables(spark, data_dir)
    quarantine_dir = f"{new_run_folder(spark)}/quarantine"
    return landing.read_points(inputs, quarantine_dir, session_attribute).select(
        *points.FLAT_COLUMNS
    )


def attribute_metrics(
    spark: SparkSession, data_dir: str, session_attribute: str = SESSION_ATTRIBUTE
) -> DataFrame:
    """Attribute each data point to the user who owns its session."""
    return telemetry.attribute_metrics(
        *_read_points_and_mappings(spark, data_dir, session_attribute)
    )


def user_metric_totals(
    spark: SparkSession, data_dir: str, session_attribute: str = SESSION_ATTRIBUTE
) -> DataFrame:
    """Total each metric per user without double-counting duplicate points or cumulative values."""
    return telemetry.user_metric_totals(
        *_read_points_and_mappings(spark, data_dir, session_attribute)
    )


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much daily telemetry is attributed and how much lacks a registered session."""
    return telemetry.attribution_coverage(*_read_points_and_mappings(spark, data_dir))


def counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's daily increase per user, accounting for counter resets."""
    return telemetry.counter_increments(*_read_points_and_mappings(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's owner, time span, tokens, changed lines and peak context size."""
    return telemetry.session_summary(*_read_points_and_mappings(spark, data_dir))


def telemetry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare client-reported and gateway-metered token counts per user and day."""
    (usage,) = read(spark, data_dir, GATEWAY_USAGE)
    return telemetry.telemetry_reconciliation(
        *_read_points_and_mappings(spark, data_dir), usage
    )


def histogram_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of each user's histograms, e.g. request latency."""
    return histograms.histogram_percentiles(*_read_points_and_mappings(spark, data_dir))


def exponential_histogram_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exponential histograms into one distribution per user and metric."""
    return histograms.exponential_histogram_merge(
        *_read_points_and_mappings(spark, data_dir)
    )


def top_exemplars(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the exemplar traces for the largest measurements per user and metric."""
    return telemetry.top_exemplars(*_read_points_and_mappings(spark, data_dir), count)


def approx_metric_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's cardinality to find those that inflate the time series count."""
    (metrics,) = read(spark, data_dir, OTEL_METRICS)
    return sketches.approx_metric_cardinality(points.otel_points(metrics))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of accounts that share sessions, where telemetry may be misattributed."""
    claims = sessions.session_claims(
        *read(spark, data_dir, SESSION_MAPPINGS, CHANGE_REQUESTS)
    )
    return sessions.linked_accounts(claims)


def _read_points_and_mappings(
    spark: SparkSession, data_dir: str, session_attribute: str = SESSION_ATTRIBUTE
) -> tuple[DataFrame, DataFrame]:
    metrics, mappings = read(spark, data_dir, OTEL_METRICS, SESSION_MAPPINGS)
    return points.otel_points(metrics, session_attribute), mappings
