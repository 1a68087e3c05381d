"""Approximate aggregations and model-based estimates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tokenmeter.functions.utc import start_of_day
from tokenmeter.models import misuse, segments, token_counts, weekly_spend
from tokenmeter.operators import sketches
from tokenmeter.queries.common import read
from tokenmeter.queries.examples import AS_OF, MODEL_CUTOFF
from tokenmeter.sources.schemas import (
    BUDGET_CONFIGS,
    DEFAULT_BUDGETS,
    ENDPOINT_PRICES,
    GATEWAY_USAGE,
    SERVING_USAGE,
    SESSION_MAPPINGS,
)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, week-to-date and 30-day active users per endpoint."""
    return sketches.approx_active_users(*read(spark, data_dir, GATEWAY_USAGE))


def approx_request_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of request size per endpoint."""
    return sketches.approx_request_size_quantiles(*read(spark, data_dir, GATEWAY_USAGE))


def approx_heavy_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: requester-endpoint pairs with a large share of all requests."""
    return sketches.approx_heavy_requesters(*read(spark, data_dir, GATEWAY_USAGE))


def suggested_default_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest default limits from the upper percentiles of daily, weekly and monthly spend."""
    return sketches.suggested_default_limits(
        *read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES)
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return each user's forecast and actual spend for the week starting at the cutoff."""
    usage, prices = read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES)
    histories = weekly_spend.weekly_histories(usage, prices, cutoff)
    return weekly_spend.forecast_spend(histories)


def budget_breach_risk(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Estimate each user's risk of a weekly limit breach in the week starting at the cutoff."""
    usage, prices = read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES)
    histories = weekly_spend.weekly_histories(usage, prices, cutoff)
    configs, defaults = read(spark, data_dir, BUDGET_CONFIGS, DEFAULT_BUDGETS)
    return weekly_spend.budget_breach_risk(histories, configs, defaults)


def usage_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster users into five usage segments as a basis for budget tiers."""
    profiles = segments.usage_profiles(*read(spark, data_dir, GATEWAY_USAGE), as_of)
    return segments.usage_segments(profiles)


def token_estimator_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well a linear fit and the heuristic predict token counts from text length."""
    return token_counts.token_estimator_fit(*read(spark, data_dir, SERVING_USAGE))


def output_token_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict output tokens for each request from the cutoff onward, to impute missing counts."""
    (usage,) = read(spark, data_dir, GATEWAY_USAGE)
    return token_counts.impute_output_tokens(usage, start_of_day(cutoff))


def account_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores for each account relative to its own baseline."""
    return misuse.account_misuse_scores(
        *read(spark, data_dir, GATEWAY_USAGE, SESSION_MAPPINGS)
    )
