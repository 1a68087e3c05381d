"""Approximate reports built on mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.money import DOLLARS_PER_UNIT, from_cents, to_cents
from tokenmeter.functions.periods import LOOKBACK_DAYS, WEEKLY
from tokenmeter.functions.text import is_named
from tokenmeter.operators.costs import spend_by
from tokenmeter.operators.skew import may_be_hot_key
from tokenmeter.operators.usage import (
    daily_rollup,
    with_usage_date,
    explode_periods,
    drop_null_requesters,
)

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION = 14

# The relative rank error of a reported quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_active_users(usage: DataFrame) -> DataFrame:
    """Estimate daily, week-to-date and 30-day distinct named users per endpoint and active date.

    Builds one HyperLogLog sketch per endpoint and date, and merges them for the longer windows.
    """
    daily_sketches = (
        with_usage_date(usage)
        .filter(is_named(F.col("requester")))
        .groupBy("endpoint_name", "usage_date")
        .agg(_distinct_sketch("requester").alias("users"))
    )
    epoch_day = F.unix_date("usage_date")
    week_window = Window.partitionBy(
        "endpoint_name", WEEKLY.start(F.col("usage_date"))
    ).orderBy(epoch_day)
    lookback_window = (
        Window.partitionBy("endpoint_name")
        .orderBy(epoch_day)
        .rangeBetween(-LOOKBACK_DAYS, 0)
    )
    return daily_sketches.repartition("endpoint_name").select(
        "endpoint_name",
        "usage_date",
        F.hll_sketch_estimate("users").alias("users_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(week_window)).alias(
            "users_7d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(lookback_window)).alias(
            "users_30d"
        ),
    )


def approx_request_size_quantiles(usage: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 and the exact max of ``total_tokens`` per endpoint."""
    quantiles = _percentiles(F.col("total_tokens"), [50, 95, 99])
    return (
        usage.filter(F.col("total_tokens").isNotNull())
        .groupBy("endpoint_name")
        .agg(
            F.count("*").alias("request_count"),
            *(value.alias(name) for name, value in quantiles.items()),
            F.max("total_tokens").alias("max_tokens"),
        )
    )


def suggested_default_limits(
    usage: DataFrame, prices: DataFrame, dollar_rate: Decimal = DOLLARS_PER_UNIT
) -> DataFrame:
    """Estimate p90, p95 and p99 of per-user spend in an active day, week and month."""
    daily_usage = daily_rollup(drop_null_requesters(usage)).repartition("requester")
    period_usage = explode_periods(daily_usage, "usage_date")
    period_spend = spend_by(
        period_usage, prices, ["requester", "period", "period_start"], dollar_rate
    )
    quantiles = _percentiles(to_cents(F.col("dollar_cost")), [90, 95, 99])
    return period_spend.groupBy("period").agg(
        F.count("*").alias("observation_count"),
        *(from_cents(cents).alias(name) for name, cents in quantiles.items()),
    )


def approx_heavy_requesters(usage: DataFrame, share: float = 0.002) -> DataFrame:
    """Find (requester, endpoint) pairs with at least ``share`` of requests, ignoring null keys.

    A frequent-items sketch yields at most ``2 / share`` candidates. A second pass counts those and
    groups the rest under one key, so the counts are exact and the long tail is never shuffled.
    """
    key_cols = ["requester", "endpoint_name"]
    requests = usage.filter(F.isnotnull("requester") & F.isnotnull("endpoint_name"))
    candidate_key = F.when(
        may_be_hot_key(requests, key_cols, share / 2), F.struct(*key_cols)
    )
    counts = requests.groupBy(candidate_key.alias("pair")).agg(
        F.count("*").alias("approx_requests")
    )
    threshold = F.sum("approx_requests").over(Window.partitionBy()) * Decimal(
        str(share)
    )
    return (
        counts.withColumn("threshold", threshold)
        .filter(F.isnotnull("pair") & (F.col("approx_requests") >= F.col("threshold")))
        .select("pair.*", "approx_requests")
    )


def approx_metric_cardinality(points: DataFrame) -> DataFrame:
    """Count entries and estimate cardinality for each point and resource attribute, per metric."""
    attributes_by_level = F.create_map(
        F.lit("point"),
        F.col("attributes"),
        F.lit("resource"),
        F.col("resource_attributes"),
    )
    return (
        points.select(
            "name", F.explode(attributes_by_level).alias("place", "attributes")
        )
        .select(
            "name", "place", F.explode("attributes").alias("attribute_key", "value")
        )
        .filter(F.col("value").isNotNull())
        .groupBy("name", "place", "attribute_key")
        .agg(
            F.count("*").alias("entry_count"),
            F.hll_sketch_estimate(_distinct_sketch("value")).alias("approx_values"),
        )
    )


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch, hashing the values first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(col_name), _HLL_PRECISION)


def _percentiles(value: Column, percents: Sequence[int]) -> dict[str, Column]:
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(value, fractions, _QUANTILE_ACCURACY)
    return {f"p{percent}": estimates[index] for index, percent in enumerate(percents)}
