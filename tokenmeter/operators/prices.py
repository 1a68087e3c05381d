"""Apply overrides to the price table and find unpriced usage."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import sum_or_zero
from tokenmeter.functions.literals import struct_literal
from tokenmeter.functions.money import DOLLARS_PER_UNIT, sum_dollars
from tokenmeter.functions.text import normalize_name
from tokenmeter.operators.costs import with_dollar_cost
from tokenmeter.operators.usage import filter_lookback, usage_totals
from tokenmeter.sources.schemas import ENDPOINT_PRICES


class Price(NamedTuple):
    """An endpoint's price in billing units per input and output token."""

    endpoint_name: str
    dbu_per_input_token: Decimal | None
    dbu_per_output_token: Decimal | None


def price_table(prices: DataFrame, overrides: Sequence[Price] = ()) -> DataFrame:
    """Upsert ``overrides`` into ``prices`` and flag those rows as ``overridden``.

    Raises ``ValueError`` if an endpoint has duplicate overrides, since it would be charged twice.
    """
    override_counts = Counter(price.endpoint_name for price in overrides)
    duplicates = sorted(name for name, count in override_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"more than one override for {', '.join(duplicates)}")
    unchanged = prices.filter(~F.col("endpoint_name").isin(*override_counts))
    base_prices = unchanged.withColumn("overridden", F.lit(False))
    if not overrides:
        return base_prices
    override_structs = (
        struct_literal(price, ENDPOINT_PRICES.schema) for price in overrides
    )
    override_prices = prices.sparkSession.tvf.inline(F.array(*override_structs))
    return base_prices.unionByName(
        override_prices.withColumn("overridden", F.lit(True))
    )


def price_override_impact(
    usage: DataFrame,
    prices: DataFrame,
    overrides: Sequence[Price],
    as_of: datetime,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Return ``price_table`` with each endpoint's 30-day cost before and after overrides."""
    new_prices = price_table(prices, overrides)
    baseline = with_dollar_cost(
        _user_endpoint_totals(usage, as_of), prices, dollar_rate
    )
    repriced = with_dollar_cost(
        baseline.withColumnRenamed("dollar_cost", "old_cost"), new_prices, dollar_rate
    )
    costs = repriced.groupBy("endpoint_name").agg(
        sum_dollars("old_cost").alias("cost_before"),
        sum_dollars("dollar_cost").alias("cost_after"),
    )
    return new_prices.join(costs, "endpoint_name", "left").fillna(
        0, ["cost_before", "cost_after"]
    )


def unpriced_usage(usage: DataFrame, prices: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate unpriced usage in the lookback window by endpoint and ``cause``.

    The cause is ``no_price``, ``null_rate`` or ``null_tokens``. For an endpoint without a price,
    ``similar_endpoint`` is a priced name that differs only by case or leading and trailing spaces.
    """
    cause = (
        F.when(F.col("is_priced").isNull(), "no_price")
        .when(
            F.isnull("dbu_per_input_token") | F.isnull("dbu_per_output_token"),
            "null_rate",
        )
        .when(F.isnull("input_tokens") | F.isnull("output_tokens"), "null_tokens")
    )
    unpriced = (
        _user_endpoint_totals(usage, as_of)
        .join(prices.withColumn("is_priced", F.lit(True)), "endpoint_name", "left")
        .withColumn("cause", cause)
        .filter(F.col("cause").isNotNull())
        .groupBy("endpoint_name", "cause")
        .agg(
            F.count("*").alias("requester_count"),
            F.sum("request_count").alias("request_count"),
            sum_or_zero("total_tokens").alias("total_tokens"),
        )
    )
    normalized_names = prices.groupBy(
        normalize_name("endpoint_name").alias("spelling")
    ).agg(F.min("endpoint_name").alias("similar_endpoint"))
    join_condition = (F.col("cause") == "no_price") & (
        normalize_name("endpoint_name") == F.col("spelling")
    )
    return unpriced.join(normalized_names, join_condition, "left").drop("spelling")


def _user_endpoint_totals(usage: DataFrame, as_of: datetime) -> DataFrame:
    return usage_totals(filter_lookback(usage, as_of), "requester", "endpoint_name")
