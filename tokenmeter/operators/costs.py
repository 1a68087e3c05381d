"""Dollar cost aggregations over the request log.

Tokens are first aggregated by requester, endpoint and time window. Each aggregate is priced and
rounded to cents before summing across endpoints, so the price join runs on aggregated rows and
costs do not depend on how requests were batched. An endpoint without a price has zero cost, but
its tokens and requests are still counted.

No join hints are used: Spark broadcasts the price table when its measured size allows it.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import sum_or_zero
from tokenmeter.functions.money import DOLLARS_PER_UNIT, sum_dollars, token_cost
from tokenmeter.functions.periods import COST_COLUMNS, PERIODS, window_column_names
from tokenmeter.operators.usage import (
    with_usage_date,
    filter_lookback,
    requests_per_row,
    usage_totals,
    drop_null_requesters,
)
from tokenmeter.sources.schemas import TOKEN_COLUMNS

# Per-user measure columns returned by ``user_costs`` and stored in snapshots.
COST_MEASURES = tuple(
    window_column_names("dollar_cost", "total_tokens", "request_count")
)


def windowed_usage(
    usage: DataFrame, as_of: datetime, keys: Sequence[str] = ("requester",)
) -> DataFrame:
    """Sum tokens and requests by ``keys`` and endpoint for all three cost windows in one scan.

    A request within the lookback but outside a shorter window contributes 0 to that window. A sum
    is therefore null only if all of the group's requests are in the window and have a null count.
    """
    measures = {name: F.col(name) for name in TOKEN_COLUMNS}
    measures["request_count"] = requests_per_row(usage)
    in_window = {
        period: F.col("event_time") >= period.window_start(as_of) for period in PERIODS
    }
    agg_exprs = [
        F.sum(F.when(in_window[period], measure).otherwise(0)).alias(
            f"{name}_{period.window}"
        )
        for name, measure in measures.items()
        for period in PERIODS
    ]
    return filter_lookback(usage, as_of).groupBy(*keys, "endpoint_name").agg(*agg_exprs)


def endpoint_costs(
    window_totals: DataFrame, prices: DataFrame, dollar_rate: Decimal = DOLLARS_PER_UNIT
) -> DataFrame:
    """Add a dollar cost column for each window to the output of ``windowed_usage``."""
    cost_cols = [
        token_cost(
            F.col(f"input_tokens_{period.window}"),
            F.col(f"output_tokens_{period.window}"),
            dollar_rate,
        ).alias(period.cost_column)
        for period in PERIODS
    ]
    return window_totals.join(prices, "endpoint_name", "left").select(
        *window_totals.columns, *cost_cols
    )


def sum_endpoint_costs(costs_by_endpoint: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``COST_MEASURES`` from ``endpoint_costs`` by ``keys``."""
    return costs_by_endpoint.groupBy(*keys).agg(
        *(sum_dollars(name).alias(name) for name in COST_COLUMNS),
        *(
            F.sum(name).alias(name)
            for name in window_column_names("total_tokens", "request_count")
        ),
    )


def user_costs(
    usage: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Return cost, tokens and requests per requester for today, this week and the last 30 days."""
    costs_by_endpoint = endpoint_costs(
        windowed_usage(usage, as_of), prices, dollar_rate
    )
    return sum_endpoint_costs(costs_by_endpoint, ["requester"])


def overview_metrics(costs: DataFrame) -> DataFrame:
    """Aggregate ``user_costs`` into one row with today's cost, requests and active users."""
    return costs.agg(
        sum_dollars("dollar_cost_1d").alias("cost_today"),
        sum_or_zero("request_count_1d").alias("requests_today"),
        F.count_if(F.col("request_count_1d") > 0).alias("active_users"),
    )


def with_dollar_cost(
    totals: DataFrame, prices: DataFrame, dollar_rate: Decimal = DOLLARS_PER_UNIT
) -> DataFrame:
    """Add ``dollar_cost`` to ``usage_totals`` output whose grouping keys include the endpoint."""
    cost = token_cost(F.col("input_tokens"), F.col("output_tokens"), dollar_rate)
    totals_with_prices = totals.join(prices, "endpoint_name", "left")
    return totals_with_prices.select(*totals.columns, cost.alias("dollar_cost"))


def spend_by(
    usage: DataFrame,
    prices: DataFrame,
    keys: Sequence[str],
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Sum requests, tokens and cost by ``keys``, rounding each endpoint's cost first."""
    costs_by_endpoint = with_dollar_cost(
        usage_totals(usage, *keys, "endpoint_name"), prices, dollar_rate
    )
    return costs_by_endpoint.groupBy(*keys).agg(
        F.sum("request_count").alias("request_count"),
        F.sum("total_tokens").alias("total_tokens"),
        sum_dollars("dollar_cost").alias("dollar_cost"),
    )


def daily_costs(
    usage: DataFrame, prices: DataFrame, dollar_rate: Decimal = DOLLARS_PER_UNIT
) -> DataFrame:
    """Sum requests, tokens and cost by requester and usage date, excluding null requesters."""
    return spend_by(
        with_usage_date(drop_null_requesters(usage)),
        prices,
        ["requester", "usage_date"],
        dollar_rate,
    )
