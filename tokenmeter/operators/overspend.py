"""Find when users crossed their daily limit and how much they spent afterwards.

Computing a running cost over a full day would put all of a heavy user's requests in one task. To
avoid this skew, a first pass prices aggregated time slices, which usually narrows the crossing to
one slice. A second pass replays only the candidate slices at request level. A slice is one hour,
or shorter when a user's requests in that hour make up a large share of the log.

Costs are rounded per endpoint, so both passes track a running cost per endpoint and sum its deltas
at each step.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import add_ignoring_nulls, sum_or_zero
from tokenmeter.functions.limits import is_limit_violated
from tokenmeter.functions.money import DOLLARS_PER_UNIT, MONEY, token_cost
from tokenmeter.functions.periods import DAILY
from tokenmeter.operators.budgets import with_limits
from tokenmeter.operators.joins import null_safe_join
from tokenmeter.operators.skew import (
    HOT_KEY_SHARE,
    balanced_slice,
    may_be_hot_key_from_totals,
    salted_join,
)
from tokenmeter.operators.usage import (
    with_usage_date,
    usage_totals,
    drop_null_requesters,
)
from tokenmeter.sources.folders import checkpointed

_USER_DAY_KEY = ("requester", "usage_date")
_SLICE_KEY = (*_USER_DAY_KEY, "slice")
_TOKEN_TYPES = ("input", "output")


def daily_limit_overspend(
    usage: DataFrame,
    prices: DataFrame,
    configs: DataFrame,
    defaults: DataFrame,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Return the first time the running cost violated the daily limit, per user and day.

    ``later_requests`` and ``later_cost`` show what real-time enforcement would have blocked.
    """
    dated_usage = with_usage_date(drop_null_requesters(usage))
    requests = dated_usage.withColumn(
        "slice", balanced_slice(dated_usage, ["requester"], "event_time")
    )
    slice_costs = _priced_slices(requests, prices, dollar_rate)
    slices = with_limits(slice_costs, "requester", configs, defaults)
    limit = F.col(DAILY.limit_column)
    crossed_earlier = (F.col("opening_requests") > 0) & is_limit_violated(
        F.col("opening_cost"), limit
    )
    candidate_slices = slices.filter(
        is_limit_violated(F.col("cost_ceiling"), limit) & ~crossed_earlier
    )

    def value_at_crossing(value: Column) -> Column:
        return F.min_by(value, "event_time")

    running_cost = F.col("running_cost")
    return (
        _replay_slices(requests, checkpointed(candidate_slices), dollar_rate)
        .filter(is_limit_violated(running_cost, limit))
        .groupBy(*_USER_DAY_KEY, limit.alias("dollar_limit"))
        .agg(
            F.min("event_time").alias("crossed_at"),
            value_at_crossing(running_cost.cast(MONEY)).alias("cost_at_crossing"),
            value_at_crossing(F.col("day_requests") - F.col("running_requests")).alias(
                "later_requests"
            ),
            value_at_crossing((F.col("day_cost") - running_cost).cast(MONEY)).alias(
                "later_cost"
            ),
        )
    )


def _priced_slices(
    requests: DataFrame, prices: DataFrame, dollar_rate: Decimal
) -> DataFrame:
    """Return one row per slice and endpoint with the user's start-of-slice and full-day totals.

    Negative token counts can decrease the running cost, so ``cost_ceiling`` prices every count as
    a positive charge. It is an upper bound on the running cost through the end of the slice.
    """
    totals = requests.groupBy(*_SLICE_KEY, "endpoint_name").agg(
        *(
            F.sum(f"{token_type}_tokens").alias(token_type)
            for token_type in _TOKEN_TYPES
        ),
        *(
            sum_or_zero(F.abs(f"{token_type}_tokens")).alias(f"gross_{token_type}")
            for token_type in _TOKEN_TYPES
        ),
        F.count("*").alias("requests"),
    )
    endpoint_window = Window.partitionBy(*_USER_DAY_KEY, "endpoint_name").orderBy(
        "slice"
    )
    day_window = Window.partitionBy(*_USER_DAY_KEY).orderBy("slice")
    full_day_window = day_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def worst_case_tokens(token_type: str) -> Column:
        gross_tokens = F.sum(f"gross_{token_type}").over(endpoint_window)
        return F.when(
            F.col(f"dbu_per_{token_type}_token") < 0, -gross_tokens
        ).otherwise(gross_tokens)

    running_tokens = [
        F.sum(token_type).over(endpoint_window) for token_type in _TOKEN_TYPES
    ]
    per_endpoint = (
        totals.join(prices, "endpoint_name", "left")
        .repartition(*_USER_DAY_KEY)
        .withColumns(
            {
                f"opening_{token_type}": _sum_before(token_type, endpoint_window)
                for token_type in _TOKEN_TYPES
            }
        )
        .withColumn("cost", token_cost(*running_tokens, dollar_rate))
        .withColumn(
            "ceiling", token_cost(*map(worst_case_tokens, _TOKEN_TYPES), dollar_rate)
        )
        .withColumn("cost_rise", _step_delta("cost", F.lit(0), endpoint_window))
        .withColumn("ceiling_rise", _step_delta("ceiling", F.lit(0), endpoint_window))
    )
    return per_endpoint.select(
        *_SLICE_KEY,
        "endpoint_name",
        "requests",
        *(f"dbu_per_{token_type}_token" for token_type in _TOKEN_TYPES),
        *(f"opening_{token_type}" for token_type in _TOKEN_TYPES),
        F.coalesce(_sum_before("cost_rise", day_window), F.lit(0)).alias(
            "opening_cost"
        ),
        F.coalesce(_sum_before("requests", day_window), F.lit(0)).alias(
            "opening_requests"
        ),
        F.sum("ceiling_rise").over(day_window).alias("cost_ceiling"),
        F.sum("cost_rise").over(full_day_window).alias("day_cost"),
        F.sum("requests").over(full_day_window).alias("day_requests"),
    )


def _replay_slices(
    requests: DataFrame, slices: DataFrame, dollar_rate: Decimal
) -> DataFrame:
    """Compute the day's ``running_cost`` and ``running_requests`` per event time in ``slices``."""
    slice_keys = slices.select("requester", "slice").distinct()
    is_hot_key = may_be_hot_key_from_totals(
        slices, slice_keys.columns, "requests", HOT_KEY_SHARE
    )
    slice_requests = salted_join(
        requests, slice_keys, slice_keys.columns, "left_semi", is_hot_key
    )
    event_totals = usage_totals(
        slice_requests, *_SLICE_KEY, "endpoint_name", "event_time"
    )
    endpoint_window = Window.partitionBy(*_SLICE_KEY, "endpoint_name").orderBy(
        "event_time"
    )
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("event_time")

    def running_total(opening_col: str, value_col: str, window: WindowSpec) -> Column:
        return add_ignoring_nulls(F.col(opening_col), F.sum(value_col).over(window))

    running_tokens = [
        running_total(f"opening_{token_type}", f"{token_type}_tokens", endpoint_window)
        for token_type in _TOKEN_TYPES
    ]
    opening_cost = token_cost(
        *(F.col(f"opening_{token_type}") for token_type in _TOKEN_TYPES), dollar_rate
    )
    return (
        null_safe_join(event_totals, slices, [*_SLICE_KEY, "endpoint_name"], "inner")
        .repartition(*_SLICE_KEY)
        .withColumn("cost", token_cost(*running_tokens, dollar_rate))
        .withColumn("cost_rise", _step_delta("cost", opening_cost, endpoint_window))
        .withColumn(
            "running_cost", running_total("opening_cost", "cost_rise", slice_window)
        )
        .withColumn(
            "running_requests",
            running_total("opening_requests", "request_count", slice_window),
        )
    )


def _sum_before(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(window.rangeBetween(Window.unboundedPreceding, -1))


def _step_delta(running_col: str, initial_value: Column, window: WindowSpec) -> Column:
    """Return the change in ``running_col`` since the prior row, starting from ``initial_value``."""
    return (
        F.col(running_col) - F.coalesce(F.lag(running_col).over(window), initial_value)
    ).cast(MONEY)
