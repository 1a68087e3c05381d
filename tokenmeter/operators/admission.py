"""Simulate budget enforcement on the usage log, treating refused requests as having no cost.

Admission depends on which earlier requests were admitted, so a window function cannot compute it.
Spark first aggregates the log by user, endpoint and evaluation interval, which bounds the row count
by the time range even for the busiest user. It repartitions these aggregates (slots) by user once
and separates out the users who cannot reach a limit. Only the remaining users' slots are replayed
sequentially in Python, and Spark prices the result.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial
from operator import add

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div, sum_or_zero
from tokenmeter.functions.limits import is_limit_violated
from tokenmeter.functions.money import (
    DOLLARS_PER_UNIT,
    MONEY,
    sum_dollars,
    to_cents,
    token_cost,
)
from tokenmeter.functions.periods import LIMIT_COLUMNS, LOOKBACK_DAYS, PERIODS
from tokenmeter.functions.utc import to_micros, utc_midnight
from tokenmeter.operators.budgets import BUDGET_KEY, with_limits
from tokenmeter.operators.usage import (
    with_usage_date,
    usage_totals,
    drop_null_requesters,
)
from tokenmeter.sources.folders import checkpointed

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_TYPES = ("input", "output")
_USER_DAY_KEY = ("requester", "usage_date")
_RATE_COLUMNS = tuple(f"dbu_per_{token_type}_token" for token_type in _TOKEN_TYPES)

# Rates have nine decimal places, so scaling by this factor makes them integers.
_RATE_SCALE = 10**9

# Columns read by the replay. All other columns pass through unchanged.
_REPLAY_COLUMNS = (
    "requester",
    "tick",
    "day",
    "limits",
    "input_tokens",
    "output_tokens",
    "endpoint_name",
    "input_rate",
    "output_rate",
)


def replay_enforcement(
    usage: DataFrame,
    prices: DataFrame,
    configs: DataFrame,
    defaults: DataFrame,
    interval: timedelta,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Return admitted and refused requests and cost savings per user and day for the given budgets.

    Evaluations run every ``interval`` from midnight, and a user has no snapshot before their first
    admitted request. A request is refused if the last evaluation at or before it denied its user.
    """
    if interval <= timedelta(0):
        raise ValueError("the interval must be positive")
    midnight = F.unix_micros(utc_midnight(F.col("usage_date")))
    interval_index = floor_div(
        F.unix_micros("event_time") - midnight, to_micros(interval)
    )
    tick = (midnight + interval_index * to_micros(interval)).alias("tick")
    first_request = F.min("event_time").alias("first_request")
    requests = with_usage_date(drop_null_requesters(usage))
    totals = usage_totals(
        requests, *_USER_DAY_KEY, tick, "endpoint_name", also=[first_request]
    )
    by_user = totals.join(prices, "endpoint_name", "left").repartition("requester")
    slots = checkpointed(_flag_users_at_risk(by_user, configs, defaults, dollar_rate))
    replayed = _with_violated_limit(slots.filter("at_risk"), dollar_rate)
    decisions = replayed.unionByName(
        slots.filter(~F.col("at_risk")), allowMissingColumns=True
    )

    is_admitted = F.isnull("broken")
    refusal = F.when(~is_admitted, F.struct("first_request", "broken"))
    reasons = F.lit([period.reason for period in PERIODS])

    def cost_where(condition: Column) -> Column:
        tokens = (
            F.sum(F.when(condition, F.col(f"{token_type}_tokens")))
            for token_type in _TOKEN_TYPES
        )
        return token_cost(*tokens, dollar_rate)

    return (
        _group_by_endpoint_and_day(decisions)
        .agg(
            sum_or_zero(F.when(is_admitted, F.col("request_count"))).alias("admitted"),
            sum_or_zero(F.when(~is_admitted, F.col("request_count"))).alias("refused"),
            F.min(refusal).alias("refusal"),
            cost_where(is_admitted).alias("admitted_cost"),
            cost_where(F.lit(True)).alias("full_cost"),
        )
        .groupBy(*_USER_DAY_KEY)
        .agg(
            F.sum("admitted").alias("admitted_requests"),
            F.sum("refused").alias("refused_requests"),
            F.min("refusal")["first_request"].alias("first_refused_at"),
            F.get(reasons, F.min("refusal")["broken"].cast("int")).alias(
                "first_reason"
            ),
            sum_dollars("admitted_cost").alias("admitted_cost"),
            (F.sum("full_cost") - F.sum("admitted_cost"))
            .cast(MONEY)
            .alias("saved_cost"),
        )
    )


def _group_by_endpoint_and_day(slots: DataFrame) -> GroupedData:
    return slots.groupBy(*_USER_DAY_KEY, "endpoint_name", *_RATE_COLUMNS)


def _flag_users_at_risk(
    slots: DataFrame, configs: DataFrame, defaults: DataFrame, dollar_rate: Decimal
) -> DataFrame:
    """Add the user's ``limits`` in cents and an ``at_risk`` flag to each slot.

    A user is at risk if an upper bound on their spend (absolute costs, rounded up) violates a limit.
    All windows share one sort and need no shuffle if the slots are already partitioned by user.
    """
    item_window = Window.partitionBy(
        "requester", "day", "endpoint_name", *_RATE_COLUMNS
    )
    chargeable_tokens = (
        F.sum(F.abs(f"{token_type}_tokens")).over(item_window)
        * F.signum(rate).cast("long")
        for token_type, rate in zip(_TOKEN_TYPES, _RATE_COLUMNS)
    )
    upper_bound = token_cost(
        *map(F.zeroifnull, chargeable_tokens), dollar_rate
    ) + Decimal("0.01")
    item_cents = F.when(
        F.col("tick") == F.min("tick").over(item_window), to_cents(upper_bound)
    )
    itemized = slots.withColumn("day", F.unix_date("usage_date")).withColumn(
        "cents", item_cents
    )

    user_window = Window.partitionBy("requester")

    def cumulative_spend(days_ago: int) -> Column:
        window = user_window.orderBy("day").rangeBetween(
            Window.unboundedPreceding, -days_ago
        )
        return F.coalesce(F.sum("cents").over(window), F.lit(0))

    is_at_risk = F.lit(False)
    for limit, days in zip(LIMIT_COLUMNS, (1, 7, LOOKBACK_DAYS + 1)):
        is_at_risk |= is_limit_violated(
            cumulative_spend(0) - cumulative_spend(days), F.col(limit)
        )
    limit_cents = {limit: to_cents(F.col(limit)) for limit in LIMIT_COLUMNS}
    budgets = (
        df.withColumns(limit_cents) for df in (_deduplicate_budgets(configs), defaults)
    )
    limits = F.array(*LIMIT_COLUMNS).alias("limits")
    return (
        with_limits(itemized, "requester", *budgets)
        .select(*slots.columns, "day", limits, is_at_risk.alias("at_risk"))
        .withColumn("at_risk", F.bool_or("at_risk").over(user_window))
    )


def _deduplicate_budgets(configs: DataFrame) -> DataFrame:
    """Deduplicate budgets, keeping the lowest limits, so the join does not fan out slots."""
    value_columns = (name for name in configs.columns if name not in BUDGET_KEY)
    return configs.groupBy(*BUDGET_KEY).agg(
        *(F.min(name).alias(name) for name in value_columns)
    )


def _with_violated_limit(slots: DataFrame, dollar_rate: Decimal) -> DataFrame:
    """Add ``broken``, the index of the first violated limit, or null if the slot is admitted.

    All of a user's slots must be in the same partition.
    """
    scaled_rates = {
        f"{token_type}_rate": (F.col(rate) * _RATE_SCALE).cast("long")
        for token_type, rate in zip(_TOKEN_TYPES, _RATE_COLUMNS)
    }
    sorted_slots = slots.sortWithinPartitions("requester", "tick").withColumns(
        scaled_rates
    )
    cents_per_unit = Fraction(str(dollar_rate)) * 100 / _RATE_SCALE
    replay = partial(_replay_batches, cents_per_unit=cents_per_unit)
    schema = sorted_slots.withColumn("broken", F.lit(None).cast("long")).schema
    return sorted_slots.mapInArrow(replay, schema).drop(*scaled_rates)


def _replay_batches(
    batches: Iterator[pa.RecordBatch], cents_per_unit: Fraction
) -> Iterator[pa.RecordBatch]:
    current_user = evaluated_at = None
    for batch in batches:
        decisions = []
        rows = zip(*(batch[name].to_pylist() for name in _REPLAY_COLUMNS))
        for (
            requester,
            tick,
            day,
            limits,
            input_tokens,
            output_tokens,
            *endpoint,
        ) in rows:
            if requester != current_user:
                current_user = requester
                evaluated_at = None
                spend = _SpendAccumulator(cents_per_unit)
            if tick != evaluated_at:
                evaluated_at, costs = tick, enumerate(zip(spend.snapshot(day), limits))
                violations = [
                    i
                    for i, (cost, limit) in costs
                    if limit == 0 or limit and cost > limit
                ]
            if not violations:
                spend.admit(day, tuple(endpoint), input_tokens, output_tokens)
            decisions.append(violations[0] if violations else None)
        yield batch.append_column("broken", pa.array(decisions, pa.int64()))


class _SpendAccumulator:
    """Accumulate one user's admitted tokens and price them by the same rules as ``user_costs``.

    Each total is a list of input tokens, output tokens, the non-null count of each, and row count.
    """

    def __init__(self, cents_per_unit: Fraction) -> None:
        self._rate = cents_per_unit.as_integer_ratio()
        self._daily: defaultdict[tuple, list[int]] = defaultdict(lambda: [0] * 5)
        self._windows: dict[tuple, list[list[int]]] = {}
        self._costs: dict[tuple, list[int]] = {}
        self._last_admitted = self._windows_end = None

    def admit(
        self,
        day: int,
        endpoint: tuple,
        input_tokens: int | None,
        output_tokens: int | None,
    ) -> None:
        """Record tokens for the latest day. ``endpoint`` is (name, input rate, output rate)."""
        self._move_windows(day)
        self._last_admitted = day
        delta = [
            input_tokens or 0,
            output_tokens or 0,
            input_tokens is not None,
            output_tokens is not None,
            1,
        ]
        self._daily[day, endpoint] = list(map(add, self._daily[day, endpoint], delta))
        self._add_to_windows(day, endpoint, delta)
        self._costs[endpoint] = self._priced(endpoint)

    def snapshot(self, day: int) -> list[int]:
        """Return the three window costs in cents, or an empty list if nothing was admitted.

        The costs stop updating once the user has no admitted usage in the lookback window.
        """
        if self._last_admitted is not None:
            self._move_windows(min(day, self._last_admitted + LOOKBACK_DAYS))
        return [sum(costs) for costs in zip(*self._costs.values())]

    def _move_windows(self, end: int) -> None:
        if end == self._windows_end:
            return
        self._windows_end, self._windows = end, {}
        for day, endpoint in list(self._daily):
            if day < end - LOOKBACK_DAYS:
                del self._daily[day, endpoint]
            else:
                self._add_to_windows(day, endpoint, self._daily[day, endpoint])
        self._costs = {endpoint: self._priced(endpoint) for endpoint in self._windows}

    def _add_to_windows(self, day: int, endpoint: tuple, totals: list[int]) -> None:
        # The Unix epoch was a Thursday, so offset by 3 to get the days since Monday.
        window_offsets = (0, (self._windows_end + 3) % 7, LOOKBACK_DAYS)
        windows = self._windows.setdefault(endpoint, [[0] * 5] * 3)
        for i, offset in enumerate(window_offsets):
            if day >= self._windows_end - offset:
                windows[i] = list(map(add, windows[i], totals))

    def _priced(self, endpoint: tuple) -> list[int]:
        (_, *rates), windows, costs = endpoint, self._windows[endpoint], []
        numerator, denominator = self._rate
        for (
            input_tokens,
            output_tokens,
            non_null_inputs,
            non_null_outputs,
            row_count,
        ) in windows:
            has_totals = (
                non_null_inputs and non_null_outputs or row_count < windows[-1][-1]
            )
            units = (
                input_tokens * rates[0] + output_tokens * rates[1]
                if has_totals and None not in rates
                else 0
            )
            cents = (2 * abs(units) * numerator + denominator) // (2 * denominator)
            costs.append(cents if units > 0 else -cents)
        return costs
