"""Compute daily snapshots of window costs in a single pass over the usage log.

A day's totals are added to all three windows on that day and expire from each on a known later
date. Running sums of these deltas give an endpoint's window totals on every date they change. Only
those dates are priced, and the result is forward-filled over the dates in between.
"""

from datetime import date
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.money import DOLLARS_PER_UNIT
from tokenmeter.functions.periods import (
    DAILY,
    LOOKBACK_DAYS,
    MONTHLY,
    PERIODS,
    WEEKLY,
    Period,
    lookback_start,
)
from tokenmeter.functions.utc import end_of_day
from tokenmeter.operators.costs import sum_endpoint_costs, endpoint_costs
from tokenmeter.operators.usage import between, daily_rollup, drop_null_requesters
from tokenmeter.sources.folders import checkpointed
from tokenmeter.sources.schemas import TOKEN_COLUMNS

_USER_ENDPOINT_KEY = ("requester", "endpoint_name")

# A daily total appears in at most 31 snapshots, so each task aggregates under a million rows.
_TOTALS_PER_TASK = 25_000


def cost_history(
    usage: DataFrame,
    prices: DataFrame,
    first_date: date,
    last_date: date,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Return ``user_costs`` as of the end of each ``snapshot_date``, excluding null requesters.

    The log is read eagerly, and its daily totals are checkpointed.
    """
    if first_date > last_date:
        raise ValueError(
            f"the first date {first_date} is after the last date {last_date}"
        )
    usage_in_range = between(
        usage, lookback_start(end_of_day(first_date)), end_of_day(last_date)
    )
    daily = _repartition_by_requester(
        daily_rollup(drop_null_requesters(usage_in_range))
    )

    start = F.unix_date(F.greatest("valid_from", F.lit(first_date)))
    end = F.unix_date(F.least("valid_through", F.lit(last_date)))
    intervals = _window_sum_intervals(daily).filter(
        (F.col("request_count_30d") > 0) & (start <= end)
    )
    itemized = (
        endpoint_costs(_with_unreported_as_null(intervals), prices, dollar_rate)
        .withColumn("day_number", F.explode(F.sequence(start, end)))
        .withColumn("snapshot_date", F.date_from_unix_date("day_number"))
    )
    return sum_endpoint_costs(itemized, ["snapshot_date", "requester"])


def _repartition_by_requester(daily: DataFrame) -> DataFrame:
    """Repartition the daily totals by requester, scaling the partition count with the row count.

    Adaptive query execution (AQE) would size partitions by the bytes of these totals, making them
    far too large once exploded into history rows. An explicit count stops AQE from coalescing them.
    """
    totals = checkpointed(daily)
    cores = daily.sparkSession.sparkContext.defaultParallelism
    return totals.repartition(
        max(cores, ceil(totals.count() / _TOTALS_PER_TASK)), "requester"
    )


def _window_sum_intervals(daily: DataFrame) -> DataFrame:
    """Return window sums per requester and endpoint for each date range in which they are constant.

    ``<tokens>_days_30d`` counts the days in the lookback window with a non-null token count.
    """
    usage_date = F.col("usage_date")
    valid_from = F.col("valid_from")
    expiry = {
        DAILY: DAILY.end(usage_date),
        WEEKLY: WEEKLY.end(usage_date),
        MONTHLY: F.date_add(usage_date, LOOKBACK_DAYS + 1),
    }

    def to_delta(amount: Column, period: Period) -> Column:
        return (
            F.when(valid_from == usage_date, amount)
            .when(valid_from == expiry[period], -amount)
            .otherwise(0)
        )

    deltas = {
        f"{name}_{period.window}": to_delta(F.zeroifnull(name), period)
        for name in (*TOKEN_COLUMNS, "request_count")
        for period in PERIODS
    }
    for name in TOKEN_COLUMNS:
        deltas[f"{name}_days_30d"] = to_delta(F.isnotnull(name).cast("long"), MONTHLY)

    date_window = Window.partitionBy(*_USER_ENDPOINT_KEY).orderBy(valid_from)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily.withColumn(
            "valid_from",
            F.explode(F.array_distinct(F.array(usage_date, *expiry.values()))),
        )
        .select(
            *_USER_ENDPOINT_KEY,
            valid_from,
            *(delta.alias(name) for name, delta in deltas.items()),
        )
        .select(
            *_USER_ENDPOINT_KEY,
            valid_from,
            F.date_sub(F.lead(valid_from).over(date_window), 1).alias("valid_through"),
            *(F.sum(name).over(running_window).alias(name) for name in deltas),
        )
        # When several deltas share a date, only the last row's running sum includes them all.
        .filter(F.col("valid_through") >= valid_from)
    )


def _with_unreported_as_null(intervals: DataFrame) -> DataFrame:
    """Set a window's token sum to null if it covers all lookback requests and none reports it."""
    sums = {}
    for period in PERIODS:
        has_older = F.col(f"request_count_{period.window}") < F.col("request_count_30d")
        for name in TOKEN_COLUMNS:
            column = f"{name}_{period.window}"
            sums[column] = F.when(
                has_older | (F.col(f"{name}_days_30d") > 0), F.col(column)
            )
    return intervals.withColumns(sums)
