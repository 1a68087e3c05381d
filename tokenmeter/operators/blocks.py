"""Compute unblock dates for blocked users and overcharges caused by duplicate log rows."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.limits import first_violation
from tokenmeter.functions.money import DOLLARS_PER_UNIT, MONEY
from tokenmeter.functions.periods import LIMIT_COLUMNS, LOOKBACK_DAYS
from tokenmeter.functions.utc import as_utc
from tokenmeter.operators.budgets import with_limits
from tokenmeter.operators.cost_history import cost_history
from tokenmeter.operators.costs import (
    sum_endpoint_costs,
    endpoint_costs,
    windowed_usage,
)
from tokenmeter.operators.usage import filter_lookback, drop_null_requesters
from tokenmeter.sources.schemas import REQUEST_COLUMNS, TOKEN_COLUMNS


def blocked_until(
    usage: DataFrame,
    prices: DataFrame,
    configs: DataFrame,
    defaults: DataFrame,
    as_of: datetime,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Return each user over a limit, with the first date they are back within all their limits.

    The monthly limit applies to a rolling window, so the date depends on when the spend occurred,
    not on when the warning expires. The date assumes no further requests, and is null if a limit of
    zero or less blocks the user even without spend.
    """
    today = as_utc(as_of).date()
    horizon = today + timedelta(days=LOOKBACK_DAYS)
    projected = cost_history(
        filter_lookback(usage, as_of), prices, today, horizon, dollar_rate
    )
    day = F.col("snapshot_date")
    unblock_date = F.coalesce(
        F.min(F.when(F.isnull("reason"), day)), F.date_add(F.max(day), 1)
    )
    is_permanent = F.bool_or(F.least(*LIMIT_COLUMNS) <= 0)
    return (
        with_limits(projected, "requester", configs, defaults)
        .withColumn("reason", first_violation()["reason"])
        .groupBy("requester")
        .agg(
            F.max(F.when(day == today, F.col("reason"))).alias("reason"),
            F.when(~is_permanent, unblock_date).alias("allowed_from"),
        )
        .filter(F.col("reason").isNotNull())
    )


def duplicate_charges(
    usage: DataFrame,
    prices: DataFrame,
    configs: DataFrame,
    defaults: DataFrame,
    as_of: datetime,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Return the extra 30-day requests and cost for each user with duplicate log rows.

    ``wrongly_blocked`` flags users who are over a limit only because of duplicates. The log is read
    once: each distinct request is counted both with duplicates (billed) and without them (owed).
    """
    deliveries = (
        drop_null_requesters(filter_lookback(usage, as_of))
        .groupBy(*REQUEST_COLUMNS)
        .count()
    )
    keys = ["requester", "with_copies"]
    with_duplicates = F.col("with_copies")
    scenarios = (
        deliveries.withColumn("with_copies", F.explode(F.lit([True, False])))
        .withColumn(
            "request_count", F.when(with_duplicates, F.col("count")).otherwise(1)
        )
        .withColumns(
            {name: F.col(name) * F.col("request_count") for name in TOKEN_COLUMNS}
        )
    )
    itemized = endpoint_costs(
        windowed_usage(scenarios, as_of, keys), prices, dollar_rate
    )
    is_blocked = first_violation().isNotNull().alias("is_blocked")

    def summarize(condition: Column) -> Column:
        return F.max(
            F.when(
                condition, F.struct("request_count_30d", "dollar_cost_30d", is_blocked)
            )
        )

    extra_requests = F.col("billed.request_count_30d") - F.col("owed.request_count_30d")
    overcharge = F.col("billed.dollar_cost_30d") - F.col("owed.dollar_cost_30d")
    return (
        with_limits(sum_endpoint_costs(itemized, keys), "requester", configs, defaults)
        .groupBy("requester")
        .agg(
            summarize(with_duplicates).alias("billed"),
            summarize(~with_duplicates).alias("owed"),
        )
        .filter(extra_requests > 0)
        .select(
            "requester",
            extra_requests.alias("extra_requests"),
            overcharge.cast(MONEY).alias("overcharge"),
            (F.col("billed.is_blocked") & ~F.col("owed.is_blocked")).alias(
                "wrongly_blocked"
            ),
        )
    )
