"""Token and request aggregations over the request log.

Log rows are not deduplicated, and names are matched exactly.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div
from tokenmeter.functions.periods import (
    LOOKBACK_DAYS,
    PERIODS,
    lookback_start,
    month_start,
    period_named,
)
from tokenmeter.functions.text import is_named
from tokenmeter.functions.utc import as_utc, utc_date
from tokenmeter.operators.skew import with_skew_safe_windows
from tokenmeter.sources.schemas import TOKEN_COLUMNS

PERIOD_NAMES = tuple(period.name for period in PERIODS)


def between(usage: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter requests to ``[start, end]``, pruning ``usage_date`` partitions if present."""
    start, end = as_utc(start), as_utc(end)
    if "usage_date" in usage.columns:
        usage = usage.filter(F.col("usage_date").between(start.date(), end.date()))
    return usage.filter(F.col("event_time").between(start, end))


def filter_lookback(
    usage: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return requests from midnight ``days`` days before ``as_of`` through ``as_of``."""
    return between(usage, lookback_start(as_of, days), as_of)


def with_usage_date(usage: DataFrame) -> DataFrame:
    """Add ``usage_date``, the UTC date of ``event_time``, dropping rows where it is null."""
    timestamped = usage.filter(F.col("event_time").isNotNull())
    return timestamped.withColumn("usage_date", utc_date("event_time"))


def drop_null_requesters(usage: DataFrame) -> DataFrame:
    """Drop null requesters, which cannot be charged to a budget. Empty strings are kept."""
    return usage.filter(F.col("requester").isNotNull())


def filter_by_users(df: DataFrame, column: str, users: DataFrame | None) -> DataFrame:
    """Return rows whose ``column`` matches ``users.email``, or all rows if ``users`` is None."""
    if users is None:
        return df
    emails = users.select(F.col("email").alias(column)).distinct()
    return df.join(emails, column, "left_semi").select(*df.columns)


def requests_per_row(usage: DataFrame) -> Column:
    """Return the number of requests per row: 1 for the raw log, ``request_count`` for a rollup."""
    return F.col("request_count") if "request_count" in usage.columns else F.lit(1)


def usage_totals(
    usage: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum the token columns and request count by ``keys``, from raw or pre-aggregated usage.

    A token sum is null only if all its inputs are null. ``total_tokens`` is never derived from the
    other columns. Pass additional aggregate expressions in ``also``.
    """
    return usage.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOKEN_COLUMNS),
        F.sum(requests_per_row(usage)).alias("request_count"),
        *also,
    )


def daily_rollup(usage: DataFrame) -> DataFrame:
    """Aggregate by date, requester and endpoint, the finest grain any cost window needs."""
    return usage_totals(
        with_usage_date(usage), "usage_date", "requester", "endpoint_name"
    )


def distinct_users(usage: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct non-empty requesters in the lookback window."""
    user_usage = filter_lookback(usage, as_of).filter(is_named(F.col("requester")))
    return user_usage.select("requester").distinct()


def daily_usage(
    usage: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    users: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the last ``days`` days by non-empty requester and date, for all or given users."""
    user_usage = with_usage_date(filter_lookback(usage, as_of, days)).filter(
        is_named(F.col("requester"))
    )
    daily = usage_totals(
        user_usage, F.col("requester").alias("user_email"), "usage_date"
    )
    return filter_by_users(daily, "user_email", users)


def usage_history(daily: DataFrame, identities: DataFrame) -> DataFrame:
    """Rank ``daily_usage`` newest first and add each user's total and average per active day.

    A user in ``identities`` with no requests gets a single row with a total and average of 0.
    """
    recency_window = Window.partitionBy("user_email").orderBy(F.desc("usage_date"))
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("total_tokens").over(unbounded_window)
    history = daily.select(
        "user_email",
        "usage_date",
        F.row_number().over(recency_window).alias("day_position"),
        *TOKEN_COLUMNS,
        "request_count",
        total.alias("total_tokens_30d"),
        floor_div(total, F.count("usage_date").over(unbounded_window)).alias(
            "daily_average"
        ),
    )
    directory_users = identities.select(F.col("email").alias("user_email"))
    return history.join(directory_users, "user_email", "full").fillna(
        0, ["total_tokens_30d", "daily_average"]
    )


def top_users(usage: DataFrame, as_of: datetime, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` requesters by month-to-date tokens, breaking ties by name."""
    order = _order_by_tokens_desc("requester")
    top_requesters = (
        _month_to_date(usage, as_of, "requester").orderBy(*order).limit(limit)
    )
    return top_requesters.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def endpoint_breakdown(usage: DataFrame, as_of: datetime) -> DataFrame:
    """Return month-to-date tokens and requests per endpoint, ranked by tokens descending."""
    ranked = with_skew_safe_windows(
        _month_to_date(usage, as_of, "endpoint_name"),
        keys=[],
        order=_order_by_tokens_desc("endpoint_name"),
        running={"position": F.lit(1)},
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def explode_periods(
    df: DataFrame, date_column: str, periods: Sequence[str] = PERIOD_NAMES
) -> DataFrame:
    """Explode rows by period, adding ``period``, ``period_start`` and exclusive ``period_end``.

    Raises ``ValueError`` for an unknown period name.
    """
    day = F.col(date_column)
    bounds = [
        F.struct(
            F.lit(period.name).alias("period"),
            period.start(day).alias("period_start"),
            period.end(day).alias("period_end"),
        )
        for period in map(period_named, periods)
    ]
    return df.select("*", F.inline(F.array(*bounds)))


def period_usage(usage: DataFrame, periods: Sequence[str] = PERIOD_NAMES) -> DataFrame:
    """Aggregate each requester's tokens and requests by calendar day, week and month."""
    daily = usage_totals(with_usage_date(usage), "requester", "usage_date")
    keys = ["requester", "period", "period_start", "period_end"]
    totals = usage_totals(explode_periods(daily, "usage_date", periods), *keys)
    return totals.select(*keys, "total_tokens", "request_count")


def _month_to_date(usage: DataFrame, as_of: datetime, key: str) -> DataFrame:
    totals = usage_totals(between(usage, month_start(as_of), as_of), key)
    return totals.select(key, "total_tokens", "request_count")


def _order_by_tokens_desc(tiebreaker: str) -> list[Column]:
    return [F.desc_nulls_last("total_tokens"), F.asc_nulls_last(tiebreaker)]
