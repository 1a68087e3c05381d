"""Token and request volume reports by user, endpoint and period."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tokenmeter.functions.periods import LOOKBACK_DAYS
from tokenmeter.operators import activity, usage
from tokenmeter.queries.common import filter_by_emails, read, read_users
from tokenmeter.queries.examples import AS_OF
from tokenmeter.sources.schemas import GATEWAY_USAGE


def top_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, count: int = 10
) -> DataFrame:
    """Return this month's top requesters by token count."""
    return usage.top_users(*read(spark, data_dir, GATEWAY_USAGE), as_of, count)


def endpoint_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this month's tokens and requests per endpoint, ranked by descending usage."""
    return usage.endpoint_breakdown(*read(spark, data_dir, GATEWAY_USAGE), as_of)


def distinct_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the distinct requesters from the last 30 days in sorted order."""
    return usage.distinct_users(*read(spark, data_dir, GATEWAY_USAGE), as_of).orderBy(
        "requester"
    )


def daily_usage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Return tokens and requests per active day, optionally filtered by user."""
    usage_log = filter_by_emails(
        *read(spark, data_dir, GATEWAY_USAGE), "requester", users
    )
    return usage.daily_usage(usage_log, as_of, days)


def usage_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Return daily usage (newest first), total and daily average per user, even if inactive."""
    daily_totals = daily_usage(spark, data_dir, as_of, days, users)
    return usage.usage_history(daily_totals, read_users(spark, data_dir, users))


def period_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's tokens and requests by calendar day, week and month."""
    return usage.period_usage(*read(spark, data_dir, GATEWAY_USAGE))


def peak_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's peak token usage in a five-minute window (the evaluation interval)."""
    return activity.peak_token_rate(*read(spark, data_dir, GATEWAY_USAGE))


def adoption_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return weekly retention and usage for each weekly cohort of new users."""
    return activity.adoption_cohorts(*read(spark, data_dir, GATEWAY_USAGE), as_of)
