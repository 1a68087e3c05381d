"""Reports from the audit log."""

from pyspark.sql import DataFrame, SparkSession

from tokenmeter.operators import history
from tokenmeter.queries.common import read, read_daily_costs
from tokenmeter.sources.schemas import AUDIT_LOG, BUDGET_WARNINGS, DEFAULT_BUDGETS


def recent_audit(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the most recent audit entries."""
    return history.recent_audit(*read(spark, data_dir, AUDIT_LOG), count)


def budget_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's budget with its validity interval."""
    return history.budget_history(*read(spark, data_dir, AUDIT_LOG))


def historical_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breaches of the daily limit in effect at the time, and whether the user was warned."""
    daily_costs = read_daily_costs(spark, data_dir)
    audit, defaults = read(spark, data_dir, AUDIT_LOG, DEFAULT_BUDGETS)
    return history.historical_limit_breaches(daily_costs, audit, defaults)


def warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full warning history, including how and when each warning was resolved."""
    return history.warning_episodes(*read(spark, data_dir, AUDIT_LOG, BUDGET_WARNINGS))


def warning_audit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored warnings with missing or duplicate audit entries."""
    return history.warning_audit_gaps(
        *read(spark, data_dir, BUDGET_WARNINGS, AUDIT_LOG)
    )
