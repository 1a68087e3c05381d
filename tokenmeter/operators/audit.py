"""Build audit log entries for each type of change. Ids are assigned in a separate step."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.periods import PERIODS
from tokenmeter.functions.text import json_object
from tokenmeter.functions.utc import as_utc
from tokenmeter.operators.requests import (
    DELETE_BUDGET,
    RESOLVE_WARNING,
    SAVE_BUDGET,
    SAVE_DEFAULT_BUDGET,
)
from tokenmeter.operators.upserts import with_new_ids

# Actions logged by the scheduled cycles. Change requests use their operation name as the action.
ADD_WARNING = "add_warning"
AUTO_ASSIGN_BUDGET = "auto_assign_budget"

# Source recorded for budgets created by the user sync.
SYNC_SOURCE = "ai_gateway_sync"


def warning_entries(new_warnings: DataFrame) -> DataFrame:
    """Return one audit entry per raised warning."""
    details = json_object(
        reason=F.col("reason"), usage=F.col("dollar_usage"), limit=F.col("dollar_limit")
    )
    return _build_entries(
        new_warnings, ADD_WARNING, F.col("user_id"), details, F.col("enforced_at")
    )


def expiry_entries(expired: DataFrame, as_of: datetime) -> DataFrame:
    """Return one audit entry per warning that expires at ``as_of``."""
    details = json_object(reason=F.col("reason"))
    return _build_entries(
        expired, RESOLVE_WARNING, F.col("user_id"), details, F.lit(as_utc(as_of))
    )


def assignment_entries(new_budgets: DataFrame) -> DataFrame:
    """Return one audit entry per budget created by the user sync."""
    details = json_object(source=F.lit(SYNC_SOURCE))
    return _build_entries(
        new_budgets,
        AUTO_ASSIGN_BUDGET,
        F.col("entity_id"),
        details,
        F.col("created_at"),
    )


def resolution_entries(requests: DataFrame) -> DataFrame:
    """Return one audit entry per request to resolve a warning, whether or not the warning exists."""
    details = json_object(warning_id=F.col("warning_id"))
    return _build_entries(
        requests, RESOLVE_WARNING, None, details, F.col("received_at")
    )


def save_entries(saves: DataFrame) -> DataFrame:
    """Return one audit entry per saved budget."""
    details = json_object(**_limits_by_period())
    return _build_entries(
        saves, SAVE_BUDGET, F.col("entity_id"), details, F.col("received_at")
    )


def deletion_entries(deletions: DataFrame) -> DataFrame:
    """Return one audit entry per deleted budget."""
    return _build_entries(
        deletions, DELETE_BUDGET, F.col("entity_id"), None, F.col("received_at")
    )


def default_entries(requests: DataFrame) -> DataFrame:
    """Return one audit entry per saved default, given the output of ``with_propagated_counts``."""
    details = json_object(
        **_limits_by_period(), propagated_count=F.col("propagated_count")
    )
    return _build_entries(
        requests, SAVE_DEFAULT_BUDGET, None, details, F.col("received_at")
    )


def assign_entry_ids(audit: DataFrame, *entries: DataFrame) -> DataFrame:
    """Union the entries and assign unique ids, returning the rows to append to ``audit``."""
    combined = reduce(DataFrame.unionByName, entries)
    return with_new_ids(combined, audit, combined.columns).select(*audit.columns)


def _build_entries(
    changes: DataFrame,
    action: str,
    user: Column | None,
    details: Column | None,
    created_at: Column,
) -> DataFrame:
    """Build one audit entry per change.

    The ``origin`` hash spreads identical entries from different changes across tasks to avoid skew.
    """
    return changes.select(
        F.lit(action).alias("action"),
        F.lit(user).cast("string").alias("user_id"),
        F.lit(details).cast("string").alias("details"),
        created_at.alias("created_at"),
        F.xxhash64(*changes.columns).alias("origin"),
    )


def _limits_by_period() -> dict[str, Column]:
    return {period.name: F.col(period.limit_column) for period in PERIODS}
