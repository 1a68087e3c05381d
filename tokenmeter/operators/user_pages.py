"""Per-user detail views for administrators."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div, sum_or_zero
from tokenmeter.functions.periods import COST_COLUMNS, LIMIT_COLUMNS, LOOKBACK_DAYS
from tokenmeter.operators.budgets import with_budget
from tokenmeter.operators.usage import (
    with_usage_date,
    filter_lookback,
    usage_totals,
    drop_null_requesters,
)


def recent_activity(
    usage: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return active days, total tokens and daily average per ``email`` in the lookback window."""
    recent_usage = with_usage_date(
        drop_null_requesters(filter_lookback(usage, as_of, days))
    )
    total = sum_or_zero("total_tokens")
    return (
        usage_totals(recent_usage, F.col("requester").alias("email"), "usage_date")
        .groupBy("email")
        .agg(
            F.count("*").alias("active_days"),
            total.alias("total_tokens_30d"),
            floor_div(total, F.count("*")).alias("daily_average"),
        )
    )


def user_details(
    users: DataFrame,
    activity: DataFrame,
    configs: DataFrame,
    defaults: DataFrame,
    snapshots: DataFrame,
    warnings: DataFrame,
) -> DataFrame:
    """Return the budget, snapshot spend, ``recent_activity`` and active warnings per ``email``.

    Unknown users get the default budget, null spend and zero activity.
    """
    requested_users = users.select("email").dropna().distinct()
    email = F.col("user_id").alias("email")
    reasons = F.array_join(F.sort_array(F.collect_list("reason")), ",").alias(
        "warning_reasons"
    )
    return (
        with_budget(requested_users, "email", configs, defaults)
        .select(
            "email", *(f"budget.{name}" for name in ("entity_type", *LIMIT_COLUMNS))
        )
        .join(snapshots.select(email, *COST_COLUMNS), "email", "left")
        .join(activity, "email", "left")
        .join(warnings.filter("is_active").groupBy(email).agg(reasons), "email", "left")
        .fillna(dict.fromkeys(activity.columns[1:], 0) | {"warning_reasons": ""})
    )
