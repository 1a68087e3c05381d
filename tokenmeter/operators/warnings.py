"""Maintain the latest warning per user and reason. Only ``is_active`` determines its status."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.limits import first_violation
from tokenmeter.functions.periods import PERIODS
from tokenmeter.functions.utc import as_utc, utc_midnight
from tokenmeter.operators.budgets import with_limits
from tokenmeter.operators.joins import force_sort_merge_join
from tokenmeter.operators.upserts import update_rows, upsert
from tokenmeter.operators.usage import filter_by_users, drop_null_requesters


def active_warnings(
    warnings: DataFrame, as_of: datetime, users: DataFrame | None = None
) -> DataFrame:
    """Return active warnings with an ``expired`` flag, optionally filtered to ``users``."""
    active = filter_by_users(warnings.filter("is_active"), "user_id", users)
    return active.withColumn("expired", _is_expired(as_of)).drop("is_active")


def expired_warnings(warnings: DataFrame, as_of: datetime) -> DataFrame:
    """Return active warnings that have expired by ``as_of`` and are due to be resolved."""
    return warnings.filter(_is_expired(as_of))


def new_warnings(
    costs: DataFrame,
    configs: DataFrame,
    defaults: DataFrame,
    warnings: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build a warning for the first limit violation of each user in the ``user_costs`` output.

    A warning expires at the end of the limit's calendar period. Users with an active warning are
    skipped even if it has expired, so they cannot be warned again until the next cycle.
    """
    warned_users = warnings.filter("is_active").select("user_id")
    costs_by_user = drop_null_requesters(costs).withColumnRenamed(
        "requester", "user_id"
    )
    candidates = costs_by_user.join(
        force_sort_merge_join(warned_users), "user_id", "left_anti"
    )
    costs_with_limits = with_limits(
        candidates, "user_id", force_sort_merge_join(configs), defaults
    )
    as_of_date = F.lit(as_utc(as_of).date())
    period_end = F.coalesce(
        *(
            F.when(F.col("violation.period") == period.name, period.end(as_of_date))
            for period in PERIODS
        )
    )
    return (
        costs_with_limits.withColumn("violation", first_violation())
        .filter(F.col("violation").isNotNull())
        .select(
            "user_id",
            "violation.reason",
            "violation.dollar_usage",
            "violation.dollar_limit",
            F.lit(as_utc(as_of)).alias("enforced_at"),
            utc_midnight(period_end).alias("expires_at"),
        )
    )


def merge_warnings(warnings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``new_warnings`` as active. Reactivated warnings keep their old ``resolved_at``."""
    return upsert(
        warnings, updates.withColumn("is_active", F.lit(True)), ["user_id", "reason"]
    )


def expire_warnings(warnings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the warnings table with expired warnings marked as resolved at ``as_of``."""
    is_expired = _is_expired(as_of)
    return warnings.withColumns(
        {
            "resolved_at": F.when(is_expired, F.lit(as_utc(as_of))).otherwise(
                F.col("resolved_at")
            ),
            "is_active": F.when(is_expired, False).otherwise(F.col("is_active")),
        }
    )


def resolve_warnings(warnings: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve each ``warning_id`` at the time of its latest request, even if already inactive."""
    resolutions = requests.groupBy(F.col("warning_id").alias("id")).agg(
        F.max_by("received_at", "seq").alias("resolved_at"),
        F.lit(False).alias("is_active"),
    )
    return update_rows(warnings, resolutions, ["id"])


def _is_expired(as_of: datetime) -> Column:
    return F.col("is_active") & (F.col("expires_at") <= as_utc(as_of))
