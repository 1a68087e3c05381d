"""Evaluate spend against budget limits to produce allow/deny decisions and utilization reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.limits import (
    first_violation,
    period_usage_struct,
    limit_violations,
)
from tokenmeter.functions.money import MONEY, to_cents
from tokenmeter.functions.periods import (
    COST_COLUMNS,
    DAILY,
    LIMIT_COLUMNS,
    MONTHLY,
    PERIODS,
)
from tokenmeter.operators.budgets import DEFAULT, USER, with_budget, with_limits
from tokenmeter.operators.joins import force_sort_merge_join
from tokenmeter.operators.usage import drop_null_requesters

# Utilization percentages at which the dashboard shows a warning and marks a limit as exhausted.
WARNING_PERCENT, EXHAUSTED_PERCENT = 75, 100


def budget_status(budgets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join ``effective_budgets`` limits to snapshot costs, which are null without a snapshot."""
    costs = snapshots.select(F.col("user_id").alias("email"), *COST_COLUMNS)
    return budgets.select("email", *LIMIT_COLUMNS).join(costs, "email", "left")


def check_budget(
    users: DataFrame, snapshots: DataFrame, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Return ``snapshot_decisions`` for ``users`` by email, allowing those without a snapshot."""
    return lookup_decisions(users, snapshot_decisions(snapshots, configs, defaults))


def lookup_decisions(users: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join ``users`` to ``decisions`` on ``email``. Unmatched users are allowed."""
    return (
        users.select("email").join(decisions, "email", "left").fillna(True, ["allowed"])
    )


def enrich_decisions(
    decisions: DataFrame, configs: DataFrame, defaults: DataFrame, warnings: DataFrame
) -> DataFrame:
    """Add ``budget_source`` and the user's active ``warning_count`` to each decision."""
    budget = F.col("budget")
    email = F.col("user_id").alias("email")
    budget_source = (
        F.when(budget["entity_type"] == DEFAULT, DEFAULT)
        .when(budget["is_custom"], "custom")
        .when(budget["entity_type"] == USER, "copy")
    )
    return (
        with_budget(decisions, "email", configs, defaults)
        .join(warnings.filter("is_active").groupBy(email).count(), "email", "left")
        .select(
            *decisions.columns,
            budget_source.alias("budget_source"),
            F.zeroifnull("count").alias("warning_count"),
        )
    )


def snapshot_decisions(
    snapshots: DataFrame, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Determine from each user's snapshot whether their next prompt is allowed.

    A denial reports the first violated limit. An approval reports the longest period that has a
    limit, falling back to the monthly spend with a limit of 0. Users without a budget are allowed,
    with null detail columns.
    """
    spend = snapshots.select(F.col("user_id").alias("email"), *COST_COLUMNS)
    limit_cols = (f"budget.{name}" for name in LIMIT_COLUMNS)
    status = with_budget(
        spend, "email", force_sort_merge_join(configs), defaults
    ).select("*", *limit_cols)
    approval = F.coalesce(
        *(
            F.when(F.isnotnull(period.limit_column), period_usage_struct(period))
            for period in PERIODS[::-1]
        ),
        period_usage_struct(MONTHLY).withField("dollar_limit", F.lit(0).cast(MONEY)),
    ).withField("reason", F.lit(None).cast("string"))
    decision = F.when(F.isnotnull("budget"), F.coalesce(first_violation(), approval))
    return status.withColumn("decision", decision).select(
        "email",
        F.col("decision.reason").isNull().alias("allowed"),
        "decision.reason",
        "decision.dollar_usage",
        "decision.dollar_limit",
        "decision.period",
    )


def budget_violations(
    costs: DataFrame, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Return all limit violations in ``user_costs``, numbered per user from daily to monthly."""
    status = with_limits(drop_null_requesters(costs), "requester", configs, defaults)
    violations = status.select(
        "requester", F.posexplode(limit_violations()).alias("index", "violation")
    )
    return violations.select(
        "requester",
        "violation.reason",
        "violation.dollar_usage",
        "violation.dollar_limit",
        (F.col("index") + 1).alias("position"),
    )


def has_reached_threshold(
    percent: Column | int, usage: Column, limit: Column
) -> Column:
    """Check if ``usage`` is at least ``percent``% of a non-zero ``limit``, without rounding."""
    excess = usage * 100 - limit * percent
    return F.when(limit > 0, excess >= 0).otherwise(excess <= 0)


def budget_utilization(status: DataFrame) -> DataFrame:
    """Unpivot ``budget_status`` to one row per user and period with utilization and status.

    At exactly 100% the status is already ``Over Budget``, although enforcement still allows
    requests.
    """
    period_structs = [
        F.struct(
            F.lit(period.name).alias("period"),
            F.col(period.cost_column).alias("dollar_usage"),
            F.col(period.limit_column).alias("dollar_limit"),
        )
        for period in PERIODS
    ]
    usage = F.col("dollar_usage")
    limit = F.col("dollar_limit")
    percent_used = F.try_divide(to_cents(usage) * 100.0, to_cents(limit))
    is_exhausted = usage.isNotNull() & (
        (limit == 0) | has_reached_threshold(EXHAUSTED_PERCENT, usage, limit)
    )
    status_label = (
        F.when(limit.isNull(), "No Limit")
        .when(is_exhausted, "Over Budget")
        .when(has_reached_threshold(WARNING_PERCENT, usage, limit), "Warning")
        .otherwise("On Track")
    )
    return status.select("email", F.inline(F.array(*period_structs))).withColumns(
        {
            "percent_used": percent_used,
            "percent_capped": F.when(is_exhausted, float(EXHAUSTED_PERCENT)).otherwise(
                percent_used
            ),
            "status": status_label,
        }
    )


def reached_thresholds(
    daily_spend: DataFrame, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Return the thresholds reached by each ``daily_costs`` row with a positive daily limit."""
    limit = F.col(DAILY.limit_column)
    return (
        with_limits(daily_spend, "requester", configs, defaults)
        .withColumn(
            "threshold_percent", F.explode(F.lit([WARNING_PERCENT, EXHAUSTED_PERCENT]))
        )
        .filter(
            (limit > 0)
            & has_reached_threshold(
                F.col("threshold_percent"), F.col("dollar_cost"), limit
            )
        )
        .select(
            "requester", "usage_date", "threshold_percent", limit.alias("dollar_limit")
        )
    )


def snapshot_drift(
    snapshots: DataFrame, costs: DataFrame, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Compare each user's snapshot-based decision with the decision from fresh ``user_costs``."""
    stored_costs = snapshots.select("user_id", F.struct(*COST_COLUMNS).alias("stored"))
    fresh_costs = drop_null_requesters(costs).select(
        F.col("requester").alias("user_id"), F.struct(*COST_COLUMNS).alias("fresh")
    )
    joined = with_limits(
        stored_costs.join(fresh_costs, "user_id", "full"), "user_id", configs, defaults
    )
    for side in ("stored", "fresh"):
        joined = joined.withColumns(
            {name: F.col(side)[name] for name in COST_COLUMNS}
        ).withColumn(
            f"{side}_reason", F.when(F.isnotnull(side), first_violation()["reason"])
        )
    was_blocked = F.isnotnull("stored_reason")
    is_over_limit = F.isnotnull("fresh_reason")
    verdict = (
        F.when(was_blocked & ~is_over_limit, "wrongly_blocked")
        .when(is_over_limit & ~was_blocked, "wrongly_allowed")
        .otherwise("agrees")
    )
    return joined.select(
        "user_id",
        F.col("stored.dollar_cost_30d").alias("stored_cost_30d"),
        F.col("fresh.dollar_cost_30d").alias("fresh_cost_30d"),
        "stored_reason",
        "fresh_reason",
        verdict.alias("verdict"),
    )
