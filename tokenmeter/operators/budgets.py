"""Resolve the effective budget for each user.

A user's own ``user`` row overrides the default entirely, so null limits mean "unlimited". All other
users fall back to the current default. ``group`` rows never apply to a user.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.literals import struct_literal
from tokenmeter.functions.periods import LIMIT_COLUMNS, lookback_start
from tokenmeter.functions.text import normalize_name
from tokenmeter.functions.utc import as_utc
from tokenmeter.operators.joins import force_sort_merge_join

USER, GROUP, DEFAULT = "user", "group", "default"

BUDGET_KEY = ("entity_type", "entity_id")


def latest_default(defaults: DataFrame) -> DataFrame:
    """Return the current default, if any: the row with the highest id, regardless of timestamp."""
    return defaults.orderBy(F.desc("id")).limit(1)


def current_default_literal(defaults: DataFrame) -> Column:
    """Return ``latest_default`` as a struct literal, or null if there is no default.

    The row is collected eagerly so that query plans contain a constant instead of a join.
    """
    return struct_literal(latest_default(defaults).first(), defaults.schema)


def filter_by_entity_type(configs: DataFrame, entity_type: str) -> DataFrame:
    """Return the budget rows for the given entity type (user or group)."""
    return configs.filter(F.col("entity_type") == entity_type)


def with_budget(
    df: DataFrame, user_column: str, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Add a ``budget`` struct with each user's effective budget, or null if there is none."""
    user_budgets = filter_by_entity_type(configs, USER).select(
        F.col("entity_id").alias(user_column),
        F.struct(
            "entity_type",
            F.col("id").alias("budget_id"),
            *LIMIT_COLUMNS,
            "is_custom",
            "updated_at",
        ).alias("budget"),
    )
    default = current_default_literal(defaults)
    fallback = F.struct(
        F.lit(DEFAULT).alias("entity_type"),
        default["id"].alias("budget_id"),
        *(default[name].alias(name) for name in LIMIT_COLUMNS),
        F.lit(False).alias("is_custom"),
        default["updated_at"].alias("updated_at"),
    )
    budget = F.coalesce("budget", F.when(default.isNotNull(), fallback))
    return df.join(user_budgets, user_column, "left").select(
        *df.columns, budget.alias("budget")
    )


def with_limits(
    df: DataFrame, user_column: str, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Add each user's three effective limits, which are all null if there is no budget."""
    limits = (f"budget.{name}" for name in LIMIT_COLUMNS)
    return with_budget(df, user_column, configs, defaults).select(*df.columns, *limits)


def effective_budgets(
    users: DataFrame, configs: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Return the effective budget for each ``email`` in ``users``, omitting users without one."""
    resolved = with_budget(users.select("email"), "email", configs, defaults)
    return resolved.filter(F.col("budget").isNotNull()).select("email", "budget.*")


def unbudgeted_users(users: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the rows of ``users`` whose ``requester`` has no budget row of their own."""
    budgeted = filter_by_entity_type(configs, USER).select(
        F.col("entity_id").alias("requester")
    )
    return users.join(force_sort_merge_join(budgeted), "requester", "left_anti")


def list_budgets(configs: DataFrame) -> DataFrame:
    """Return all budgets, labelled ``Unlimited`` (no limits set), ``Custom`` or ``Default``."""
    label = (
        F.when(F.coalesce(*LIMIT_COLUMNS).isNull(), "Unlimited")
        .when(F.col("is_custom"), "Custom")
        .otherwise("Default")
    )
    return configs.select("id", *BUDGET_KEY, *LIMIT_COLUMNS, label.alias("label"))


def dormant_budgets(
    configs: DataFrame, usage: DataFrame, identities: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the budgets of users with no requests in the lookback window, with diagnostic columns.

    ``similar_requester`` is an active user whose name differs only by case or surrounding spaces.
    """
    last_requests = (
        usage.filter(F.col("event_time") <= as_utc(as_of))
        .groupBy(F.col("requester").alias("entity_id"))
        .agg(F.max("event_time").alias("last_request_at"))
        .filter(F.col("entity_id").isNotNull())
    )
    is_active = F.col("last_request_at") >= lookback_start(as_of)
    active_names = (
        last_requests.filter(is_active)
        .groupBy(normalize_name("entity_id").alias("spelling"))
        .agg(F.min("entity_id").alias("similar_requester"))
    )
    directory = identities.select(
        F.col("email").alias("entity_id"), F.lit(True).alias("is_listed")
    )
    return (
        filter_by_entity_type(configs, USER)
        .join(last_requests, "entity_id", "left")
        .filter(~is_active.eqNullSafe(True))
        .join(directory, "entity_id", "left")
        .join(
            active_names,
            normalize_name("entity_id").eqNullSafe(F.col("spelling")),
            "left",
        )
        .select(
            "id",
            "entity_id",
            "last_request_at",
            F.col("is_listed").isNotNull().alias("in_directory"),
            "similar_requester",
        )
    )
