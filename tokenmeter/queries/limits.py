"""Reports on budgets and on user and group spend against their limits."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmeter.functions.periods import LOOKBACK_DAYS
from tokenmeter.operators import (
    admission,
    blocks,
    budgets,
    decisions,
    default_impact,
    groups,
    overspend,
    snapshots,
    usage,
    user_pages,
    warnings,
)
from tokenmeter.operators.requests import SAVE_BUDGET, filter_by_operation
from tokenmeter.plans.cycles import CYCLE_INTERVAL
from tokenmeter.plans.decisions import BUDGET_DECISIONS, publish_decisions
from tokenmeter.queries.common import (
    create_state_store,
    filter_by_emails,
    read,
    read_user_costs,
    read_users,
)
from tokenmeter.queries.examples import AS_OF
from tokenmeter.sources.schemas import (
    BUDGET_CONFIGS,
    BUDGET_WARNINGS,
    CHANGE_REQUESTS,
    DEFAULT_BUDGETS,
    ENDPOINT_PRICES,
    GATEWAY_USAGE,
    IDENTITIES,
    USAGE_SNAPSHOTS,
)
from tokenmeter.sources.tables import read_table

_BUDGET_TABLES = (BUDGET_CONFIGS, DEFAULT_BUDGETS)


def check_budget(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None
) -> DataFrame:
    """Publish allow/deny decisions and return them for the given users or all directory users."""
    store = create_state_store(spark, data_dir)
    publish_decisions(store)
    return decisions.lookup_decisions(
        read_users(spark, data_dir, users), store.read(BUDGET_DECISIONS)
    )


def latest_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current default budget, if one has been saved."""
    current = budgets.latest_default(*read(spark, data_dir, DEFAULT_BUDGETS))
    return current.select(*DEFAULT_BUDGETS.required.names)


def effective_budgets(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None
) -> DataFrame:
    """Return budgets for the given users or all directory users, falling back to the default."""
    requested_users = read_users(spark, data_dir, users)
    return budgets.effective_budgets(
        requested_users, *read(spark, data_dir, *_BUDGET_TABLES)
    )


def budget_status(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None
) -> DataFrame:
    """Return each window's limit and snapshot cost for the given users or all directory users."""
    user_budgets = effective_budgets(spark, data_dir, users)
    return decisions.budget_status(
        user_budgets, *read(spark, data_dir, USAGE_SNAPSHOTS)
    )


def budget_utilization(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None
) -> DataFrame:
    """Return each limit's percent used and band for the given users or all directory users."""
    return decisions.budget_utilization(budget_status(spark, data_dir, users))


def budget_violations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every limit breached by a user's current spend."""
    costs = read_user_costs(spark, data_dir, as_of)
    return decisions.budget_violations(costs, *read(spark, data_dir, *_BUDGET_TABLES))


def list_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all budgets, each labelled unlimited, custom or default."""
    return budgets.list_budgets(*read(spark, data_dir, BUDGET_CONFIGS))


def unbudgeted_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return recently active users who have no budget and would be added by the next sync."""
    usage_log, configs = read(spark, data_dir, GATEWAY_USAGE, BUDGET_CONFIGS)
    return budgets.unbudgeted_users(usage.distinct_users(usage_log, as_of), configs)


def dormant_budgets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return user budgets whose owner has left, was never active or has a misspelled email."""
    tables = read(spark, data_dir, BUDGET_CONFIGS, GATEWAY_USAGE, IDENTITIES)
    return budgets.dormant_budgets(*tables, as_of)


def lookup_snapshots(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None
) -> DataFrame:
    """Return stored snapshots for the given users or those with pending budget edits."""
    requested_users = _read_given_or_edited_users(spark, data_dir, users)
    return snapshots.lookup_snapshots(
        *read(spark, data_dir, USAGE_SNAPSHOTS), requested_users
    )


def user_details(
    spark: SparkSession,
    data_dir: str,
    users: Sequence[str] | None = None,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return budget, spend, activity and warnings for given users or those with pending edits."""
    usage_log, *state = read(
        spark,
        data_dir,
        GATEWAY_USAGE,
        *_BUDGET_TABLES,
        USAGE_SNAPSHOTS,
        BUDGET_WARNINGS
    )
    activity = user_pages.recent_activity(
        filter_by_emails(usage_log, "requester", users), as_of, days
    )
    return user_pages.user_details(
        _read_given_or_edited_users(spark, data_dir, users), activity, *state
    )


def enforcement_replay(
    spark: SparkSession,
    data_dir: str,
    interval: timedelta = CYCLE_INTERVAL,
    budget_table: str | None = None,
    default_table: str | None = None,
) -> DataFrame:
    """Simulate budget checks every ``interval`` and return blocked users and savings per day.

    ``budget_table`` and ``default_table`` are paths that override the budgets in ``data_dir``.
    """
    budget_dfs = (
        (
            read_table(spark, table, location)
            if location
            else read(spark, data_dir, table)[0]
        )
        for table, location in zip(_BUDGET_TABLES, (budget_table, default_table))
    )
    usage_log, prices = read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES)
    return admission.replay_enforcement(usage_log, prices, *budget_dfs, interval)


def snapshot_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether each user's stored snapshot and current costs yield the same decision."""
    stored_snapshots, configs, defaults = read(
        spark, data_dir, USAGE_SNAPSHOTS, *_BUDGET_TABLES
    )
    current_costs = read_user_costs(spark, data_dir, as_of)
    return decisions.snapshot_drift(stored_snapshots, current_costs, configs, defaults)


def default_budget_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the users that each version of the default budget would block at current spend."""
    costs = read_user_costs(spark, data_dir, as_of)
    return default_impact.default_budget_impact(
        costs, *read(spark, data_dir, *_BUDGET_TABLES)
    )


def daily_limit_overspend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when users breached their daily limit and how much they spent afterward."""
    tables = read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES, *_BUDGET_TABLES)
    return overspend.daily_limit_overspend(*tables)


def blocked_until(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the date each blocked user will be unblocked, assuming no further requests."""
    tables = read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES, *_BUDGET_TABLES)
    return blocks.blocked_until(*tables, as_of)


def duplicate_charges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the cost of duplicate log rows per user and whether it causes a limit breach."""
    tables = read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES, *_BUDGET_TABLES)
    return blocks.duplicate_charges(*tables, as_of)


def active_warnings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Return active warnings, optionally filtered by user, and flag those past expiry."""
    stored_warnings = filter_by_emails(
        *read(spark, data_dir, BUDGET_WARNINGS), "user_id", users
    )
    return warnings.active_warnings(stored_warnings, as_of)


def expired_warnings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the warnings that the next evaluation would resolve."""
    return warnings.expired_warnings(*read(spark, data_dir, BUDGET_WARNINGS), as_of)


def new_warnings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the warnings that the next evaluation would raise."""
    state = read(spark, data_dir, *_BUDGET_TABLES, BUDGET_WARNINGS)
    return warnings.new_warnings(read_user_costs(spark, data_dir, as_of), *state, as_of)


def flag_admins(
    spark: SparkSession, data_dir: str, admin_groups: str = ""
) -> DataFrame:
    """Flag directory users who belong to ``admins`` or the comma-separated ``admin_groups``."""
    group_names = groups.parse_group_list(admin_groups)
    return groups.flag_admins(*read(spark, data_dir, IDENTITIES), group_names)


def group_budget_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each group's budget with the total spend of its members."""
    member_costs = _read_member_costs(spark, data_dir, as_of)
    return groups.group_budget_status(
        member_costs, *read(spark, data_dir, BUDGET_CONFIGS)
    )


def fair_share_limits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the highest uniform per-member limit that keeps each group within its monthly budget."""
    member_costs = _read_member_costs(spark, data_dir, as_of)
    return groups.fair_share_limits(
        member_costs, *read(spark, data_dir, BUDGET_CONFIGS)
    )


def _read_given_or_edited_users(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None
) -> DataFrame:
    if users is not None:
        return read_users(spark, data_dir, users)
    save_requests = filter_by_operation(
        *read(spark, data_dir, CHANGE_REQUESTS), SAVE_BUDGET
    )
    return save_requests.select(F.col("entity_id").alias("email"))


def _read_member_costs(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    costs = read_user_costs(spark, data_dir, as_of)
    return groups.member_costs(*read(spark, data_dir, IDENTITIES), costs)
