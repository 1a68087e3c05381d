"""Directory group operators: admin membership, group budget status and fair-share limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div, sum_or_zero
from tokenmeter.functions.limits import first_violation
from tokenmeter.functions.money import from_cents, sum_dollars, to_cents
from tokenmeter.functions.periods import COST_COLUMNS, LIMIT_COLUMNS, MONTHLY
from tokenmeter.operators.budgets import GROUP, filter_by_entity_type
from tokenmeter.operators.skew import with_skew_safe_windows

# Members of this group are always administrators, regardless of configuration.
BUILT_IN_ADMIN_GROUP = "admins"


def parse_group_list(setting: str) -> list[str]:
    """Parse comma-separated group names, trimming whitespace and dropping empty entries."""
    return [name for name in map(str.strip, setting.split(",")) if name]


def flag_admins(identities: DataFrame, admin_groups: Sequence[str] = ()) -> DataFrame:
    """Return directory users with an ``is_admin`` flag. For reporting only, not access control."""
    in_admin_group = F.arrays_overlap(
        "groups", F.lit([BUILT_IN_ADMIN_GROUP, *admin_groups])
    )
    is_admin = F.coalesce(in_admin_group, F.lit(False))
    return identities.select("email", "display_name", is_admin.alias("is_admin"))


def member_costs(identities: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row per group and member with their ``user_costs``, null if they have no usage.

    Costs are joined before exploding the groups, so the join key is the user and cannot be skewed.
    """
    spend = costs.select(F.col("requester").alias("email"), *COST_COLUMNS)
    return identities.join(spend, "email", "left").select(
        F.explode(F.array_distinct("groups")).alias("group_name"), *COST_COLUMNS
    )


def group_budget_status(members: DataFrame, configs: DataFrame) -> DataFrame:
    """Check group budgets against summed ``member_costs``. Members count in full in each group."""
    spend = members.groupBy("group_name").agg(
        F.count("*").alias("member_count"),
        *(sum_dollars(name).alias(name) for name in COST_COLUMNS),
    )
    measures = ["member_count", *COST_COLUMNS]
    status = (
        _group_limits(configs).join(spend, "group_name", "left").fillna(0, measures)
    )
    return status.select(
        "group_name", *measures, first_violation()["reason"].alias("reason")
    )


def fair_share_limits(members: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute the highest uniform per-member limit that keeps each group within its monthly budget.

    Uses max-min fairness: demands are met in ascending order until an equal share of the remaining
    budget cannot cover the next demand. ``member_limit`` is null if the group needs no cap.
    """
    budget = to_cents(F.col(MONTHLY.limit_column))
    budgets = (
        _group_limits(configs)
        .filter(budget >= 0)
        .select("group_name", budget.alias("budget"))
    )
    demand = F.greatest(to_cents(F.col(MONTHLY.cost_column)), F.lit(0))
    demands = members.groupBy("group_name", demand.alias("demand")).agg(
        F.count("*").alias("members")
    )

    # Union the budget in as an extra row per group to avoid joining on a hot key.
    demand_levels = demands.unionByName(budgets, allowMissingColumns=True).fillna(
        0, ["members"]
    )
    level_demand = F.coalesce(F.col("demand") * F.col("members"), F.lit(0))
    running_totals = with_skew_safe_windows(
        demand_levels,
        keys=["group_name"],
        order=["demand"],
        running={"asked_so_far": level_demand, "members_so_far": F.col("members")},
        totals={"group_budget": F.col("budget"), "group_size": F.col("members")},
    )
    remaining_budget = F.col("group_budget") - F.col("asked_so_far") + level_demand
    remaining_members = F.col("group_size") - F.col("members_so_far") + F.col("members")
    over_budget_demand = F.when(
        F.col("demand") * remaining_members > remaining_budget, F.col("demand")
    )
    capped_members = F.min_by(remaining_members, over_budget_demand)
    member_limit = floor_div(
        F.min_by(remaining_budget, over_budget_demand), capped_members
    )
    return (
        running_totals.filter(F.col("group_budget").isNotNull())
        .groupBy("group_name")
        .agg(
            from_cents(sum_or_zero(level_demand)).alias("total_demand"),
            from_cents(member_limit).alias("member_limit"),
            F.coalesce(capped_members, F.lit(0)).alias("capped_members"),
        )
    )


def _group_limits(configs: DataFrame) -> DataFrame:
    return filter_by_entity_type(configs, GROUP).select(
        F.col("entity_id").alias("group_name"), *LIMIT_COLUMNS
    )
