"""Per-user allow/deny decisions that a gateway looks up before each prompt.

Every step that changes snapshots or limits also publishes the resulting decisions, so the table
is never stale. Users without a row are allowed.
"""

from pyspark.sql import DataFrame

from tokenmeter.functions.money import MONEY
from tokenmeter.operators.budgets import USER, filter_by_entity_type
from tokenmeter.operators.decisions import snapshot_decisions
from tokenmeter.plans.parts import bucket_id, upsert_rows
from tokenmeter.sources.schemas import (
    BUDGET_CONFIGS,
    DEFAULT_BUDGETS,
    IDENTITIES,
    USAGE_SNAPSHOTS,
    Table,
)
from tokenmeter.sources.state import StateStore, Step

BUDGET_DECISIONS = Table(
    "budget_decisions",
    f"""
    email string, allowed boolean, reason string, dollar_usage {MONEY}, dollar_limit {MONEY},
    period string
    """,
)


def publish_decisions(store: StateStore) -> None:
    """Publish a decision for every user with a snapshot, a budget or a directory entry."""
    with store.step() as step:
        stage_decisions(step)


def stage_decisions(step: Step) -> None:
    """Stage the full table, sorted so that a lookup by email reads a single row group."""
    decisions = _compute_decisions(step, step.read_staged(USAGE_SNAPSHOTS))
    inputs = step.store.inputs
    known_users = (
        filter_by_entity_type(step.read_staged(BUDGET_CONFIGS), USER)
        .select("entity_id")
        .toDF("email")
    )
    if inputs.has(IDENTITIES):
        known_users = known_users.union(inputs.read(IDENTITIES).select("email"))
    all_decisions = decisions.join(known_users.distinct(), "email", "full").fillna(
        True, ["allowed"]
    )
    step.replace(BUDGET_DECISIONS, all_decisions.orderBy("email"))


def stage_changed_decisions(step: Step, snapshots: DataFrame) -> None:
    """Stage updated decisions for only the users in ``snapshots``."""
    updates = step.keep(_compute_decisions(step, snapshots))
    upsert_rows(step, BUDGET_DECISIONS, updates, ["email"], bucket_id(step, "email"))


def _compute_decisions(step: Step, snapshots: DataFrame) -> DataFrame:
    budgets = map(step.read_staged, (BUDGET_CONFIGS, DEFAULT_BUDGETS))
    return snapshot_decisions(snapshots, *budgets)
