"""Jobs that update the state tables. Each reads back and returns its main table after the run."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tokenmeter.operators.decisions import enrich_decisions
from tokenmeter.operators.history import cycle_entry_details
from tokenmeter.plans import admin, cycles
from tokenmeter.plans.decisions import BUDGET_DECISIONS
from tokenmeter.queries.common import create_state_store
from tokenmeter.queries.examples import AS_OF, FIRST_TICK, LAST_TICK
from tokenmeter.sources.schemas import (
    AUDIT_LOG,
    BUDGET_CONFIGS,
    BUDGET_WARNINGS,
    DEFAULT_BUDGETS,
    SESSION_MAPPINGS,
    USAGE_SNAPSHOTS,
)


def usage_snapshot_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the costs in the snapshot table used by budget checks."""
    store = create_state_store(spark, data_dir)
    cycles.refresh_snapshots(store, as_of)
    return store.read(USAGE_SNAPSHOTS)


def evaluation_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store snapshots, raise and expire warnings, and write audit entries; return the warnings."""
    store = create_state_store(spark, data_dir)
    cycles.run_evaluation(store, as_of)
    return store.read(BUDGET_WARNINGS)


def decision_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply all pending changes, sync users and evaluate; return the published decisions."""
    store = create_state_store(spark, data_dir)
    admin.run_decision_cycle(store, as_of)
    tables = (BUDGET_DECISIONS, BUDGET_CONFIGS, DEFAULT_BUDGETS, BUDGET_WARNINGS)
    return enrich_decisions(*map(store.read, tables))


def user_sync_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign the default budget to recently active users who have none; return the budgets."""
    store = create_state_store(spark, data_dir)
    cycles.run_user_sync(store, as_of)
    return store.read(BUDGET_CONFIGS)


def cycle_audit_entries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one user sync and one evaluation; return the audit entries that they append."""
    store = create_state_store(spark, data_dir)
    cycles.run_evaluation(store, as_of, sync_users=True)
    return cycle_entry_details(store.read_written(AUDIT_LOG))


def scheduled_cycles(
    spark: SparkSession,
    data_dir: str,
    first_tick: datetime = FIRST_TICK,
    last_tick: datetime = LAST_TICK,
    interval: timedelta = cycles.CYCLE_INTERVAL,
) -> DataFrame:
    """Sync users and evaluate at every tick, preserving state; return the final warnings."""
    store = create_state_store(spark, data_dir)
    cycles.run_schedule(store, first_tick, last_tick, interval)
    return store.read(BUDGET_WARNINGS)


def save_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and audit the pending budget edits; return the budgets."""
    store = create_state_store(spark, data_dir)
    admin.apply_budget_saves(store)
    return store.read(BUDGET_CONFIGS)


def delete_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and audit the pending deletions, rejecting unknown IDs; return the budgets."""
    store = create_state_store(spark, data_dir)
    admin.apply_budget_deletions(store)
    return store.read(BUDGET_CONFIGS)


def set_default_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save pending defaults and apply the latest to all non-custom budgets; return the budgets."""
    store = create_state_store(spark, data_dir)
    admin.apply_default_budgets(store)
    return store.read(BUDGET_CONFIGS)


def resolve_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and audit the pending manual resolutions; return the warnings."""
    store = create_state_store(spark, data_dir)
    admin.apply_warning_resolutions(store)
    return store.read(BUDGET_WARNINGS)


def register_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending session registrations; return the session-to-user mappings."""
    store = create_state_store(spark, data_dir)
    admin.apply_session_registrations(store)
    return store.read(SESSION_MAPPINGS).select(*SESSION_MAPPINGS.required.names)
