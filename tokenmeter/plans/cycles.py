"""Recurring cycles that assign budgets to new users and evaluate spend against budgets.

Each run is one state store step, so its tables and audit entries are committed atomically. The
``stage_*`` functions add one cycle's changes to a step and are shared with the streaming jobs.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div
from tokenmeter.functions.money import DOLLARS_PER_UNIT
from tokenmeter.functions.periods import lookback_start
from tokenmeter.functions.text import is_named
from tokenmeter.functions.utc import as_utc, to_micros, utc_date, utc_midnight
from tokenmeter.operators import audit
from tokenmeter.operators.budget_edits import build_default_budget_rows
from tokenmeter.operators.costs import user_costs
from tokenmeter.operators.snapshots import merge_snapshots
from tokenmeter.operators.usage import between, distinct_users, usage_totals
from tokenmeter.operators.warnings import (
    expire_warnings,
    expired_warnings,
    merge_warnings,
    new_warnings,
)
from tokenmeter.plans.decisions import stage_decisions
from tokenmeter.plans.ids import last_reserved_id
from tokenmeter.sources.folders import scratch_space
from tokenmeter.sources.schemas import (
    AUDIT_LOG,
    BUDGET_CONFIGS,
    BUDGET_WARNINGS,
    DEFAULT_BUDGETS,
    ENDPOINT_PRICES,
    GATEWAY_USAGE,
    USAGE_SNAPSHOTS,
)
from tokenmeter.sources.state import StateStore, Step

_log = logging.getLogger(__name__)

CYCLE_INTERVAL = timedelta(minutes=5)

# Progress key for the timestamp of the last completed evaluation.
EVALUATION = "evaluation"


def refresh_snapshots(
    store: StateStore,
    as_of: datetime,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
    reset_absent: bool = False,
) -> None:
    """Store each user's costs and decision at ``as_of`` without raising warnings."""
    with store.step() as step:
        costs = compute_current_costs(
            step, store.inputs.read(GATEWAY_USAGE), as_of, dollar_rate
        )
        stage_snapshots(step, costs, as_of, reset_absent)
        stage_decisions(step)


def run_user_sync(store: StateStore, as_of: datetime) -> None:
    """Copy the default budget to each user in the lookback window who has no budget."""
    with store.step() as step:
        users = distinct_users(store.inputs.read(GATEWAY_USAGE), as_of)
        append_audit(step, stage_user_sync(step, users, as_of))


def run_evaluation(
    store: StateStore,
    as_of: datetime,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
    sync_users: bool = False,
    rewind: bool = False,
) -> None:
    """Update snapshots, decisions, warnings and the audit log, and optionally sync users.

    The run is skipped if ``as_of`` equals the last evaluation time. Re-evaluating would warn users
    whose warnings just expired, so restarts would not be idempotent. An earlier ``as_of`` raises
    ``ValueError`` unless ``rewind`` is set; use it to recover from an accidental future timestamp.
    """
    with store.step() as step:
        if not rewind:
            _validate_evaluation_time(store, as_of)
        _stage_cycles(
            step, store.inputs.read(GATEWAY_USAGE), as_of, dollar_rate, sync_users
        )


def run_schedule(
    store: StateStore,
    first_tick: datetime,
    last_tick: datetime,
    interval: timedelta = CYCLE_INTERVAL,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> None:
    """Sync users and evaluate at each pending tick, using only the rows ingested by that time.

    The log is scanned once. Raises ``ValueError`` if ``last_tick`` precedes the last evaluation.
    """
    first_tick, last_tick = as_utc(first_tick), as_utc(last_tick)
    if interval <= timedelta(0) or last_tick < first_tick:
        raise ValueError(
            "the interval must be positive and the last tick not before the first"
        )
    ticks = (
        first_tick + interval * n
        for n in range((last_tick - first_tick) // interval + 1)
    )
    _validate_evaluation_time(store, last_tick)
    last_evaluated = store.time_reached(EVALUATION)
    pending_ticks = [
        tick for tick in ticks if last_evaluated is None or tick > last_evaluated
    ]
    if not pending_ticks:
        return
    with scratch_space(store.spark) as scratch:
        usage = store.inputs.read(GATEWAY_USAGE)
        tick_totals = scratch.keep(_totals_by_tick(usage, pending_ticks, interval))
        for tick_index, tick in enumerate(pending_ticks):
            with store.step() as step:
                available_usage = tick_totals.filter(F.col("tick") <= tick_index)
                _stage_cycles(step, available_usage, tick, dollar_rate, sync_users=True)


def compute_current_costs(
    step: Step, usage: DataFrame, as_of: datetime, dollar_rate: Decimal
) -> DataFrame:
    """Compute ``user_costs`` at the store's prices and materialize it for reuse within the step."""
    return step.keep(
        user_costs(usage, step.store.inputs.read(ENDPOINT_PRICES), as_of, dollar_rate)
    )


def stage_user_sync(step: Step, users: DataFrame, as_of: datetime) -> DataFrame:
    """Stage default budgets for ``users`` without a budget and return the audit entries."""
    configs = step.read(BUDGET_CONFIGS)
    defaults = step.read(DEFAULT_BUDGETS)
    new_budgets = step.keep(
        build_default_budget_rows(
            users, configs, defaults, as_of, last_reserved_id(step)
        )
    )
    step.append(BUDGET_CONFIGS, new_budgets)
    return audit.assignment_entries(new_budgets)


def stage_snapshots(
    step: Step, costs: DataFrame, as_of: datetime, reset_absent: bool = False
) -> None:
    """Merge the output of ``compute_current_costs`` into the snapshot table and stage it."""
    snapshots = merge_snapshots(step.read(USAGE_SNAPSHOTS), costs, as_of, reset_absent)
    step.replace(USAGE_SNAPSHOTS, snapshots)


def stage_warnings(step: Step, costs: DataFrame, as_of: datetime) -> list[DataFrame]:
    """Stage any new and expired warnings and return their audit entries."""
    warnings = step.read(BUDGET_WARNINGS)
    configs = step.read(BUDGET_CONFIGS)
    defaults = step.read(DEFAULT_BUDGETS)
    raised = step.keep(new_warnings(costs, configs, defaults, warnings, as_of))
    expired = expired_warnings(warnings, as_of)
    if raised.isEmpty() and expired.isEmpty():
        return []
    step.replace(
        BUDGET_WARNINGS, merge_warnings(expire_warnings(warnings, as_of), raised)
    )
    return [audit.warning_entries(raised), audit.expiry_entries(expired, as_of)]


def append_audit(step: Step, *entries: DataFrame) -> None:
    """Stage all audit entries for a step. IDs only increase, so the latest batch has the max ID."""
    if entries:
        step.append(
            AUDIT_LOG,
            audit.assign_entry_ids(step.store.read_newest(AUDIT_LOG), *entries),
        )


def _stage_cycles(
    step: Step,
    usage: DataFrame,
    as_of: datetime,
    dollar_rate: Decimal,
    sync_users: bool,
) -> None:
    """Stage evaluation and optional user sync, independent since sync keeps effective limits."""
    if step.store.time_reached(EVALUATION) == as_utc(as_of):
        _log.info("Skipping %s, which has just been evaluated", as_of)
        return
    costs = compute_current_costs(step, usage, as_of, dollar_rate)
    stage_snapshots(step, costs, as_of)
    entries = stage_warnings(step, costs, as_of)
    if sync_users:
        entries.append(
            stage_user_sync(step, costs.filter(is_named(F.col("requester"))), as_of)
        )
    append_audit(step, *entries)
    stage_decisions(step)
    step.record_time(EVALUATION, as_of)


def _validate_evaluation_time(store: StateStore, as_of: datetime) -> None:
    last_evaluated = store.time_reached(EVALUATION)
    if last_evaluated is not None and as_utc(as_of) < last_evaluated:
        raise ValueError(
            f"{as_of} is before the last evaluation at {last_evaluated}; "
            "if that was a mistake, evaluate once with rewind"
        )


def _totals_by_tick(
    usage: DataFrame, ticks: Sequence[datetime], interval: timedelta
) -> DataFrame:
    """Aggregate daily usage, grouped by the index of the earliest tick that includes each row."""
    available_at = F.greatest("event_time", "ingested_at", F.lit(ticks[0]))
    negative_offset_micros = F.unix_micros(F.lit(ticks[0])) - F.unix_micros(
        available_at
    )
    usage_in_range = between(usage, lookback_start(ticks[0]), ticks[-1])
    return usage_totals(
        usage_in_range.filter(F.col("ingested_at") <= ticks[-1]),
        (-floor_div(negative_offset_micros, to_micros(interval))).alias("tick"),
        utc_midnight(utc_date("event_time")).alias("event_time"),
        "requester",
        "endpoint_name",
    )
