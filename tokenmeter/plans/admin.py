"""Jobs that apply change requests to the budget, warning and session tables.

Each processed request is recorded as applied or rejected in the same step as its changes. Later
runs skip recorded requests, so jobs are idempotent: restarting, or rerunning after new requests
arrive, never applies or audits anything twice. Late-arriving requests are compared with the
processed ones, so they never override a request with a higher ``seq``.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.money import DOLLARS_PER_UNIT
from tokenmeter.operators import audit, budget_edits
from tokenmeter.operators.requests import (
    DELETE_BUDGET,
    REGISTER_SESSION,
    RESOLVE_WARNING,
    SAVE_BUDGET,
    SAVE_DEFAULT_BUDGET,
    filter_applied,
    validate_requests,
    filter_by_operation,
    filter_rejected,
    drop_superseded_requests,
)
from tokenmeter.operators.sessions import merge_sessions
from tokenmeter.operators.warnings import resolve_warnings
from tokenmeter.plans.cycles import append_audit, run_evaluation
from tokenmeter.plans.decisions import (
    BUDGET_DECISIONS,
    publish_decisions,
    stage_decisions,
)
from tokenmeter.plans.ids import max_stored_id, last_reserved_id, reserve_ids
from tokenmeter.plans.parts import bucket_id, merge_partitions, unaffected_partitions
from tokenmeter.sources.schemas import (
    BUDGET_CONFIGS,
    BUDGET_WARNINGS,
    CHANGE_REQUESTS,
    DEFAULT_BUDGETS,
    SESSION_MAPPINGS,
    Table,
)
from tokenmeter.sources.state import StateStore, Step

# Both tables are partitioned by operation. An applied deletion also stores the ``entity_type`` and
# ``entity_id`` of the deleted budget.
APPLIED_REQUESTS = Table(
    "applied_requests", CHANGE_REQUESTS.ddl, bookkeeping="entity_type string"
)
REJECTED_REQUESTS = Table("rejected_requests", f"{CHANGE_REQUESTS.ddl}, cause string")

# ``created_by`` value for budgets created by the mixed-operation change feed.
BUDGET_FEED = "budget_feed"

_BUDGET_OPERATIONS = (SAVE_BUDGET, DELETE_BUDGET, SAVE_DEFAULT_BUDGET)


def run_decision_cycle(
    store: StateStore, as_of: datetime, dollar_rate: Decimal = DOLLARS_PER_UNIT
) -> None:
    """Apply budget changes and resolutions, sync users, evaluate, and publish atomically."""
    with store.steps_as_one():
        previous_folders = store.folders(BUDGET_DECISIONS)
        with store.step() as step:
            changes = store.inputs.read(CHANGE_REQUESTS)
            stage_budget_changes(step, changes, max_stored_id(step, BUDGET_CONFIGS))
        apply_warning_resolutions(store)
        run_evaluation(store, as_of, dollar_rate, sync_users=True)
        # Evaluation is skipped for a repeated ``as_of``, but new changes must still be published.
        if store.folders(BUDGET_DECISIONS) == previous_folders:
            publish_decisions(store)


def apply_budget_saves(store: StateStore) -> None:
    """Upsert budgets from ``save_budget`` requests and audit each request."""
    with store.step() as step:
        requests = get_unprocessed_requests(
            step, store.inputs.read(CHANGE_REQUESTS), SAVE_BUDGET
        )
        append_audit(step, audit.save_entries(filter_applied(requests)))
        stage_processed_requests(step, requests)
        saves = read_effective_saves(step, requests)
        configs = step.read(BUDGET_CONFIGS)
        merged = budget_edits.merge_budgets(configs, saves, last_reserved_id(step))
        step.replace(BUDGET_CONFIGS, merged)
        stage_decisions(step)


def apply_budget_deletions(store: StateStore) -> None:
    """Apply ``delete_budget`` requests and audit each deletion.

    If a save with a higher ``seq`` was already applied, the user's budget is recreated from it.
    """
    with store.step() as step:
        configs = step.read(BUDGET_CONFIGS)
        unprocessed = get_unprocessed_requests(
            step, store.inputs.read(CHANGE_REQUESTS), DELETE_BUDGET
        )
        requests = step.keep(budget_edits.validate_deletions(unprocessed, configs))
        append_audit(step, audit.deletion_entries(filter_applied(requests)))
        stage_processed_requests(step, requests)
        reserve_ids(step)
        remaining = budget_edits.delete_budgets(configs, filter_applied(requests))
        if store.folders(APPLIED_REQUESTS):
            saves = read_effective_saves(step, requests)
            remaining = budget_edits.merge_budgets(
                remaining, saves, last_reserved_id(step)
            )
        step.replace(BUDGET_CONFIGS, remaining)
        stage_decisions(step)


def apply_default_budgets(store: StateStore) -> None:
    """Apply and audit ``save_default_budget`` requests and propagate the latest default."""
    with store.step() as step:
        configs = step.read(BUDGET_CONFIGS)
        requests = get_unprocessed_requests(
            step, store.inputs.read(CHANGE_REQUESTS), SAVE_DEFAULT_BUDGET
        )
        stage_processed_requests(step, requests)
        step.replace(BUDGET_CONFIGS, stage_defaults(step, requests, configs))
        append_audit(
            step,
            audit.default_entries(
                budget_edits.with_propagated_counts(requests, configs)
            ),
        )
        stage_decisions(step)


def apply_warning_resolutions(store: StateStore) -> None:
    """Apply ``resolve_warning`` requests and audit each request."""
    with store.step() as step:
        requests = get_unprocessed_requests(
            step, store.inputs.read(CHANGE_REQUESTS), RESOLVE_WARNING
        )
        processed = read_processed_requests(step, RESOLVE_WARNING)
        latest = drop_superseded_requests(
            filter_applied(requests), filter_applied(processed), "warning_id"
        )
        step.replace(
            BUDGET_WARNINGS, resolve_warnings(step.read(BUDGET_WARNINGS), latest)
        )
        append_audit(step, audit.resolution_entries(filter_applied(requests)))
        stage_processed_requests(step, requests)


def apply_session_registrations(store: StateStore) -> None:
    """Upsert session owners from ``register_session`` requests."""
    with store.step() as step:
        stage_registrations(step, store.inputs.read(CHANGE_REQUESTS))


def stage_registrations(step: Step, changes: DataFrame) -> DataFrame:
    """Stage the session buckets affected by ``changes`` and return the applied registrations.

    Registration is idempotent and not audited, so only rejected requests are recorded.
    """
    requests = get_unprocessed_requests(step, changes, REGISTER_SESSION)
    registrations = filter_applied(requests)
    session_bucket = bucket_id(step, "session_id")

    def merge_registrations(existing: DataFrame) -> DataFrame:
        # The merge already assigns IDs above those in ``existing``.
        other_partitions = unaffected_partitions(
            step, SESSION_MAPPINGS, registrations, session_bucket
        )
        max_other_id = max_stored_id(step, SESSION_MAPPINGS, other_partitions)
        return merge_sessions(existing, registrations, max_other_id)

    step.append(REJECTED_REQUESTS, filter_rejected(requests), F.col("operation"))
    merge_partitions(
        step, SESSION_MAPPINGS, registrations, session_bucket, merge_registrations
    )
    return registrations


def stage_budget_changes(step: Step, changes: DataFrame, max_initial_id: int) -> None:
    """Stage budgets, defaults and audit entries for a mix of saves, deletions and new defaults.

    Budgets created by the feed have IDs above ``max_initial_id``, and the feed cannot delete them.
    """
    configs = step.read(BUDGET_CONFIGS)
    is_feed_created = (F.col("id") > max_initial_id) & F.col("created_by").eqNullSafe(
        BUDGET_FEED
    )
    unprocessed = get_unprocessed_requests(step, changes, *_BUDGET_OPERATIONS)
    save_requests = filter_by_operation(unprocessed, SAVE_BUDGET, SAVE_DEFAULT_BUDGET)
    delete_requests = filter_by_operation(unprocessed, DELETE_BUDGET)
    validated_deletions = budget_edits.validate_deletions(
        delete_requests, configs.filter(~is_feed_created)
    )
    requests = step.keep(
        validated_deletions.unionByName(save_requests, allowMissingColumns=True)
    )
    saves, deletions, defaults = (
        filter_by_operation(filter_applied(requests), op) for op in _BUDGET_OPERATIONS
    )
    stage_processed_requests(step, requests)

    reserve_ids(step)
    merged = budget_edits.merge_budgets(
        budget_edits.delete_budgets(stage_defaults(step, defaults, configs), deletions),
        read_effective_saves(step, requests),
        last_reserved_id(step),
        creator=BUDGET_FEED,
        made_by_saves=is_feed_created,
    )
    step.replace(BUDGET_CONFIGS, merged)
    append_audit(
        step,
        audit.save_entries(saves),
        audit.deletion_entries(deletions),
        audit.default_entries(
            budget_edits.with_propagated_counts(filter_applied(requests), configs)
        ),
    )


def read_effective_saves(step: Step, requests: DataFrame) -> DataFrame:
    """Return the processed and new saves that define the budgets of the users in ``requests``."""
    history = read_processed_requests(step, SAVE_BUDGET, DELETE_BUDGET)
    history = history.unionByName(requests, allowMissingColumns=True)
    return step.keep(budget_edits.get_effective_saves(history, requests))


def stage_defaults(step: Step, requests: DataFrame, configs: DataFrame) -> DataFrame:
    """Stage one default per request and return ``configs`` with the current default propagated."""
    if requests.isEmpty():
        return configs
    defaults = budget_edits.append_defaults(step.read(DEFAULT_BUDGETS), requests)
    step.replace(DEFAULT_BUDGETS, defaults)
    return budget_edits.propagate_default(configs, step.read_staged(DEFAULT_BUDGETS))


def get_unprocessed_requests(
    step: Step, changes: DataFrame, *operations: str
) -> DataFrame:
    """Validate the requests for ``operations`` and return those not yet processed."""
    processed = read_processed_requests(step, *operations).select("seq")
    return step.keep(
        validate_requests(changes, *operations).join(processed, "seq", "left_anti")
    )


def read_processed_requests(step: Step, *operations: str) -> DataFrame:
    """Read previously processed requests for ``operations``, with any rejection ``cause``."""
    applied = step.read(APPLIED_REQUESTS, operations)
    return applied.unionByName(
        step.read(REJECTED_REQUESTS, operations), allowMissingColumns=True
    )


def stage_processed_requests(step: Step, requests: DataFrame) -> None:
    """Stage processed requests as applied or rejected."""
    step.append(APPLIED_REQUESTS, filter_applied(requests), F.col("operation"))
    step.append(REJECTED_REQUESTS, filter_rejected(requests), F.col("operation"))
