"""Tests for user sync and evaluation across multiple runs, interruptions and restarts."""

import json
import re
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from tests import sequential
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    NOW,
    OVER_BUDGET,
    make_arrow_table,
    at,
    make_budget,
    default,
    reopen_store,
    request,
    snapshot,
    warning,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tokenmeter.plans import cycles
from tokenmeter.plans.decisions import BUDGET_DECISIONS
from tokenmeter.queries import limits, maintenance
from tokenmeter.queries.examples import FIRST_TICK
from tokenmeter.sources.schemas import (
    AUDIT_LOG,
    BUDGET_CONFIGS,
    BUDGET_WARNINGS,
    USAGE_SNAPSHOTS,
)
from tokenmeter.sources.state import StateStore, Step
from tokenmeter.sources.tables import Tables

CYCLE_INTERVAL = timedelta(minutes=5)


def read_audit_trail(store: StateStore) -> list[tuple]:
    entries = collect_sorted_rows(
        store.read(AUDIT_LOG), "created_at", "action", "user_id", "details", "id"
    )
    assert len({entry[-1] for entry in entries}) == len(entries)
    return [
        (action, user, json.loads(details)) for _, action, user, details, _ in entries
    ]


def test_evaluation_stores_snapshots_warnings_and_audit_entries(store_of):
    store = store_of(**OVER_BUDGET)
    cycles.run_evaluation(store, NOW)
    assert collect_sorted_rows(
        store.read(USAGE_SNAPSHOTS), "user_id", "dollar_cost_1d"
    ) == [("ann", 7)]
    assert collect_sorted_rows(store.read(BUDGET_WARNINGS), "expires_at") == [
        (at("2024-01-26"),)
    ]
    details = {"reason": "daily_limit", "usage": 7, "limit": 5}
    assert read_audit_trail(store) == [("add_warning", "ann", details)]


def test_expired_warning_delays_next_warning_by_one_cycle(store_of):
    store = store_of(
        **OVER_BUDGET, budget_warnings=[warning(4, "ann", at("2024-01-25"))]
    )
    states = []
    for as_of in (NOW, NOW, NOW + CYCLE_INTERVAL):
        cycles.run_evaluation(store, as_of)
        states += collect_sorted_rows(
            store.read(BUDGET_WARNINGS), "id", "is_active", "resolved_at"
        )
    assert states == [(4, False, NOW), (4, False, NOW), (4, True, NOW)]
    assert [action for action, _, _ in read_audit_trail(store)] == [
        "resolve_warning",
        "add_warning",
    ]


@pytest.mark.parametrize("job", [cycles.run_evaluation, cycles.run_user_sync])
def test_cycle_is_audited_once_after_interruption_and_rerun(
    store_of, stop_before_step, job
):
    store = store_of(**OVER_BUDGET)
    stop_before_step(1)
    with pytest.raises(InterruptedError):
        job(store, NOW)
    assert read_audit_trail(reopen_store(store)) == []
    job(reopen_store(store), NOW)
    job(reopen_store(store), NOW)
    assert len(read_audit_trail(reopen_store(store))) == 1


def test_unreadable_table_fails_cycle_without_changing_state(spark, store_of, tmp_path):
    valid_store = store_of(**OVER_BUDGET)
    inputs = Tables(
        spark, {**valid_store.inputs.locations, "audit_log": f"{tmp_path}/nowhere"}
    )
    with pytest.raises(AnalysisException):
        cycles.run_evaluation(StateStore(inputs, valid_store.folder), NOW)
    assert reopen_store(valid_store).read(USAGE_SNAPSHOTS).isEmpty()


def test_dry_run_reads_existing_state_without_modifying_it(spark, store_of):
    store = store_of(**OVER_BUDGET)
    cycles.run_user_sync(store, NOW)
    dry_run_df = maintenance.user_sync_cycle(spark, store.folder, NOW + CYCLE_INTERVAL)
    assert collect_sorted_rows(dry_run_df, "entity_id", "created_at") == [("ann", NOW)]
    assert len(read_audit_trail(reopen_store(store))) == 1


def test_default_budget_without_limits_is_not_assigned(store_of):
    store = store_of(
        gateway_usage=[request("ann")], default_budgets=[default(1, 5), default(2)]
    )
    cycles.run_user_sync(store, NOW)
    assert store.read(BUDGET_CONFIGS).isEmpty()


def test_user_sync_ignores_group_budget_with_same_name(store_of):
    store = store_of(
        **OVER_BUDGET, budget_configs=[make_budget(1, "ann", entity_type="group")]
    )
    cycles.run_user_sync(store, NOW)
    assert read_audit_trail(store) == [
        ("auto_assign_budget", "ann", {"source": "ai_gateway_sync"})
    ]


@pytest.mark.parametrize(("reset_absent", "cost"), [(False, 99), (True, 0)])
def test_absent_user_snapshot_is_retained_unless_reset(store_of, reset_absent, cost):
    existing_snapshots = [snapshot(1, "ann", 1), snapshot(2, "gone", 99)]
    store = store_of(**OVER_BUDGET, usage_snapshots=existing_snapshots)
    cycles.refresh_snapshots(store, NOW, reset_absent=reset_absent)
    assert collect_sorted_rows(store.read(USAGE_SNAPSHOTS), "id", "dollar_cost_1d") == [
        (1, 7),
        (2, cost),
    ]


def test_schedule_matches_sequential_reference(spark, store_of, tmp_path):
    tables = generate_edge_case_tables(2)
    store_of(**tables)
    warnings = {
        (row["user_id"], row["reason"]): row for row in tables["budget_warnings"]
    }
    for tick_index in range(4):
        sequential.evaluate_warnings(
            tables, warnings, FIRST_TICK + tick_index * CYCLE_INTERVAL
        )
    expected = make_arrow_table(BUDGET_WARNINGS, warnings.values()).drop_columns("id")
    assert_same_rows(
        maintenance.scheduled_cycles(spark, f"{tmp_path}/tables").drop("id"), expected
    )


def test_tick_broadcasts_only_price_table(store_of, monkeypatch, capsys):
    def wrap_with_explain(method):
        def run_and_explain(step, *args):
            df = args[-1]
            df.collect()
            df.explain()
            return method(step, *args)

        return run_and_explain

    for name in ("keep", "replace", "append"):
        monkeypatch.setattr(Step, name, wrap_with_explain(getattr(Step, name)))
    store = store_of(
        **OVER_BUDGET,
        budget_configs=[make_budget(1, "bob", 5)],
        usage_snapshots=[snapshot(1, "bob", 9)],
        budget_warnings=[warning(1, "bob", NOW)],
    )
    cycles.run_schedule(store, NOW, NOW)
    broadcast_join_keys = re.findall(
        r"Broadcast\w+Join \[?(\w+)", capsys.readouterr().out
    )
    assert set(broadcast_join_keys) == {"endpoint_name"}
    warning_states = collect_sorted_rows(
        store.read(BUDGET_WARNINGS), "user_id", "is_active"
    )
    assert warning_states == [("ann", True), ("bob", False)]


def test_interrupted_schedule_resumes_at_first_incomplete_tick(
    store_of, stop_before_step
):
    late_request = request("bob", ingested_at=NOW + CYCLE_INTERVAL)
    tables = OVER_BUDGET | {"gateway_usage": [request("ann"), late_request]}
    store = store_of(**tables, budget_warnings=[warning(4, "ann", NOW)])
    stop_before_step(2)
    with pytest.raises(InterruptedError):
        cycles.run_schedule(store, NOW, NOW + CYCLE_INTERVAL)
    store = reopen_store(store)
    assert store.time_reached(cycles.EVALUATION) == NOW
    cycles.run_schedule(store, NOW, NOW + CYCLE_INTERVAL)
    assert collect_sorted_rows(
        store.read(AUDIT_LOG), "created_at", "action", "user_id"
    ) == [
        (NOW, "auto_assign_budget", "ann"),
        (NOW, "resolve_warning", "ann"),
        (NOW + CYCLE_INTERVAL, "add_warning", "ann"),
        (NOW + CYCLE_INTERVAL, "add_warning", "bob"),
        (NOW + CYCLE_INTERVAL, "auto_assign_budget", "bob"),
    ]


@pytest.mark.parametrize(
    ("last_tick", "interval"),
    [(NOW - CYCLE_INTERVAL, CYCLE_INTERVAL), (NOW, timedelta(0))],
)
def test_schedule_rejects_reversed_range_or_zero_interval(
    store_of, last_tick, interval
):
    with pytest.raises(ValueError, match="interval must be positive"):
        cycles.run_schedule(store_of(), NOW, last_tick, interval)


def test_time_before_last_evaluation_is_rejected_without_rewind(store_of):
    store = store_of(**OVER_BUDGET)
    cycles.run_evaluation(store, at("2042-01-25"))
    with pytest.raises(ValueError, match="before the last evaluation at 2042"):
        cycles.run_evaluation(store, NOW)
    with pytest.raises(ValueError, match="before the last evaluation at 2042"):
        cycles.run_schedule(store, NOW, NOW + CYCLE_INTERVAL)
    cycles.run_evaluation(store, NOW, rewind=True)
    assert collect_sorted_rows(store.read(BUDGET_WARNINGS), "user_id") == [("ann",)]
    assert store.time_reached(cycles.EVALUATION) == NOW


def test_cycle_publishes_decisions_for_users_with_and_without_identities(
    spark, store_of
):
    store = store_of(**OVER_BUDGET, identities=[{"email": "idle"}])
    cycles.run_evaluation(store, NOW)
    published = collect_sorted_rows(store.read(BUDGET_DECISIONS), "email", "allowed")
    assert published == [("ann", False), ("idle", True)]
    assert collect_sorted_rows(limits.check_budget(spark, store.folder), "email") == [
        ("idle",)
    ]
    decisions_df = limits.check_budget(spark, store.folder, ["ann", "stranger"])
    assert collect_sorted_rows(decisions_df, "email", "allowed") == [
        ("ann", False),
        ("stranger", True),
    ]
