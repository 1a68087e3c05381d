"""Tests for the side effects of change requests: audit entries, rejected requests and defaults."""

import json

import pytest

from tests.builders import (
    NOW,
    make_budget,
    change,
    default,
    get_received_time,
    reopen_store,
    snapshot,
    warning,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tokenmeter.plans import admin
from tokenmeter.plans.decisions import BUDGET_DECISIONS
from tokenmeter.sources.schemas import (
    AUDIT_LOG,
    BUDGET_CONFIGS,
    BUDGET_WARNINGS,
    DEFAULT_BUDGETS,
    SESSION_MAPPINGS,
)
from tokenmeter.sources.state import StateStore
from tokenmeter.sources.tables import Tables


@pytest.fixture
def run(store_of, stop_before_step):
    """Run a job on duplicated requests three times: an interrupted run, a restart and a rerun."""

    def run_job(job, requests: list[dict], **tables: list[dict]) -> StateStore:
        store = store_of(change_requests=requests * 2, **tables)
        stop_before_step(1)
        with pytest.raises(InterruptedError):
            job(store)
        job(reopen_store(store))
        job(reopen_store(store))
        return reopen_store(store)

    return run_job


@pytest.fixture
def run_in_turn(spark, store_of, tmp_path):
    """For each ``(job, request)`` pair, append the request to the input table and run the job."""

    def run_jobs(*job_requests: tuple, **tables: list[dict]) -> StateStore:
        store, requests = store_of(**tables), []
        for job, request in job_requests:
            requests.append(request)
            data_dir = write_tables(
                tmp_path / str(len(requests)), {"change_requests": requests}
            )
            location = {"change_requests": f"{data_dir}/change_requests.parquet"}
            store = StateStore(
                Tables(spark, store.inputs.locations | location), store.folder
            )
            job(store)
        return store

    return run_jobs


def read_audit_trail(store: StateStore) -> list[tuple]:
    entries = collect_sorted_rows(
        store.read(AUDIT_LOG), "created_at", "action", "user_id", "details"
    )
    return [
        (action, user, details and json.loads(details))
        for _, action, user, details in entries[::-1]
    ]


def read_rejected_requests(store: StateStore) -> list[tuple]:
    return collect_sorted_rows(store.read(admin.REJECTED_REQUESTS), "seq", "cause")


def test_every_save_is_audited_and_last_write_wins(run):
    saves = [
        change(1, "save_budget", 1, 2, 3, entity_id="ann"),
        change(2, "save_budget", None, 0, "-1.50", entity_id="ann"),
        change(3, "save_budget", 9),
    ]
    store = run(admin.apply_budget_saves, saves)
    saved = collect_sorted_rows(
        store.read(BUDGET_CONFIGS), "daily_dollar_limit", "created_at", "updated_at"
    )
    assert saved == [(None, get_received_time(1), get_received_time(2))]
    assert read_audit_trail(store) == [
        ("save_budget", "ann", {"daily": 1, "weekly": 2, "monthly": 3}),
        ("save_budget", "ann", {"daily": None, "weekly": 0, "monthly": -1.5}),
    ]
    assert read_rejected_requests(store) == [(3, "missing_entity_id")]


def test_each_deletion_is_either_audited_or_rejected(run):
    deletions = [
        change(n, "delete_budget", budget_id=id_)
        for n, id_ in enumerate([1, 1, 7, None])
    ]
    existing_budgets = [make_budget(1, "ann"), make_budget(2, "bob")]
    store = run(
        admin.apply_budget_deletions, deletions, budget_configs=existing_budgets
    )
    assert collect_sorted_rows(store.read(BUDGET_CONFIGS), "id") == [(2,)]
    assert read_audit_trail(store) == [("delete_budget", "ann", None)]
    assert read_rejected_requests(store) == [
        (1, "already_deleted"),
        (2, "unknown_budget"),
        (3, "missing_budget_id"),
    ]


def test_deleted_budget_id_is_not_reused(store_of):
    requests = [
        change(1, "delete_budget", budget_id=10**6),
        change(2, "save_budget", entity_id="bob"),
    ]
    store = store_of(
        change_requests=requests, budget_configs=[make_budget(10**6, "ann")]
    )
    admin.apply_budget_deletions(store)
    admin.apply_budget_saves(store)
    (created,) = store.read(BUDGET_CONFIGS).collect()
    assert created.id > 10**6


def test_defaults_are_recorded_in_order_and_update_only_non_custom_budgets(run):
    requests = [
        change(80, "save_default_budget", 8),
        change(20, "save_default_budget", 2),
    ]
    existing_budgets = [
        make_budget(1, "ann", 1),
        make_budget(2, "bob", 1, is_custom=False),
    ]
    tables = {"budget_configs": existing_budgets, "default_budgets": [default(5, 1)]}
    store = run(admin.apply_default_budgets, requests, **tables)
    assert collect_sorted_rows(
        store.read(DEFAULT_BUDGETS), "id", "daily_dollar_limit"
    ) == [
        (5, 1),
        (6, 2),
        (7, 8),
    ]
    assert collect_sorted_rows(
        store.read(BUDGET_CONFIGS), "id", "daily_dollar_limit"
    ) == [(1, 1), (2, 8)]
    common_details = {"weekly": None, "monthly": None, "propagated_count": 1}
    assert read_audit_trail(store) == [
        ("save_default_budget", None, {"daily": n} | common_details) for n in (2, 8)
    ]


def test_resolutions_are_audited_even_for_unknown_warnings(run):
    requests = [
        change(n, "resolve_warning", warning_id=id_)
        for n, id_ in enumerate([1, 7, None])
    ]
    store = run(
        admin.apply_warning_resolutions,
        requests,
        budget_warnings=[warning(1, "ann", NOW)],
    )
    assert collect_sorted_rows(
        store.read(BUDGET_WARNINGS), "is_active", "resolved_at"
    ) == [(False, get_received_time(0))]
    assert read_audit_trail(store) == [
        ("resolve_warning", None, {"warning_id": n}) for n in (1, 7)
    ]
    assert read_rejected_requests(store) == [(2, "missing_warning_id")]


def test_session_upsert_keeps_latest_caller_and_original_created_at(run):
    registrations = [("s", "ann"), ("s", "bob"), ("s", None), (None, "ann")]
    requests = [
        change(n, "register_session", session_id=session, caller=caller)
        for n, (session, caller) in enumerate(registrations)
    ]
    store = run(admin.apply_session_registrations, requests)
    assert collect_sorted_rows(
        store.read(SESSION_MAPPINGS), "user_email", "created_at"
    ) == [("bob", get_received_time(0))]
    assert read_rejected_requests(store) == [
        (2, "missing_caller"),
        (3, "missing_session_id"),
    ]


def save(seq: int, limit: int) -> tuple:
    return admin.apply_budget_saves, change(seq, "save_budget", limit, entity_id="ann")


def delete(seq: int) -> tuple:
    return admin.apply_budget_deletions, change(seq, "delete_budget", budget_id=1)


@pytest.mark.parametrize(
    ("turns", "limits"),
    [
        ((save(9, 0), save(2, 500)), [(0,)]),
        ((delete(9), save(2, 0)), []),
        ((save(9, 0), delete(2)), [(0,)]),
    ],
    ids=["late save", "late save after a deletion", "late deletion"],
)
def test_late_change_does_not_overwrite_newer_budget_or_decision(
    run_in_turn, turns, limits
):
    tables = {
        "budget_configs": [make_budget(1, "ann", 1)],
        "usage_snapshots": [snapshot(1, "ann", 7)],
    }
    store = run_in_turn(*turns, **tables)
    assert (
        collect_sorted_rows(store.read(BUDGET_CONFIGS), "daily_dollar_limit") == limits
    )
    assert collect_sorted_rows(store.read(BUDGET_DECISIONS), "allowed") == [
        (not limits,)
    ]
    assert len(read_audit_trail(store)) == 2


def test_late_resolution_is_audited_but_preserves_newer_resolved_at(run_in_turn):
    job = admin.apply_warning_resolutions
    job_requests = [
        (job, change(seq, "resolve_warning", warning_id=1)) for seq in (9, 2)
    ]
    store = run_in_turn(*job_requests, budget_warnings=[warning(1, "ann", NOW)])
    assert collect_sorted_rows(store.read(BUDGET_WARNINGS), "resolved_at") == [
        (get_received_time(9),)
    ]
    assert len(read_audit_trail(store)) == 2
