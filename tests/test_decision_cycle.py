"""Tests for the cycle that applies changes, syncs users, evaluates and publishes atomically."""

from collections import Counter
from operator import itemgetter

import pytest
from pyspark.errors import AnalysisException

from tests import sequential
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import NOW, OVER_BUDGET, change, reopen_store, write_tables
from tests.compare import collect_sorted_rows
from tokenmeter.functions.periods import COST_COLUMNS, LIMIT_COLUMNS
from tokenmeter.plans import admin
from tokenmeter.plans.decisions import BUDGET_DECISIONS
from tokenmeter.queries.maintenance import decision_cycle
from tokenmeter.sources.schemas import AUDIT_LOG, BUDGET_CONFIGS
from tokenmeter.sources.state import StateStore
from tokenmeter.sources.tables import Tables

BUDGET_INCREASE = change(9, "save_budget", 8, entity_id="ann")


def compute_expected_decisions(tables: dict[str, list[dict]]) -> list[tuple]:
    """Return each user's expected decision, reason, budget source and active warning count."""
    changes = sorted(tables["change_requests"], key=itemgetter("seq"))
    default_budget = [
        row for row in changes if row["operation"] == "save_default_budget"
    ][-1] | {"id": 1}
    configs = sequential.apply_budget_changes(tables["budget_configs"], changes)
    is_custom_by_user = {
        row["entity_id"]: row["is_custom"]
        for row in configs
        if row["entity_type"] == "user"
    }
    usage = [row | {"ingested_at": NOW} for row in tables["gateway_usage"]]
    updated_tables = tables | {
        "gateway_usage": usage,
        "budget_configs": configs,
        "default_budgets": [default_budget],
    }
    current_costs = sequential.compute_window_costs(
        usage, tables["endpoint_prices"], NOW
    )
    if any(default_budget[name] is not None for name in LIMIT_COLUMNS):
        is_custom_by_user = (
            dict.fromkeys(current_costs.keys() - {""}, False) | is_custom_by_user
        )

    resolved_ids = {
        row.get("warning_id")
        for row in changes
        if row["operation"] == "resolve_warning"
    }
    warnings = {
        (row["user_id"], row["reason"]): dict(row) for row in tables["budget_warnings"]
    }
    for row in warnings.values():
        row["is_active"] = row["is_active"] and row["id"] not in resolved_ids
    sequential.evaluate_warnings(updated_tables, warnings, NOW)
    active_warning_counts = Counter(
        user for (user, _), row in warnings.items() if row["is_active"]
    )

    snapshots = tables["usage_snapshots"]
    costs = {
        row["user_id"]: [row[name] or 0 for name in COST_COLUMNS] for row in snapshots
    } | current_costs
    decisions = []
    for user in sorted(
        {*costs, *is_custom_by_user, *(row["email"] for row in tables["identities"])}
    ):
        violations = sequential.find_violations(
            updated_tables, user, costs.get(user, [])
        )
        source = {True: "custom", False: "copy", None: "default"}[
            is_custom_by_user.get(user)
        ]
        decisions.append(
            (
                user,
                not violations,
                violations[0][0] if violations else None,
                source,
                active_warning_counts[user],
            )
        )
    return decisions


def test_cycle_matches_sequential_reference(spark, tmp_path):
    tables = generate_edge_case_tables(6)
    decisions_df = decision_cycle(spark, write_tables(tmp_path, tables))
    columns = ("email", "allowed", "reason", "budget_source", "warning_count")
    assert collect_sorted_rows(decisions_df, *columns) == compute_expected_decisions(
        tables
    )


def test_unreadable_usage_table_leaves_earlier_stages_unpublished(
    spark, store_of, tmp_path
):
    valid_store = store_of(**OVER_BUDGET, change_requests=[BUDGET_INCREASE])
    inputs = Tables(
        spark, valid_store.inputs.locations | {"gateway_usage": f"{tmp_path}/nowhere"}
    )
    with pytest.raises(AnalysisException):
        admin.run_decision_cycle(store := StateStore(inputs, valid_store.folder), NOW)
    assert reopen_store(valid_store).is_new and store.read(BUDGET_CONFIGS).isEmpty()


def test_restart_and_late_requests_do_not_change_decision(
    spark, store_of, stop_before_step, tmp_path
):
    store = store_of(**OVER_BUDGET, change_requests=[BUDGET_INCREASE])
    stop_before_step(1)
    with pytest.raises(InterruptedError):
        admin.run_decision_cycle(store, NOW)
    admin.run_decision_cycle(reopen_store(store), NOW)
    changes = [
        BUDGET_INCREASE,
        change(2, "save_budget", 0, entity_id="ann"),
        change(3, "delete_budget"),
    ]
    data_dir = write_tables(
        tmp_path / "grown", OVER_BUDGET | {"change_requests": changes}
    )
    admin.run_decision_cycle(
        store := StateStore(Tables.in_folder(spark, data_dir), store.folder), NOW
    )
    assert collect_sorted_rows(store.read(BUDGET_DECISIONS)) == [
        ("ann", True, None, 7, 8, "daily")
    ]
    assert (
        collect_sorted_rows(store.read(AUDIT_LOG), "action") == [("save_budget",)] * 2
    )
    rejected_df = store.read(admin.REJECTED_REQUESTS)
    assert collect_sorted_rows(rejected_df, "seq", "cause") == [
        (3, "missing_budget_id")
    ]
