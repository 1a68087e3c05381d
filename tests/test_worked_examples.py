"""Tests for reports on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, timedelta

import pytest

from tests.builders import (
    EARLIER,
    FLAT_PRICE,
    NOW,
    at,
    make_budget,
    change,
    default,
    make_price,
    request,
    snapshot,
    usd,
    warning,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tokenmeter.cli import REPORTS

TODAY = NOW.date()
DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)

SESSION_OWNERS = [
    {"id": 1, "session_id": "s", "user_email": "ann", "created_at": EARLIER}
]


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given tables, with a default price of $7 per 100 input tokens."""

    def run_report(
        name: str, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        data_dir = write_tables(tmp_path, {"endpoint_prices": [FLAT_PRICE]} | tables)
        return collect_sorted_rows(REPORTS[name](spark, data_dir, **options or {}))

    return run_report


def make_served_request(
    request_id: int, input_tokens: int | None, output_tokens: int | None, **overrides
) -> dict:
    token_counts = {
        "input_token_count": input_tokens,
        "output_token_count": output_tokens,
    }
    return (
        {"request_id": request_id, "requester": "ann", "request_time": NOW}
        | token_counts
        | overrides
    )


def make_audit_entry(
    entry_id: int, action: str, user: str, time=NOW, **details
) -> dict:
    action_fields = {"action": action, "user_id": user, "details": json.dumps(details)}
    return {"id": entry_id, "created_at": time} | action_fields


def point(session_id: str | None, value: float, time=NOW, **attributes: str) -> dict:
    session_attributes = {"session.id": session_id} if session_id else {}
    nanos = time and int(time.timestamp()) * 10**9
    return {
        "time_unix_nano": nanos,
        "value": value,
        "attributes": session_attributes | attributes,
    }


def make_counter_metric(name: str, temporality: str, reading: dict) -> dict:
    temporality_field = {
        "aggregation_temporality": f"AGGREGATION_TEMPORALITY_{temporality}"
    }
    return {"name": name, "sum": reading | temporality_field | {"is_monotonic": True}}


def test_budget_violations_lists_every_violated_limit(report):
    usage = [
        request("ann"),
        request("ann", time=NOW - DAY),
        request("bob", 0),
        request("cy"),
    ]
    budgets = [make_budget(1, "ann", 7, 10, 13), make_budget(2, "bob", 0)]
    tables = {"budget_configs": budgets, "default_budgets": [default(1, 7)]}
    assert report("budget_violations", gateway_usage=usage, **tables) == [
        ("ann", "monthly_limit", 14, 13, 2),
        ("ann", "weekly_limit", 14, 10, 1),
        ("bob", "daily_limit", 0, 0, 1),
    ]


def test_endpoint_breakdown_ranks_month_to_date_usage(report):
    endpoint_tokens = [("b", 5), ("b", 5), ("a", 10), (None, 10), ("mute", None)]
    usage = [
        request("ann", tokens, endpoint_name=name) for name, tokens in endpoint_tokens
    ]
    usage.append(request("ann", time=at("2023-12-31 23:59")))
    assert report("endpoint_breakdown", gateway_usage=usage) == [
        (None, 10, 1, 3),
        ("a", 10, 1, 1),
        ("b", 10, 2, 2),
        ("mute", None, 1, 4),
    ]


def test_distinct_users_are_sorted(spark, tmp_path):
    names = [*(f"user{n}" for n in range(40, 10, -1)), "é", "Zed", "Zed"]
    data_dir = write_tables(
        tmp_path, {"gateway_usage": map(request, [*names, "", None])}
    )
    users = REPORTS["distinct_users"](spark, data_dir).collect()
    assert [row.requester for row in users] == sorted(set(names))


def test_list_budgets_labels_each_row(report):
    non_custom = {"is_custom": False}
    budgets = [
        make_budget(1, "a"),
        make_budget(2, "b", **non_custom),
        make_budget(3, "c", 0),
        make_budget(4, "d", 5, **non_custom),
    ]
    labels = [row[-1] for row in report("list_budgets", budget_configs=budgets)]
    assert labels == ["Unlimited", "Unlimited", "Custom", "Default"]


def test_latest_default_selects_highest_id(report):
    defaults = [default(1, 9, updated_at=NOW), default(2, 5)]
    assert report("latest_default", default_budgets=defaults) == [
        (2, 5, None, None, EARLIER, None)
    ]


@pytest.mark.parametrize(
    ("users", "found"), [(None, ("ann", 1)), (["bob", "bob", "x"], ("bob", 2))]
)
def test_lookup_snapshots_deduplicates_requested_users(report, users, found):
    save_requests = [
        change(n, "save_budget", entity_id=user)
        for n, user in enumerate(["ann", "ann", "x", None])
    ]
    tables = {"usage_snapshots": [snapshot(1, "ann", 1), snapshot(2, "bob", 2)]}
    rows = report(
        "lookup_snapshots", {"users": users}, change_requests=save_requests, **tables
    )
    assert rows == [(*found, *[None] * 8, EARLIER)]


def test_user_details_includes_unknown_users(report):
    is_active_by_reason = {
        "weekly_limit": True,
        "daily_limit": True,
        "monthly_limit": None,
    }
    tables = {
        "gateway_usage": [
            request("", -5),
            request("", None, NOW - DAY),
            request("", 9, EARLIER),
        ],
        "budget_configs": [make_budget(1, "", None, 2)],
        "default_budgets": [default(1, 5)],
        "usage_snapshots": [snapshot(1, "", 1, None, 3)],
        "budget_warnings": [
            warning(
                n, "", EARLIER, reason=reason, is_active=is_active_by_reason[reason]
            )
            for n, reason in enumerate(is_active_by_reason)
        ],
    }
    assert report("user_details", {"users": ["", "x", "x"], "days": 7}, **tables) == [
        ("", "user", None, 2, None, 1, None, 3, 2, -5, -3, "daily_limit,weekly_limit"),
        ("x", "default", 5, *[None] * 5, 0, 0, 0, ""),
    ]


def test_usage_history_includes_requested_users_without_usage(report):
    usage = [request("ann", 5), request("ann", 2, NOW - DAY), request("bob")]
    assert report("usage_history", {"users": ["ann", "idle"]}, gateway_usage=usage) == [
        ("ann", TODAY - DAY, 2, 2, 0, 2, 1, 7, 3),
        ("ann", TODAY, 1, 5, 0, 5, 1, 7, 3),
        ("idle", *[None] * 6, 0, 0),
    ]


@pytest.mark.parametrize(
    ("options", "admins"), [({}, "a"), ({"admin_groups": " ops, ,"}, "ab")]
)
def test_flag_admins_matches_only_configured_groups(report, options, admins):
    groups_by_email = {
        "a": [None, "admins"],
        "b": ["ops"],
        "c": [" ops", "", "finops"],
        "d": None,
    }
    identities = [
        {"email": email, "groups": groups} for email, groups in groups_by_email.items()
    ]
    flagged = report("flag_admins", options, identities=identities)
    assert flagged == [(email, None, email in admins) for email in groups_by_email]


def test_recent_audit_orders_by_time_then_id(report):
    entries = [
        make_audit_entry(1, "a", "x"),
        make_audit_entry(2, "b", "x"),
        make_audit_entry(3, "c", "x", EARLIER),
    ]
    assert report("recent_audit", {"count": 2}, audit_log=entries) == [
        (1, 2, "b", "x", "{}", NOW),
        (2, 1, "a", "x", "{}", NOW),
    ]


def test_estimate_tokens_fills_only_missing_counts_from_code_points(report):
    records = [
        make_served_request(1, None, None, prompt_text="😀" * 7, response_text=""),
        make_served_request(2, -3, None, prompt_text="long enough"),
    ]
    assert report("estimate_tokens", serving_usage=records) == [
        (1, "ann", NOW, 2, 0, True, True),
        (2, "ann", NOW, -3, None, False, False),
    ]


def test_normalize_serving_usage_adds_requests_missing_from_gateway(report):
    records = [
        make_served_request(1, 9, 9),
        make_served_request(2, 3, 4),
        make_served_request(3, 3, None),
    ]
    tables = {"gateway_usage": [request("ann")], "serving_usage": records}
    assert report("normalize_serving_usage", **tables) == [
        (1, "ann", None, "flat", NOW, 100, 0, 100, None, "gateway"),
        (2, "ann", None, None, NOW, 3, 4, 7, None, "serving"),
        (3, "ann", None, None, NOW, 3, None, None, None, "serving"),
    ]


def test_fallback_log_reconciliation_counts_each_record_once(report):
    usage = [request("ann"), request("ann"), request("ann", None)]
    records = [
        make_served_request(1, 100, 0),
        make_served_request(1, None, 0),
        make_served_request(1, 7, 0),
        *[make_served_request(2, 5, None)] * 2,
    ]
    tables = {"gateway_usage": usage, "serving_usage": records}
    assert report("fallback_log_reconciliation", **tables) == [("ann", 2, 1, 1, 5)]


def test_usage_quality_report_counts_issues_by_ingestion_date(report):
    usage = [
        request("", endpoint_name=None),
        request(None, None, time=None),
        request("ann", -1, total_tokens=5),
        request("bob", time=NOW + MINUTE, ingested_at=NOW),
        request("cy", ingested_at=NOW + 5 * MINUTE),
        *[request("cy", ingested_at=NOW + DAY)] * 2,
    ]
    assert report("usage_quality_report", gateway_usage=usage) == [
        (TODAY, 5, 2, 1, 1, 1, 1, 1, 1, 0, 0),
        (TODAY + DAY, 2, 0, 0, 0, 0, 0, 0, 0, 2, 2),
    ]


def test_unpriced_usage_reports_cause(report):
    usage = [request(user, endpoint_name=" FLAT") for user in ("ann", "ann", None)]
    usage += [
        request("ann", endpoint_name="half"),
        request("ann", None),
        request("bob"),
    ]
    prices = [FLAT_PRICE, make_price("half", 1, None)]
    assert report("unpriced_usage", gateway_usage=usage, endpoint_prices=prices) == [
        (" FLAT", "no_price", 2, 3, 300, "flat"),
        ("flat", "null_tokens", 1, 1, 0, None),
        ("half", "null_rate", 1, 1, 100, None),
    ]


def test_spend_cube_distinguishes_subtotals_from_nulls(report):
    usage = [request("ann", destination_model="m"), request("ann", 200), request(None)]
    month_by_level = {0: date(2024, 1, 1), 2: date(2024, 1, 1), 4: None, 6: None}
    cells = [(0, None, 21, 2, 1), (0, "m", 7, 1, 1), (1, None, 28, 3, 1)]
    assert report("spend_cube", gateway_usage=usage) == [
        (level + level_offset, month, None, *cell)
        for level, month in month_by_level.items()
        for level_offset, *cell in cells
    ]


def test_spend_concentration_accumulates_in_descending_spend_order(report):
    usage = [request("cy", 200), request("bob"), request("ann"), request(None)]
    assert report("spend_concentration", gateway_usage=usage) == [
        ("ann", 7, 2, 21, 0.75),
        ("bob", 7, 3, 28, 1.0),
        ("cy", 14, 1, 14, 0.5),
    ]


def test_adoption_cohorts_start_on_monday_of_first_request_week(report):
    sunday = at("2024-01-14 23:59")
    usage = [request("ann", 1, sunday), request("bob", 2, sunday), request("ann", None)]
    assert report(
        "adoption_cohorts", gateway_usage=[*usage, request("cy", 4), request("")]
    ) == [
        (date(2024, 1, 8), 0, 2, 2, 3),
        (date(2024, 1, 8), 2, 1, 2, 0),
        (date(2024, 1, 22), 0, 1, 1, 4),
    ]


def test_dormant_budgets_reports_inactive_users_and_likely_typos(report):
    budgets = [make_budget(1, "ann"), make_budget(2, "Ann "), make_budget(3, "left")]
    usage = [request("ann"), request("left", time=at("2023-12-25"))]
    tables = {"gateway_usage": usage, "identities": [{"email": "left"}]}
    assert report("dormant_budgets", budget_configs=budgets, **tables) == [
        (2, "Ann ", None, False, "ann"),
        (3, "left", at("2023-12-25"), True, None),
    ]


def test_snapshot_drift_compares_stored_and_recomputed_decisions(report):
    snapshots = [snapshot(1, "gone", 9, 9, 9), snapshot(2, "steady", 8, 8, 8)]
    tables = {
        "gateway_usage": map(request, ["new", "steady"]),
        "default_budgets": [default(1, 5)],
    }
    assert report("snapshot_drift", usage_snapshots=snapshots, **tables) == [
        ("gone", 9, None, "daily_limit", None, "wrongly_blocked"),
        ("new", None, 7, None, "daily_limit", "wrongly_allowed"),
        ("steady", 8, 7, "daily_limit", "daily_limit", "agrees"),
    ]


def test_default_budget_impact_counts_default_users_by_first_violation(report):
    usage = [
        request("a"),
        request("b", 200, NOW - DAY),
        request("c", 300, EARLIER),
        request("own"),
    ]
    defaults = [
        default(1),
        default(2, 7, 14, 21),
        default(3, 6, 13, 20),
        default(4, None, 0, -1),
    ]
    tables = {"gateway_usage": usage, "budget_configs": [make_budget(1, "own")]}
    assert report("default_budget_impact", default_budgets=defaults, **tables) == [
        (1, 3, 0, 0, 0, 3),
        (2, 3, 0, 0, 0, 3),
        (3, 3, 1, 1, 1, 0),
        (4, 3, 0, 3, 0, 0),
    ]


def test_duplicate_charges_excludes_retries_with_different_token_counts(report):
    usage = [
        request("ann"),
        request("ann", ingested_at=NOW + DAY),
        *[request("bob", 200)] * 3,
    ]
    usage += [request("cy"), request("cy", 101)]
    tables = {"gateway_usage": usage, "default_budgets": [default(1, 10)]}
    assert report("duplicate_charges", **tables) == [
        ("ann", 1, 7, True),
        ("bob", 2, 28, False),
    ]


def test_group_budget_status_counts_each_member_once(report):
    budgets = [
        make_budget(n, name, 7, 13, entity_type="group")
        for n, name in enumerate(["g", "void"])
    ]
    identities = [
        {"email": user, "groups": ["g", "g"]} for user in ("ann", "bob", "idle")
    ]
    usage = [request("ann"), request("bob", time=NOW - DAY)]
    tables = {"gateway_usage": usage, "identities": identities}
    assert report("group_budget_status", budget_configs=budgets, **tables) == [
        ("g", 3, 7, 14, 14, "weekly_limit"),
        ("void", 0, 0, 0, 0, None),
    ]


def test_historical_limit_breaches_use_end_of_day_limit(report):
    usage = [request("ann", time=NOW - days * DAY) for days in (40, 3, 2, 1, 0)]
    entries = [
        make_audit_entry(1, "save_budget", "ann", NOW - 2 * DAY + MINUTE, daily=7),
        make_audit_entry(2, "save_budget", "ann", NOW - DAY, daily=6.5),
        make_audit_entry(3, "add_warning", "ann", NOW - DAY),
        make_audit_entry(4, "delete_budget", "ann"),
    ]
    defaults = [
        default(1, 5),
        default(3, 4, updated_at=NOW - DAY),
        default(2, 9, updated_at=NOW),
    ]
    tables = {"gateway_usage": usage, "audit_log": entries, "default_budgets": defaults}
    assert report("historical_limit_breaches", **tables) == [
        ("ann", TODAY - 3 * DAY, 7, 5, "default", False),
        ("ann", TODAY - DAY, 7, usd("6.50"), "custom", True),
        ("ann", TODAY, 7, 4, "default", False),
    ]


def test_warning_audit_gaps_use_five_minute_tolerance(report):
    delays = [("fine", 4), ("twice", 0), ("twice", 1), ("missed", 5)]
    entries = [
        make_audit_entry(
            n, "add_warning", user, EARLIER + delay * MINUTE, reason="daily_limit"
        )
        for n, (user, delay) in enumerate(delays)
    ]
    warnings = [
        warning(n, user, NOW) for n, user in enumerate(["fine", "twice", "missed"])
    ]
    assert report(
        "warning_audit_gaps", budget_warnings=warnings, audit_log=entries
    ) == [
        (1, "twice", "daily_limit", EARLIER, 2),
        (2, "missed", "daily_limit", EARLIER, 0),
    ]


def test_attribution_coverage_counts_daily_points_by_attribution_status(report):
    points = [
        *(point(session_id, 1) for session_id in ("s", "s", "x", "x", None)),
        point("s", 1, None),
    ]
    tables = {
        "otel_metrics": [{"gauge": data_point} for data_point in points],
        "session_mappings": SESSION_OWNERS,
    }
    assert report("attribution_coverage", **tables) == [
        (None, 0, 0, 1, 0, 1),
        (TODAY, 1, 2, 2, 1, 1),
    ]


def test_session_summary_handles_counter_resets_and_duplicates(report):
    readings = [
        point("s", v, NOW + n * MINUTE, type="input") for n, v in enumerate([10, 15, 4])
    ]
    metrics = [
        *(
            make_counter_metric("agent.token.usage", "CUMULATIVE", reading)
            for reading in readings
        ),
        *[make_counter_metric("agent.lines.changed", "DELTA", point("s", 3))] * 2,
        *(
            {"name": "agent.context.size", "gauge": point(*args)}
            for args in zip("ssx", [8, 9, 1])
        ),
    ]
    assert report(
        "session_summary", otel_metrics=metrics, session_mappings=SESSION_OWNERS
    ) == [
        ("s", "ann", NOW, NOW + 2 * MINUTE, 19, 0, 3, 9),
        ("x", None, NOW, NOW, 0, 0, 0, 1),
    ]


def test_telemetry_reconciliation_uses_one_percent_tolerance(report):
    tokens_by_age = {3: 101, 2: 102, 0: 5}
    points = [
        point("s", tokens, NOW - days * DAY) for days, tokens in tokens_by_age.items()
    ]
    metrics = [
        make_counter_metric("agent.token.usage", "DELTA", data_point)
        for data_point in points
    ]
    usage = [request("ann", time=NOW - days * DAY) for days in (4, 3, 2, 1)]
    tables = {
        "otel_metrics": metrics,
        "session_mappings": SESSION_OWNERS,
        "gateway_usage": usage,
    }
    assert report("telemetry_reconciliation", **tables) == [
        ("ann", TODAY - 3 * DAY, 101, 100, "match"),
        ("ann", TODAY - 2 * DAY, 102, 100, "differs"),
        ("ann", TODAY - DAY, None, 100, "gateway_only"),
        ("ann", TODAY, 5, None, "telemetry_only"),
    ]


def test_top_exemplars_returns_three_largest_after_deduplication(report):
    value_by_trace = {"a": 5.0, "b": 5.0, "c": 9.0, "d": 1.0, "nan": float("nan")}
    exemplars = [
        {"trace_id": trace_id, "value": value}
        for trace_id, value in value_by_trace.items()
    ]
    metrics = [{"name": "m", "gauge": point("s", 1) | {"exemplars": exemplars}}] * 2
    assert report(
        "top_exemplars", otel_metrics=metrics, session_mappings=SESSION_OWNERS
    ) == [
        ("ann", "m", rank, value_by_trace[trace_id], None, trace_id, None)
        for rank, trace_id in enumerate("cab", 1)
    ]


def test_token_estimator_fit_recovers_quadratic_relationship(report):
    records = [
        make_served_request(n, n * n, 5, prompt_text="x" * n, response_text="same")
        for n in (0, 3, 7)
    ]
    ((token_type, *fit_stats),) = report("token_estimator_fit", serving_usage=records)
    assert (token_type, fit_stats) == (
        "input",
        pytest.approx([2, 2, 0, 0, (8 + 47) / 2], abs=1e-9),
    )


def test_stream_endpoint_load_assigns_each_request_to_four_sliding_windows(report):
    usage = [
        request("ann", 5, NOW - MINUTE),
        request("ann", None, ingested_at=NOW + DAY),
    ]
    expected_loads = {
        60: (1, 5, 5),
        45: (2, 5, 5),
        30: (2, 5, 5),
        15: (2, 5, 5),
        0: (1, 0, None),
    }
    assert report("stream_endpoint_load", gateway_usage=usage) == [
        (NOW - minutes * MINUTE, "flat", *load)
        for minutes, load in expected_loads.items()
    ]
