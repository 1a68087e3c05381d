"""Tests for budget enforcement decisions against hand-calculated expected results."""

from datetime import timedelta

import pytest

from tests import sequential
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    FLAT_PRICE,
    NOW,
    at,
    make_budget,
    default,
    make_price,
    request,
    snapshot,
    usd,
    warning,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tokenmeter.operators.budgets import effective_budgets
from tokenmeter.operators.costs import user_costs
from tokenmeter.operators.decisions import (
    budget_status,
    budget_utilization,
    check_budget,
)
from tokenmeter.operators.default_impact import default_budget_impact
from tokenmeter.operators.groups import (
    fair_share_limits,
    member_costs,
    parse_group_list,
)
from tokenmeter.operators.overspend import daily_limit_overspend
from tokenmeter.operators.warnings import active_warnings
from tokenmeter.queries.limits import blocked_until
from tokenmeter.sources.schemas import (
    BUDGET_CONFIGS,
    BUDGET_WARNINGS,
    DEFAULT_BUDGETS,
    ENDPOINT_PRICES,
    GATEWAY_USAGE,
    IDENTITIES,
    USAGE_SNAPSHOTS,
)

DEFAULT_LIMITS = (50, 100, 300)

# Maps each user to (snapshot costs, user limits, expected decision). None means the row is missing.
DECISION_CASES = {
    "within": ((10, 50, 100), DEFAULT_LIMITS, (True, None, 100, 300, "monthly")),
    "at the limit": (DEFAULT_LIMITS, DEFAULT_LIMITS, (True, None, 300, 300, "monthly")),
    "over daily": (
        (51, 51, 51),
        DEFAULT_LIMITS,
        (False, "daily_limit", 51, 50, "daily"),
    ),
    "over weekly": (
        (10, 110, 110),
        DEFAULT_LIMITS,
        (False, "weekly_limit", 110, 100, "weekly"),
    ),
    "over monthly": (
        (10, 50, 350),
        DEFAULT_LIMITS,
        (False, "monthly_limit", 350, 300, "monthly"),
    ),
    "over all": (
        (55, 110, 350),
        DEFAULT_LIMITS,
        (False, "daily_limit", 55, 50, "daily"),
    ),
    "weekly shown": ((1, 2, 3), (50, 100, None), (True, None, 2, 100, "weekly")),
    "daily shown": ((1, 2, 3), (50, None, None), (True, None, 1, 50, "daily")),
    "unlimited": ((999, 999, 999), (None, None, None), (True, None, 999, 0, "monthly")),
    "blocked": (
        (None, None, None),
        (None, 0, None),
        (False, "weekly_limit", 0, 0, "weekly"),
    ),
    "no snapshot": (None, (0, 0, 0), (True, None, None, None, None)),
    "on the default": ((6, 6, 6), None, (False, "daily_limit", 6, 5, "daily")),
}


def make_identities_df(frame, *emails):
    return frame(
        IDENTITIES, *({"email": email, "groups": ["team"]} for email in emails)
    )


def test_check_budget_returns_expected_decisions(frame):
    cases = list(enumerate(DECISION_CASES.items()))
    snapshots = [
        snapshot(n, user, *costs) for n, (user, (costs, _, _)) in cases if costs
    ]
    configs = [
        make_budget(n, user, *limits) for n, (user, (_, limits, _)) in cases if limits
    ]
    same_name_group_budget = make_budget(99, "on the default", entity_type="group")
    decisions = check_budget(
        make_identities_df(frame, *DECISION_CASES),
        frame(USAGE_SNAPSHOTS, *snapshots),
        frame(BUDGET_CONFIGS, *configs, same_name_group_budget),
        frame(DEFAULT_BUDGETS, default(2, 5), default(1, 500, updated_at=NOW)),
    )
    actual = {email: tuple(decision) for email, *decision in decisions.collect()}
    assert actual == {
        user: decision for user, (_, _, decision) in DECISION_CASES.items()
    }


def test_check_budget_allows_users_when_no_budget_exists(frame):
    snapshots = frame(USAGE_SNAPSHOTS, snapshot(1, "ann", 999, 999, 999))
    budgets = frame(BUDGET_CONFIGS), frame(DEFAULT_BUDGETS)
    decisions = check_budget(make_identities_df(frame, "ann"), snapshots, *budgets)
    assert collect_sorted_rows(decisions) == [("ann", True, None, None, None, None)]


def test_utilization_status_thresholds_are_inclusive(frame):
    configs = frame(BUDGET_CONFIGS, make_budget(1, "ann", "50.10", "0.28", 100))
    budgets = effective_budgets(
        make_identities_df(frame, "ann"), configs, frame(DEFAULT_BUDGETS)
    )
    snapshots = frame(USAGE_SNAPSHOTS, snapshot(1, "ann", "50.10", "0.21", "74.99"))
    assert collect_sorted_rows(
        budget_utilization(budget_status(budgets, snapshots)), "period", "status"
    ) == [
        ("daily", "Over Budget"),
        ("monthly", "On Track"),
        ("weekly", "Warning"),
    ]


def test_active_warnings_filters_by_user(frame):
    warnings = frame(BUDGET_WARNINGS, warning(1, "ann", NOW), warning(2, "bob", NOW))
    actual = active_warnings(
        warnings, NOW, users=make_identities_df(frame, "ann", "ann")
    )
    assert collect_sorted_rows(actual, "id", "expired") == [(1, True)]


def test_default_budget_impact_evaluates_all_historical_defaults(frame):
    usage = frame(GATEWAY_USAGE, request("ann", 100), request("bob", 2000))
    costs = user_costs(usage, frame(ENDPOINT_PRICES, FLAT_PRICE), NOW)
    defaults = frame(
        DEFAULT_BUDGETS, *(default(limit, limit) for limit in range(1, 151))
    )
    impact = default_budget_impact(costs, frame(BUDGET_CONFIGS), defaults)
    expected = [(limit, (limit < 7) + (limit < 140)) for limit in range(1, 151)]
    assert collect_sorted_rows(impact, "default_id", "denied_daily") == expected


def test_fair_share_does_not_cap_low_spenders(frame):
    usage = frame(
        GATEWAY_USAGE, request("a", 100), request("b", 1000), request("c", 2000)
    )
    costs = user_costs(usage, frame(ENDPOINT_PRICES, FLAT_PRICE), NOW)
    members = member_costs(make_identities_df(frame, "a", "b", "c", "idle"), costs)
    configs = frame(
        BUDGET_CONFIGS, make_budget(1, "team", None, None, "50.01", entity_type="group")
    )
    assert collect_sorted_rows(fair_share_limits(members, configs)) == [
        ("team", 217, usd("21.50"), 2)
    ]


@pytest.mark.parametrize(
    "credit", [{"tokens": -200}, {"tokens": 200, "endpoint_name": "rebate"}]
)
def test_detects_limit_breach_offset_by_credit_in_same_hour(frame, credit):
    times = [
        at("2024-01-25 09:10") + timedelta(minutes=minutes) for minutes in (-120, 0, 1)
    ]
    requests = [request("ann", time=times[0]), request("ann", time=times[1])]
    breaches = daily_limit_overspend(
        frame(GATEWAY_USAGE, *requests, request("ann", time=times[2], **credit)),
        frame(ENDPOINT_PRICES, FLAT_PRICE, make_price("rebate", -1, 0)),
        frame(BUDGET_CONFIGS),
        frame(DEFAULT_BUDGETS, default(1, 10)),
    )
    columns = ("crossed_at", "cost_at_crossing", "later_requests", "later_cost")
    assert collect_sorted_rows(breaches, *columns) == [(times[1], 14, 1, -14)]


@pytest.mark.parametrize(
    "pause", [timedelta(microseconds=100), timedelta(milliseconds=300)]
)
def test_detects_limit_breach_in_high_volume_hour_or_second(frame, pause):
    times = [NOW + i * pause for i in range(3000)]
    breaches = daily_limit_overspend(
        frame(GATEWAY_USAGE, *(request("ann", time=time) for time in times)),
        frame(ENDPOINT_PRICES, FLAT_PRICE),
        frame(BUDGET_CONFIGS),
        frame(DEFAULT_BUDGETS, default(1, 7 * 1234)),
    )
    columns = ("crossed_at", "cost_at_crossing", "later_requests", "later_cost")
    assert collect_sorted_rows(breaches, *columns) == [
        (times[1234], 7 * 1235, 1765, 7 * 1765)
    ]


def test_blocked_until_returns_first_day_without_violation(spark, tmp_path):
    tables = generate_edge_case_tables(5)
    past_requests = [
        row
        for row in tables["gateway_usage"]
        if row["event_time"] and row["event_time"] <= NOW
    ]
    days = [NOW + timedelta(days=offset) for offset in range(32)]
    costs = {
        day: sequential.compute_window_costs(
            past_requests, tables["endpoint_prices"], day
        )
        for day in days
    }
    expected = []
    for user in sorted(costs[NOW]):
        violations = [
            sequential.find_violations(tables, user, costs[day][user]) for day in days
        ]
        if violations[0]:
            allowed_from = None if violations[-1] else days[violations.index([])].date()
            expected.append((user, violations[0][0][0], allowed_from))
    assert len({allowed_from for _, _, allowed_from in expected}) > 2
    assert (
        collect_sorted_rows(blocked_until(spark, write_tables(tmp_path, tables)))
        == expected
    )


def test_parse_group_list_strips_whitespace_and_drops_empty_entries():
    assert parse_group_list(" a b,\t, c\n,") == ["a b", "c"]
