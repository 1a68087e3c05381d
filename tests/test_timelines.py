"""Tests for time-based operators at their interval boundaries."""

import json
from datetime import timedelta
from random import Random

import pytest

from tests.builders import FLAT_PRICE, NOW, request, usd, warning
from tests.compare import collect_sorted_rows
from tokenmeter.operators.activity import peak_token_rate, flag_spend_spikes
from tokenmeter.operators.costs import daily_costs
from tokenmeter.operators.history import budget_history, warning_episodes
from tokenmeter.operators.sessions import assign_sessions
from tokenmeter.sources.schemas import (
    AUDIT_LOG,
    BUDGET_WARNINGS,
    ENDPOINT_PRICES,
    GATEWAY_USAGE,
    SESSION_MAPPINGS,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def make_audit_entry(
    entry_id: int, action: str, user: str | None = "ann", **details
) -> dict:
    """Build an audit entry with id ``entry_id``, created that many minutes after ``NOW``."""
    return {
        "id": entry_id,
        "action": action,
        "user_id": user,
        "details": json.dumps(details),
        "created_at": NOW + entry_id * MINUTE,
    }


def test_peak_window_crosses_hour_boundary_and_excludes_lower_bound(frame):
    start = NOW - 3 * MINUTE
    tokens_by_time = {start: 1, start + MICROSECOND: 10, start + 5 * MINUTE: 100}
    usage_df = frame(
        GATEWAY_USAGE,
        *(request("ann", tokens, time) for time, tokens in tokens_by_time.items()),
    )
    assert collect_sorted_rows(peak_token_rate(usage_df)) == [
        ("ann", 110, start + 5 * MINUTE, 2)
    ]


def test_peak_token_rate_matches_brute_force_on_skewed_data(frame):
    rng = Random(1)
    users = [*["hot"] * 600, *(f"user{i % 300}" for i in range(1200))]
    timestamps = [NOW + rng.randrange(-12, 24) * MINUTE for _ in users]
    requests = [
        (user, rng.randint(-50, 100), time) for user, time in zip(users, timestamps)
    ]
    expected = []
    for user in sorted(set(users)):
        user_requests = [row for row in requests if row[0] == user]
        windows = {
            end: [
                tokens
                for _, tokens, time in user_requests
                if end - 5 * MINUTE < time <= end
            ]
            for end in sorted(time for _, _, time in user_requests)
        }
        peak_end = max(windows, key=lambda end: sum(windows[end]))
        expected.append(
            (user, sum(windows[peak_end]), peak_end, max(map(len, windows.values())))
        )
    usage_df = frame(GATEWAY_USAGE, *(request(*row) for row in requests))
    assert collect_sorted_rows(peak_token_rate(usage_df)) == expected


def test_assigns_requests_within_twelve_hours_after_session_start(frame):
    mappings_df = frame(
        SESSION_MAPPINGS,
        {"id": 2, "session_id": "newer", "user_email": "ann", "created_at": NOW},
        {"id": 1, "session_id": "older", "user_email": "ann", "created_at": NOW},
    )
    timestamps = [
        NOW - MICROSECOND,
        NOW,
        NOW + 12 * HOUR,
        NOW + 12 * HOUR + MICROSECOND,
    ]
    usage_df = frame(GATEWAY_USAGE, *(request("ann", time=time) for time in timestamps))
    assignments = collect_sorted_rows(
        assign_sessions(usage_df, mappings_df), "event_time", "session_id"
    )
    assert assignments == list(zip(timestamps, [None, "newer", "newer", None]))


@pytest.mark.parametrize("crowd", [61, 1100])
def test_assign_sessions_matches_brute_force_on_skewed_data(frame, crowd):
    rng = Random(2)
    minutes = [*(rng.randrange(120) / 2 for _ in range(crowd)), -400, 60, 300, 2000]
    mappings = [
        {
            "id": n,
            "session_id": f"s{n}",
            "user_email": "ann",
            "created_at": NOW + minute * MINUTE,
        }
        for n, minute in enumerate(minutes)
    ]
    timestamps = [NOW + minute * MINUTE for minute in range(-420, 2800)]
    expected = []
    for time in timestamps:
        active_sessions = [
            row for row in mappings if time - 12 * HOUR <= row["created_at"] <= time
        ]
        latest = max(
            active_sessions, key=lambda row: (row["created_at"], row["id"]), default={}
        )
        expected.append((time, latest.get("session_id")))
    usage_df = frame(GATEWAY_USAGE, *(request("ann", time=time) for time in timestamps))
    assigned_df = assign_sessions(usage_df, frame(SESSION_MAPPINGS, *mappings))
    assert collect_sorted_rows(assigned_df, "event_time", "session_id") == expected


def test_flags_spend_above_five_times_lower_median_of_active_days(frame):
    tokens_by_age = {31: 9000, 30: 100, 9: 100, 8: 100, 3: 200, 2: 200, 1: 500, 0: 501}
    requests = [
        request("ann", tokens, NOW - timedelta(age))
        for age, tokens in tokens_by_age.items()
    ]
    flagged_df = flag_spend_spikes(
        daily_costs(frame(GATEWAY_USAGE, *requests), frame(ENDPOINT_PRICES, FLAT_PRICE))
    )
    *_, yesterday, today = collect_sorted_rows(
        flagged_df, "usage_date", "baseline_days", "baseline_cost", "is_spike"
    )
    assert (yesterday[1:], today[1:]) == ((6, 7, False), (6, 7, True))


def test_budget_version_is_valid_until_next_version(frame):
    audit_df = frame(
        AUDIT_LOG,
        make_audit_entry(1, "save_budget", daily=1.005),
        make_audit_entry(2, "delete_budget"),
    )
    assert collect_sorted_rows(
        budget_history(audit_df), "budget_state", "valid_to", "daily_dollar_limit"
    ) == [
        ("custom", NOW + 2 * MINUTE, usd("1.01")),
        ("deleted", None, None),
    ]


def test_warning_episode_is_resolved_only_by_next_audit_entry(frame):
    warning_entries = [
        make_audit_entry(entry_id, "add_warning", reason="daily_limit")
        for entry_id in (1, 2, 5)
    ]
    manual_resolution = make_audit_entry(4, "resolve_warning", user=None, warning_id=9)
    audit_df = frame(
        AUDIT_LOG,
        *warning_entries,
        manual_resolution,
        make_audit_entry(6, "resolve_warning", reason="daily_limit"),
    )
    episodes_df = warning_episodes(
        audit_df, frame(BUDGET_WARNINGS, warning(9, "ann", NOW))
    )
    assert collect_sorted_rows(
        episodes_df, "episode_number", "resolution", "open_seconds"
    ) == [
        (1, None, None),
        (2, "manual", 120),
        (3, "expiry", 60),
    ]
